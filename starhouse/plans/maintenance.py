"""Repair and maintenance jobs for an existing star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_format, expr, lit

from starhouse.model import (
    BUSINESS_GRAIN,
    DATE,
    DEALER,
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_SALES,
    GRAIN,
    MEASURES,
)
from starhouse.operators.dimensions import Dimension, find_duplicate_members
from starhouse.operators.joins import (
    checkpoint_for_join,
    having_key,
    lacking_key,
    lookup,
)
from starhouse.operators.merge import union_all
from starhouse.plans import star
from starhouse.plans.dealers import (
    IS_DELETE,
    get_latest_changes,
    get_latest_territories,
)
from starhouse.plans.loading import filter_batch, list_batch_numbers
from starhouse.plans.silver import get_latest_versions
from starhouse.plans.upserts import (
    PARTITION_MASK_COLUMN,
    exchange,
    read_with_partition_mask,
    checkpoint_selected_rows,
)
from starhouse.session import run_concurrently
from starhouse.sources.partitioned import PartitionedTable
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Table, Warehouse

UNKNOWN_MEMBER_KEY = -1


def merge_duplicate_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate dimension members, keeping the lowest surrogate key and remapping fact rows to it.

    The fact table is published before the duplicates are removed, so a failure in between leaves no orphaned facts.
    Returns the repaired fact table with a ``was_moved`` flag.
    """
    with warehouse.release() as release:
        dimensions = star.read_dimensions(release)
        tasks = [
            partial(checkpoint_for_join, find_duplicate_members(df, dimension))
            for dimension, df in dimensions.items()
        ]
        duplicates = dict(zip(dimensions, run_concurrently(warehouse.spark, tasks)))
        repaired = release.read(FACT_SALES).withColumn("was_moved", lit(False))
        for dimension, key_mapping in duplicates.items():
            key = dimension.surrogate_key
            column_updates = {
                key: coalesce("survivor", key),
                "was_moved": expr("was_moved OR survivor IS NOT NULL"),
            }
            repaired = (
                lookup(repaired, key_mapping, [key])
                .withColumns(column_updates)
                .drop("survivor")
            )
        release.replace(FACT_SALES, repaired.drop("was_moved"))

    with warehouse.release() as release:

        def remove_duplicates(dimension: Dimension) -> None:
            deduplicated = lacking_key(
                dimensions[dimension], duplicates[dimension], [dimension.surrogate_key]
            )
            release.replace(DIMENSION_TABLES[dimension], deduplicated)

        run_concurrently(
            warehouse.spark,
            [partial(remove_duplicates, dimension) for dimension in DIMENSIONS],
        )
    return repaired


def add_placeholder_members(warehouse: Warehouse) -> DataFrame:
    """Add dimension rows for orphaned fact keys so inner joins drop no sales. Null keys map to the unknown member.

    Returns the added placeholders, each with its fact row count and revenue.
    """
    with warehouse.release() as release:
        fact = release.read(FACT_SALES).withColumns(
            {key: coalesce(key, lit(UNKNOWN_MEMBER_KEY)) for key in GRAIN}
        )

        def add_missing_members(dimension: Dimension) -> DataFrame:
            table = DIMENSION_TABLES[dimension]
            key = dimension.surrogate_key
            existing = release.read(table)
            key_stats = fact.groupBy(key).agg(
                count("*").alias("fact_rows"), F.sum("revenue").alias("revenue")
            )
            missing = checkpoint(lacking_key(key_stats, existing, [key]))
            release.replace(table, union_all([existing, missing.select(key)]))
            labelled = missing.select(lit(dimension.name).alias("dimension_name"), "*")
            return labelled.withColumnRenamed(key, "surrogate_key")

        placeholders = run_concurrently(
            warehouse.spark,
            [partial(add_missing_members, dimension) for dimension in DIMENSIONS],
        )
        release.replace(FACT_SALES, fact)
    return union_all(placeholders)


def backfill_period(
    warehouse: Warehouse, bronze: DataFrame, first_date_id: str, last_date_id: str
) -> None:
    """Rebuild the fact rows for existing dates in an id range, using the latest version of each sale.

    Stale rows for those dates are deleted. Only the directories containing those dates are rewritten.
    """
    in_range = col("date_id").between(first_date_id, last_date_id)
    with warehouse.release() as release:
        dimensions = star.read_dimensions(release)
        period_dates = dimensions[DATE].where(in_range)
        # Shuffle full rows only for this period. Two columns of the rest suffice to detect sales that moved out of it.
        candidates = get_latest_versions(
            bronze.where(in_range), *BUSINESS_GRAIN, *MEASURES
        )
        latest_batches = bronze.groupBy("sale_id").agg(
            F.max("batch_no").alias("newest")
        )
        current_sales = candidates.join(latest_batches, "sale_id").where(
            "batch_no >= newest"
        )
        rebuilt = star.build_fact_rows(
            having_key(
                current_sales, period_dates.select("date_id").distinct(), ["date_id"]
            ),
            dimensions,
        )
        fact_dates = (
            read_with_partition_mask(release, FACT_SALES, rebuilt)
            .select("dim_date_id", PARTITION_MASK_COLUMN)
            .distinct()
        )
        exchange(
            release,
            FACT_SALES,
            checkpoint_selected_rows(
                having_key(fact_dates, period_dates, ["dim_date_id"]), ["dim_date_id"]
            ),
            rebuilt,
        )


def add_attributes(
    warehouse: Warehouse, dimension: Dimension, attributes: DataFrame
) -> None:
    """Add or refresh dimension columns from one row per business key, preserving the table name, rows and keys."""
    table = DIMENSION_TABLES[dimension]
    with warehouse.release() as release:
        existing = release.read(table)
        enriched = lookup(
            existing.drop(*attributes.drop(dimension.key).columns),
            attributes,
            [dimension.key],
        )
        release.replace(
            table,
            enriched.select(*dict.fromkeys([*existing.columns, *attributes.columns])),
        )


def add_dealer_territory(warehouse: Warehouse, changes: DataFrame) -> None:
    """Add each dealer's latest ``territory`` from the change feed to the dealer dimension."""
    add_attributes(warehouse, DEALER, get_latest_territories(changes))


def take_master_names(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert the master's active dealers into the dealer dimension. Deleted dealers are kept, as are their sales."""
    active_dealers = get_latest_changes(changes, ["dealername", "change_type"]).where(
        f"NOT {IS_DELETE}"
    )
    with warehouse.release() as release:
        star.upsert_dimensions(
            release, {DEALER: active_dealers.select("dealer_id", "dealername")}
        )


def consolidate(warehouse: Warehouse, table: Table) -> None:
    """Compact a table fragmented by appends and upserts into a single directory of well-sized files."""
    with warehouse.release() as release:
        release.replace(table, release.read(table).hint("rebalance"))


def keep_sales_by_month(warehouse: Warehouse, bronze: DataFrame) -> PartitionedTable:
    """Append new bronze batches to a table partitioned by sale month, then compact small files."""
    sales_with_month = bronze.withColumn(
        "sale_month", coalesce(date_format("sale_date", "yyyy-MM"), lit("unknown"))
    )
    external_table = warehouse.external("bronze.sales_by_month")
    external_table.create_schema()
    dataset = PartitionedTable(
        warehouse.spark, external_table.name, external_table.home, "sale_month"
    )
    dataset.register(sales_with_month.schema)

    for batch_no in list_batch_numbers(
        bronze, after=max(map(int, dataset.appended()), default=None)
    ):
        dataset.append(filter_batch(sales_with_month, batch_no), label=str(batch_no))
    dataset.compact()
    return dataset
