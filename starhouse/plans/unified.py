"""Consolidate sales from all source systems into one silver table and load it into the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, nullif
from pyspark.sql.types import StructType

from starhouse.functions.measures import total
from starhouse.functions.text import ascii_upper, concat_matching_labels, trim_to_null
from starhouse.model import (
    BUSINESS_GRAIN,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_SALES,
    GRAIN,
    MEASURES,
    with_unit_price,
)
from starhouse.operators.conform import FieldRule, conform_to_schema
from starhouse.operators.dimensions import Dimension, extract_members
from starhouse.operators.facts import sum_by, with_mapped_keys
from starhouse.operators.joins import checkpoint_for_join, filled, lacking_key, lookup
from starhouse.operators.merge import union_all
from starhouse.operators.ordering import WIDE_DECIMAL_TYPE
from starhouse.operators.repeats import collapse_duplicate_keys, repartition_bounded
from starhouse.plans import bronze, legacy, star
from starhouse.plans.silver import enrich, get_latest_versions
from starhouse.plans.upserts import exchange, find_matching_rows
from starhouse.session import run_concurrently
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Release, Table, Warehouse

ALL_SALES = Table("silver", "all_sales")
INCOMPLETE_SALES = Table("audit", "incomplete_sales")
GRAINS_BY_FEED = Table("audit", "grains_by_feed")
FEED_BALANCE = Table("audit", "feed_balance")

ORIGINS = ("current", "legacy", "csv", "json")
UNKNOWN_NAME = "Unknown"

# ``origin``, ``record_id`` and ``line_no`` together identify the source record.
SALE_SCHEMA = (
    "origin string, record_id bigint, line_no int, branch_id string, dealer_id string, model_id string, date_id string,"
    " branchname string, dealername string, sale_date date, revenue bigint, units_sold bigint,"
    " ingested_at timestamp_ntz"
)
COMMON_RULES = {
    "line_no": FieldRule("line_no", default=1),
    "branch_id": FieldRule("branch_id", ascii_upper),
    "dealer_id": FieldRule("dealer_id", ascii_upper),
    "date_id": FieldRule("date_id", ascii_upper),
    "dealername": FieldRule("dealername", default=UNKNOWN_NAME),
}


def conform_to_sale_entity(
    rows: DataFrame, origin: str, record_id_column: str
) -> DataFrame:
    """Conform a source's typed rows to ``SALE_SCHEMA``. Missing fields are set to null or their default."""
    schema = StructType.fromDDL(SALE_SCHEMA)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in rows.columns
    }
    padded_df = rows.withColumns({**missing_columns, "origin": lit(origin)})
    return conform_to_schema(
        padded_df, schema, {**COMMON_RULES, "record_id": FieldRule(record_id_column)}
    ).drop("failed_fields")


def conform_current_sales(sales: DataFrame) -> DataFrame:
    """Return the latest version of each bronze sale, conformed to ``SALE_SCHEMA``."""
    columns = [
        *BUSINESS_GRAIN,
        "branchname",
        "dealername",
        "sale_date",
        "ingested_at",
        *MEASURES,
    ]
    versions = sales.select("sale_id", "batch_no", *columns)
    latest_sales = collapse_duplicate_keys(
        versions, ["sale_id"], lambda rows: get_latest_versions(rows, *columns)
    )
    return conform_to_sale_entity(latest_sales, "current", "sale_id")


def ingest_feeds(
    warehouse: Warehouse,
    legacy_rows: DataFrame,
    csv_lines: DataFrame,
    json_messages: DataFrame,
) -> None:
    """Ingest the legacy, CSV and JSON feeds concurrently, quarantining malformed CSV lines and JSON messages."""
    legacy_schema = f"{legacy.SALE_ENTITY}, ingested_at timestamp_ntz"
    run_concurrently(
        warehouse.spark,
        [
            partial(legacy.load_conformed, warehouse, legacy_rows, legacy_schema),
            partial(bronze.ingest_csv, warehouse, csv_lines),
            partial(bronze.ingest_json, warehouse, json_messages),
        ],
    )


def load(warehouse: Warehouse, sales: DataFrame) -> None:
    """Overwrite ``ALL_SALES`` with the current system's sales and those already ingested from the other feeds.

    Some feeds have only ``date_id`` and some only ``sale_date``. The missing one is filled with the value most often
    paired with the other in the current system's sales, and stays null if there is no such pair.
    """
    other_feeds = [
        (bronze.CSV_SALES, "csv", "line_id"),
        (bronze.JSON_SALES, "json", "message_id"),
        (legacy.CONFORMED_SALES, "legacy", "legacy_row_id"),
    ]
    date_columns = ["date_id", "sale_date"]
    normalized_sales = sales.withColumn("date_id", ascii_upper(trim_to_null("date_id")))
    date_pair_counts = checkpoint(
        filled(normalized_sales, date_columns).groupBy(date_columns).count()
    )
    with warehouse.release() as release:
        conformed_feeds = [
            conform_to_sale_entity(release.read(table), *feed_args)
            for table, *feed_args in other_feeds
            if warehouse.exists(table)
        ]
        all_sales = union_all([conform_current_sales(sales), *conformed_feeds])
        for join_key, fill_column in (date_columns, reversed(date_columns)):
            most_frequent = date_pair_counts.groupBy(join_key).agg(
                expr(f"min_by({fill_column}, struct(-count, {fill_column})) AS _usual")
            )
            all_sales = lookup(
                all_sales, checkpoint_for_join(most_frequent), [join_key]
            )
            all_sales = all_sales.withColumn(
                fill_column, coalesce(fill_column, "_usual")
            ).drop("_usual")
        release.replace(ALL_SALES, enrich(all_sales))


def load_star(
    warehouse: Warehouse,
    sales: DataFrame,
    legacy_rows: DataFrame,
    csv_lines: DataFrame,
    json_messages: DataFrame,
) -> None:
    """Load all four raw feeds through silver into the star schema. Rerunning changes no rows or keys.

    Sales missing a business key or a measure are quarantined with their ``reasons``. ``FEED_BALANCE`` reconciles each
    feed's revenue across silver, gold and quarantine.
    """
    ingest_feeds(warehouse, legacy_rows, csv_lines, json_messages)
    load(warehouse, sales)
    reasons = concat_matching_labels(
        {f"missing_{name}": isnull(name) for name in (*BUSINESS_GRAIN, *MEASURES)}
    )
    with warehouse.release() as release:
        checked_sales = release.read(ALL_SALES).withColumn("reasons", reasons)
        quarantined_sales, totals_by_feed = run_concurrently(
            warehouse.spark,
            [
                partial(
                    release.replace,
                    INCOMPLETE_SALES,
                    checked_sales.where("reasons != ''"),
                ),
                partial(_load_gold, release, checked_sales.where("reasons = ''")),
            ],
        )
        stages = {
            "silver_revenue": checked_sales,
            "gold_revenue": totals_by_feed,
            "held_revenue": quarantined_sales,
        }
        amounts = union_all(
            df.select("origin", col("revenue").alias(name))
            for name, df in stages.items()
        )
        sum_exprs = [
            total(col(name).cast(WIDE_DECIMAL_TYPE)).alias(name) for name in stages
        ]
        release.replace(FEED_BALANCE, amounts.groupBy("origin").agg(*sum_exprs))


def repartition_by_grain(totals_by_feed: DataFrame) -> DataFrame:
    """Repartition ``GRAINS_BY_FEED`` rows for aggregation by grain. Each key has at most one row per feed, so there is no skew."""
    return repartition_bounded(totals_by_feed, GRAIN, totals_by_feed.count())


def _load_gold(release: Release, sales: DataFrame) -> DataFrame:
    """Upsert the dimensions and the fact table, and return the exact measures per grain key and feed.

    External feeds can send arbitrarily large values. A sum that overflows bigint is null in the fact and does not fail the load.
    """
    key_maps = star.upsert_dimensions(
        release,
        {
            dimension: _get_latest_member_names(sales, dimension)
            for dimension in DIMENSIONS
        },
    )
    decimal_sales = sales.withColumns(
        {measure: col(measure).cast(WIDE_DECIMAL_TYPE) for measure in MEASURES}
    )
    totals_by_feed = sum_by(
        with_mapped_keys(decimal_sales, key_maps), [*GRAIN, "origin"], MEASURES
    )
    previous_totals = release.read(GRAINS_BY_FEED, like=totals_by_feed)
    totals_by_feed = release.replace(GRAINS_BY_FEED, totals_by_feed)
    bigint_casts = {measure: col(measure).try_cast("bigint") for measure in MEASURES}
    fact_rows = with_unit_price(
        sum_by(repartition_by_grain(totals_by_feed), GRAIN, MEASURES).withColumns(
            bigint_casts
        )
    ).select(FACT_COLUMNS)
    star.merge_fact(release, fact_rows)
    # Delete stale fact rows: a correction may have moved the last sale out of a previously loaded grain key.
    stale_rows = find_matching_rows(
        release, FACT_SALES, lacking_key(previous_totals, totals_by_feed, GRAIN), GRAIN
    )
    if stale_rows.folders:
        exchange(release, FACT_SALES, stale_rows, fact_rows.limit(0))
    return totals_by_feed


def _get_latest_member_names(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member with its most recently ingested name. Null or placeholder names never override a real name."""
    name_exprs = {
        name: nullif(name, lit(UNKNOWN_NAME)) for name in ("branchname", "dealername")
    }
    grouped_sales = sales.withColumns(name_exprs).groupBy(
        dimension.key, *dimension.attributes
    )
    has_name = " AND ".join(
        f"{name} IS NOT NULL" for name in (dimension.key, *dimension.attributes)
    )
    return extract_members(
        grouped_sales.agg(expr(f"max(if({has_name}, ingested_at, NULL)) AS named_at")),
        dimension,
        "named_at",
    )
