"""Bronze-to-silver processing: sales enrichment, data quality checks and optional cleansing jobs."""

from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
)

from starhouse.functions.measures import total
from starhouse.functions.names import quoted
from starhouse.functions.text import is_missing, concat_matching_labels
from starhouse.model import (
    BUSINESS_GRAIN,
    SILVER_SALES,
    model_category,
    with_unit_price,
)
from starhouse.operators.joins import (
    SizedDataFrame,
    filled,
    lookup,
    sparse_semi_join,
    sparse_join,
)
from starhouse.operators.merge import get_latest_records, union_all
from starhouse.operators.repeats import drop_exact_duplicates
from starhouse.operators.timeline import as_of_join
from starhouse.plans.loading import apply_batches
from starhouse.plans.upserts import (
    PARTITION_MASK_COLUMN,
    exchange,
    read_with_partition_mask,
    checkpoint_selected_rows,
)
from starhouse.session import run_concurrently
from starhouse.sources.scratch import write_with_metrics
from starhouse.sources.warehouse import Release, Table, Warehouse

NULL_PROFILE = Table("audit", "sales_null_profile")
FINDINGS = Table("audit", "sales_findings")
VALID_SALES = Table("silver", "valid_sales")
QUARANTINE = Table("audit", "sales_quarantine")
CURRENT_SALES = Table("silver", "current_sales")
SALES_ARCHIVE = Table("silver", "sales_archive")
ARCHIVE_RUNS = Table("audit", "sales_archive_runs")

IS_DEALER_NAME_NULL = "dealername IS NULL"
BRANCH_NAME_EQUALS_DEALER_NAME = "branchname = dealername"


def enrich(bronze: DataFrame) -> DataFrame:
    """Add ``model_category`` and ``revperunit``, preserving all existing rows and columns."""
    return with_unit_price(bronze.withColumn("model_category", model_category()))


def get_latest_versions(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each ``sale_id``, with its ``batch_no`` and the given columns."""
    return get_latest_records(
        bronze.select("sale_id", "batch_no", *columns), ["sale_id"], ["batch_no"]
    )


def distinct_sales(bronze: DataFrame) -> DataFrame:
    """Drop exact duplicates caused by redelivery."""
    return drop_exact_duplicates(bronze, ["sale_id"])


def find_quality_issues(silver: DataFrame) -> DataFrame:
    """Return sales with data quality issues to report upstream, each labeled with its ``finding``."""
    finding = expr(f"if({IS_DEALER_NAME_NULL}, 'unnamed_dealer', 'equal_names')")
    return silver.where(
        f"{IS_DEALER_NAME_NULL} OR {BRANCH_NAME_EQUALS_DEALER_NAME}"
    ).withColumn("finding", finding)


def write_with_checks(
    release: Release, bronze: DataFrame, /, **aggregates: Column
) -> dict[str, Any]:
    """Write silver and its quality reports: null counts, null dealer names, and identical branch and dealer names.

    Per-column null counts and the caller's ``aggregates`` are computed during the write. Return the latter's values.
    """
    enriched = enrich(bronze)
    null_counts = {
        f"nulls_{index}": count_if(isnull(quoted(name)))
        for index, name in enumerate(enriched.columns)
    }
    silver, metrics = write_with_metrics(
        partial(release.replace, SILVER_SALES), enriched, **null_counts, **aggregates
    )
    profile = release.spark.range(1, numPartitions=1).selectExpr(
        *[f"{metrics.pop(name)}L" for name in null_counts]
    )
    reports = {
        NULL_PROFILE: profile.toDF(*silver.columns),
        FINDINGS: find_quality_issues(silver),
    }
    run_concurrently(
        release.spark,
        [partial(release.replace, table, rows) for table, rows in reports.items()],
    )
    return metrics


def load(warehouse: Warehouse, bronze: DataFrame, with_checks: bool = True) -> str:
    """Overwrite silver with the enriched rows and return its stable location. Quality checks do not drop rows."""
    with warehouse.release() as release:
        if with_checks:
            write_with_checks(release, bronze)
        else:
            release.replace(SILVER_SALES, enrich(bronze))
    return warehouse.location(SILVER_SALES)


def get_failed_rules() -> Column:
    """Return the names of the validation rules a bronze row fails. Negative measures denote returns and are valid."""
    return concat_matching_labels(
        {
            "missing_key": greatest(*map(is_missing, BUSINESS_GRAIN)),
            "missing_dealer_name": is_missing("dealername"),
            "missing_measure": expr("revenue IS NULL OR units_sold IS NULL"),
            "zero_units": expr("units_sold = 0"),
            "bad_date": expr(
                "sale_date IS NULL OR sale_date > CAST(ingested_at AS DATE)"
            ),
        }
    )


def validate(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Overwrite the valid sales and quarantine tables. Invalid rows are kept in full with all failure ``reasons``."""
    flagged = bronze.withColumn("reasons", get_failed_rules())
    with warehouse.release() as release:
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    release.replace,
                    VALID_SALES,
                    enrich(flagged.where("reasons = ''").drop("reasons")),
                ),
                partial(release.replace, QUARANTINE, flagged.where("reasons != ''")),
            ],
        )


def keep_current_sales(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Deduplicate and upsert to keep one row per sale. A later version replaces the entire previous row."""
    apply_batches(
        warehouse,
        CURRENT_SALES.name,
        _upsert_current_sales,
        bronze,
        prepare=distinct_sales,
    )


def _upsert_current_sales(release: Release, batch_no: int, rows: DataFrame) -> None:
    """Upsert a batch of sales. Few already exist, so match them by id first to avoid shuffling wide rows."""
    incoming = rows.selectExpr(
        "*", "1 AS version_count", f"{batch_no} AS first_batch_no"
    )
    stored = read_with_partition_mask(release, CURRENT_SALES, incoming)
    stored_versions = stored.selectExpr(
        "sale_id", "struct(version_count, first_batch_no) AS old", PARTITION_MASK_COLUMN
    )
    superseded = checkpoint_selected_rows(
        (
            sparse_semi_join(stored_versions, rows, ["sale_id"])
            if release.layout(CURRENT_SALES)
            else stored_versions
        ),
        ["sale_id"],
    )
    version_updates = {
        "version_count": expr("version_count + coalesce(old.version_count, 0)"),
        "first_batch_no": coalesce("old.first_batch_no", "first_batch_no"),
    }
    previous_versions = SizedDataFrame(
        superseded.rows, superseded.keys.length, superseded.size
    )
    join_previous_versions = sparse_join(
        lookup, incoming, previous_versions, ["sale_id"]
    )
    new_versions = (
        join_previous_versions(incoming).withColumns(version_updates).drop("old")
    )
    exchange(release, CURRENT_SALES, superseded, new_versions)


def fill_dealer_names(bronze: DataFrame, dealers: DataFrame) -> DataFrame:
    """Impute null dealer names as ``filled_name``: the latest name as of ingestion, falling back to the dimension."""
    unnamed = bronze.where(IS_DEALER_NAME_NULL).select(
        "sale_id", "batch_no", "dealer_id", "ingested_at"
    )
    named = filled(bronze, ["dealername"]).select(
        "dealer_id", "ingested_at", "dealername"
    )
    with_prior_name = as_of_join(
        unnamed, named, ["dealer_id"], "ingested_at", ["sale_id", "batch_no"], "earlier"
    )
    dimension_names = filled(dealers, ["dealername"]).groupBy("dealer_id")
    dimension_names = dimension_names.agg(
        min_by("dealername", "dim_dealer_id").alias("stored_name")
    )
    return lookup(with_prior_name, dimension_names, ["dealer_id"]).selectExpr(
        "sale_id",
        "batch_no",
        "dealer_id",
        "coalesce(earlier.dealername, stored_name) AS filled_name",
        "CASE WHEN earlier IS NOT NULL THEN 'earlier_sale' WHEN stored_name IS NOT NULL THEN 'dimension'"
        " ELSE 'none' END AS filled_from",
    )


def archive_new_rows(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Append the enriched rows ingested after the high-water mark, and log the run.

    The mark is stored in the run log, which is committed atomically with the rows, so an interrupted run cannot
    leave them out of sync.
    """
    with warehouse.release() as release:
        previous_runs = []
        if warehouse.exists(ARCHIVE_RUNS):
            last_run = release.read(ARCHIVE_RUNS).orderBy(desc("run_no")).limit(1)
            previous_runs.append(last_run.drop("rows_appended"))
            (high_water_mark,) = last_run.selectExpr("string(high_water)").first()
            if high_water_mark:
                bronze = bronze.where(
                    col("ingested_at") > lit(high_water_mark).cast("timestamp_ntz")
                )
        appended = release.append(SALES_ARCHIVE, enrich(bronze)).selectExpr(
            "0 AS run_no",
            "1 AS rows_appended",
            "ingested_at AS high_water",
            "1 AS silver_rows",
            "revenue AS silver_revenue",
        )
        run_summary = union_all([appended, *previous_runs]).agg(
            (total("run_no") + 1).cast("int").alias("run_no"),
            total("rows_appended").alias("rows_appended"),
            F.max("high_water").alias("high_water"),
            total("silver_rows").alias("silver_rows"),
            total("silver_revenue").alias("silver_revenue"),
        )
        release.append(ARCHIVE_RUNS, run_summary)
