"""Pre-load checks and post-load reconciliations."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from starhouse.functions.measures import total
from starhouse.functions.names import quoted
from starhouse.functions.text import ascii_upper, trim_to_null
from starhouse.model import BRANCH, BUSINESS_GRAIN, DATE, DEALER, DIMENSIONS, MEASURES
from starhouse.operators.dimensions import (
    Dimension,
    diff_members,
    extract_members,
    build_new_members,
)
from starhouse.operators.facts import Dimensions, sum_by, with_dimension_attributes
from starhouse.operators.joins import having_key, lookup
from starhouse.operators.merge import DuplicateKeyError, union_all
from starhouse.plans.silver import get_latest_versions
from starhouse.plans.upserts import upsert_table
from starhouse.session import run_concurrently
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Table, Warehouse

LATE_AFTER_DAYS = 30
DELAY_PERCENTILES = (50, 95, 99)
BATCH_GRAIN = ["batch_no", *BUSINESS_GRAIN]
BATCH_MEASURES = Table("silver", "batch_measures")


def union_dimension_reports(
    spark: SparkSession, build_report: Callable[[Dimension], DataFrame]
) -> DataFrame:
    """Union one report per dimension, with shared ``dimension_name``, ``business_key`` and ``surrogate_key`` columns."""

    def build_labelled_report(dimension: Dimension) -> DataFrame:
        column_mapping = {
            dimension.key: "business_key",
            dimension.surrogate_key: "surrogate_key",
        }
        return (
            build_report(dimension)
            .withColumnsRenamed(column_mapping)
            .selectExpr(f"'{dimension.name}' AS dimension_name", "*")
        )

    return union_all(
        run_concurrently(
            spark,
            [partial(build_labelled_report, dimension) for dimension in DIMENSIONS],
        )
    )


def get_attribute_column(dimension: Dimension, prefix: str = "") -> Column:
    """Return the dimension's single attribute column, or a null literal if it has none."""
    return (
        col(prefix + dimension.attributes[0])
        if dimension.attributes
        else lit(None).cast("string")
    )


def read_distinct_members(spark: SparkSession, silver_location: str) -> DataFrame:
    """Read the distinct business key and attribute pairs of all dimensions in one SQL scan of a silver directory."""
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key}, {(*dimension.attributes, 'NULL')[0]}"
        for dimension in DIMENSIONS
    )
    return spark.sql(f"""
        SELECT DISTINCT stack({len(DIMENSIONS)}, {stack_args}) AS (dimension_name, business_key, member_attribute)
        FROM parquet.{quoted(silver_location)}
        """)


def preview_member_changes(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Dry-run the dimension loads, classifying each member as new, changed, unchanged or absent."""

    def build_report(dimension: Dimension) -> DataFrame:
        return diff_members(
            dimensions[dimension],
            extract_members(sales, dimension, version="batch_no"),
            dimension,
        ).select(
            dimension.key,
            dimension.surrogate_key,
            get_attribute_column(dimension, "stored_").alias("stored_attribute"),
            get_attribute_column(dimension, "source_").alias("source_attribute"),
            "verdict",
        )

    return union_dimension_reports(sales.sparkSession, build_report)


def preview_surrogate_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the surrogate keys that would be assigned to business keys missing from the dimensions."""

    def build_report(dimension: Dimension) -> DataFrame:
        return build_new_members(
            extract_members(sales, Dimension(dimension.name, dimension.key)),
            dimensions[dimension],
            dimension,
        )

    return union_dimension_reports(sales.sparkSession, build_report)


def find_name_conflicts(bronze: DataFrame) -> DataFrame:
    """Find branches and dealers with conflicting names within a batch, along with the name a load would keep."""
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key}, {dimension.attributes[0]}"
        for dimension in (BRANCH, DEALER)
    )
    return (
        bronze.selectExpr(
            "batch_no",
            f"stack(2, {stack_args}) AS (dimension_name, business_key, name)",
        )
        .where("business_key IS NOT NULL")
        .groupBy("dimension_name", "batch_no", "business_key", "name")
        .count()
        .groupBy("dimension_name", "batch_no", "business_key")
        .agg(
            count("*").alias("name_count"),
            F.sum("count").alias("row_count"),
            F.max("name").alias("chosen_name"),
            (F.sum("count") - max_by("count", "name")).alias("other_rows"),
        )
        .where("name_count > 1")
    )


def find_key_variants(bronze: DataFrame) -> DataFrame:
    """Find business keys that differ from a more frequent ``usual_key`` only in case or surrounding whitespace.

    Each variant is reported with its row count and revenue. Loads match keys exactly, so every variant becomes a
    separate dimension member and splits the intended member's sales.
    """

    def build_report(dimension: Dimension) -> DataFrame:
        key = dimension.key
        key_stats = bronze.groupBy(key).agg(
            count("*").alias("row_count"), total("revenue").alias("revenue")
        )
        key_stats = checkpoint(
            key_stats.withColumn("tidied", ascii_upper(trim_to_null(key)))
        )
        canonical_keys = key_stats.groupBy("tidied").agg(
            expr(f"min_by({key}, struct(-row_count, {key})) AS usual_key")
        )
        variants = lookup(key_stats, canonical_keys, ["tidied"]).where(
            f"{key} != usual_key"
        )
        return variants.select(key, "usual_key", "row_count", "revenue")

    return union_dimension_reports(bronze.sparkSession, build_report)


def compute_ingestion_delays(bronze: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days between sale and ingestion, per batch and source system.

    They show how long a period must stay open for late-arriving data. Rows are pre-aggregated by delay, so each
    window holds only one row per distinct delay.
    """
    feed_window = Window.partitionBy("batch_no", "source_system")
    delay_days = datediff(col("ingested_at").cast("date"), "sale_date").alias("days")
    percentile_exprs = [
        f"min(if(reached * 100 >= dated_rows * {percentile}, days, NULL)) AS p{percentile}_days"
        for percentile in DELAY_PERCENTILES
    ]
    return (
        bronze.where("sale_date IS NOT NULL")
        .groupBy("batch_no", "source_system", delay_days)
        .count()
        .withColumns(
            {
                "dated_rows": F.sum("count").over(feed_window),
                "reached": F.sum("count").over(feed_window.orderBy("days")),
            }
        )
        .groupBy("batch_no", "source_system", "dated_rows")
        .agg(*map(expr, percentile_exprs), F.max("days").alias("max_days"))
    )


def upsert_or_report_conflicts(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Upsert each batch's unaggregated measures and return a conflict report, which is empty on success.

    If the source has duplicate merge keys, the table is left unchanged and the report lists them.
    """
    measures = bronze.select(*BATCH_GRAIN, *MEASURES)
    try:
        with warehouse.release() as release:
            upsert_table(
                release, BATCH_MEASURES, measures, BATCH_GRAIN, match_nulls=True
            )
    except DuplicateKeyError as error:
        return describe_conflicts(bronze, error.repeated)
    return describe_conflicts(bronze, measures.limit(0))


def describe_conflicts(bronze: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Classify each duplicate batch grain as copies of one sale or separate sales, and count its measure variants."""
    return (
        having_key(bronze, duplicate_keys, BATCH_GRAIN, match_nulls=True)
        .groupBy(*BATCH_GRAIN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("sale_id").alias("sale_count"),
            count_distinct(struct(*MEASURES)).alias("measure_variants"),
        )
        .withColumn(
            "conflict_kind", expr("if(sale_count = 1, 'copies', 'separate_sales')")
        )
    )


def audit_batches(bronze: DataFrame) -> DataFrame:
    """Count each batch's duplicate rows and new, corrected, resent and late sales, and sum its net revenue change."""
    is_late = datediff(col("ingested_at").cast("date"), "sale_date") > LATE_AFTER_DAYS
    versions = bronze.groupBy(
        "sale_id", "batch_no", *MEASURES, is_late.alias("is_late")
    ).count()
    previous_measures = lag(struct(*MEASURES)).over(
        Window.partitionBy("sale_id").orderBy("batch_no")
    )
    agg_exprs = [
        "sum(count) AS row_count",
        "sum(count - 1) AS copy_rows",
        "count_if(previous IS NULL) AS new_sales",
        "count_if(previous != struct(revenue, units_sold)) AS corrected_sales",
        "count_if(previous = struct(revenue, units_sold)) AS resent_sales",
        "count_if(previous IS NULL AND is_late) AS late_sales",
        "sum(coalesce(revenue, 0) - coalesce(previous.revenue, 0)) AS net_revenue",
    ]
    return (
        versions.withColumn("previous", previous_measures)
        .groupBy("batch_no")
        .agg(*map(expr, agg_exprs))
    )


def reconcile(bronze: DataFrame, fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Reconcile source sales with the fact table per dealer and day, summing both in one shuffle instead of joining."""
    keys = ["dealer_id", "date_id"]
    sales_by_layer = {
        "bronze": get_latest_versions(bronze, *keys, *MEASURES),
        "gold": with_dimension_attributes(
            fact, {dimension: dimensions[dimension] for dimension in (DATE, DEALER)}
        ),
    }
    measures = union_all(
        sales.selectExpr(
            *keys,
            f"coalesce(revenue, 0) AS {layer}_revenue",
            f"coalesce(units_sold, 0) AS {layer}_units",
        )
        for layer, sales in sales_by_layer.items()
    )
    match_status = (
        when(isnull("gold_revenue"), "only_bronze")
        .when(isnull("bronze_revenue"), "only_gold")
        .when(
            expr("bronze_revenue = gold_revenue AND bronze_units = gold_units"), "equal"
        )
        .otherwise("different")
    )
    return sum_by(measures, keys, measures.drop(*keys).columns).withColumn(
        "verdict", match_status
    )
