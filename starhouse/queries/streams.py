"""Streaming queries. Each replays its input table in several batches, restarting the job between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import DIMENSION_TABLES, WIDE_COLUMNS
from starhouse.plans.star import wide_sales
from starhouse.queries.inputs import (
    bronze_sales,
    dealer_changes,
    create_seeded_warehouse,
)
from starhouse.queries.sql_fragments import (
    SILVER,
    COALESCED_MEASURE_SUMS,
    for_each_dimension,
    scd2_history_sql,
    denormalised_star_sql,
)
from starhouse.sources import scratch
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import sales, star
from starhouse.streaming.running import replay


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze sales into a silver directory and read back the result."""
    root = scratch.new_scratch_path(spark, "silver_stream")
    job = partial(
        sales.append_silver, folder=f"{root}/rows", progress=f"{root}/progress"
    )
    replay(bronze_sales(spark, data_dir), job)
    return spark.read.parquet(f"{root}/rows")


STREAM_SILVER_APPEND_SQL = f"SELECT * FROM {SILVER}"


def stream_star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the sales stream and return the fact rows joined to their dimensions."""
    warehouse = Warehouse.temporary(spark)
    replay(bronze_sales(spark, data_dir), partial(star.keep_star, warehouse))
    return wide_sales(warehouse).select(WIDE_COLUMNS)


STREAM_STAR_UPSERT_SQL = denormalised_star_sql(SILVER)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records in the sales stream."""
    warehouse = Warehouse.temporary(spark)
    replay(bronze_sales(spark, data_dir), partial(sales.drop_repeats, warehouse))
    return warehouse.read(sales.UNIQUE_SALES)


STREAM_DROP_REPEATS_SQL = "SELECT DISTINCT * FROM bronze_sales"


def stream_category_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales stream by week and category, dropping rows beyond the allowed lateness."""
    warehouse = Warehouse.temporary(spark)
    replay(bronze_sales(spark, data_dir), partial(sales.keep_week_totals, warehouse))
    return warehouse.read(sales.WEEK_TOTALS)


STREAM_CATEGORY_WEEK_TOTALS_SQL = f"""
SELECT date_trunc('week', sale_date)::DATE AS week_start, model_category, count(*) AS sale_count, {COALESCED_MEASURE_SUMS}
FROM (SELECT DISTINCT * FROM {SILVER}) WHERE ingested_at::DATE - sale_date <= 14 GROUP BY ALL
"""


def stream_dealer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of dealer names from the change stream."""
    warehouse = Warehouse.temporary(spark)
    replay(dealer_changes(spark, data_dir), partial(star.keep_dealer_names, warehouse))
    return warehouse.read(star.NAME_HISTORY)


STREAM_DEALER_SCD2_SQL = (
    f"SELECT * FROM {scd2_history_sql('dealer_changes', 'dealername')}"
)


def stream_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streamed business keys missing from the stored dimensions, with the total revenue for each."""
    warehouse = create_seeded_warehouse(spark, data_dir, *DIMENSION_TABLES.values())
    replay(
        bronze_sales(spark, data_dir), partial(sales.watch_unknown_members, warehouse)
    )
    return warehouse.read(sales.UNKNOWN_MEMBERS)


STREAM_UNKNOWN_MEMBERS_SQL = for_each_dimension(
    """
    SELECT '{name}' AS dimension_name, {key} AS business_key, count(*) AS row_count,
           coalesce(sum(revenue), 0)::BIGINT AS revenue, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
    FROM bronze_sales ANTI JOIN stored_dim_{name} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality counts for the sales stream per source system and seven-day sliding window."""
    warehouse = Warehouse.temporary(spark)
    replay(bronze_sales(spark, data_dir), partial(sales.monitor_quality, warehouse))
    return warehouse.read(sales.QUALITY_WINDOWS)


STREAM_QUALITY_MONITOR_SQL = """
SELECT window_start, source_system, count(*) AS row_count,
       count(*) FILTER (branch_id IS NULL OR dealer_id IS NULL OR model_id IS NULL OR date_id IS NULL) AS null_key_rows,
       count(*) FILTER (revenue IS NULL OR units_sold IS NULL) AS null_measure_rows,
       count(*) FILTER (dealername IS NULL) AS unnamed_dealer_rows,
       count(*) FILTER (branchname = dealername) AS equal_name_rows
FROM (SELECT *, ingested_at::DATE - unnest(range(7))::INT AS window_start FROM bronze_sales) GROUP BY ALL
"""
