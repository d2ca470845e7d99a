"""Star schema loads that combine multiple feeds or load strategies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starhouse.model import BUSINESS_GRAIN, GOLD_TABLES, GRAIN, MEASURES, WIDE_COLUMNS
from starhouse.operators.joins import lookup
from starhouse.operators.merge import union_all
from starhouse.operators.ordering import WIDE_DECIMAL_TYPE
from starhouse.plans import screening, star, unified
from starhouse.plans.loading import list_batch_numbers
from starhouse.queries.bronze import SILVER_ALL_SOURCES_SQL
from starhouse.queries.inputs import (
    bronze_sales,
    read_additional_feeds,
    create_seeded_warehouse,
)
from starhouse.queries.sql_fragments import (
    CATEGORY,
    BUSINESS_KEY_COLUMNS,
    UNIT_PRICE,
    latest_measures_sql,
)
from starhouse.queries.star import STAR_INCREMENTAL_LOAD_SQL
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming.running import replay
from starhouse.streaming.star import keep_star

FEED_COLUMNS = dict(
    zip(
        unified.ORIGINS,
        ["bronze_revenue", "legacy_revenue", "csv_revenue", "json_revenue"],
    )
)


def _sum_or_null(expression: str, alias: str) -> str:
    """Build SQL for an exact sum that returns 0 for empty or all-null input and null on BIGINT overflow."""
    return f"try_cast(coalesce(sum(CAST({expression} AS {WIDE_DECIMAL_TYPE})), 0) AS BIGINT) AS {alias}"


MEASURE_SUMS = [_sum_or_null(measure, measure) for measure in MEASURES]
FEED_SUMS = [
    _sum_or_null(f"if(origin = '{origin}', revenue, 0)", name)
    for origin, name in FEED_COLUMNS.items()
]


def star_all_sources_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds into one star schema and return its facts and incomplete sales, with revenue per feed."""
    warehouse = Warehouse.temporary(spark)
    unified.load_star(
        warehouse,
        bronze_sales(spark, data_dir),
        *read_additional_feeds(spark, data_dir),
    )
    revenue_by_feed = (
        unified.repartition_by_grain(warehouse.read(unified.GRAINS_BY_FEED))
        .groupBy(GRAIN)
        .agg(*map(expr, FEED_SUMS))
    )
    loaded = star.wide_sales(warehouse, per_grain=revenue_by_feed)
    incomplete = (
        warehouse.read(unified.INCOMPLETE_SALES)
        .groupBy(BUSINESS_GRAIN)
        .agg(*map(expr, MEASURE_SUMS + FEED_SUMS))
    )
    combined = union_all(
        [
            loaded.withColumn("is_held", lit(False)),
            incomplete.withColumn("is_held", lit(True)),
        ]
    )
    return combined.select("is_held", *WIDE_COLUMNS, *FEED_COLUMNS.values())


def _build_latest_name_sql(key_column: str, name_column: str) -> str:
    return f"""(
        SELECT is_held, {key_column}, first({name_column} ORDER BY ingested_at DESC, {name_column} DESC) AS {name_column}
        FROM sales WHERE NOT is_held AND {name_column} != 'Unknown' GROUP BY ALL) USING (is_held, {key_column})"""


STAR_ALL_SOURCES_LOAD_SQL = f"""
WITH sales AS (
    SELECT *, (branch_id || dealer_id || date_id || model_id || revenue || units_sold) IS NULL AS is_held
    FROM ({SILVER_ALL_SOURCES_SQL}))
SELECT is_held, {BUSINESS_KEY_COLUMNS}, branchname, dealername, if(is_held, NULL, {CATEGORY}) AS model_category, revenue, units_sold,
       if(is_held, NULL, {UNIT_PRICE}) AS revperunit, {", ".join(FEED_COLUMNS.values())}
FROM (SELECT is_held, {BUSINESS_KEY_COLUMNS}, {", ".join(MEASURE_SUMS + FEED_SUMS)} FROM sales GROUP BY ALL)
LEFT JOIN {_build_latest_name_sql("branch_id", "branchname")} LEFT JOIN {_build_latest_name_sql("dealer_id", "dealername")}
"""


def star_batch_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored star schema, streaming all but the first and last batches, and return the facts."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    bronze = bronze_sales(spark, data_dir)
    batch_numbers = list_batch_numbers(bronze) or [0]
    star.load(warehouse, bronze, batch_numbers[0])
    replay(
        bronze.where(
            f"batch_no > {batch_numbers[0]} AND batch_no < {batch_numbers[-1]}"
        ),
        partial(keep_star, warehouse),
    )
    star.load(warehouse, bronze, batch_numbers[-1])
    return star.wide_sales(warehouse).select(WIDE_COLUMNS)


STAR_BATCH_STREAM_HANDOVER_SQL = STAR_INCREMENTAL_LOAD_SQL


def star_screened_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the batches, and return each sale version's outcome and its grain key's gold measures."""
    warehouse = Warehouse.temporary(spark)
    bronze = bronze_sales(spark, data_dir)
    screening.load_screened(warehouse, bronze)
    accepted = warehouse.read_or_empty(
        screening.SCREENED_SALES, bronze.schema
    ).withColumn("outcome", lit("loaded"))
    versions = union_all(
        [accepted, warehouse.read_or_empty(screening.QUARANTINE, bronze.schema)]
    )
    gold = star.wide_sales(warehouse).selectExpr(
        *BUSINESS_GRAIN, "revenue AS gold_revenue", "units_sold AS gold_units"
    )
    return lookup(versions, gold, BUSINESS_GRAIN).select(
        "sale_id", "batch_no", "outcome", "gold_revenue", "gold_units"
    )


STAR_SCREENED_LOAD_SQL = f"""
WITH versions AS (
    SELECT DISTINCT *, (
        {" AND ".join(f"trim({name}, ' ') != ''" for name in (*BUSINESS_GRAIN, "dealername"))}
        AND revenue IS NOT NULL AND units_sold != 0 AND sale_date <= ingested_at::DATE) IS TRUE AS is_valid
    FROM bronze_sales
), deliveries AS (
    SELECT dealer_id, batch_no, sum(revenue) AS money, sum(units_sold) AS units,
           sum(sum(revenue)) OVER earlier AS past_money, sum(sum(units_sold)) OVER earlier AS past_units
    FROM versions WHERE is_valid GROUP BY dealer_id, batch_no
    WINDOW earlier AS (PARTITION BY dealer_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT versions.*,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN least(money, units, past_money, past_units) > 0
                 AND (money * past_units > 4 * past_money * units OR 4 * money * past_units < past_money * units)
                THEN 'held' ELSE 'loaded' END AS outcome
    FROM versions LEFT JOIN deliveries USING (dealer_id, batch_no)
)
SELECT sale_id, batch_no, outcome, gold.revenue AS gold_revenue, gold.units_sold AS gold_units
FROM judged LEFT JOIN {latest_measures_sql("(SELECT * FROM judged WHERE outcome = 'loaded')", BUSINESS_KEY_COLUMNS)} gold USING ({BUSINESS_KEY_COLUMNS})
"""
