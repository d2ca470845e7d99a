"""Repair, backfill, refresh and compaction queries for existing warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starhouse.model import DEALER, DIMENSION_TABLES, FACT_SALES, GOLD_TABLES, GRAIN
from starhouse.operators import quality
from starhouse.plans import incremental, maintenance, star
from starhouse.queries.audits import STAR_INTEGRITY_REPORT_SQL
from starhouse.queries.inputs import (
    bronze_sales,
    dealer_changes,
    read_stored_dimensions,
    read_stored_fact,
    create_seeded_warehouse,
)
from starhouse.queries.sql_fragments import (
    LATEST_DEALER_CHANGES,
    BUSINESS_KEY_COLUMNS,
    SURROGATE_KEY_COLUMNS,
    LATEST_SALES,
    STORED_FACT_KEYS,
    STORED_MEMBERS,
    MEASURE_SUMS,
    COALESCED_MEASURE_SUMS,
    UNIT_PRICE,
    for_each_dimension,
    with_stored_keys,
)
from starhouse.sources.warehouse import Warehouse

BACKFILL_PERIOD = ("DT20230101", "DT20230331")


def dim_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimension members with multiple surrogate keys and return the repaired fact table."""
    return maintenance.merge_duplicate_members(
        create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    )


SURVIVOR_JOINS_SQL = for_each_dimension(
    "LEFT JOIN (SELECT {surrogate_key}, min({surrogate_key}) OVER (PARTITION BY {key}) AS {surrogate_key}_survivor"
    " FROM stored_dim_{name} WHERE {key} IS NOT NULL) USING ({surrogate_key})",
    separator=" ",
)

DIM_DUPLICATE_REPAIR_SQL = f"""
SELECT revenue, units_sold, revperunit,
       {", ".join(f"coalesce({key}_survivor, fact.{key}) AS {key}" for key in GRAIN)},
       ({for_each_dimension("{surrogate_key}_survivor != fact.{surrogate_key}", " OR ")}) IS TRUE AS was_moved
FROM stored_fact_sales fact {SURVIVOR_JOINS_SQL}
"""


def fact_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and return placeholder dimension members for null and orphaned foreign keys in the fact table."""
    return maintenance.add_placeholder_members(
        create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    )


FACT_UNKNOWN_MEMBERS_SQL = f"""
SELECT * FROM (
    SELECT dimension_name, coalesce(surrogate_key, -1) AS surrogate_key,
           count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue
    FROM {STORED_FACT_KEYS} GROUP BY 1, 2
) ANTI JOIN {STORED_MEMBERS} USING (dimension_name, surrogate_key)
"""


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations before and after merging duplicate members and adding placeholders."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    before = quality.build_integrity_report(
        read_stored_fact(spark, data_dir), read_stored_dimensions(spark, data_dir)
    )
    maintenance.merge_duplicate_members(warehouse)
    maintenance.add_placeholder_members(warehouse)
    after = quality.build_integrity_report(
        warehouse.read(FACT_SALES), star.read_dimensions(warehouse)
    )
    return before.join(
        after.withColumnRenamed("violations", "after_repair"), ["subject", "check_name"]
    )


REPAIRED_DIMENSIONS_SQL = for_each_dimension(
    """stored_dim_{name} AS (
        SELECT {key}, {surrogate_key} FROM (
            SELECT * FROM main.stored_dim_{name}
            QUALIFY {key} IS NULL OR {surrogate_key} = min({surrogate_key}) OVER (PARTITION BY {key})
        ) FULL JOIN (SELECT DISTINCT {surrogate_key} FROM repaired) USING ({surrogate_key}))""",
    separator=", ",
)

INTEGRITY_REPORT_SQL = f"""
WITH repaired AS (SELECT coalesce(COLUMNS('^dim_'), -1) FROM ({DIM_DUPLICATE_REPAIR_SQL}))
SELECT * FROM ({STAR_INTEGRITY_REPORT_SQL}) JOIN (
    WITH stored_fact_sales AS (SELECT * FROM repaired), {REPAIRED_DIMENSIONS_SQL}
    SELECT * RENAME (violations AS after_repair) FROM ({STAR_INTEGRITY_REPORT_SQL})
) USING (subject, check_name)
"""


def fact_period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first quarter of 2023 from bronze and return the updated fact table."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    maintenance.backfill_period(
        warehouse, bronze_sales(spark, data_dir), *BACKFILL_PERIOD
    )
    return warehouse.read(FACT_SALES)


FACT_PERIOD_BACKFILL_SQL = f"""
WITH period AS (SELECT * FROM stored_dim_date WHERE date_id BETWEEN '{BACKFILL_PERIOD[0]}' AND '{BACKFILL_PERIOD[1]}')
SELECT * FROM stored_fact_sales ANTI JOIN period USING (dim_date_id)
UNION ALL BY NAME
SELECT *, {UNIT_PRICE} AS revperunit FROM (
    SELECT {SURROGATE_KEY_COLUMNS}, {MEASURE_SUMS} FROM {with_stored_keys(LATEST_SALES)} SEMI JOIN period USING (date_id) GROUP BY ALL)
"""


def dim_dealer_add_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column with each dealer's latest territory to the stored dealer dimension."""
    table = DIMENSION_TABLES[DEALER]
    warehouse = create_seeded_warehouse(spark, data_dir, table)
    maintenance.add_dealer_territory(warehouse, dealer_changes(spark, data_dir))
    return warehouse.read(table).select(
        "dim_dealer_id", "dealer_id", "dealername", "territory"
    )


DIM_DEALER_ADD_TERRITORY_SQL = f"""
SELECT dim_dealer_id, dealer_id, stored.dealername, territory
FROM stored_dim_dealer stored LEFT JOIN {LATEST_DEALER_CHANGES} USING (dealer_id)
"""


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's inserts and updates per batch, with old and new measure values."""
    warehouse = Warehouse.temporary(spark)
    incremental.keep_change_feed(warehouse, bronze_sales(spark, data_dir))
    schema = (
        "batch_no int, branch_id string, dealer_id string, date_id string, model_id string, change_kind string,"
        " old_revenue bigint, old_units_sold bigint, revenue bigint, units_sold bigint"
    )
    return warehouse.read_or_empty(incremental.SALES_CHANGES, schema)


FACT_CHANGE_FEED_SQL = f"""
SELECT batch_no, {BUSINESS_KEY_COLUMNS}, if(lag(batch_no) OVER in_order IS NULL, 'insert', 'update') AS change_kind,
       lag(revenue) OVER in_order AS old_revenue, lag(units_sold) OVER in_order AS old_units_sold, revenue, units_sold
FROM (SELECT batch_no, {BUSINESS_KEY_COLUMNS}, {MEASURE_SUMS} FROM bronze_sales GROUP BY ALL)
WINDOW in_order AS (PARTITION BY {BUSINESS_KEY_COLUMNS} ORDER BY batch_no)
QUALIFY change_kind = 'insert' OR old_revenue IS DISTINCT FROM revenue OR old_units_sold IS DISTINCT FROM units_sold
"""


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the sales summary by month and category, applying each batch's corrections."""
    warehouse = Warehouse.temporary(spark)
    incremental.keep_monthly_summary(warehouse, bronze_sales(spark, data_dir))
    schema = (
        "sale_month date, model_category string, sale_count bigint, revenue bigint, units_sold bigint,"
        " revperunit double"
    )
    return warehouse.read_or_empty(incremental.MONTHLY_SUMMARY, schema)


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
SELECT *, {UNIT_PRICE} AS revperunit FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, model_category, count(*) AS sale_count, {COALESCED_MEASURE_SUMS}
    FROM {LATEST_SALES} GROUP BY ALL)
"""


def sales_folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches to a dataset partitioned by month, compact it, and return per-partition statistics."""
    dataset = maintenance.keep_sales_by_month(
        Warehouse.temporary(spark), bronze_sales(spark, data_dir)
    )
    return (
        dataset.read()
        .groupBy("sale_month")
        .agg(
            count("*").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            count_distinct("data_file").cast("int").alias("file_count"),
        )
    )


SALES_FOLDER_COMPACTION_SQL = """
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month, count(*) AS row_count,
       sum(revenue)::BIGINT AS revenue, ceil(count(*) / 1000000)::INT AS file_count
FROM bronze_sales GROUP BY ALL
"""
