"""Queries that load, validate and cleanse the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starhouse.model import DEALER, SILVER_SALES
from starhouse.operators.quality import profile_nulls
from starhouse.operators.sampling import preview
from starhouse.plans import silver
from starhouse.queries.inputs import bronze_sales, read_stored_dimension
from starhouse.queries.sql_fragments import SILVER
from starhouse.sources import feeds
from starhouse.sources.warehouse import Warehouse

PREVIEW_ROWS = 1_000

# Filters for the rows ingested before each of four runs; the last two runs include all rows.
RUN_INGESTION_FILTERS = (
    "ingested_at < TIMESTAMP_NTZ '2023-07-01 00:00:00'",
    "ingested_at < TIMESTAMP_NTZ '2024-07-01 00:00:00'",
    "true",
    "true",
)


def silver_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from bronze, publish its three data quality checks, and return the silver table."""
    warehouse = Warehouse.temporary(spark)
    silver.load(warehouse, feeds.read_raw(spark, data_dir, "bronze_sales"))
    return warehouse.read(SILVER_SALES)


SILVER_SALES_LOAD_SQL = f"SELECT * FROM {SILVER}"


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each silver column."""
    return profile_nulls(silver.enrich(feeds.read_raw(spark, data_dir, "bronze_sales")))


SILVER_NULL_PROFILE_SQL = f"SELECT count(*) - count(COLUMNS(*)) FROM {SILVER}"


def silver_unnamed_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver sales with a null dealer name."""
    return silver.enrich(bronze_sales(spark, data_dir)).where(
        silver.IS_DEALER_NAME_NULL
    )


SILVER_UNNAMED_DEALERS_SQL = f"SELECT * FROM {SILVER} WHERE dealername IS NULL"


def silver_equal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver sales whose branch and dealer names match, which suggests one was copied from the other."""
    return silver.enrich(bronze_sales(spark, data_dir)).where(
        silver.BRANCH_NAME_EQUALS_DEALER_NAME
    )


SILVER_EQUAL_NAMES_SQL = f"SELECT * FROM {SILVER} WHERE branchname = dealername"


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested silver rows."""
    newest_first = [desc("ingested_at"), desc("sale_id"), desc("batch_no")]
    return silver.enrich(
        preview(bronze_sales(spark, data_dir), newest_first, PREVIEW_ROWS)
    )


SILVER_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY ingested_at DESC, sale_id DESC, batch_no DESC)::INT AS row_no, *
FROM {SILVER} QUALIFY row_no <= {PREVIEW_ROWS}
"""


def silver_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid and quarantine tables and return each row's validation result."""
    warehouse = Warehouse.temporary(spark)
    silver.validate(warehouse, feeds.read_raw(spark, data_dir, "bronze_sales"))
    valid = warehouse.read(silver.VALID_SALES).selectExpr(
        "sale_id", "batch_no", "true AS is_valid", "'' AS reasons"
    )
    return valid.union(
        warehouse.read(silver.QUARANTINE).selectExpr(
            "sale_id", "batch_no", "false", "reasons"
        )
    )


SILVER_VALIDATE_QUARANTINE_SQL = """
SELECT sale_id, batch_no, reasons = '' AS is_valid, reasons FROM (
    SELECT *, concat_ws(',',
        if(list_contains([trim(coalesce(id, ''), ' ') FOR id IN [branch_id, dealer_id, model_id, date_id]], ''),
           'missing_key', NULL),
        if(trim(coalesce(dealername, ''), ' ') = '', 'missing_dealer_name', NULL),
        if(revenue IS NULL OR units_sold IS NULL, 'missing_measure', NULL),
        if(units_sold = 0, 'zero_units', NULL),
        if(sale_date IS NULL OR sale_date > ingested_at::DATE, 'bad_date', NULL)) AS reasons
    FROM bronze_sales)
"""


def silver_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each bronze batch into a table that holds the latest record for each sale."""
    warehouse = Warehouse.temporary(spark)
    silver.keep_current_sales(warehouse, bronze_sales(spark, data_dir))
    schema = f"{feeds.SCHEMAS['bronze_sales']}, version_count int, first_batch_no int"
    return warehouse.read_or_empty(silver.CURRENT_SALES, schema)


SILVER_LATEST_SALES_SQL = """
SELECT *, count(*) OVER sale::INT AS version_count, min(batch_no) OVER sale AS first_batch_no
FROM (SELECT DISTINCT * FROM bronze_sales)
WINDOW sale AS (PARTITION BY sale_id) QUALIFY batch_no = max(batch_no) OVER sale
"""


def silver_fill_dealer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed dealer name and its source for each sale with a null dealer name."""
    return silver.fill_dealer_names(
        bronze_sales(spark, data_dir), read_stored_dimension(spark, data_dir, DEALER)
    )


SILVER_FILL_DEALER_NAMES_SQL = """
SELECT sale_id, batch_no, s.dealer_id, coalesce(earlier.name, stored.name) AS filled_name,
       CASE WHEN earlier.name IS NOT NULL THEN 'earlier_sale' WHEN stored.name IS NOT NULL THEN 'dimension'
            ELSE 'none' END AS filled_from
FROM (SELECT DISTINCT * FROM bronze_sales WHERE dealername IS NULL) s
ASOF LEFT JOIN (
    SELECT dealer_id, ingested_at, max(dealername) AS name FROM bronze_sales WHERE dealername IS NOT NULL GROUP BY ALL
) earlier ON earlier.dealer_id = s.dealer_id AND earlier.ingested_at <= s.ingested_at
LEFT JOIN (
    SELECT dealer_id, arg_min(dealername, dim_dealer_id) AS name
    FROM stored_dim_dealer WHERE dealername IS NOT NULL GROUP BY ALL
) stored ON stored.dealer_id = s.dealer_id
"""


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly ingested rows to silver in four separate runs and return the run log."""
    warehouse = Warehouse.temporary(spark)
    bronze = bronze_sales(spark, data_dir)
    for ingestion_filter in RUN_INGESTION_FILTERS:
        warehouse = warehouse.reopened()
        silver.archive_new_rows(warehouse, bronze.where(ingestion_filter))
    return warehouse.read(silver.ARCHIVE_RUNS)


SILVER_INCREMENTAL_APPEND_SQL = """
SELECT run_no, silver_rows - lag(silver_rows, 1, 0) OVER (ORDER BY run_no) AS rows_appended,
       high_water, silver_rows, silver_revenue
FROM (
    SELECT run_no, max(ingested_at) AS high_water, count(sale_id) AS silver_rows,
           coalesce(sum(revenue), 0)::BIGINT AS silver_revenue
    FROM (VALUES (1, '2023-07-01'), (2, '2024-07-01'), (3, 'infinity'), (4, 'infinity')) runs(run_no, started)
    LEFT JOIN bronze_sales ON ingested_at < started::TIMESTAMP
    GROUP BY run_no)
"""
