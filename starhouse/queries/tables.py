"""Queries that create, read, overwrite and upsert warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import (
    BUSINESS_GRAIN,
    DEALER,
    DIMENSION_TABLES,
    FACT_SALES,
    GOLD_TABLES,
    GRAIN,
    MEASURES,
    SILVER_SALES,
)
from starhouse.operators.dimensions import Dimension, extract_members
from starhouse.plans import audits, maintenance, publishing, silver, star
from starhouse.plans.loading import apply_batches
from starhouse.plans.upserts import upsert_table
from starhouse.queries.inputs import (
    bronze_sales,
    dealer_changes,
    read_stored_fact,
    create_seeded_warehouse,
)
from starhouse.queries.sql_fragments import (
    LATEST_DEALER_CHANGES,
    BUSINESS_KEY_COLUMNS,
    SURROGATE_KEY_COLUMNS,
    LATEST_SALES,
    SILVER,
    MEASURE_SUMS,
    UNIT_PRICE,
    for_each_dimension,
    dimension_members_sql,
    with_stored_keys,
)
from starhouse.sources import feeds
from starhouse.sources.warehouse import Release, Table, Warehouse

DEALER_NAMES = Table("silver", "dealer_names")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored dealer dimension in the catalog and read it by its qualified name."""
    return create_seeded_warehouse(spark, data_dir, DIMENSION_TABLES[DEALER]).read(
        DIMENSION_TABLES[DEALER]
    )


SCAN_TABLE_SQL = "SELECT dealer_id, dealername, dim_dealer_id FROM stored_dim_dealer"


def read_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all dimension keys when only the dealer table exists. The three missing tables are treated as empty."""
    warehouse = create_seeded_warehouse(spark, data_dir, DIMENSION_TABLES[DEALER])

    def read_keys(dimension: Dimension) -> DataFrame:
        dimension_df = warehouse.read_or_empty(
            DIMENSION_TABLES[dimension], feeds.SCHEMAS[f"stored_dim_{dimension.name}"]
        )
        return dimension_df.select(dimension.key, dimension.surrogate_key)

    return audits.union_dimension_reports(spark, read_keys)


READ_OR_EMPTY_SQL = """
SELECT 'dealer' AS dimension_name, dealer_id AS business_key, dim_dealer_id AS surrogate_key FROM stored_dim_dealer
"""


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw rows in the silver directory with enriched rows, then read back from the same path."""
    warehouse = Warehouse.temporary(spark)
    publishing.publish(warehouse, {SILVER_SALES: bronze_sales(spark, data_dir)})
    silver_path = warehouse.location(SILVER_SALES)
    silver.load(warehouse, spark.read.parquet(silver_path), with_checks=False)
    return spark.read.parquet(silver_path)


WRITE_OVERWRITE_SQL = f"SELECT * FROM {SILVER}"


def save_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fact rows as an external table, drop its catalog entry, then reopen the warehouse and read it."""
    warehouse = Warehouse.temporary(spark)
    publishing.publish(warehouse, {FACT_SALES: read_stored_fact(spark, data_dir)})
    warehouse.external(FACT_SALES.key).drop()
    return warehouse.reopened().read(FACT_SALES)


SAVE_EXTERNAL_TABLE_SQL = "SELECT * FROM stored_fact_sales"


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and list the tables it creates in the silver and gold schemas."""
    warehouse = Warehouse.temporary(spark)
    star.load(warehouse, bronze_sales(spark, data_dir))
    return publishing.list_catalog_tables(warehouse, ["silver", "gold"]).drop(
        "column_count"
    )


PUBLISH_LAYERS_SQL = f"""
SELECT 'silver' AS layer_name, 'silver_sales' AS table_name, count(*) AS row_count FROM bronze_sales
UNION ALL SELECT 'gold', 'fact_sales', count(DISTINCT [{BUSINESS_KEY_COLUMNS}]) FROM bronze_sales
UNION ALL {for_each_dimension("SELECT 'gold', 'dim_{name}', count(DISTINCT {key}) FROM bronze_sales")}
"""


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert active dealers from the master data into the dimension (SCD Type 1), leaving deleted ones unchanged."""
    table = DIMENSION_TABLES[DEALER]
    warehouse = create_seeded_warehouse(spark, data_dir, table)
    maintenance.take_master_names(warehouse, dealer_changes(spark, data_dir))
    return warehouse.read(table)


SCD1_UPSERT_SQL = f"""
WITH master AS (SELECT * FROM {LATEST_DEALER_CHANGES} WHERE change_type IS DISTINCT FROM 'delete')
SELECT dealer_id, if(change_id IS NULL, stored.dealername, master.dealername) AS dealername, dim_dealer_id
FROM stored_dim_dealer stored LEFT JOIN master USING (dealer_id)
UNION ALL
SELECT dealer_id, dealername,
       row_number() OVER (ORDER BY dealer_id) + (SELECT greatest(max(dim_dealer_id), 0) FROM stored_dim_dealer)
FROM master ANTI JOIN stored_dim_dealer USING (dealer_id)
"""


def composite_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest sale versions into the fact table. Null keys never match, so those rows are always inserted."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    sales_df = silver.get_latest_versions(
        bronze_sales(spark, data_dir), *BUSINESS_GRAIN, *MEASURES
    )
    with warehouse.release() as release:
        fact_df = star.build_fact_rows(sales_df, star.read_dimensions(warehouse))
        upsert_table(release, FACT_SALES, fact_df, GRAIN, known_unique=True)
    return warehouse.read(FACT_SALES)


COMPOSITE_UPSERT_SQL = f"""
WITH grains AS (SELECT {SURROGATE_KEY_COLUMNS}, {MEASURE_SUMS} FROM {with_stored_keys(LATEST_SALES)} GROUP BY ALL)
SELECT * FROM stored_fact_sales ANTI JOIN grains USING ({SURROGATE_KEY_COLUMNS})
UNION ALL BY NAME SELECT *, {UNIT_PRICE} AS revperunit FROM grains
"""


def create_or_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dealer names table from the first batch and upsert each subsequent batch into it."""
    warehouse = Warehouse.temporary(spark)

    def upsert_batch(release: Release, batch_no: int, batch_df: DataFrame) -> None:
        upsert_table(
            release,
            DEALER_NAMES,
            extract_members(batch_df, DEALER),
            [DEALER.key],
            known_unique=True,
        )

    apply_batches(
        warehouse, DEALER_NAMES.name, upsert_batch, bronze_sales(spark, data_dir)
    )
    return warehouse.read_or_empty(DEALER_NAMES, "dealer_id string, dealername string")


CREATE_OR_UPSERT_SQL = f"""
SELECT business_key AS dealer_id, attribute AS dealername FROM {dimension_members_sql(SILVER)} WHERE dimension_name = 'dealer'
"""
