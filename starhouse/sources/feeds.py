"""Schemas and readers for the input tables, each stored as Parquet at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "bronze_sales": (
        "sale_id bigint, branch_id string, dealer_id string, model_id string, date_id string, branchname string,"
        " dealername string, revenue bigint, units_sold bigint, sale_date date, source_system string, batch_no int,"
        " ingested_at timestamp_ntz"
    ),
    "dealer_changes": (
        "change_id bigint, dealer_id string, change_type string, dealername string, territory string,"
        " parent_dealer_id string, changed_at timestamp_ntz, batch_no int, ingested_at timestamp_ntz"
    ),
    "legacy_sales": (
        "legacy_row_id bigint, outlet_code string, dealer_id string, model_id string, dealername string,"
        " sold_on string, amount string, quantity string, remark string, ingested_at timestamp_ntz"
    ),
    "landed_csv": "line_id bigint, file_name string, raw_line string, ingested_at timestamp_ntz",
    "landed_json": "message_id bigint, payload string, ingested_at timestamp_ntz",
    "stored_dim_branch": "branch_id string, branchname string, dim_branch_id bigint",
    "stored_dim_dealer": "dealer_id string, dealername string, dim_dealer_id bigint",
    "stored_dim_model": "model_id string, model_category string, dim_model_id bigint",
    "stored_dim_date": "date_id string, dim_date_id bigint",
    "stored_fact_sales": (
        "revenue bigint, units_sold bigint, revperunit double, dim_branch_id bigint, dim_dealer_id bigint,"
        " dim_date_id bigint, dim_model_id bigint"
    ),
    "stored_dealer_history": (
        "version_id bigint, dealer_id string, dealername string, territory string, valid_from timestamp_ntz,"
        " valid_to timestamp_ntz, is_current boolean"
    ),
}


def location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(location(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that pass through undeclared columns."""
    return spark.read.parquet(location(data_dir, name))
