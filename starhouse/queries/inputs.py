"""Input table readers and temporary warehouse helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import DIMENSIONS
from starhouse.operators.dimensions import Dimension
from starhouse.operators.facts import Dimensions
from starhouse.plans import publishing, star
from starhouse.sources import feeds
from starhouse.sources.warehouse import Table, Warehouse


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read(spark, data_dir, "bronze_sales")


def dealer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read(spark, data_dir, "dealer_changes")


def read_additional_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the legacy sales, landed CSV lines and landed JSON messages, in that order."""
    return [
        feeds.read(spark, data_dir, name)
        for name in ("legacy_sales", "landed_csv", "landed_json")
    ]


def read_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read(spark, data_dir, "stored_fact_sales")


def read_stored_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return feeds.read(spark, data_dir, f"stored_dim_{dimension.name}")


def read_stored_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> Dimensions:
    return {
        dimension: read_stored_dimension(spark, data_dir, dimension)
        for dimension in dimensions or DIMENSIONS
    }


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse seeded with copies of the given stored gold tables."""
    warehouse = Warehouse.temporary(spark)
    locations = {
        table: feeds.location(data_dir, f"stored_{table.name}") for table in tables
    }
    star.adopt(
        warehouse,
        locations,
        {table: feeds.SCHEMAS[f"stored_{table.name}"] for table in tables},
    )
    return warehouse


def publish_and_read(table: Table, rows: DataFrame) -> DataFrame:
    """Write the rows to a table in a temporary warehouse and read the table back by name."""
    warehouse = Warehouse.temporary(rows.sparkSession)
    publishing.publish(warehouse, {table: rows})
    return warehouse.read(table)
