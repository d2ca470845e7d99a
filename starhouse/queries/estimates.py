"""Sketch-based and ML queries. These have no reference SQL; the tests check error bounds instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import BUSINESS_GRAIN
from starhouse.operators.quality import find_frequent_values
from starhouse.plans import anomalies, estimates, forecasting, pricing, segments
from starhouse.queries.inputs import bronze_sales, publish_and_read
from starhouse.sources.warehouse import Warehouse

HOT_KEY_SHARE = 0.01
FIRST_FORECAST_MONTH = date(2024, 10, 1)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active dealer and branch counts per category, by month and year, from stored monthly sketches."""
    sketches = publish_and_read(
        estimates.MEMBER_SKETCHES,
        estimates.build_member_sketches(bronze_sales(spark, data_dir)),
    )
    return estimates.estimate_active_members(sketches)


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of revenue per unit for each category."""
    return estimates.estimate_price_quantiles(bronze_sales(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys present in at least 1% of rows, which can indicate a runaway source or data skew."""
    hot_keys = find_frequent_values(
        bronze_sales(spark, data_dir), BUSINESS_GRAIN, HOT_KEY_SHARE
    )
    return hot_keys.toDF("key_column", "key_value", "estimated_rows", "total_rows")


def expected_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revenue of each sale in the latest batch with a model trained on earlier batches."""
    return pricing.score_latest_batch(bronze_sales(spark, data_dir))


def model_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units sold per product model for Q4 2024."""
    return forecasting.forecast_units(
        bronze_sales(spark, data_dir), FIRST_FORECAST_MONTH
    )


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into five segments by volume, order size and price level."""
    return segments.segment_dealers(bronze_sales(spark, data_dir))


def dealer_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dealer's batches for anomalies against its historical volume, prices and missing values."""
    warehouse = Warehouse.temporary(spark)
    anomalies.screen(warehouse, bronze_sales(spark, data_dir))
    return warehouse.read(anomalies.FEED_SCORES)
