"""Approximate aggregates from fixed-size, mergeable sketches, used where exact results would shuffle every sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    format_string,
    percentile_approx,
    trunc,
)

from starhouse.model import model_category
from starhouse.operators.joins import filled
from starhouse.plans.silver import enrich
from starhouse.sources.warehouse import Table

MEMBER_SKETCHES = Table("gold", "active_member_sketches")

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_LG_SIZE = 14
SKETCHED_DIMENSIONS = ("dealer", "branch")

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_member_sketches(bronze: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the dealers and branches with sales, per category and month."""
    # Hash ids first because sketches ignore empty strings, which are valid ids.
    sketches = [
        expr(
            f"hll_sketch_agg(if({name}_id IS NULL, NULL, xxhash64({name}_id)), {SKETCH_LG_SIZE}) AS {name}_sketch"
        )
        for name in SKETCHED_DIMENSIONS
    ]
    group_columns = [
        model_category().alias("model_category"),
        trunc("sale_date", "month").alias("sale_month"),
    ]
    return (
        filled(bronze, ["model_id", "sale_date"]).groupBy(*group_columns).agg(*sketches)
    )


def estimate_active_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct dealers and branches per category for each month and year, using only the monthly sketches."""
    year = F.year("sale_month")
    month = F.month("sale_month")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year)
    )
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg({name}_sketch)) AS {name}_estimate")
        for name in SKETCHED_DIMENSIONS
    ]
    by_period = sketches.withColumn("sale_period", explode(periods)).groupBy(
        "model_category", "sale_period"
    )
    return by_period.agg(*estimates)


def estimate_price_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimate quantiles of revenue per unit for each category. Each estimate is an observed price."""
    quantiles = percentile_approx(
        "revperunit", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        enrich(bronze.where("revenue > 0 AND units_sold > 0"))
        .groupBy("model_category")
        .agg(
            count("*").alias("row_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)],
        )
    )
