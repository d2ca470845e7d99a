"""Predict expected sale revenue from historical sales."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    log,
    percentile_approx,
    unix_date,
)

from starhouse.functions.measures import clamp
from starhouse.model import MEASURES, model_category
from starhouse.operators.joins import checkpoint_for_join, lookup
from starhouse.plans.silver import get_latest_versions
from starhouse.sources.scratch import checkpoint_measured

# Maximum log-price deviation from the car model's median. Outliers, such as prices in the wrong unit, are clamped.
MAX_DEVIATION = 0.3
# An effect estimated from this many sales is shrunk by half.
SHRINKAGE_PRIOR_SALES = 5
# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


@dataclass(frozen=True)
class BasePrices:
    """Median log price per car model. Unseen models fall back to the category, then overall, median of model medians."""

    models: DataFrame
    categories: DataFrame
    overall: float | None

    @classmethod
    def fit(cls, sales: DataFrame) -> "BasePrices":
        """Fit base prices on sales with a ``log_price`` column."""
        models = checkpoint_for_join(
            sales.groupBy("model_id").agg(_median("log_price").alias("of_model"))
        )
        by_category = models.groupBy(model_category().alias("model_category"))
        categories = checkpoint_for_join(
            by_category.agg(_median("of_model").alias("of_category"))
        )
        return cls(models, categories, models.agg(_median("of_model")).first()[0])

    def attach(self, sales: DataFrame) -> DataFrame:
        """Add each sale's ``base`` log price."""
        joined = lookup(
            lookup(sales, self.models, ["model_id"], match_nulls=True),
            self.categories,
            ["model_category"],
        )
        return joined.withColumn(
            "base", coalesce("of_model", "of_category", lit(self.overall))
        )


@dataclass(frozen=True)
class PriceModel:
    """Additive model of log unit price: car model base price, channel level and trend, and dealer markup.

    Parameters are stored as DataFrames because there is one per car model and dealer. Unseen channels and dealers
    contribute zero.
    """

    base: BasePrices
    channels: DataFrame
    markups: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> "PriceModel":
        """Fit each component on the residuals of the previous ones. Sales must have positive revenue and units."""
        sales = _with_features(sales).withColumn(
            "log_price", log(col("revenue") / col("units_sold"))
        )
        base = BasePrices.fit(sales)
        deviation = clamp(col("log_price") - col("base"), -MAX_DEVIATION, MAX_DEVIATION)
        sales = base.attach(sales).withColumn("deviation", deviation)
        channels = checkpoint_for_join(
            sales.groupBy("source_system").agg(
                expr(f"sum(deviation) / (count(*) + {SHRINKAGE_PRIOR_SALES}) AS level"),
                expr("try_divide(covar_pop(deviation, day), var_pop(day)) AS slope"),
                expr("avg(day) AS middle_day"),
            )
        )
        markup = expr(
            f"sum(deviation - channel_effect) / (count(*) + {SHRINKAGE_PRIOR_SALES}) AS markup"
        )
        return cls(
            base,
            channels,
            _with_channel_effect(sales, channels).groupBy("dealer_id").agg(markup),
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``expected_revenue``, which is null only if the training set was empty."""
        with_effects = _with_channel_effect(
            self.base.attach(_with_features(sales)), self.channels
        )
        prediction_expr = "units_sold * exp(base + channel_effect + coalesce(markup, 0)) AS expected_revenue"
        return lookup(with_effects, self.markups, ["dealer_id"]).selectExpr(
            *sales.columns, prediction_expr
        )


def score_latest_batch(bronze: DataFrame) -> DataFrame:
    """Return reported and expected revenue for the latest batch's sales, which are held out from training."""
    versions = get_latest_versions(
        bronze, "model_id", "dealer_id", "source_system", "sale_date", *MEASURES
    )
    versions, metrics = checkpoint_measured(versions, newest=F.max("batch_no"))
    sales = versions.where("units_sold > 0")
    is_latest_batch = col("batch_no") == metrics["newest"]
    model = PriceModel.fit(sales.where(~is_latest_batch).where("revenue > 0"))
    return model.predict(sales.where(is_latest_batch)).select(
        "sale_id", "revenue", "expected_revenue"
    )


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"model_category": model_category(), "day": unix_date("sale_date")}
    )


def _median(column: str) -> Column:
    return percentile_approx(column, 0.5, MEDIAN_ACCURACY)


def _with_channel_effect(sales: DataFrame, channels: DataFrame) -> DataFrame:
    raw_effect = expr("coalesce(level, 0) + coalesce(slope * (day - middle_day), 0)")
    effect = clamp(raw_effect, -MAX_DEVIATION, MAX_DEVIATION)
    return lookup(sales, channels, ["source_system"], match_nulls=True).withColumn(
        "channel_effect", effect
    )
