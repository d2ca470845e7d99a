"""Top-down forecast of monthly demand per car model.

Sales of a single model are too sparse to show seasonality, so the total market is forecast first and then allocated
by market share. Each model's share is its monthly median, including months in which it had no sales. The median
minimises absolute error and is robust to outliers such as fleet orders.
"""

import calendar
import math
import statistics
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_values,
    months_between,
    posexplode,
    size,
    sort_array,
    struct,
    transform_values,
    trunc,
    zeroifnull,
)

from starhouse.operators.joins import filled
from starhouse.plans.silver import get_latest_versions
from starhouse.sources.scratch import checkpoint

MONTHS_PER_YEAR = 12
# Weight of the zero-growth prior, in months. Shrinks the growth estimate when there are few year-over-year pairs.
STEADY_MONTHS = 2
# Weight of each year relative to the following year.
YEARLY_DECAY = 0.5
# Total weight, as a fraction of a typical month's volume, that a calendar month needs for a purely seasonal forecast.
MIN_EVIDENCE = 0.5


def forecast_units(bronze: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Forecast up to a year starting at ``first_month``, using only earlier sales.

    Each row also includes ``actual_units`` to date and ``baseline_units``, the monthly mean of the preceding year.
    """
    if not 1 <= months <= MONTHS_PER_YEAR:
        raise ValueError("the forecast covers between 1 and 12 months")
    forecast_start = lit(first_month.replace(day=1).isoformat()).cast("date")
    monthly_units = checkpoint(
        _aggregate_monthly_units(bronze, forecast_start).where(col("month") < months)
    )

    # Collects only one row per historical month.
    history = (
        monthly_units.where("month < 0")
        .groupBy("month")
        .agg(F.sum("units_sold"), F.min("first_day"))
        .collect()
    )
    market_units = {month: units for month, units, _ in history}
    first_sale_date = min((day for _, _, day in history), default=first_month)
    market_forecast = lit(_forecast_market(market_units, first_sale_date, months))

    model_stats = monthly_units.groupBy("model_id").agg(
        F.min("month").alias("launched"),
        map_from_entries(collect_list(struct("month", "units_sold"))).alias("sold"),
        expr(
            f"sum(if(month BETWEEN {-MONTHS_PER_YEAR} AND -1, units_sold, 0)) / {MONTHS_PER_YEAR} AS baseline_units"
        ),
    )
    return (
        model_stats.where("launched < 0")
        .withColumn("shares", _sorted_shares(market_units))
        .select("*", posexplode(market_forecast).alias("month", "market"))
        .select(
            "model_id",
            add_months(forecast_start, "month").alias("forecast_month"),
            expr("coalesce(sold[month], 0) AS actual_units"),
            "baseline_units",
            (coalesce(_median(col("shares")), lit(0)) * col("market")).alias(
                "forecast_units"
            ),
        )
    )


def _aggregate_monthly_units(bronze: DataFrame, forecast_start: Column) -> DataFrame:
    """Sum units per model and ``month`` offset. The first forecast month is 0, and historical months are negative."""
    sales = filled(
        get_latest_versions(bronze, "model_id", "sale_date", "units_sold"),
        ["model_id", "sale_date"],
    )
    month_offset = months_between(trunc("sale_date", "month"), forecast_start).cast(
        "int"
    )
    by_month = sales.where("units_sold > 0").groupBy(
        "model_id", month_offset.alias("month")
    )
    return by_month.agg(
        F.sum("units_sold").alias("units_sold"), F.min("sale_date").alias("first_day")
    )


def _sorted_shares(market_units: dict[int, int]) -> Column:
    """Return a model's sorted monthly market shares since launch or over the last year, whichever is longer."""
    totals = map_from_arrays(
        *[
            lit(list(items)).cast("array<bigint>")
            for items in (market_units, market_units.values())
        ]
    )
    lookback_totals = map_filter(
        totals, lambda month, _: month >= least("launched", lit(-MONTHS_PER_YEAR))
    )
    shares = transform_values(
        lookback_totals,
        lambda month, units: zeroifnull(col("sold")[month.cast("int")]) / units,
    )
    return sort_array(map_values(shares))


def _median(sorted_values: Column) -> Column:
    lower = ((size(sorted_values) - 1) / 2).cast("int")
    upper = (size(sorted_values) / 2).cast("int")
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def _forecast_market(
    market_units: dict[int, int], first_sale_date: date, months: int
) -> list[float]:
    """Forecast each month as the growth-adjusted weighted mean of the same calendar month in prior years.

    If seasonal history is insufficient, the mean of all months is blended in. The first historical month is
    extrapolated to a full month. Months are weighted by volume, capped at the typical volume, so a partial month
    counts in proportion to the days it covers and a month with only a few misdated sales has negligible weight.
    """
    if not market_units:
        return [0.0] * months
    days_in_month = calendar.monthrange(first_sale_date.year, first_sale_date.month)[1]
    levels = market_units | {
        min(market_units): market_units[min(market_units)]
        * days_in_month
        / (days_in_month - first_sale_date.day + 1)
    }
    median_units = statistics.median(
        units
        for month, units in market_units.items()
        if month > max(market_units) - MONTHS_PER_YEAR
    )
    weights = {
        month: min(1, units / median_units)
        * YEARLY_DECAY ** ((-1 - month) // MONTHS_PER_YEAR)
        for month, units in market_units.items()
    }

    yoy_weights = {
        month: min(weights[month], market_units[month - MONTHS_PER_YEAR] / median_units)
        for month in market_units
        if month - MONTHS_PER_YEAR in market_units
    }
    weighted_log_growth = sum(
        weight * math.log(levels[month] / levels[month - MONTHS_PER_YEAR])
        for month, weight in yoy_weights.items()
    )
    growth = math.exp(weighted_log_growth / (sum(yoy_weights.values()) + STEADY_MONTHS))

    def forecast_month(month: int) -> float:
        projected = {
            past: levels[past] * growth ** ((month - past) / MONTHS_PER_YEAR)
            for past in market_units
            if weights[past] > 0
        }
        seasonal_months = [
            past for past in projected if (month - past) % MONTHS_PER_YEAR == 0
        ]
        nonseasonal_mean = (
            statistics.fmean(projected.values(), [weights[past] for past in projected])
            if projected
            else 0.0
        )
        seasonal_weights = [weights[past] for past in seasonal_months]
        nonseasonal_weight = max(MIN_EVIDENCE - sum(seasonal_weights), 0)
        return statistics.fmean(
            [nonseasonal_mean, *(projected[past] for past in seasonal_months)],
            [nonseasonal_weight, *seasonal_weights],
        )

    return [forecast_month(month) for month in range(months)]
