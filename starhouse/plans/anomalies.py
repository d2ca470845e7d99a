"""Anomaly detection for dealer feeds, comparing each batch with the dealer's historical baseline.

The baseline uses only earlier batches, so a batch can be scored on ingestion, before it reaches gold. Scores are
z-scores, measured in standard deviations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lead,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from starhouse.functions.measures import clamp
from starhouse.functions.text import concat_matching_labels
from starhouse.operators.joins import (
    checkpoint_for_join,
    filled,
    having_key,
    lacking_key,
    lookup,
)
from starhouse.sources.warehouse import Table, Warehouse

FEED_SCORES = Table("audit", "dealer_feed_scores")
SUSPECT_SALES = Table("audit", "suspect_sales")

ALERT_THRESHOLD = 4.0
MIN_BASELINE_ROWS = 20
MIN_PRICED_ROWS = 5

# Expected drift, tolerated even for high-volume dealers whose sampling variance is negligible.
VOLUME_DRIFT = 0.15
PRICE_DRIFT = 0.02
GAP_DRIFT = 0.02

# Cap on log-price deviation, so that one amount in the wrong unit does not look like a shift in price level.
MAX_DEVIATION = 0.3

# Metrics summed per dealer and batch.
METRIC_COLUMNS = ("row_count", "gaps", "priced", "price", "price_square")
HAS_MISSING_VALUE = " OR ".join(
    f"{column} IS NULL"
    for column in (
        "branch_id",
        "model_id",
        "date_id",
        "dealername",
        "revenue",
        "units_sold",
    )
)


def screen(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Publish the anomaly scores and quarantine the sales of every dealer batch that raised an alert.

    Returns the remaining sales, to be loaded in place of bronze. The dealer is part of the fact table's grain, so
    quarantining a dealer's batch never leaves a grain partially loaded.
    """
    dealer_batch_keys = ["dealer_id", "batch_no"]
    with warehouse.release() as release:
        scores = release.replace(FEED_SCORES, score_batches(bronze))
        anomalous_batches = checkpoint_for_join(
            scores.where("is_anomalous").select(*dealer_batch_keys)
        )
        release.replace(
            SUSPECT_SALES, having_key(bronze, anomalous_batches, dealer_batch_keys)
        )
    return lacking_key(bronze, anomalous_batches, dealer_batch_keys)


def score_batches(bronze: DataFrame) -> DataFrame:
    """Score each dealer and batch with sales, plus the first batch in which a dealer becomes inactive.

    * volume: row count against the dealer's historical share of all rows, so seasonal peaks raise no alerts;
    * price: prices relative to the batch median for the same model, against the dealer's historical level;
    * gaps: share of rows with a missing id, name or measure, against the dealer's historical share.

    A score is null until there is enough history. ``alerts`` lists the scores that exceed the threshold.
    """
    batches = _batch_sizes(bronze)
    activity = _add_inactive_dealer_rows(
        _aggregate_by_dealer_and_batch(bronze), batches
    )
    scores = _score_missing_values(
        _score_price(_score_volume(_add_historical_totals(activity, batches)))
    )
    alert_conditions = {
        "volume": F.abs("volume_score") > ALERT_THRESHOLD,
        "price": F.abs("price_score") > ALERT_THRESHOLD,
        "gaps": col("gap_score") > ALERT_THRESHOLD,
    }
    return scores.select(
        "dealer_id",
        "batch_no",
        "row_count",
        "expected_rows",
        exp("level").alias("price_index"),
        exp("past_level").alias("expected_price_index"),
        "gap_share",
        "expected_gap_share",
        "volume_score",
        "price_score",
        "gap_score",
        concat_matching_labels(alert_conditions).alias("alerts"),
    ).withColumn("is_anomalous", col("alerts") != "")


def _batch_sizes(bronze: DataFrame) -> DataFrame:
    """Return each batch's row count, the total row count of earlier batches and the next batch number."""
    batch_window = Window.orderBy("batch_no")
    batch_counts = bronze.groupBy("batch_no").agg(count("*").alias("batch_rows"))
    window_columns = {
        "rows_before": F.sum("batch_rows").over(batch_window) - col("batch_rows"),
        "next_batch": lead("batch_no").over(batch_window),
    }
    return checkpoint_for_join(batch_counts.withColumns(window_columns))


def _aggregate_by_dealer_and_batch(bronze: DataFrame) -> DataFrame:
    sales = bronze.withColumn(
        "log_price",
        expr("if(revenue > 0 AND units_sold > 0, ln(revenue / units_sold), NULL)"),
    )
    median_log_prices = sales.groupBy("batch_no", "model_id").agg(
        percentile_approx("log_price", 0.5, 1_000).alias("usual")
    )
    price_deviation = clamp(
        col("log_price") - col("usual"), -MAX_DEVIATION, MAX_DEVIATION
    )
    return (
        lookup(
            filled(sales, ["dealer_id"]),
            checkpoint_for_join(median_log_prices),
            ["batch_no", "model_id"],
        )
        .groupBy("dealer_id", "batch_no")
        .agg(
            count("*").alias("row_count"),
            count_if(expr(HAS_MISSING_VALUE)).alias("gaps"),
            count(price_deviation).alias("priced"),
            F.sum(price_deviation).alias("price"),
            F.sum(price_deviation * price_deviation).alias("price_square"),
        )
    )


def _add_inactive_dealer_rows(activity: DataFrame, batches: DataFrame) -> DataFrame:
    """Add a zero-filled row where a dealer had sales in the previous batch but has none in the current one."""
    exploded_df = lookup(activity, batches, ["batch_no"]).withColumn(
        "judged", explode(array("batch_no", "next_batch"))
    )
    return (
        filled(exploded_df, ["judged"])
        .groupBy("dealer_id", "judged")
        .agg(
            *[
                expr(f"sum(if(judged = batch_no, {name}, 0)) AS {name}")
                for name in METRIC_COLUMNS
            ]
        )
        .withColumnRenamed("judged", "batch_no")
    )


def _add_historical_totals(activity: DataFrame, batches: DataFrame) -> DataFrame:
    """Add the dealer's metric totals over earlier batches, and the row count of all dealers since its first batch."""
    history_window = (
        Window.partitionBy("dealer_id")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_totals = {
        f"past_{name}": F.sum(name).over(history_window) for name in METRIC_COLUMNS
    }
    past_market_rows = col("rows_before") - F.min("rows_before").over(history_window)
    return lookup(activity, batches, ["batch_no"]).withColumns(
        {**past_totals, "past_market": past_market_rows}
    )


def _score_volume(rows: DataFrame) -> DataFrame:
    score = _z_score(
        departure="row_count - expected_rows",
        chance_variance="expected_rows * (1 + batch_rows / past_market)",
        drift=col("expected_rows") * VOLUME_DRIFT,
        provided=f"past_row_count >= {MIN_BASELINE_ROWS}",
    )
    expected_rows = expr("past_row_count / past_market * batch_rows")
    return rows.withColumn("expected_rows", expected_rows).withColumn(
        "volume_score", score
    )


def _score_price(rows: DataFrame) -> DataFrame:
    score = _z_score(
        departure="level - past_level",
        chance_variance="price_variance * (1 / priced + 1 / past_priced)",
        drift=lit(PRICE_DRIFT),
        provided=f"past_priced >= {MIN_BASELINE_ROWS} AND priced >= {MIN_PRICED_ROWS}",
    )
    return rows.selectExpr(
        "*",
        "try_divide(price, priced) AS level",
        "try_divide(past_price, past_priced) AS past_level",
        "greatest(try_divide(past_price_square, past_priced) - past_level * past_level, 0) AS price_variance",
    ).withColumn("price_score", score)


def _score_missing_values(rows: DataFrame) -> DataFrame:
    score = _z_score(
        departure="gap_share - expected_gap_share",
        chance_variance="pooled * (1 - pooled) * (1 / row_count + 1 / past_row_count)",
        drift=lit(GAP_DRIFT),
        provided=f"past_row_count >= {MIN_BASELINE_ROWS} AND row_count > 0",
    )
    return rows.selectExpr(
        "*",
        "try_divide(gaps, row_count) AS gap_share",
        "(past_gaps + 1) / (past_row_count + 2) AS expected_gap_share",
        "(past_gaps + gaps + 1) / (past_row_count + row_count + 2) AS pooled",
    ).withColumn("gap_score", score)


def _z_score(
    departure: str, chance_variance: str, drift: Column, provided: str
) -> Column:
    """Divide ``departure`` by the combined standard deviation of sampling noise and expected drift.

    The result is null unless the ``provided`` condition is true.
    """
    return when(
        expr(provided), expr(departure) / sqrt(expr(chance_variance) + drift * drift)
    )
