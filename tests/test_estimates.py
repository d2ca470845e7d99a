"""Test the error bounds of sketches, samples and ML models against exact or held-out values."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, when, xxhash64

from starhouse.model import BUSINESS_GRAIN
from starhouse.operators.quality import find_frequent_values
from starhouse.operators.sampling import stratified_sample, top_n_per_group
from starhouse.plans import anomalies, forecasting, pricing, segments
from starhouse.plans.estimates import (
    PRICE_QUANTILES,
    estimate_active_members,
    build_member_sketches,
)
from starhouse.queries import audits, estimates
from starhouse.queries.inputs import bronze_sales
from starhouse.queries.sql_fragments import LATEST_SALES, SILVER
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.sales import sale, make_sales_df
from tests.support import assert_same_rows, to_multiset, connect_duckdb


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "odd":
        return write_tables(
            tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=5)
        )
    return str(data_root / request.param)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def generated_dir(request, data_root):
    return str(data_root / request.param)


def run_reference_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_active_member_estimates_are_within_five_percent(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        f"""SELECT model_category, period, count(DISTINCT dealer_id), count(DISTINCT branch_id)
            FROM (SELECT *, unnest([strftime(sale_date, '%Y'), strftime(sale_date, '%Y-%m')]) AS period FROM {SILVER})
            WHERE sale_date IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL""",
    )
    estimated = sorted(estimates.approx_active_members(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in sorted(expected)]
    for estimate, exact in zip(estimated, sorted(expected)):
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales = spark.range(300_000).selectExpr(
        "'Ara' AS model_id",
        "make_date(2024, id % 3 + 1, 1) AS sale_date",
        "string(id) AS dealer_id",
        "string(id div 6) AS branch_id",
    )
    sketches = build_member_sketches(sales)
    assert sketches.agg(F.max(length("dealer_sketch"))).first()[0] < 20_000
    annual_estimate = (
        estimate_active_members(sketches).where("sale_period = '2024'").first()
    )
    assert annual_estimate[2:] == pytest.approx((300_000, 50_000), rel=0.03)


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    prices = dict(
        run_reference_sql(
            data_dir,
            f"SELECT model_category, list(revperunit ORDER BY revperunit) FROM {SILVER}"
            " WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL",
        )
    )
    rows = estimates.approx_unit_price_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(category, len(values)) for category, values in prices.items()],
    )
    for row in rows:
        values = prices[row.model_category]
        for name, quantile in PRICE_QUANTILES.items():
            assert row[name] in values
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.005) * len(values) - 1
            )
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.005) * len(values) + 1
            )


def test_hot_keys_match_exact_counts(spark, data_dir):
    rows = run_reference_sql(
        data_dir, f"SELECT {', '.join(BUSINESS_GRAIN)} FROM bronze_sales"
    )
    counts = Counter(
        key for row in rows for key in zip(BUSINESS_GRAIN, row) if key[1] is not None
    )
    expected = [
        (*key, count, len(rows))
        for key, count in counts.items()
        if count * 100 >= len(rows)
    ]
    assert_same_rows(estimates.approx_hot_keys(spark, data_dir), expected)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_sql = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 250 = 1 THEN 'rare' WHEN id % 4 = 2 THEN NULL"
    value_sql += " WHEN id % 4 = 3 THEN '' ELSE string(id) END AS v"
    df = spark.range(300_000, numPartitions=12).selectExpr(value_sql)
    counts = dict(
        df.groupBy("v").count().where("v IS NOT NULL AND count >= 3000").collect()
    )
    estimated = {
        row.value: row.estimated_rows
        for row in find_frequent_values(df, ["v"], 0.01).collect()
    }
    assert estimated.keys() == counts.keys() == {"just", ""}
    assert all(0 <= estimated[value] - counts[value] <= 500 for value in counts)


def test_all_null_column_has_no_frequent_values(spark):
    df = spark.range(10).selectExpr(
        "string(NULL) AS nothing", "if(id < 5, 7, id + 10) AS `a.number`"
    )
    assert_same_rows(
        find_frequent_values(df, df.columns, 0.5), [("a.number", "7", 5, 10)]
    )


def test_audit_sample_fills_every_stratum_with_source_rows(spark, data_dir):
    distinct_rows = set(run_reference_sql(data_dir, "SELECT * FROM bronze_sales"))
    sizes = Counter(row[10:12] for row in distinct_rows)
    sample = audits.audit_sample(spark, data_dir).collect()
    assert len({row[:-1] for row in sample} & distinct_rows) == len(sample)
    assert Counter(row[10:12] for row in sample) == {
        stratum: min(size, 50) for stratum, size in sizes.items()
    }
    assert all(row.stratum_rows == sizes[row[10:12]] for row in sample)


def test_sample_is_unbiased_and_ignores_row_order_and_duplicates(spark):
    df = spark.range(20_000).selectExpr("id", "id % 20 AS stratum")
    sample = to_multiset(stratified_sample(df, ["stratum"], ["id"], 50))
    assert 400 < sum(row[0] < 10_000 for row in sample) < 600
    expected_df = top_n_per_group(df, ["stratum"], [xxhash64("id", lit(0))], 50, "rank")
    assert sample == to_multiset(expected_df.selectExpr("id", "stratum", "1000"))
    assert (
        to_multiset(
            stratified_sample(
                df.union(df.where("id < 5000")).repartition(7), ["stratum"], ["id"], 50
            )
        )
        == sample
    )


def test_stratum_with_only_high_hashes_reaches_sample_size(spark):
    high_hash_df = (
        spark.range(20_000)
        .where(xxhash64("id", lit(0)) > 2**62)
        .selectExpr("id", "1 AS stratum")
    )
    assert stratified_sample(high_hash_df, ["stratum"], ["id"], 50).count() == 50


def test_revenue_model_beats_median_price_baseline_on_held_out_batch(
    spark, generated_dir
):
    columns = "sale_id, batch_no, model_id, revenue, units_sold"
    sales = run_reference_sql(
        generated_dir, f"SELECT {columns} FROM {LATEST_SALES} WHERE units_sold > 0"
    )
    latest_batch = max(row[1] for row in sales)
    prices = defaultdict(list)
    for _, batch_no, model, revenue, units in sales:
        if batch_no < latest_batch and (revenue or 0) > 0:
            for group in {model, None}:
                prices[group].append(revenue / units)
    medians = {model: statistics.median(values) for model, values in prices.items()}

    predicted = dict(
        estimates.expected_revenue_model(spark, generated_dir).drop("revenue").collect()
    )
    assert set(predicted) == {row[0] for row in sales if row[1] == latest_batch}
    assert all(0 < value < math.inf for value in predicted.values())
    errors = [
        (
            abs(predicted[sale_id] / revenue - 1),
            abs(units * medians.get(model, medians[None]) / revenue - 1),
        )
        for sale_id, batch_no, model, revenue, units in sales
        if batch_no == latest_batch and (revenue or 0) > 0
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert model_error <= baseline_error


def test_revenue_model_has_no_target_leakage(spark, data_dir):
    bronze = bronze_sales(spark, data_dir)
    is_scored = col("batch_no") == bronze.agg(F.max("batch_no")).first()[0]
    perturbed = bronze.withColumn(
        "revenue", when(is_scored, 1).otherwise(col("revenue"))
    )
    expected, actual = (
        dict(pricing.score_latest_batch(df).drop("revenue").collect())
        for df in (bronze, perturbed)
    )
    assert all(0 < value < math.inf for value in expected.values())
    assert actual == pytest.approx(expected)


def test_prediction_is_null_without_training_data(spark):
    assert_same_rows(
        pricing.score_latest_batch(make_sales_df(spark, [sale(1)])), [(1, 100, None)]
    )


def test_forecast_beats_prior_year_mean_on_held_out_quarter(spark, generated_dir):
    rows = estimates.model_demand_forecast(spark, generated_dir).collect()
    assert sum(abs(row.forecast_units - row.actual_units) for row in rows) <= sum(
        abs(row.baseline_units - row.actual_units) for row in rows
    )


def test_forecast_reports_exact_actuals_and_baseline_without_lookahead(spark, data_dir):
    forecast = estimates.model_demand_forecast(spark, data_dir)
    expected = run_reference_sql(
        data_dir,
        f"""SELECT model_id, month, coalesce(sum(units_sold) FILTER (date_trunc('month', sale_date) = month), 0),
                   coalesce(sum(units_sold) FILTER (sale_date BETWEEN '2023-10-01' AND '2024-09-30'), 0) / 12
            FROM (SELECT *, unnest(['2024-10-01', '2024-11-01', '2024-12-01'])::DATE AS month FROM {LATEST_SALES})
            WHERE units_sold > 0 AND model_id IS NOT NULL GROUP BY ALL HAVING min(sale_date) < '2024-10-01'""",
    )
    assert_same_rows(forecast.drop("forecast_units"), expected)
    assert all(0 <= row.forecast_units < math.inf for row in forecast.collect())

    inflated_units = expr("if(sale_date >= '2024-10-01', 99, units_sold)")
    perturbed = bronze_sales(spark, data_dir).withColumn("units_sold", inflated_units)
    perturbed_forecast = forecasting.forecast_units(perturbed, date(2024, 10, 1))
    assert_same_rows(
        perturbed_forecast.drop("actual_units"), forecast.drop("actual_units")
    )


def forecast_for_october_2024(spark, units_by_day):
    rows = [
        sale(sale_id, sale_date=day, units_sold=units)
        for sale_id, (day, units) in enumerate(units_by_day.items())
    ]
    return (
        forecasting.forecast_units(
            make_sales_df(spark, rows), date(2024, 10, 1), months=1
        )
        .first()
        .forecast_units
    )


def test_partial_first_month_is_not_treated_as_growth(spark):
    days = (date(2023, 9, 25) + timedelta(days=offset) for offset in range(372))
    assert forecast_for_october_2024(spark, dict.fromkeys(days, 1)) == pytest.approx(31)


def test_forecast_uses_all_five_years_of_history(spark):
    flat_demand = {
        date(year, month, 1): 100
        for year in range(2019, 2025)
        for month in range(1, 13)
    }
    flat_demand = {
        day: units for day, units in flat_demand.items() if day >= date(2019, 10, 1)
    }
    assert forecast_for_october_2024(spark, flat_demand) == pytest.approx(100)
    assert (
        101
        < forecast_for_october_2024(spark, flat_demand | {date(2019, 10, 1): 300})
        < 110
    )


def test_segmentation_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="settled"):
        estimates.dealer_segments(spark, data_dir)


def assert_compact_segments(rows):
    rows = sorted(rows, key=lambda row: (row.sale_count, row.dealer_id))
    points = np.log([row[1:4] for row in rows])
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 1e-12, points.std(axis=0), np.inf
    )
    labels = np.array([row.segment_no for row in rows])
    assert set(labels) <= {1, 2, 3, 4, 5}
    distances = {
        label: ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }
    assigned_distances = np.array(
        [distances[label][n] for n, label in enumerate(labels)]
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    quintiles = [bucket for bucket in np.array_split(points, 5) if len(bucket)]
    assert (
        assigned_distances.sum()
        <= sum(((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in quintiles)
        + 1e-9
    )


def test_segments_are_more_compact_than_volume_quintiles(spark, generated_dir):
    assert_compact_segments(estimates.dealer_segments(spark, generated_dir).collect())


def test_segments_report_exact_dealer_features(spark, data_dir):
    rows = estimates.dealer_segments(spark, data_dir).collect()
    expected = run_reference_sql(
        data_dir,
        f"""SELECT dealer_id, count(*), sum(units_sold) / count(*), sum(revenue) / sum(units_sold) FROM {LATEST_SALES}
            WHERE dealer_id IS NOT NULL AND revenue > 0 AND units_sold > 0 GROUP BY ALL""",
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert_compact_segments(rows)


@pytest.mark.parametrize(
    "revenues", [[100], [100] * 7, [100, 200, 900]], ids=["one", "alike", "few"]
)
def test_segmentation_handles_few_dealers(spark, revenues):
    rows = [
        sale(i, dealer_id=f"D{i}", revenue=revenue)
        for i, revenue in enumerate(revenues)
    ]
    assert_compact_segments(
        segments.segment_dealers(make_sales_df(spark, rows)).collect()
    )


def test_flags_only_injected_anomalies(spark, warehouse):
    # Stable synthetic feed with doubled volume in batch 4 and anomalies injected for four dealers in batch 5.
    rng, rows = random.Random(8), []
    for batch_no in range(1, 6):
        for dealer in [
            "flood",
            "silent",
            "dear",
            "sloppy",
            *[f"D{n}" for n in range(30)],
        ]:
            anomaly = dealer if batch_no == 5 else None
            for _ in range(
                {"flood": 200, "silent": 0}.get(
                    anomaly, rng.randint(55, 65) * (2 if batch_no == 4 else 1)
                )
            ):
                model = rng.choice([1, 2, 5])
                revenue = int(
                    model
                    * 10_000
                    * rng.uniform(0.9, 1.1)
                    * (1.25 if anomaly == "dear" else 1)
                )
                name = (
                    None
                    if rng.random() < (0.6 if anomaly == "sloppy" else 0.05)
                    else "Acme"
                )
                overrides = {
                    "dealer_id": dealer,
                    "model_id": f"M{model}",
                    "revenue": revenue,
                    "dealername": name,
                }
                rows.append(sale(len(rows), batch_no, **overrides))
    bronze = make_sales_df(spark, rows)
    valid_df = anomalies.screen(warehouse, bronze)
    assert_same_rows(
        warehouse.read(anomalies.FEED_SCORES)
        .where("is_anomalous")
        .select("dealer_id", "batch_no", "alerts"),
        [
            ("flood", 5, "volume"),
            ("silent", 5, "volume"),
            ("dear", 5, "price"),
            ("sloppy", 5, "gaps"),
        ],
    )
    is_anomalous = expr(
        "batch_no = 5 AND dealer_id IN ('flood', 'silent', 'dear', 'sloppy')"
    )
    assert_same_rows(
        warehouse.read(anomalies.SUSPECT_SALES), bronze.where(is_anomalous)
    )
    assert_same_rows(valid_df, bronze.where(~is_anomalous))
