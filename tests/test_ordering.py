import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from starhouse.operators.ordering import (
    SLICE_COLUMN,
    compute_lower_medians,
    number_rows,
    with_running_totals,
)
from starhouse.operators.timeline import Timeline, as_of_join
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, partitions):
    ids = ["", " ", "～", "\U0001f697", *[f"D{n}" for n in range(300)]]
    df = spark.createDataFrame([(text,) for text in ids], "id string").repartition(
        partitions
    )
    expected = [
        (text, row_number) for row_number, text in enumerate(sorted(ids), start=2**35)
    ]
    assert_same_rows(number_rows(df, ["id"], "number", start=2**35), expected)


def test_running_totals_continue_across_slices(spark):
    amounts = [None, *random.Random(1).choices([None, -4, 0, 9, 10**12, 2**62], k=200)]
    df = spark.createDataFrame(list(enumerate(amounts)), "id int, amount bigint")
    expected = zip(
        range(len(amounts)), amounts, accumulate(amount or 0 for amount in amounts)
    )
    assert_same_rows(
        with_running_totals(df, ["id"], reached=col("amount")), list(expected)
    )


def test_medians_are_exact_when_key_spans_slices(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 5 + [None, "", "a", "b"]), float(rng.randint(1, 90)))
        for _ in range(600)
    ]
    rows += [
        ("single", 1.0),
        ("pair", 2.0),
        ("pair", 1.0),
        ("nothing", None),
        *[("flat", 3.0)] * 200,
    ]
    rows += [("one bin", 1e6 + rng.random()) for _ in range(500)]
    rows += [("signed", rng.uniform(-50, 20)) for _ in range(100)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    medians_df = compute_lower_medians(
        spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
    )
    assert_same_rows(
        medians_df,
        [
            (key, statistics.median_low(values), len(values))
            for key, values in values_by_key.items()
        ],
    )


def test_previous_and_next_values_span_slices_and_ignore_nulls(spark):
    rows = [("hot", ts, ts if ts in (3, 150, 151) else None) for ts in range(300)]
    rows += [(key, ts, ts) for key in (None, "warm") for ts in range(20)] + [
        ("cold", 1, 1),
        ("cold", 2, None),
    ]
    timeline = Timeline.of(
        spark.createDataFrame(rows, "key string, at int, value int"), ["key"], ["at"]
    )

    expected = []
    for key, ts, value in rows:
        events = [
            (event_ts, event_value)
            for event_key, event_ts, event_value in rows
            if event_key == key and event_value is not None
        ]
        previous_value = max(
            (event_value for event_ts, event_value in events if event_ts < ts),
            default=None,
        )
        next_value = min(
            (event_value for event_ts, event_value in events if event_ts > ts),
            default=None,
        )
        expected.append((key, ts, value, previous_value, next_value))
    actual = timeline.with_previous("before", col("value")).with_next(
        "after", col("value")
    )
    assert_same_rows(actual.rows(), expected)


def test_hot_key_is_distributed_across_slices(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS at"
    )
    timeline = Timeline.of(skewed_df, ["key"], ["at"])
    slice_sizes = [
        row["count"] for row in timeline.hot.groupBy(SLICE_COLUMN).count().collect()
    ]
    assert sum(slice_sizes) == 1000 and max(slice_sizes) < 400
    assert timeline.ordinary.where("key = -1").isEmpty()


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, "a", "b", "c", "d"]
    timestamps = [None, *range(30)]
    events = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice("xyz")) for _ in range(80)
    ]
    probes = [
        (probe_id, rng.choice([*keys, "unseen"]), rng.choice(timestamps))
        for probe_id in range(120)
    ]

    def get_name_as_of(key, ts):
        if None in (key, ts):
            return None
        candidates = [
            (event_ts, name)
            for event_key, event_ts, name in events
            if event_key == key and event_ts is not None and event_ts <= ts
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        spark.createDataFrame(probes + probes[:30], "id int, key string, at int"),
        spark.createDataFrame(events, "key string, at int, name string"),
        ["key"],
        "at",
        ["id"],
        "event",
    )
    assert_same_rows(
        joined_df.select("id", "event.name"),
        [(probe_id, get_name_as_of(key, ts)) for probe_id, key, ts in probes],
    )
