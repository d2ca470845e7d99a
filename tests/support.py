"""Helpers for comparing results and controlling Spark query plans."""

import math
from collections import Counter
from contextlib import contextmanager

import duckdb

from starhouse.sources import feeds
from starhouse.sources.scratch import unique_name

# Force large-scale plans on small data: no broadcasts, multiple shuffle partitions and low skew thresholds.
LARGE_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.starhouse.broadcastBytes": "-1",
    "spark.starhouse.hotKeyRows": "6",
    "spark.starhouse.crowdedBlockTexts": "3",
}

SQL_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def track_shuffle_rows(spark):
    """Return a context manager yielding a list, filled on exit with the shuffle rows written per stage."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_shuffle_bytes(spark):
    """Return a context manager yielding a list, filled on exit with the shuffle bytes written per stage."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


@contextmanager
def _track_stage_metric(spark, measure):
    sc = spark.sparkContext._jsc.sc()
    tag = unique_name("watched")
    metrics = []
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    # Spark evicts skipped stages from the status store early.
    retained_stages = [
        stage for stage in stages if tracker.getStageInfo(stage).isDefined()
    ]
    metrics += [
        measure(sc.statusStore().lastStageAttempt(stage)) for stage in retained_stages
    ]


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset of tuples, treating NaN values as equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in feeds.SCHEMAS:
        connection.read_parquet(feeds.location(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(result, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, SQL_TYPES.get(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} differs from {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def physical_plan(rows) -> str:
    """Return the current physical plan, including AQE changes if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def executed_plan(rows) -> str:
    """Run the DataFrame and return its final physical plan."""
    rows.collect()
    return physical_plan(rows)
