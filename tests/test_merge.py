import pytest
from pyspark.sql.functions import count

from starhouse.operators.joins import (
    checkpoint_for_join,
    having_key,
    lacking_key,
    lookup,
    prefilter_by_keys,
)
from starhouse.operators.merge import (
    DuplicateKeyError,
    get_latest_records,
    require_unique_keys,
)
from starhouse.plans.upserts import upsert_table
from starhouse.sources.warehouse import Table
from tests.support import assert_same_rows, executed_plan, settings, track_shuffle_rows

KEY_VALUE_SCHEMA = "key string, value int"
TARGET = Table("silver", "target")


@pytest.fixture
def upsert(warehouse):
    """Provide a function that writes the target table, upserts the source into it and returns the result."""

    def run_upsert(target_df, source_df, keys, **options):
        with warehouse.release() as release:
            release.replace(TARGET, target_df)
            upsert_table(release, TARGET, source_df, keys, **options)
        return warehouse.read(TARGET)

    return run_upsert


def test_upsert_replaces_all_matching_rows_and_overwrites_with_nulls(spark, upsert):
    target_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("b", 3)], KEY_VALUE_SCHEMA
    )
    source_df = spark.createDataFrame([("a", None), ("c", 4)], KEY_VALUE_SCHEMA)
    assert_same_rows(
        upsert(target_df, source_df, ["key"]),
        [("a", None), ("b", 3), ("b", 3), ("c", 4)],
    )


def test_null_keys_match_only_with_null_safe_matching(spark, upsert):
    target_df = spark.createDataFrame([(None, 1)], KEY_VALUE_SCHEMA)
    source_df = spark.createDataFrame([(None, 2)], KEY_VALUE_SCHEMA)
    assert_same_rows(upsert(target_df, source_df, ["key"]), [(None, 1), (None, 2)])
    assert_same_rows(
        upsert(target_df, source_df, ["key"], match_nulls=True), [(None, 2)]
    )


def test_duplicate_null_keys_raise_only_with_null_safe_matching(spark):
    source_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", 3)], KEY_VALUE_SCHEMA
    )
    require_unique_keys(source_df, ["key"])
    with pytest.raises(DuplicateKeyError) as exc_info:
        require_unique_keys(source_df, ["key"], match_nulls=True)
    assert_same_rows(exc_info.value.repeated, [(None, 2)])


def test_get_latest_records_preserves_whole_rows_and_handles_dotted_column_names(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
        ["key", "version", "the.name"],
    )
    assert_same_rows(
        get_latest_records(df, ["key"], ["version"]), [("a", 2, None), (None, 1, "x")]
    )


@pytest.mark.parametrize("join", [lookup, having_key, lacking_key])
def test_skew_join_splits_hot_key_even_against_aggregated_table(spark, join):
    ids_df = spark.range(30_000, numPartitions=6)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "md5(string(id)) AS load"
    )
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("n"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(join(skewed_df, counts_df, ["key"]))


@pytest.mark.parametrize(
    ("limit", "kept"),
    [("32", [(None, 1), ("a", 2)]), ("31", [(None, 1), ("a", 2), ("b", 3)])],
)
def test_prefilter_preserves_matches_between_int_and_bigint_keys(spark, limit, kept):
    df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("b", 3)], "key string, value bigint"
    )
    with settings(spark, {"spark.starhouse.broadcastBytes": limit}):
        assert_same_rows(
            prefilter_by_keys(
                df,
                spark.createDataFrame([(None, 1), ("a", 2)], KEY_VALUE_SCHEMA),
                df.columns,
                2,
            ),
            kept,
        )


def test_lookup_warns_about_skew_when_aqe_is_disabled(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        RuntimeWarning, match="hot join key"
    ):
        lookup(spark.range(1), spark.range(1), ["id"])


@pytest.mark.parametrize(
    ("text_length", "limit", "join"),
    [
        (1, "5000", "BroadcastHashJoin"),
        (1000, "5000", "SortMergeJoin"),
        (1, "-1", "SortMergeJoin"),
    ],
    ids=["small", "few rows of long text", "broadcasts turned off"],
)
def test_measured_size_determines_join_strategy(spark, text_length, limit, join):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text")
    with settings(spark, {"spark.starhouse.broadcastBytes": limit}):
        assert join in executed_plan(
            lookup(spark.range(100), checkpoint_for_join(lookup_df), ["id"])
        )


def test_small_upsert_does_not_shuffle_target(spark, upsert):
    target_df = spark.range(20_000).selectExpr("string(id) AS key", "1 AS value")
    with track_shuffle_rows(spark) as shuffle_counts:
        upsert(target_df, spark.createDataFrame([("7", 3)], KEY_VALUE_SCHEMA), ["key"])
    assert 0 < sum(shuffle_counts) < 10
