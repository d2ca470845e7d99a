"""Tests for shuffle volume and task size when a batch is too large to broadcast. All sales data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from starhouse.model import FACT_SALES
from starhouse.operators.joins import (
    SizedDataFrame,
    having_key,
    lacking_key,
    lookup,
    sparse_semi_join,
    prefilter_by_keys,
    sparse_join,
)
from starhouse.plans import incremental, screening, silver, star, territories, unified
from starhouse.streaming.star import upsert_delivery
from tests.sales import change, make_changes_df, sale, make_sales_df
from tests.support import (
    assert_same_rows,
    to_multiset,
    physical_plan,
    settings,
    track_shuffle_bytes,
    track_shuffle_rows,
)

STORED_IDS = range(4900)
# Overlaps the last 400 stored sales and adds 200 new ones.
BATCH_IDS = range(4500, 5100)
NAME_BYTES = 1000


@pytest.fixture
def small_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.starhouse.broadcastBytes": "6000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {"spark.starhouse.hotKeyRows": "100"}):
        yield


def make_unique_grain_sales(spark, sale_ids, batch_no=1, **differences):
    """Build a sales DataFrame with a distinct grain key for each sale ID."""
    rows = [
        sale(n, batch_no, branch_id=f"B{n % 70}", date_id=f"T{n // 70}", **differences)
        for n in sale_ids
    ]
    return make_sales_df(spark, rows)


def get_max_rows_per_file(rows) -> int:
    return (
        rows.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_prefilter_prunes_rows_without_losing_matches_when_keys_exceed_broadcast_limit(
    spark, small_broadcasts
):
    join_keys = ["text", "number"]
    df = spark.range(5000).selectExpr(
        "nullif(string(id % 7), '0') AS text", "nullif(id, 5) AS number"
    )
    lookup_df = df.where("coalesce(number, 0) % 5 = 0").selectExpr(
        "text", "int(number) AS number", "1 AS found"
    )
    prefiltered_rows = to_multiset(prefilter_by_keys(df, lookup_df, join_keys, 1000))
    assert to_multiset(lookup_df.select(join_keys)) <= prefiltered_rows
    assert prefiltered_rows.total() < 1100
    assert_same_rows(
        sparse_semi_join(df, lookup_df, join_keys), having_key(df, lookup_df, join_keys)
    )
    for join, match_nulls in [
        (lookup, False),
        (lacking_key, False),
        (lacking_key, True),
    ]:
        apply_join = sparse_join(
            join, df, SizedDataFrame(lookup_df, 1000, 33_000), join_keys, match_nulls
        )
        assert_same_rows(apply_join(df), join(df, lookup_df, join_keys, match_nulls))


def test_large_batch_does_not_shuffle_summary_ledger(
    spark, warehouse, small_broadcasts
):
    incremental.keep_monthly_summary(
        warehouse, make_unique_grain_sales(spark, STORED_IDS)
    )
    with track_shuffle_rows(spark) as shuffle_counts:
        incremental.keep_monthly_summary(
            warehouse, make_unique_grain_sales(spark, BATCH_IDS, 2, revenue=1)
        )
    assert max(shuffle_counts) <= len(BATCH_IDS)
    assert_same_rows(
        warehouse.read(incremental.MONTHLY_SUMMARY).select("sale_count", "revenue"),
        [(5100, 450_600)],
    )
    assert_same_rows(
        warehouse.read(incremental.SUMMARY_LEDGER).groupBy("revenue").count(),
        [(100, 4500), (1, 600)],
    )


def test_ledger_entries_are_written_in_small_tasks(spark, warehouse, small_tasks):
    incremental.keep_monthly_summary(
        warehouse, make_unique_grain_sales(spark, [*range(2000), 7])
    )
    assert warehouse.read(incremental.SUMMARY_LEDGER).count() == 2000
    assert get_max_rows_per_file(warehouse.read(incremental.SUMMARY_LEDGER)) < 150


def upsert_sales(warehouse, rows):
    with warehouse.release() as release:
        upsert_delivery(release, silver.enrich(rows))


def test_interleaved_large_loads_and_micro_batches_do_not_shuffle_existing_rows(
    spark, warehouse, small_broadcasts
):
    upsert_sales(warehouse, make_unique_grain_sales(spark, STORED_IDS, revenue=7))
    star.load(warehouse, make_unique_grain_sales(spark, STORED_IDS, 2))
    with track_shuffle_rows(spark) as shuffle_counts:
        upsert_sales(warehouse, make_unique_grain_sales(spark, BATCH_IDS, 3, revenue=1))
    assert max(shuffle_counts) < 2 * len(BATCH_IDS)
    assert_same_rows(
        warehouse.read(FACT_SALES).groupBy("revenue").count(), [(100, 4500), (1, 600)]
    )


def test_current_sales_are_upserted_in_small_tasks(
    spark, warehouse, small_broadcasts, small_tasks
):
    silver.keep_current_sales(
        warehouse, make_unique_grain_sales(spark, [*range(2000), 7])
    )
    assert get_max_rows_per_file(warehouse.read(silver.CURRENT_SALES)) < 150
    with track_shuffle_rows(spark) as shuffle_counts:
        silver.keep_current_sales(
            warehouse,
            make_unique_grain_sales(spark, range(1600, 2200), 2, revenue=None),
        )
    assert max(shuffle_counts) <= 600
    assert_same_rows(
        warehouse.read(silver.CURRENT_SALES)
        .groupBy("revenue", "version_count", "first_batch_no")
        .count(),
        [(100, 1, 1, 1600), (None, 2, 1, 400), (None, 1, 2, 200)],
    )


def test_dimension_key_lookup_does_not_shuffle_sales_with_long_names(
    spark, warehouse, small_broadcasts
):
    with track_shuffle_rows(spark) as shuffle_counts:
        star.load(
            warehouse,
            make_unique_grain_sales(spark, STORED_IDS, branchname="North" * 20),
        )
    assert shuffle_counts.count(len(STORED_IDS)) == 1
    first_join = physical_plan(star.wide_sales(warehouse)).rpartition("SortMergeJoin")[
        2
    ]
    assert "dim_branch_id" in first_join.splitlines()[0]


def wide_sale(number, batch_no=1, **differences):
    """Build a sale with a long, random hex branch name that resists shuffle compression."""
    return sale(
        number,
        batch_no,
        branchname=random.Random(number).randbytes(NAME_BYTES // 2).hex(),
        **differences,
    )


def test_latest_record_selection_shuffles_only_sales_with_multiple_rows(
    spark, small_tasks
):
    rows = [*map(wide_sale, range(1000)), wide_sale(1), wide_sale(2, 2, revenue=None)]
    with track_shuffle_bytes(spark) as shuffle_bytes:
        latest_rows = unified.conform_current_sales(
            make_sales_df(spark, rows)
        ).collect()
    assert sum(shuffle_bytes) < len(rows) * NAME_BYTES / 10
    assert sorted((row.record_id, row.revenue) for row in latest_rows) == [
        (n, None if n == 2 else 100) for n in range(1000)
    ]


def test_screening_deduplication_shuffles_only_duplicate_sales(
    spark, warehouse, small_tasks
):
    rows = [
        wide_sale(sale_id, units_sold=int(sale_id < 3))
        for sale_id in (*range(1000), 1, 5)
    ]
    with track_shuffle_bytes(spark) as shuffle_bytes:
        screening.load_screened(warehouse, make_sales_df(spark, rows))
    assert sum(shuffle_bytes) < len(rows) * NAME_BYTES / 10
    assert_same_rows(
        warehouse.read(screening.SCREENED_SALES).select("sale_id"), [(0,), (1,), (2,)]
    )
    assert_same_rows(
        warehouse.read(screening.QUARANTINE).select("sale_id"),
        [(n,) for n in range(3, 1000)],
    )


def test_large_territory_report_update_shuffles_only_affected_sales(
    spark, warehouse, small_broadcasts
):
    reassigned_sales_df = make_unique_grain_sales(spark, [-1, -2], dealer_id="D2")
    changes_df = make_changes_df(spark, [change(1, 1), change(2, 1, dealer_id="D2")])
    territories.update_reports(
        warehouse,
        make_unique_grain_sales(spark, STORED_IDS).union(reassigned_sales_df),
        changes_df,
    )
    late_changes_df = make_changes_df(
        spark, [change(3, 1, batch_no=2, dealer_id="D2", territory="South")]
    )
    with track_shuffle_rows(spark) as shuffle_counts:
        territories.update_reports(
            warehouse,
            make_unique_grain_sales(spark, [-1, *BATCH_IDS], 2, revenue=1),
            late_changes_df,
        )
    assert max(shuffle_counts) < 2 * len(BATCH_IDS)
    report_df = warehouse.read(territories.REPORTS).where("batch_no = 2")
    assert_same_rows(
        report_df.select("territory", "sale_count", "revenue", "moved_in_count"),
        [("North", 5101, 450_601, 0), ("South", 1, 100, 1)],
    )


def test_micro_batch_with_multiple_source_batches_is_shuffled_only_twice(
    spark, warehouse
):
    with track_shuffle_rows(spark) as shuffle_counts:
        upsert_sales(
            warehouse,
            make_unique_grain_sales(spark, STORED_IDS).union(
                make_unique_grain_sales(spark, [0, 0], 2, revenue=1)
            ),
        )
    assert len([count for count in shuffle_counts if count >= len(STORED_IDS)]) == 2
    upsert_sales(
        warehouse,
        make_unique_grain_sales(spark, [0, 1]).union(
            make_unique_grain_sales(spark, [0], 2, revenue=1)
        ),
    )
    assert_same_rows(
        warehouse.read(FACT_SALES).groupBy("revenue").count(),
        [(100, 4898), (200, 1), (3, 1)],
    )
