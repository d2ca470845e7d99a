import pytest
from pyspark.errors import StreamingQueryException

from starhouse.model import DEALER, DIMENSION_TABLES, GOLD_TABLES
from starhouse.plans.loading import apply_once
from starhouse.plans.silver import enrich
from starhouse.plans.star import load, rollback_last_load, wide_sales
from starhouse.sources import feeds
from starhouse.streaming import running, sales, star
from tests.sales import change, january_timestamp, sale, make_sales_df
from tests.support import assert_same_rows, executed_plan, track_shuffle_rows


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to the landing directory, then run a job from its checkpoint until all input is processed."""

    def run_job(job, rows, feed="bronze_sales"):
        landing_dir = str(tmp_path / "landing")
        schema = feeds.SCHEMAS[feed]
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                landing_dir, mode="append"
            )
        reopened = warehouse.reopened()
        job(
            reopened, running.read_landing_stream(spark, landing_dir, schema)
        ).awaitTermination()
        return reopened

    return run_job


def apply_then_fail(*args):
    apply_once(*args)
    raise OSError("stopped before the stream saved its progress")


def test_batch_accumulates_across_micro_batches_and_older_batch_is_ignored(deliver):
    deliver(star.keep_star, [sale(1, 2, dealer_id="D2", dealername="Zed")])
    late_rows = [
        sale(2, 2, dealer_id="D2", dealername="Able"),
        sale(3, 1, dealer_id="D2", dealername="Zzz"),
        sale(4, 1),
    ]
    warehouse = deliver(star.keep_star, late_rows)
    assert_same_rows(
        wide_sales(warehouse).select(
            "dealer_id", "dealername", "dim_dealer_id", "revenue"
        ),
        [("D2", "Zed", 1, 200), ("D1", "Acme", 2, 100)],
    )


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (star.keep_star, wide_sales),
        (sales.keep_week_totals, lambda warehouse: warehouse.read(sales.WEEK_TOTALS)),
    ],
    ids=["star", "week totals"],
)
def test_micro_batch_replayed_after_failure_is_applied_exactly_once(
    deliver, monkeypatch, job, result
):
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(running, "apply_once", apply_then_fail)
        deliver(job, [sale(1)])
    assert_same_rows(result(deliver(job, [])).select("revenue"), [(100,)])
    assert_same_rows(result(deliver(job, [sale(2)])).select("revenue"), [(200,)])


def test_deduplicates_across_restarts_and_quarantines_late_rows(deliver):
    undated = sale(2, sale_date=None)
    deliver(
        sales.keep_week_totals,
        [
            sale(1),
            undated,
            sale(3, ingested_at=january_timestamp(16)),
            sale(4, ingested_at=january_timestamp(15)),
        ],
    )
    warehouse = deliver(sales.keep_week_totals, [sale(1), undated, sale(1, batch_no=2)])
    assert_same_rows(
        warehouse.read(sales.WEEK_TOTALS),
        [(january_timestamp(1).date(), "Ara", 3, 300, 3)],
    )
    assert_same_rows(warehouse.read(sales.LATE_SALES).select("sale_id"), [(2,), (3,)])


def test_drops_duplicates_regardless_of_lateness_and_keeps_corrections(spark, deliver):
    original = sale(1)
    correction = sale(1, batch_no=2, revenue=90)
    unnamed = sale(2, batch_no=3, dealername=None)
    for rows in (
        [original] * 30,
        [correction],
        [unnamed, unnamed],
        [original, correction],
    ):
        warehouse = deliver(sales.drop_repeats, rows)
    assert_same_rows(
        warehouse.read(sales.UNIQUE_SALES),
        make_sales_df(spark, [original, correction, unnamed]),
    )


def test_replayed_micro_batch_updates_quality_monitor_state(deliver, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(running, "apply_once", apply_then_fail)
        deliver(sales.monitor_quality, [sale(1)])
    warehouse = deliver(sales.monitor_quality, [sale(2, dealername=None)])
    assert_same_rows(
        warehouse.read(sales.QUALITY_WINDOWS).select(
            "row_count", "unnamed_dealer_rows"
        ),
        [(2, 1)] * 7,
    )


def test_streams_writing_different_tables_run_concurrently(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    make_sales_df(spark, [sale(1), sale(1), sale(2)]).write.parquet(landing_dir)
    stream_df = running.read_landing_stream(
        spark, landing_dir, feeds.SCHEMAS["bronze_sales"]
    )
    queries = [
        job(warehouse, stream_df)
        for job in (sales.drop_repeats, sales.keep_week_totals, sales.monitor_quality)
    ]
    for query in queries:
        query.awaitTermination()
    tables = (sales.UNIQUE_SALES, sales.WEEK_TOTALS, sales.QUALITY_WINDOWS)
    assert [warehouse.reopened().read(table).count() for table in tables] == [2, 1, 7]


def test_micro_batch_uses_adaptive_execution_to_handle_skew(deliver):
    plans = []

    def start_job(warehouse, stream_df):
        def capture_plan(release, batch_df):
            plans.append(executed_plan(batch_df.groupBy("dealer_id").count()))

        return running.start_warehouse_sink(
            stream_df.writeStream,
            warehouse,
            "job",
            capture_plan,
            running.UNTIL_CAUGHT_UP,
        )

    deliver(start_job, [sale(1)])
    assert "AdaptiveSparkPlan" in plans[0]


def test_late_name_change_splits_history_version(deliver):
    deliver(star.keep_dealer_names, [change(1, 1), change(2, 3)], "dealer_changes")
    warehouse = deliver(
        star.keep_dealer_names, [change(3, 2, dealername="Bolt")], "dealer_changes"
    )
    assert_same_rows(
        warehouse.read(star.NAME_HISTORY).drop("dealer_id"),
        [
            (january_timestamp(1), january_timestamp(2), False, "Acme"),
            (january_timestamp(2), january_timestamp(3), False, "Bolt"),
            (january_timestamp(3), None, True, "Acme"),
        ],
    )


def test_business_key_is_removed_from_unknown_members_once_loaded(
    spark, warehouse, deliver
):
    load(warehouse, make_sales_df(spark, [sale(1)]))
    reopened = deliver(sales.watch_unknown_members, [sale(2), sale(3, dealer_id="D2")])
    assert_same_rows(
        reopened.read(sales.UNKNOWN_MEMBERS).select("business_key", "revenue"),
        [("D2", 100)],
    )
    load(reopened, make_sales_df(spark, [sale(3, dealer_id="D2")]))
    reopened = deliver(sales.watch_unknown_members, [sale(4)])
    assert reopened.read(sales.UNKNOWN_MEMBERS).isEmpty()
    assert reopened.read(DIMENSION_TABLES[DEALER]).count() == 2


def test_batch_and_streaming_loads_interleave_on_same_star_schema(
    spark, warehouse, deliver
):
    first_batch = [
        sale(1, 1, dealername="Zed"),
        sale(2, 1, dealer_id="D2"),
        sale(3, 1, dealer_id="D3"),
    ]
    load(warehouse, make_sales_df(spark, first_batch))
    columns = {table: warehouse.read(table).columns for table in GOLD_TABLES}
    deliver(
        star.keep_star,
        [
            sale(4, 3, revenue=7, dealername="Bolt"),
            sale(5, 2, dealer_id="D0"),
            first_batch[2],
        ],
    )
    warehouse = deliver(
        star.keep_star,
        [sale(6, 3, revenue=1), sale(7, 2, revenue=500, dealername="Old")],
    )
    assert_same_rows(warehouse.read(star.LATE_STREAMED_SALES).select("sale_id"), [(3,)])
    with pytest.raises(LookupError, match="streamed"):
        rollback_last_load(warehouse)

    load(warehouse, make_sales_df(spark, [sale(8, 4, dealer_id="D0", revenue=9)]))
    assert_same_rows(
        wide_sales(warehouse).select(
            "dealer_id", "dealername", "dim_dealer_id", "revenue"
        ),
        [
            ("D1", "Bolt", 1, 8),
            ("D2", "Acme", 2, 100),
            ("D3", "Acme", 3, 100),
            ("D0", "Acme", 4, 9),
        ],
    )
    assert {table: warehouse.read(table).columns for table in GOLD_TABLES} == columns


def test_micro_batch_aggregates_only_affected_grain_keys(spark, warehouse):
    all_rows = [
        sale(sale_id, branch_id=f"B{sale_id % 70}", date_id=f"T{sale_id // 70}")
        for sale_id in range(4900)
    ]
    for rows in (all_rows, all_rows[:1]):
        with track_shuffle_rows(
            spark
        ) as shuffle_counts, warehouse.release() as release:
            star.upsert_delivery(release, enrich(make_sales_df(spark, rows)))
    assert max(shuffle_counts) <= 70
    assert_same_rows(
        wide_sales(warehouse).groupBy("revenue").count(), [(100, 4899), (200, 1)]
    )
