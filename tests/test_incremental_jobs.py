"""Tests that incremental jobs never lose or duplicate rows, regardless of batching, reruns or failures."""

from datetime import timedelta

import pytest

from starhouse.operators import history
from starhouse.plans import bronze, dealers, incremental, silver
from starhouse.plans.loading import filter_batch
from starhouse.sources import feeds, files
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.sales import change, make_changes_df, january_timestamp, sale, make_sales_df
from tests.support import assert_same_rows, to_multiset, track_shuffle_rows


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=3)
    )
    return lambda name: feeds.read(spark, data_dir, name)


def test_csv_ingestion_is_idempotent(warehouse, feed):
    lines_df = feed("landed_csv")
    for landed_df in (lines_df.where("file_name = 'export_1.csv'"), lines_df, lines_df):
        bronze.ingest_csv(warehouse, landed_df)
    loaded_df = warehouse.read(bronze.CSV_SALES)
    quarantined_df = warehouse.read(bronze.CSV_QUARANTINE)
    ingested_ids_df = loaded_df.select("line_id").union(
        quarantined_df.select("line_id")
    )
    expected_ids = [
        (row.line_id,)
        for row in lines_df.collect()
        if row.raw_line and not row.raw_line.startswith("branch_id,")
    ]
    assert_same_rows(ingested_ids_df, expected_ids)
    assert to_multiset(
        warehouse.read(bronze.CSV_QUARANTINE).select(lines_df.columns)
    ) <= to_multiset(lines_df)


def test_json_ingestion_is_idempotent(warehouse, feed):
    messages_df = feed("landed_json")
    for landed_df in (messages_df.where("message_id < 60"), messages_df, messages_df):
        bronze.ingest_json(warehouse, landed_df)
    quarantined_df = warehouse.read(bronze.JSON_QUARANTINE)
    loaded_df = warehouse.read(bronze.JSON_SALES).where("line_no = 1")
    ingested_ids_df = loaded_df.select("message_id").union(
        quarantined_df.select("message_id")
    )
    assert_same_rows(ingested_ids_df, messages_df.select("message_id").distinct())
    assert to_multiset(quarantined_df) <= to_multiset(messages_df)


def test_validation_preserves_all_input_rows(warehouse, feed):
    sales_df = feed("bronze_sales")
    for _ in range(2):
        silver.validate(warehouse, sales_df)
    valid_df = warehouse.read(silver.VALID_SALES).select(sales_df.columns)
    quarantined_df = warehouse.read(silver.QUARANTINE).select(sales_df.columns)
    assert_same_rows(valid_df.union(quarantined_df), sales_df)


def test_failure_between_append_and_watermark_update_does_not_duplicate_rows(
    warehouse, feed, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    sales_df = feed("bronze_sales")
    silver.archive_new_rows(warehouse, sales_df.where("year(ingested_at) < 2024"))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(files, "create_text", fail_write)
        silver.archive_new_rows(warehouse, sales_df)
    reopened_warehouse = warehouse.reopened()
    silver.archive_new_rows(reopened_warehouse, sales_df)
    assert_same_rows(
        reopened_warehouse.read(silver.SALES_ARCHIVE), silver.enrich(sales_df)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (silver.keep_current_sales, silver.CURRENT_SALES),
        (incremental.keep_change_feed, incremental.SALES_CHANGES),
        (incremental.keep_monthly_summary, incremental.MONTHLY_SUMMARY),
    ],
    ids=["current sales", "change feed", "summary"],
)
def test_reprocessing_applied_batches_is_idempotent(warehouse, feed, job, table):
    job(warehouse, feed("bronze_sales"))
    rows_before = to_multiset(warehouse.read(table))
    reopened_warehouse = warehouse.reopened()
    job(reopened_warehouse, feed("bronze_sales"))
    assert to_multiset(reopened_warehouse.read(table)) == rows_before


def test_replaying_change_feed_rebuilds_fact_table(warehouse, feed):
    incremental.keep_change_feed(warehouse, feed("bronze_sales"))
    totals_by_grain = {
        row[1:5]: row[-2:]
        for row in warehouse.read(incremental.SALES_CHANGES)
        .orderBy("batch_no")
        .collect()
    }
    assert_same_rows(
        warehouse.read(incremental.SALES_BY_GRAIN),
        [grain + totals for grain, totals in totals_by_grain.items()],
    )


def test_change_feed_aggregates_only_affected_grain_keys(spark, warehouse):
    for rows in (
        [sale(sale_id, date_id=f"T{sale_id}") for sale_id in range(3000)],
        [sale(1, batch_no=2, revenue=5)],
    ):
        with track_shuffle_rows(spark) as shuffle_counts:
            incremental.keep_change_feed(warehouse, make_sales_df(spark, rows))
    assert max(shuffle_counts) < 10
    assert (
        warehouse.read(incremental.SALES_CHANGES)
        .where("change_kind = 'update'")
        .count()
        == 1
    )


def test_late_change_replays_only_subsequent_changes(spark, warehouse):
    hourly_changes = [
        change(
            n,
            1,
            changed_at=january_timestamp(1) + timedelta(hours=n),
            territory=f"T{n // 2}",
        )
        for n in range(700)
    ]
    for rows in (hourly_changes, [change(700, 30, batch_no=2, territory="late")]):
        with track_shuffle_rows(spark) as shuffle_counts:
            dealers.keep_territory_history(warehouse, make_changes_df(spark, rows))
    assert max(shuffle_counts) < 10
    full_rebuild_df = history.versions(
        make_changes_df(spark, hourly_changes + rows),
        dealers.build_scd2_config("territory"),
    )
    assert_same_rows(warehouse.read(dealers.TERRITORY_HISTORY), full_rebuild_df)


def test_correction_removes_empty_group_from_summary(spark, warehouse):
    correction = sale(1, batch_no=2, model_id="Bex", sale_date=None)
    incremental.keep_monthly_summary(
        warehouse, make_sales_df(spark, [sale(1), correction])
    )
    assert_same_rows(
        warehouse.read(incremental.MONTHLY_SUMMARY), [(None, "Bex", 1, 100, 1, 100.0)]
    )


def test_stale_batch_does_not_restore_deleted_dealer(spark, warehouse):
    delete_change = change(2, 5, batch_no=2, change_type="delete")
    changes_df = make_changes_df(
        spark, [change(1, 1), delete_change, change(3, 2, batch_no=3)]
    )
    dealers.keep_master(warehouse, changes_df)
    with warehouse.release() as release:
        dealers.apply_to_master(release, filter_batch(changes_df, 1))
    assert_same_rows(
        warehouse.read(dealers.MASTER).select("change_id", "is_deleted"), [(2, True)]
    )


def test_late_change_turns_previous_no_op_change_into_new_version(spark, warehouse):
    changes = [
        change(1, 1),
        change(2, 3),
        change(3, 4, territory=None),
        change(4, 2, batch_no=2, territory="South"),
    ]
    dealers.keep_territory_history(warehouse, make_changes_df(spark, changes))
    assert_same_rows(
        warehouse.read(dealers.TERRITORY_HISTORY).select(
            "territory", "valid_from", "valid_to"
        ),
        [
            ("North", january_timestamp(1), january_timestamp(2)),
            ("South", january_timestamp(2), january_timestamp(3)),
            ("North", january_timestamp(3), january_timestamp(4)),
            (None, january_timestamp(4), None),
        ],
    )


def test_history_merge_quarantines_invalid_changes_and_is_idempotent(spark, warehouse):
    open_version = (7, "D1", "Acme", "North", january_timestamp(5), None, True)
    history_df = spark.createDataFrame(
        [open_version], feeds.SCHEMAS["stored_dealer_history"]
    )
    changes = [
        change(1, 5),
        change(2, 6),
        change(3, 7, territory="South"),
        change(4, 8, dealer_id=None),
    ]
    changes.append(change(5, 9, changed_at=None))
    with warehouse.release() as release:
        release.replace(dealers.HISTORY, history_df)
    dealers.merge_into_history(warehouse, make_changes_df(spark, changes))
    assert_same_rows(
        warehouse.read(dealers.REJECTED_CHANGES).select("change_id", "reason"),
        [(1, "already_settled"), (4, "no_key"), (5, "no_time")],
    )
    dealers.merge_into_history(warehouse, make_changes_df(spark, changes))
    assert_same_rows(
        warehouse.read(dealers.HISTORY),
        [
            (
                7,
                "D1",
                "Acme",
                "North",
                january_timestamp(5),
                january_timestamp(7),
                False,
            ),
            (8, "D1", "Acme", "South", january_timestamp(7), None, True),
        ],
    )


def test_history_merge_supports_initial_load_and_retains_quarantined_changes(
    spark, warehouse
):
    undated_change = change(2, 2, changed_at=None)
    for changes in (
        [change(1, 3), undated_change],
        [change(3, 1), change(4, 5, dealername="Bolt")],
        [undated_change],
    ):
        dealers.merge_into_history(warehouse, make_changes_df(spark, changes))
    assert_same_rows(
        warehouse.read(dealers.REJECTED_CHANGES).select("change_id"), [(2,), (3,)]
    )

    dealers.key_sales_to_versions(
        warehouse,
        make_sales_df(
            spark, [sale(n, sale_date=january_timestamp(n).date()) for n in (2, 4, 5)]
        ),
    )
    sale_versions_df = warehouse.read(dealers.SALES_BY_VERSION).select(
        "sale_id", "version_id"
    )
    assert_same_rows(sale_versions_df, [(2, None), (4, 1), (5, 2)])


def test_history_repair_fixes_all_problems_except_gaps(feed):
    attributes = ["dealername", "territory"]
    repaired_df = history.repair(feed("stored_dealer_history"), "dealer_id", attributes)
    assert {
        row.problem
        for row in history.audit(repaired_df, "dealer_id", attributes).collect()
    } == {"gap"}
    assert_same_rows(history.repair(repaired_df, "dealer_id", attributes), repaired_df)


def test_each_sale_is_loaded_once_or_remains_pending(warehouse, feed):
    sales_df = feed("bronze_sales")
    for _ in range(2):
        dealers.release_sales_with_dealer(warehouse, sales_df, feed("dealer_changes"))
    loaded_df = warehouse.read(dealers.RELEASED_SALES).select(sales_df.columns)
    pending_df = warehouse.read(dealers.PENDING_SALES).select(sales_df.columns)
    assert_same_rows(loaded_df.union(pending_df), sales_df.distinct())
