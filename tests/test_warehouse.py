from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starhouse.operators.merge import DuplicateKeyError
from starhouse.plans.loading import apply_once
from starhouse.plans.maintenance import consolidate
from starhouse.plans.upserts import upsert_table
from starhouse.sources import files, scratch
from starhouse.sources.catalog import ExternalTable, TableNameConflictError
from starhouse.sources.warehouse import (
    ConcurrentWriteError,
    NotLoadedError,
    Table,
    Warehouse,
)
from tests.support import assert_same_rows, to_multiset

NUMBERS = Table("gold", "numbers")
OTHER = Table("silver", "other")
ZERO_RETENTION = timedelta(0)


def replace_table(warehouse, table, rows):
    with warehouse.release() as release:
        release.replace(table, rows)


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    replace_table(warehouse, NUMBERS, spark.range(2))
    with pytest.raises(PySparkException), warehouse.release() as release:
        release.replace(OTHER, spark.range(5))
        release.replace(
            NUMBERS,
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
        )
    for instance in (warehouse, warehouse.reopened()):
        assert_same_rows(instance.read(NUMBERS), [(0,), (1,)])
        assert not instance.exists(OTHER)


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    replace_table(warehouse, NUMBERS, spark.range(2))
    replace_table(
        warehouse, NUMBERS, warehouse.read(NUMBERS).selectExpr("id + 10 AS id")
    )
    assert_same_rows(
        spark.sql(f"SELECT * FROM {warehouse.name(NUMBERS)}"), [(10,), (11,)]
    )


def test_tables_are_external_and_reregistered_after_catalog_loss(spark, warehouse):
    replace_table(warehouse, NUMBERS, spark.range(2))
    assert spark.catalog.getTable(warehouse.name(NUMBERS)).tableType == "EXTERNAL"
    spark.sql(f"DROP TABLE {warehouse.name(NUMBERS)}")
    assert warehouse.reopened().read(NUMBERS).count() == 2


def test_next_run_recovers_from_crash_between_publish_and_catalog_update(
    spark, warehouse, monkeypatch
):
    replace_table(warehouse, NUMBERS, spark.range(2))
    with monkeypatch.context() as patched:
        patched.setattr(ExternalTable, "repoint", lambda *_: None)
        replace_table(warehouse, NUMBERS, spark.range(7))
    assert warehouse.read(NUMBERS).count() == 2
    assert warehouse.reopened().read(NUMBERS).count() == 7


def test_next_release_recovers_from_catalog_error(spark, warehouse, monkeypatch):
    def append_row(row_id):
        with warehouse.release() as release:
            release.append(OTHER, spark.range(row_id, row_id + 1))

    def raise_connection_error(*_):
        raise ConnectionError("the catalog does not answer")

    append_row(0)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(ExternalTable, "repoint", raise_connection_error)
        append_row(1)
    append_row(2)
    assert_same_rows(warehouse.read(OTHER), spark.range(3))


def test_restore_fails_when_snapshot_files_are_missing(spark, warehouse, monkeypatch):
    for row_count in (1, 2):
        replace_table(warehouse, NUMBERS, spark.range(row_count))
    monkeypatch.setattr(files, "exists", lambda *_: False)
    with pytest.raises(NotLoadedError, match="removed"), warehouse.release() as release:
        release.restore(NUMBERS, warehouse.snapshot(1))
    assert warehouse.read(NUMBERS).count() == 2


def test_concurrent_writer_fails_instead_of_overwriting(spark, warehouse):
    concurrent_writer = warehouse.reopened()
    replace_table(warehouse, NUMBERS, spark.range(2))
    with pytest.raises(FileExistsError):
        replace_table(concurrent_writer, OTHER, spark.range(3))
    assert not warehouse.reopened().exists(OTHER)


def test_concurrent_jobs_preserve_each_others_tables_and_metadata(spark, warehouse):
    with warehouse.release() as slow_release:
        slow_release.replace(NUMBERS, spark.range(2))
        slow_release.notes["slow"] = 1
        apply_once(
            warehouse, "quick", 5, lambda release: release.append(OTHER, spark.range(3))
        )
    reopened = warehouse.reopened()
    assert (reopened.read(NUMBERS).count(), reopened.read(OTHER).count()) == (2, 3)
    assert reopened.current.notes == {"slow": 1, "quick": 5}


def test_release_fails_on_concurrent_write_to_same_table(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.release() as slow_release:
        slow_release.append(OTHER, spark.range(2))
        replace_table(warehouse, OTHER, spark.range(3))
    assert warehouse.reopened().read(OTHER).count() == 3


def test_draft_is_not_visible_until_included_in_release(spark, warehouse):
    draft = warehouse.draft()
    draft.replace(OTHER, spark.range(3))
    replace_table(warehouse, OTHER, spark.range(1))
    assert warehouse.reopened().read(OTHER).count() == 1
    with warehouse.release() as release:
        release.include(draft)
    assert warehouse.read(OTHER).count() == 3


def test_draft_cannot_be_published_before_its_parent(spark, warehouse):
    parent_draft = warehouse.draft()
    parent_draft.append(OTHER, spark.range(1))
    child_draft = warehouse.draft(after=parent_draft)
    child_draft.append(OTHER, spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(child_draft)
    for draft in (parent_draft, child_draft):
        warehouse.publish(draft)
    assert_same_rows(warehouse.read(OTHER), spark.range(2))


def test_compaction_preserves_rows_and_allows_further_appends(spark, warehouse):
    def append_row(row_id):
        with warehouse.release() as release:
            release.append(OTHER, spark.range(row_id, row_id + 1))

    for row_id in range(3):
        append_row(row_id)
    consolidate(warehouse, OTHER)
    assert len(warehouse.read(OTHER).inputFiles()) == 1
    append_row(3)
    assert_same_rows(warehouse.read(OTHER), spark.range(4))


def test_rejects_table_name_owned_by_another_warehouse(spark, warehouse, tmp_path):
    replace_table(warehouse, NUMBERS, spark.range(2))
    with pytest.raises(TableNameConflictError):
        replace_table(
            Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.schema_prefix),
            NUMBERS,
            spark.range(3),
        )
    assert warehouse.read(NUMBERS).count() == 2


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "Ann's 100% data"), scratch.unique_name("test") + "_"
    )
    for row_count in (1, 2):
        replace_table(warehouse, NUMBERS, spark.range(row_count))
        with warehouse.release() as release:
            release.append(OTHER, spark.range(row_count))
    assert (warehouse.read(NUMBERS).count(), warehouse.read(OTHER).count()) == (2, 3)


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    for rows in (spark.range(1), spark.range(1, 2).selectExpr("'x' AS note", "id")):
        with warehouse.release() as release:
            release.append(OTHER, rows)
    with pytest.raises(TypeError), warehouse.release() as release:
        release.append(OTHER, spark.range(1).selectExpr("'text' AS id"))
    assert_same_rows(warehouse.read(OTHER), [(0, None), (1, "x")])


def test_upsert_rejects_duplicate_keys_and_leaves_table_unchanged(spark, warehouse):
    replace_table(
        warehouse, NUMBERS, spark.createDataFrame([(1, "old")], "id int, note string")
    )
    with pytest.raises(DuplicateKeyError), warehouse.release() as release:
        upsert_table(
            release,
            NUMBERS,
            spark.createDataFrame([(1, "a"), (1, "b")], "id int, note string"),
            ["id"],
        )
    assert_same_rows(warehouse.reopened().read(NUMBERS), [(1, "old")])


def test_upsert_rewrites_only_folders_with_changed_rows(spark, warehouse):
    def upsert(start, stop, note):
        with warehouse.release() as release:
            upsert_table(
                release,
                NUMBERS,
                spark.range(start, stop).selectExpr("id", f"'{note}' AS note"),
                ["id"],
            )
        return list(warehouse.current.layouts[NUMBERS.key].folders)

    (low_ids_folder,) = upsert(0, 500, "old")
    retained_folder, high_ids_folder = upsert(490, 1000, "old")
    assert retained_folder == low_ids_folder and upsert(0, 1000, "old") == [
        low_ids_folder,
        high_ids_folder,
    ]
    folders_after = upsert(700, 702, "marked")
    assert low_ids_folder in folders_after and high_ids_folder not in folders_after
    assert warehouse.read(NUMBERS).count() == 1000
    assert_same_rows(
        warehouse.read(NUMBERS).where("note = 'marked'").select("id"), [(700,), (701,)]
    )
    assert set(warehouse.expired_folders(1, ZERO_RETENTION)) - set(
        warehouse.expired_folders(2, ZERO_RETENTION)
    ) == {high_ids_folder}


def test_publish_updates_catalog_table_atomically(spark, warehouse, monkeypatch):
    def upsert(rows):
        with warehouse.release() as release:
            upsert_table(release, NUMBERS, rows, ["id"])

    def spy_sql(session, statement):
        observed_states.append(to_multiset(spark.table(warehouse.name(NUMBERS))))
        return original_sql(session, statement)

    for start in (0, 3, 6):
        upsert(spark.range(start, start + 3).selectExpr("id", "'old' AS note"))
    old_rows = to_multiset(warehouse.read(NUMBERS))
    new_df = spark.range(10).selectExpr("id", "'new' AS note")
    observed_states = []
    original_sql = SparkSession.sql
    monkeypatch.setattr(SparkSession, "sql", spy_sql)
    upsert(new_df)
    assert observed_states == [old_rows]
    assert_same_rows(spark.table(warehouse.name(NUMBERS)), new_df)


def test_auto_compaction_limits_folder_count_across_appends(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starhouse.sources.warehouse.FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for row_id in range(27):
        with warehouse.release() as release:
            release.append(OTHER, spark.range(row_id, row_id + 1, numPartitions=1))
        folder_counts.append(len(warehouse.current.layouts[OTHER.key].folders))
    assert (max(folder_counts), folder_counts[-1]) == (6, 1)
    assert_same_rows(warehouse.reopened().read(OTHER), spark.range(27))


def test_metrics_are_recomputed_from_checkpoint_when_observation_times_out(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "OBSERVATION_SECONDS", 0)
    assert scratch.checkpoint_measured(
        spark.range(5), rows=count("*"), top=F.max("id")
    )[1] == {"rows": 5, "top": 4}


def test_apply_once_skips_already_applied_batches(spark, warehouse):
    for batch_id in (0, 0, 1, 0, 1):
        apply_once(
            warehouse.reopened(),
            "job",
            batch_id,
            lambda release: release.append(OTHER, spark.range(1)),
        )
    assert warehouse.reopened().read(OTHER).count() == 2


def test_expired_folders_are_listed_but_not_removed(spark, warehouse):
    replace_table(warehouse, NUMBERS, spark.range(1))
    old_location = warehouse.location(NUMBERS)
    replace_table(warehouse, NUMBERS, spark.range(2))
    assert warehouse.expired_folders(keep=2, grace=ZERO_RETENTION) == []
    assert warehouse.expired_folders(keep=1, grace=timedelta(hours=1)) == []
    assert warehouse.expired_folders(keep=1, grace=ZERO_RETENTION) == [old_location]
    assert Path(old_location.removeprefix("file:")).exists()


def make_fake_session(master, options):
    return SimpleNamespace(
        conf=options,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_root_uses_configured_checkpoint_dir_on_cluster():
    assert (
        scratch.get_scratch_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_session("yarn", {}))
    assert Path(scratch.get_scratch_root(make_fake_session("local[2]", {}))).is_dir()


def test_iteration_store_deletes_previous_iteration_only_after_successful_write(spark):
    store = scratch.IterationStore()
    first_df = store.save(spark.range(3))
    first_dir = Path(first_df.inputFiles()[0].removeprefix("file:")).parent
    with pytest.raises(PySparkException):
        store.save(
            first_df.selectExpr("if(id < 2, id, raise_error('disk full')) AS id")
        )
    assert_same_rows(store.save(first_df.where("id > 0")), [(1,), (2,)])
    assert not first_dir.exists()
