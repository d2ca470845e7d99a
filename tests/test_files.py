"""Tests that exports and compaction preserve rows on a write/read round trip."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from starhouse.operators.joins import filled, lacking_key
from starhouse.plans import maintenance, publishing
from starhouse.sources import common_model, csv_files, editions, feeds, files
from starhouse.sources.partitioned import PartitionedTable
from starhouse.sources.scratch import unique_name
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.sales import sale, make_sales_df
from tests.support import assert_same_rows, to_multiset


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Generate strings from characters that commonly break CSV parsers.
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        " ",
        "\x85",
        "\U0001f697",
        "a",
        "null",
    ]
    rng = random.Random(7)
    texts = [
        None,
        "",
        '""',
        *tokens,
        *["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(1500)],
    ]
    rows = [
        (text, rng.choice(texts), rng.choice([None, 0.1, 1e-300, float("inf")]))
        for text in texts
    ]
    rows += [(None, None, None), ("", "", None), ("x" * 100_000, None, float("nan"))]
    df = spark.createDataFrame(rows, "first string, second string, number double")
    csv_files.write_export(df, str(tmp_path / "export"))
    assert_same_rows(
        csv_files.read_export(spark, str(tmp_path / "export"), df.schema), rows
    )


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    export_path = tmp_path / "export"

    def export(num_rows, fail=False):
        with editions.new_edition(spark, str(export_path)) as output_dir:
            spark.range(num_rows, numPartitions=1).write.parquet(output_dir)
            if fail:
                raise OSError("stopped")

    def count_exported_rows():
        assert len(list(export_path.rglob("*.parquet"))) == 1
        return spark.read.parquet(str(export_path), recursiveFileLookup=True).count()

    export(1)
    with pytest.raises(OSError):
        export(2, fail=True)
    assert count_exported_rows() == 1
    export(3)
    assert count_exported_rows() == 3


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError), editions.new_edition(spark, str(tmp_path)):
        pass


def test_common_model_entities_have_unique_keys_and_referential_integrity(
    spark, tmp_path
):
    tables = make_edge_case_tables(seed=4)
    data_dir = write_tables(tmp_path, tables)
    model_dir = str(tmp_path / "model")
    bronze_df, changes_df = (
        feeds.read(spark, data_dir, name) for name in ("bronze_sales", "dealer_changes")
    )
    publishing.export_common_model(bronze_df, changes_df, model_dir)
    entities = common_model.read_folder(spark, model_dir)

    latest_sales = {
        row[0]: row for row in sorted(tables["bronze_sales"], key=lambda row: row[11])
    }
    assert_same_rows(
        entities["Sale"].select("saleId", "amountCents"),
        [(row[0], row[7]) for row in latest_sales.values()],
    )
    for entity_df in entities.values():
        keys = [row[0] for row in entity_df.collect()]
        assert keys and None not in keys and len(set(keys)) == len(keys)
    relationships = json.loads(Path(model_dir, common_model.MANIFEST).read_text())[
        "relationships"
    ]
    assert len(relationships) == 4
    for relationship in relationships:
        foreign_keys_df, primary_keys_df = (
            entities[relationship[f"{side}Entity"].split("/")[-1]]
            .select(relationship[f"{side}EntityAttribute"])
            .toDF("id")
            for side in ("from", "to")
        )
        assert lacking_key(
            filled(foreign_keys_df, ["id"]), primary_keys_df, ["id"]
        ).isEmpty()


@pytest.fixture
def scattered(spark, tmp_path):
    """Create a table with two fragmented partitions (one large, one small) and one single-file partition."""
    table = PartitionedTable(
        spark, unique_name("scattered"), str(tmp_path / "by_month"), "sale_month"
    )
    table.register(StructType.fromDDL("id bigint, sale_month string"))
    table.append(
        spark.range(7, numPartitions=1).selectExpr("id", "'2023-12' AS sale_month")
    )
    for start in range(0, 300, 50):
        batch_df = spark.range(start, start + 50)
        table.append(
            batch_df.selectExpr(
                "id", "if(id % 10 = 0, 'unknown', '2024-01') AS sale_month"
            )
        )
    return table


def test_compaction_fills_files_to_row_limit_and_skips_compacted_partitions(
    spark, scattered, at_scale
):
    rows_before = to_multiset(scattered.read().drop("data_file"))
    assert scattered.compact(rows_per_file=100) == ["2024-01", "unknown"]
    assert_same_rows(
        scattered.read().groupBy("sale_month", "data_file").count().drop("data_file"),
        [
            ("2023-12", 7),
            ("2024-01", 100),
            ("2024-01", 100),
            ("2024-01", 70),
            ("unknown", 30),
        ],
    )
    assert to_multiset(scattered.read().drop("data_file")) == rows_before
    assert scattered.compact(rows_per_file=100) == []

    scattered.append(spark.range(-1, 0).selectExpr("id", "'unknown' AS sale_month"))
    assert scattered.compact(rows_per_file=100) == ["unknown"]
    assert to_multiset(scattered.read().drop("data_file")) == rows_before + to_multiset(
        [(-1, "unknown")]
    )


def inject_move_failure(monkeypatch, target_prefix, for_good=False):
    """Fail the first move to `target_prefix`. With `for_good`, also fail all later moves to simulate a crash."""
    original_move, failed_targets = files.move, []

    def failing_move(spark, source, target):
        if for_good if failed_targets else target.startswith(target_prefix):
            failed_targets.append(target)
            raise OSError("stopped")
        original_move(spark, source, target)

    monkeypatch.setattr(files, "move", failing_move)


@pytest.mark.parametrize("for_good", [False, True], ids=["error", "death"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, scattered, monkeypatch, for_good
):
    rows_before = to_multiset(scattered.read().drop("data_file"))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        inject_move_failure(
            patcher, f"{scattered.location}/sale_month=unknown", for_good
        )
        scattered.compact()
    assert for_good or to_multiset(scattered.read().drop("data_file")) == rows_before
    assert scattered.compact() == []
    assert (
        to_multiset(scattered.read().drop("data_file"))
        == to_multiset(spark.read.parquet(scattered.location))
        == rows_before
    )
    assert len(list(Path(scattered.location).rglob("*.parquet"))) == 3


def test_partially_appended_batch_resumes_without_duplicates(
    spark, warehouse, monkeypatch
):
    bronze_df = make_sales_df(
        spark, [sale(1), sale(2, batch_no=2), sale(3, batch_no=2, sale_date=None)]
    )
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        inject_move_failure(
            patcher,
            f"{warehouse.root}/bronze/sales_by_month/sale_month=unknown",
            for_good=True,
        )
        maintenance.keep_sales_by_month(warehouse, bronze_df)
    table = maintenance.keep_sales_by_month(warehouse, bronze_df)
    assert_same_rows(spark.read.parquet(table.location).drop("sale_month"), bronze_df)


def test_rows_appended_after_compaction_are_recovered_after_catalog_loss(
    spark, scattered
):
    scattered.compact()
    late_df = spark.range(-1, 0).selectExpr("id", "'unknown' AS sale_month")
    scattered.append(late_df)
    rows_before = to_multiset(scattered.read())
    assert spark.read.parquet(scattered.location).count() == rows_before.total() == 308
    assert len(list(Path(scattered.location).rglob("*.parquet"))) == 4
    spark.sql(f"DROP TABLE {scattered.name}")
    scattered.register(late_df.schema)
    assert to_multiset(scattered.read()) == rows_before


def test_monthly_partition_append_is_idempotent(spark, warehouse):
    bronze_df = make_sales_df(
        spark, [sale(1), sale(2, batch_no=2), sale(3, batch_no=2, sale_date=None)]
    )
    for landed_df in (bronze_df.where("batch_no = 1"), bronze_df, bronze_df):
        table = maintenance.keep_sales_by_month(warehouse, landed_df)
    assert_same_rows(
        table.read().select("sale_id", "sale_month"),
        [(1, "2024-01"), (2, "2024-01"), (3, "unknown")],
    )
