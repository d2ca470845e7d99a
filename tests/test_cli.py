import pytest

from starhouse import cli
from starhouse.model import DEALER, DIMENSION_TABLES, FACT_SALES
from starhouse.plans.incremental import SALES_CHANGES
from starhouse.sources import feeds
from starhouse.streaming.sales import UNIQUE_SALES
from tests.odd_tables import write_tables
from tests.sales import sale, make_sales_df
from tests.support import assert_same_rows


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        {
            "bronze_sales": [
                sale(1),
                sale(2),
                sale(3, batch_no=2, date_id="T2", revenue=7),
            ]
        },
    )


@pytest.fixture
def run(spark, warehouse):
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]
    return lambda *args: cli.execute(
        spark, cli.build_parser().parse_args([*args, *warehouse_args])
    )


def revenues(warehouse):
    return sorted(
        row.revenue for row in warehouse.reopened().read(FACT_SALES).collect()
    )


def test_catch_up_inspect_export_and_undo(spark, run, warehouse, data_dir, tmp_path):
    run("catch-up", "--bronze", feeds.location(data_dir, "bronze_sales"))
    assert revenues(warehouse) == [7, 200]
    assert run("check").where("violations > 0").isEmpty()
    assert_same_rows(
        run("diff").where("rows_added > 0"),
        [("dim_date", 1, 1, 0), ("fact_sales", 1, 1, 0)],
    )
    run("export", "--out", str(tmp_path / "export"))
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 2
    run("undo")
    assert revenues(warehouse) == [200]


@pytest.mark.parametrize(("screen", "loaded"), [("rules", [200]), ("scores", [7, 200])])
def test_catch_up_applies_data_quality_screening(
    run, warehouse, data_dir, screen, loaded
):
    run(
        "catch-up",
        "--screen",
        screen,
        "--bronze",
        feeds.location(data_dir, "bronze_sales"),
    )
    assert revenues(warehouse) == loaded


def test_load_steps_run_as_separate_jobs(run, warehouse, data_dir):
    run("silver", "--bronze", feeds.location(data_dir, "bronze_sales"))
    for name in ("branch", "dealer", "model", "date"):
        run("dimension", name)
    run("fact")
    assert revenues(warehouse) == [7, 100, 100]


def test_adopt_dimension_preserves_surrogate_keys_and_source_files(
    spark, run, warehouse, data_dir, tmp_path
):
    existing = [("D1", "Old name", 40), ("D0", "Idle", 7)]
    path = str(tmp_path / "old_dealers")
    spark.createDataFrame(
        existing, "Dealer_ID string, DealerName string, Dim_Dealer_ID bigint"
    ).write.parquet(path)
    run("adopt", "dim_dealer", path)
    run("load", "--bronze", feeds.location(data_dir, "bronze_sales"))
    assert_same_rows(
        warehouse.reopened().read(DIMENSION_TABLES[DEALER]),
        [("D1", "Acme", 40), ("D0", "Idle", 7)],
    )
    assert_same_rows(spark.read.parquet(path), existing)


def test_query_writes_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "result")
    cli.execute(
        spark,
        cli.build_parser().parse_args(
            ["query", "split_token", "--data", data_dir, "--out", out]
        ),
    )
    assert_same_rows(spark.read.parquet(out), [("Ara-M1", "Ara")])


def test_change_feed_job_and_table_compaction(run, warehouse, data_dir):
    run("job", "change-feed", "--input", feeds.location(data_dir, "bronze_sales"))
    run("consolidate", SALES_CHANGES.key)
    assert_same_rows(
        warehouse.reopened().read(SALES_CHANGES).select("batch_no", "revenue"),
        [(1, 200), (2, 7)],
    )


def test_stream_stops_after_processing_available_data(spark, run, warehouse, tmp_path):
    make_sales_df(spark, [sale(1), sale(1)]).write.parquet(str(tmp_path / "landing"))
    run("stream", "drop-repeats", "--landing", str(tmp_path / "landing"))
    assert warehouse.reopened().read(UNIQUE_SALES).count() == 1


@pytest.mark.parametrize(
    ("command", "listed"),
    [("job", "ingest-csv"), ("stream", "quality"), ("query", "sales_cube")],
)
def test_help_describes_available_jobs(capsys, command, listed):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([command, "--help"])
    assert f"{listed}: " in capsys.readouterr().out
