from pathlib import Path

import pytest

from starhouse.model import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSION_TABLES,
    FACT_COLUMNS,
    FACT_SALES,
    GOLD_TABLES,
    MODEL,
    SILVER_SALES,
)
from starhouse.operators.quality import build_integrity_report
from starhouse.plans import maintenance, segments, silver, star
from starhouse.queries.inputs import bronze_sales, create_seeded_warehouse
from starhouse.sources.catalog import ExternalTable
from starhouse.sources.warehouse import Release
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.sales import change, make_changes_df, sale, make_sales_df
from tests.support import assert_same_rows, to_multiset

COLUMNS = "batch_no branch_id branchname dealer_id dealername model_id date_id revenue units_sold".split()
TWO_BATCHES = [
    (1, "B1", "North", "D1", "Acme", "Ara-M1", "T1", 100, 2),
    (1, "B1", "North", "D1", "Acme", "Ara-M1", "T1", 20, 1),
    (1, "B1", "North", "D2", None, "Ara-M2-X", "T1", 90, 4),
    (1, "B2", "South", "D3", "South", "Bex", "T2", 70, 0),
    (2, "B1", "Northgate", "D1", None, "Ara-M1", "T1", 150, 3),
    (2, "B3", "East", "D2", "Bolt", "Cyr-M9", "T3", 80, None),
    (2, "B3", "Eastside", "D4", "Core", "-M0", "T3", 60, 2),
    (2, "B1", "Northgate", None, None, "Ara-M1", "T3", 10, 1),
]
EXPECTED_AFTER_TWO_BATCHES = {
    DIMENSION_TABLES[BRANCH]: [
        ("B1", "Northgate", 1),
        ("B2", "South", 2),
        ("B3", "Eastside", 3),
    ],
    DIMENSION_TABLES[DEALER]: [
        ("D1", None, 1),
        ("D2", "Bolt", 2),
        ("D3", "South", 3),
        ("D4", "Core", 4),
    ],
    DIMENSION_TABLES[MODEL]: [
        ("Ara-M1", "Ara", 1),
        ("Ara-M2-X", "Ara", 2),
        ("Bex", "Bex", 3),
        ("-M0", "", 4),
        ("Cyr-M9", "Cyr", 5),
    ],
    DIMENSION_TABLES[DATE]: [("T1", 1), ("T2", 2), ("T3", 3)],
    FACT_SALES: [
        (150, 3, 50.0, 1, 1, 1, 1),
        (90, 4, 22.5, 1, 2, 1, 2),
        (70, 0, None, 2, 3, 2, 3),
        (80, None, None, 3, 2, 3, 5),
        (60, 2, 30.0, 3, 4, 3, 4),
        (10, 1, 10.0, 1, None, 3, 1),
    ],
}


@pytest.fixture(scope="module")
def bronze(spark, tmp_path_factory):
    rows = [
        sale(sale_id, **dict(zip(COLUMNS, row)))
        for sale_id, row in enumerate(TWO_BATCHES)
    ]
    return bronze_sales(
        spark,
        write_tables(tmp_path_factory.mktemp("two_batches"), {"bronze_sales": rows}),
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=2))


def gold(warehouse):
    return {table: to_multiset(warehouse.read(table)) for table in GOLD_TABLES}


def make_failing_writer(table):
    original_write = Release._write

    def failing_write(release, target_table, *args):
        if target_table == table:
            raise OSError("stopped")
        return original_write(release, target_table, *args)

    return failing_write


def test_loads_two_batches_and_replay_is_idempotent(warehouse, bronze):
    star.load_new_batches(warehouse, bronze)
    expected = {
        table: to_multiset(rows) for table, rows in EXPECTED_AFTER_TWO_BATCHES.items()
    }
    assert gold(warehouse) == expected
    star.load(warehouse, bronze, 2)
    assert gold(warehouse) == expected
    assert_same_rows(
        warehouse.read(star.LOAD_LOG),
        [(1, 4, 2, 3, 3, 2, 3, 280), (2, 4, 3, 4, 5, 3, 6, 460)],
    )


def test_bronze_requires_only_business_columns_and_ignores_column_case(
    spark, warehouse, tmp_path
):
    schema = (
        "Branch_ID string, BranchName string, Dealer_ID string, DealerName string, Model_ID string, Date_ID string,"
        " Revenue int, Units_Sold int"
    )
    for batch_no, flag in ((1, "0"), (2, "1")):
        bronze_dir = str(tmp_path / f"bronze{batch_no}")
        spark.createDataFrame(
            [row[1:] for row in TWO_BATCHES if row[0] == batch_no], schema
        ).write.parquet(bronze_dir)
        loaded = star.run(
            spark, bronze_dir, warehouse.root, flag, warehouse.schema_prefix
        )
    assert gold(loaded) == {
        table: to_multiset(rows) for table, rows in EXPECTED_AFTER_TWO_BATCHES.items()
    }
    assert_same_rows(
        loaded.read(star.LOAD_LOG).select("batch_no", "fact_rows"), [(1, 3), (2, 6)]
    )


def test_revenue_total_exceeding_bigint_is_logged_exactly(spark, warehouse):
    star.load(
        warehouse,
        make_sales_df(
            spark,
            [
                sale(sale_id, date_id=f"T{sale_id}", revenue=2**62)
                for sale_id in range(3)
            ],
        ),
    )
    assert_same_rows(
        warehouse.read(star.LOAD_LOG).select("fact_rows", "fact_revenue"),
        [(3, 3 * 2**62)],
    )


def test_load_resumes_with_same_surrogate_keys_after_fact_write_failure(
    warehouse, bronze, monkeypatch
):
    star.load(warehouse, bronze, 1)
    first_fact = to_multiset(warehouse.read(FACT_SALES))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Release, "_write", make_failing_writer(FACT_SALES))
        star.load_new_batches(warehouse, bronze)
    assert gold(warehouse) == {
        **{
            table: to_multiset(rows)
            for table, rows in EXPECTED_AFTER_TWO_BATCHES.items()
        },
        FACT_SALES: first_fact,
    }
    assert warehouse.read(star.LOAD_LOG).count() == 1

    resumed = warehouse.reopened()
    star.load_new_batches(resumed, bronze)
    assert gold(resumed) == {
        table: to_multiset(rows) for table, rows in EXPECTED_AFTER_TWO_BATCHES.items()
    }
    assert (
        resumed.current.number <= warehouse.current.number + 2
    ), "the finished batch was loaded again"

    star.rollback_last_load(resumed)
    assert to_multiset(resumed.read(FACT_SALES)) == first_fact
    assert resumed.read(DIMENSION_TABLES[BRANCH]).count() == 2


def test_staged_dimensions_stay_unpublished_when_earlier_fact_write_fails(
    warehouse, bronze, monkeypatch
):
    monkeypatch.setattr(Release, "_write", make_failing_writer(FACT_SALES))
    with pytest.raises(OSError):
        star.load_new_batches(warehouse, bronze)
    assert_same_rows(
        warehouse.reopened().read(DIMENSION_TABLES[BRANCH]),
        [("B1", "North", 1), ("B2", "South", 2)],
    )


def test_loads_roll_back_one_at_a_time_and_can_be_rerun(warehouse, bronze):
    star.load(warehouse, bronze, 1)
    after_first_load = gold(warehouse)
    star.load(warehouse, bronze, 2)
    star.rollback_last_load(warehouse)
    assert gold(warehouse.reopened()) == after_first_load

    star.rollback_last_load(warehouse)
    assert not any(map(warehouse.exists, GOLD_TABLES))
    with pytest.raises(LookupError):
        star.rollback_last_load(warehouse)
    star.load_new_batches(warehouse, bronze)
    assert_same_rows(warehouse.read(FACT_SALES), EXPECTED_AFTER_TWO_BATCHES[FACT_SALES])


def test_rollback_of_replayed_load_restores_state_before_first_attempt(
    warehouse, bronze
):
    star.load(warehouse, bronze, 1)
    after_first_load = gold(warehouse)
    for _ in range(2):
        star.load(warehouse, bronze, 2)
    star.rollback_last_load(warehouse)
    assert gold(warehouse) == after_first_load


def test_load_writes_only_changes_and_logs_without_reading_fact_table(
    spark, odd_dir, monkeypatch
):
    def list_data_files():
        return {
            table: set(spark.table(warehouse.name(table)).inputFiles())
            for table in GOLD_TABLES
        }

    def guarded_read(release, table, **options):
        assert table != FACT_SALES
        return original_read(release, table, **options)

    warehouse = create_seeded_warehouse(spark, odd_dir, *GOLD_TABLES)
    original_read = Release.read
    bronze_df = make_sales_df(
        spark,
        [
            sale(1, 1, date_id="one"),
            sale(1, 2, date_id="one"),
            sale(2, 2, date_id="two"),
        ],
    )
    seeded = list_data_files()
    star.load(warehouse, bronze_df, 1)
    before = list_data_files()
    monkeypatch.setattr(Release, "read", guarded_read)
    star.load(warehouse, bronze_df, 2)
    after = list_data_files()
    assert seeded[FACT_SALES] < before[FACT_SALES] and all(
        before[table] <= after[table] for table in GOLD_TABLES
    )
    assert [table for table in GOLD_TABLES if before[table] != after[table]] == [
        DIMENSION_TABLES[DATE],
        FACT_SALES,
    ]
    star.load(warehouse, bronze_df, 2)
    assert list_data_files() == after

    fact_df = spark.table(warehouse.name(FACT_SALES))
    assert fact_df.columns == FACT_COLUMNS
    log_df = (
        warehouse.read(star.LOAD_LOG)
        .where("batch_no = 2")
        .select("fact_rows", "fact_revenue")
    )
    assert_same_rows(log_df, fact_df.selectExpr("count(*)", "sum(revenue)"))


def test_silver_is_overwritten_at_fixed_path(spark, warehouse, bronze):
    silver_dir = Path(warehouse.root.removeprefix("file:"), "silver", "silver_sales")
    for load_fn in (silver.load, star.load, silver.load):
        load_fn(warehouse, bronze)
        assert len(list(silver_dir.rglob("*.parquet"))) == 1
        assert (
            spark.read.parquet(str(silver_dir)).count()
            == warehouse.read(SILVER_SALES).count()
            == len(TWO_BATCHES)
        )


def test_master_data_sync_upserts_dealers_and_skips_deleted_ones(
    spark, warehouse, bronze
):
    star.load(warehouse, bronze, 1)
    changes = [
        change(1, 1, dealername="Acme Ltd"),
        change(2, 1, dealer_id="D3", dealername="Renamed"),
        change(3, 2, dealer_id="D3", dealername=None, change_type="delete"),
        change(4, 1, dealer_id="D9", dealername="New"),
        change(5, 1, dealer_id="D8", change_type="delete"),
    ]
    maintenance.take_master_names(warehouse, make_changes_df(spark, changes))
    assert_same_rows(
        warehouse.read(DIMENSION_TABLES[DEALER]),
        [("D1", "Acme Ltd", 1), ("D2", None, 2), ("D3", "South", 3), ("D9", "New", 4)],
    )


def test_full_refresh_never_exposes_stale_fact_table_with_new_keys(
    spark, odd_dir, bronze, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, odd_dir, *GOLD_TABLES)
    before_refresh = gold(warehouse)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Release, "_write", make_failing_writer(FACT_SALES))
        star.full_refresh(warehouse, bronze)
    assert gold(warehouse.reopened()) == before_refresh

    fact_was_visible = []
    original_repoint = ExternalTable.repoint

    def spy_repoint(external_table, old, new):
        fact_was_visible.append(spark.catalog.tableExists(warehouse.name(FACT_SALES)))
        original_repoint(external_table, old, new)

    monkeypatch.setattr(ExternalTable, "repoint", spy_repoint)
    star.full_refresh(warehouse, bronze)
    assert fact_was_visible == [False] * 4
    assert warehouse.read(FACT_SALES).count() == 6


@pytest.mark.parametrize("flag", ["0", "1"])
def test_load_dimension_creates_missing_table_and_never_reuses_keys(
    spark, warehouse, flag
):
    for branch in ("B2", "B1"):
        silver_dir = silver.load(
            warehouse,
            make_sales_df(spark, [sale(1, branch_id=branch)]),
            with_checks=False,
        )
        star.load_dimension(warehouse, BRANCH, silver_dir, flag)
    assert_same_rows(
        warehouse.read(DIMENSION_TABLES[BRANCH]),
        [("B2", "North", 1), ("B1", "North", 2)],
    )


def test_silver_preserves_unknown_columns_and_reports_quality_checks(warehouse, bronze):
    for _ in range(2):
        silver.load(
            warehouse, bronze.selectExpr("*", "nullif(sale_id, 0) AS `trade.in`")
        )
    assert warehouse.read(SILVER_SALES).count() == len(TWO_BATCHES)
    null_counts = {
        name: count
        for name, count in warehouse.read(silver.NULL_PROFILE).first().asDict().items()
        if count
    }
    assert null_counts == {
        "dealer_id": 1,
        "dealername": 3,
        "units_sold": 1,
        "trade.in": 1,
        "revperunit": 2,
    }
    assert_same_rows(
        warehouse.read(silver.FINDINGS).select("sale_id", "finding"),
        [
            (2, "unnamed_dealer"),
            (3, "equal_names"),
            (4, "unnamed_dealer"),
            (7, "unnamed_dealer"),
        ],
    )


def test_later_loads_preserve_added_column(spark, warehouse, bronze):
    star.load(warehouse, bronze, 1)
    for _ in range(2):
        maintenance.add_dealer_territory(
            warehouse, make_changes_df(spark, [change(1, day=1)])
        )
    star.load(warehouse, bronze, 2)
    assert_same_rows(
        warehouse.read(DIMENSION_TABLES[DEALER]),
        [
            ("D1", None, 1, "North"),
            ("D2", "Bolt", 2, None),
            ("D3", "South", 3, None),
            ("D4", "Core", 4, None),
        ],
    )


def test_refreshing_added_column_preserves_other_columns(spark, warehouse, bronze):
    star.load(warehouse, bronze, 1)
    maintenance.add_dealer_territory(
        warehouse, make_changes_df(spark, [change(1, day=1)])
    )
    segments.add_dealer_segment(warehouse, make_sales_df(spark, [sale(1)]))
    maintenance.add_dealer_territory(
        warehouse, make_changes_df(spark, [change(2, day=2, territory="East")])
    )
    assert_same_rows(
        warehouse.read(DIMENSION_TABLES[DEALER]),
        [
            ("D1", "Acme", 1, "East", 1),
            ("D2", None, 2, None, None),
            ("D3", "South", 3, None, None),
        ],
    )


def test_repairs_and_backfills_are_idempotent(spark, odd_dir, at_scale):
    warehouse = create_seeded_warehouse(spark, odd_dir, *GOLD_TABLES)
    states = []
    for _ in range(2):
        maintenance.backfill_period(
            warehouse, bronze_sales(spark, odd_dir), "DT20230101", "DT20230331"
        )
        states.append(gold(warehouse))
    assert states[0] == states[1]

    assert (
        not maintenance.merge_duplicate_members(warehouse).where("was_moved").isEmpty()
    )
    assert maintenance.merge_duplicate_members(warehouse).where("was_moved").isEmpty()
    assert not maintenance.add_placeholder_members(warehouse).isEmpty()
    assert maintenance.add_placeholder_members(warehouse).isEmpty()


@pytest.mark.parametrize(
    "stop_at", [FACT_SALES, DIMENSION_TABLES[DEALER]], ids=["fact", "dimension"]
)
def test_interrupted_member_deduplication_creates_no_orphan_keys(
    spark, odd_dir, monkeypatch, stop_at
):
    def get_orphan_counts(target_warehouse):
        report_df = build_integrity_report(
            target_warehouse.read(FACT_SALES), star.read_dimensions(target_warehouse)
        )
        return to_multiset(report_df.where("check_name = 'orphan_foreign_key'"))

    warehouse = create_seeded_warehouse(spark, odd_dir, *GOLD_TABLES)
    before = get_orphan_counts(warehouse)
    monkeypatch.setattr(Release, "_write", make_failing_writer(stop_at))
    with pytest.raises(OSError):
        maintenance.merge_duplicate_members(warehouse)
    assert get_orphan_counts(warehouse.reopened()) == before
