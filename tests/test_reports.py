"""Test reports and ledgers on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from starhouse.model import DEALER
from starhouse.operators import history
from starhouse.operators.quality import build_integrity_report
from starhouse.plans import ledger, reports, territories
from starhouse.sources import feeds
from tests.sales import change, make_changes_df, january_timestamp, sale, make_sales_df
from tests.support import assert_same_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_facts_and_dealers(spark, facts):
    dealers = [(f"D{key}", None, key) for key in range(1, 6)] + [
        ("D1", None, 9),
        (None, None, 8),
    ]
    return (
        spark.createDataFrame(facts, "dim_dealer_id bigint, revenue bigint"),
        spark.createDataFrame(dealers, feeds.SCHEMAS["stored_dim_dealer"]),
    )


@pytest.mark.parametrize(
    ("revenues", "classes"), [((80, 15, 3, 2), "ABCC"), ((79, 15, 4, 2), "AABC")]
)
def test_abc_class_changes_when_preceding_revenue_share_reaches_80_or_95_percent(
    spark, revenues, classes
):
    facts = [
        (1, revenues[0] - 30),
        (9, 30),
        *zip((2, 3, 4), revenues[1:]),
        (5, -7),
        (8, 1000),
        (None, 1000),
    ]
    result_df = reports.classify_dealers_abc(
        *make_facts_and_dealers(spark, facts)
    ).select("dealer_id", "revenue_rank", "abc_class")
    assert_same_rows(
        result_df,
        [(f"D{rank}", rank, abc_class) for rank, abc_class in enumerate(classes, 1)],
    )


def test_integrity_report_counts_each_violation_type(spark):
    fact_df, dealers_df = make_facts_and_dealers(
        spark, [(1, 0), (1, 0), (1, 0), (2, 0), (None, 0), (None, 0), (77, 0)]
    )
    assert_same_rows(
        build_integrity_report(fact_df, {DEALER: dealers_df}).drop("subject"),
        [
            ("null_business_key", 1),
            ("duplicate_business_key", 1),
            ("unused_member", 5),
            ("null_foreign_key", 2),
            ("orphan_foreign_key", 1),
            ("duplicate_grain", 3),
        ],
    )


def test_month_end_count_includes_version_expiring_at_start_of_next_month(spark):
    midnight = datetime(2024, 2, 1)
    versions = [
        (1, "D1", None, "North", january_timestamp(10), midnight, False),
        (2, "D1", None, "South", midnight, None, True),
        (
            3,
            "D2",
            None,
            "North",
            january_timestamp(10),
            datetime(2024, 1, 31, 23, 59, 59, 999_999),
            False,
        ),
        (4, "D3", None, None, january_timestamp(31), None, True),
    ]
    history_df = spark.createDataFrame(versions, feeds.SCHEMAS["stored_dealer_history"])
    assert_same_rows(
        history.count_members_at_month_end(
            history_df, "dealer_id", "territory", JANUARY, FEBRUARY
        ),
        [
            (date(2024, 1, 31), "North", 1, 1),
            (date(2024, 1, 31), None, 1, 1),
            (date(2024, 2, 29), "South", 1, 1),
            (date(2024, 2, 29), None, 1, 0),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(spark):
    rows = [
        sale(1, revenue=999),
        sale(1, batch_no=2),
        sale(2, source_system=None, dealer_id=None, revenue=7),
    ]
    cube_df = (
        reports.cube(make_sales_df(spark, rows))
        .where("rollup_level IN (0, 1, 7)")
        .drop("units_sold", "revperunit")
    )
    assert_same_rows(
        cube_df,
        [
            (0, 2024, "Ara", "web", 1, 1, 100),
            (0, 2024, "Ara", None, 1, 0, 7),
            (1, 2024, "Ara", None, 2, 1, 107),
            (7, None, None, None, 2, 1, 107),
        ],
    )


def test_running_revenue_uses_28_day_window_and_resets_year_to_date(spark):
    days = [date(2023, 12, 4), date(2023, 12, 5), JANUARY]
    rows = [
        sale(sale_id, sale_date=day, revenue=10**sale_id)
        for sale_id, day in enumerate(days)
    ]
    result_df = reports.compute_running_revenue(make_sales_df(spark, rows)).drop(
        "dealer_id", "sale_date"
    )
    assert_same_rows(result_df, [(1, 1, 1), (10, 11, 11), (100, 110, 100)])


def test_missing_month_is_zero_filled_and_growth_from_zero_is_null(spark):
    result_df = reports.compute_monthly_growth(
        make_sales_df(spark, [sale(1), sale(2, sale_date=MARCH)])
    )
    assert_same_rows(
        result_df.select("revenue", "month_growth"),
        [(100, None), (0, -1.0), (100, None)],
    )


def test_revenue_bridge_effects_sum_to_revenue_change_and_truncate_toward_zero(spark):
    model_sales = [
        (2023, "A-1", 1000, 3),
        (2023, "A-2", 400, 4),
        (2024, "A-1", 900, 2),
        (2024, "A-3", 50, 3),
    ]
    model_sales.append((2021, "A-1", 9, 9))
    rows = [
        sale(
            sale_id,
            sale_date=date(year, 6, 1),
            model_id=model,
            revenue=revenue,
            units_sold=units,
        )
        for sale_id, (year, model, revenue, units) in enumerate(model_sales)
    ]
    assert_same_rows(
        reports.revenue_bridge(make_sales_df(spark, rows)),
        [
            (2024, "A-1", "A", 1000, 3, 900, 2, -285, -48, 233, 0),
            (2024, "A-2", "A", 400, 4, 0, 0, 0, 0, 0, -400),
            (2024, "A-3", "A", 0, 0, 50, 3, 0, 0, 0, 50),
        ],
    )


def test_ledger_books_entries_after_14_day_cutoff_to_next_open_month(spark, warehouse):
    rows = [
        *[sale(1, ingested_at=datetime(2024, 2, 14, 23))] * 2,
        sale(2, ingested_at=datetime(2024, 2, 15), revenue=None),
        sale(1, batch_no=2, ingested_at=datetime(2024, 3, 20), revenue=90),
        sale(
            2,
            batch_no=2,
            ingested_at=datetime(2024, 3, 20),
            revenue=None,
            dealername="Only renamed",
        ),
    ]
    for _ in range(2):
        ledger.book_sales(warehouse, make_sales_df(spark, rows))
    assert_same_rows(
        warehouse.read(ledger.LEDGER).select(
            "sale_id", "entry_kind", "booked_month", "revenue"
        ),
        [(1, "sale", JANUARY, 100), (2, "sale", FEBRUARY, 0)]
        + [(1, "reversal", MARCH, -100), (1, "correction", MARCH, 90)],
    )


def test_late_change_reassigns_loaded_sales_without_altering_earlier_reports(
    spark, warehouse
):
    sales_df = make_sales_df(
        spark,
        [
            sale(day, sale_date=january_timestamp(day).date(), revenue=day)
            for day in (1, 4, 5, 20)
        ],
    )
    changes = [change(1, 2), change(2, 10), change(3, 5, batch_no=2, territory="South")]
    changes.append(change(4, 15, batch_no=3, change_type="delete"))
    for _ in range(2):
        territories.update_reports(warehouse, sales_df, make_changes_df(spark, changes))
    assert_same_rows(
        warehouse.read(territories.REPORTS).select(
            "batch_no", "territory", "revenue", "moved_in_count"
        ),
        [(1, None, 1, 0), (1, "North", 29, 0)]
        + [(2, None, 1, 0), (2, "North", 24, 0), (2, "South", 5, 1)]
        + [(3, None, 21, 1), (3, "North", 4, 0), (3, "South", 5, 0)],
    )
