"""Test loads with data quality screening and unified multi-feed loads on small synthetic datasets."""

from datetime import date

from starhouse.model import DEALER, DIMENSION_TABLES, GOLD_TABLES
from starhouse.plans import screening, star, unified
from starhouse.sources import feeds
from tests.sales import january_timestamp, sale, make_sales_df
from tests.support import assert_same_rows


def test_invalid_rows_and_abnormal_prices_are_quarantined(spark, warehouse):
    baseline = [sale(n, dealer_id=f"D{n}") for n in (1, 2, 3, 4)]
    prices = enumerate((400, 401, 25, 24), 1)
    second_batch = [
        sale(10 + n, 2, dealer_id=f"D{n}", dealername="New", revenue=price)
        for n, price in prices
    ]
    bronze = make_sales_df(
        spark,
        [*baseline, *baseline, *second_batch, sale(20, dealer_id="D9", units_sold=0)],
    )
    for _ in range(2):
        screening.load_screened(warehouse, bronze)
    assert_same_rows(
        warehouse.read(screening.QUARANTINE).select("sale_id", "outcome", "reasons"),
        [
            (12, "held", "abnormal_price"),
            (14, "held", "abnormal_price"),
            (20, "invalid", "zero_units"),
        ],
    )
    assert_same_rows(
        star.wide_sales(warehouse).select("dealer_id", "dealername", "revenue"),
        [
            ("D1", "New", 400),
            ("D2", "Acme", 100),
            ("D3", "New", 25),
            ("D4", "Acme", 100),
        ],
    )
    assert warehouse.read(DIMENSION_TABLES[DEALER]).count() == 4


def test_feed_revenue_reconciles_with_gold_and_quarantined_rows(spark, warehouse):
    message = '{"branch_id": "B1", "date_id": "T1", "dealer": {"id": "D1"}, "lines": [%s, %s]}'
    lines = (
        '{"model_id": "Ara-M1", "revenue": 3, "units_sold": 1}',
        '{"model_id": "Ara-M1", "revenue": 4}',
    )
    raw_feeds = {
        "legacy_sales": [
            (
                1,
                " b1",
                "d1",
                "Ara-M1",
                None,
                "01/01/2024",
                "50.00",
                "1",
                None,
                january_timestamp(9),
            ),
            (
                2,
                "B1",
                "D1",
                "Ara-M1",
                "Never loaded",
                "1999-01-01",
                "60.00",
                "1",
                None,
                january_timestamp(9),
            ),
        ],
        "landed_csv": [
            (1, "a.csv", "B1,D1,Ara-M1,T1,Northgate,,20,1", january_timestamp(8)),
            (2, "a.csv", "broken", january_timestamp(8)),
        ],
        "landed_json": [(1, message % lines, january_timestamp(8))],
    }
    feed_dfs = [
        spark.createDataFrame(rows, feeds.SCHEMAS[name]).coalesce(1)
        for name, rows in raw_feeds.items()
    ]
    current_sales = [sale(1), sale(2, date_id="T2", sale_date=date(2024, 1, 2))]

    def run_load(rows):
        unified.load_star(warehouse, make_sales_df(spark, rows), *feed_dfs)
        return [warehouse.current.layouts[table.key] for table in GOLD_TABLES]

    assert run_load(current_sales) == run_load(current_sales)
    assert_same_rows(
        warehouse.read(unified.FEED_BALANCE),
        [
            ("current", 200, 200, 0),
            ("legacy", 11_000, 5000, 6000),
            ("csv", 20, 20, 0),
            ("json", 7, 3, 4),
        ],
    )
    assert_same_rows(
        warehouse.read(unified.INCOMPLETE_SALES).select(
            "origin", "sale_date", "reasons"
        ),
        [
            ("legacy", date(1999, 1, 1), "missing_date_id"),
            ("json", date(2024, 1, 1), "missing_units_sold"),
        ],
    )
    run_load([*current_sales, sale(2, batch_no=2)])
    facts = star.wide_sales(warehouse).select(
        "date_id", "branchname", "dealername", "revenue"
    )
    assert_same_rows(facts, [("T1", "Northgate", "Acme", 5223)])
