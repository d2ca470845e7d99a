"""Builders for synthetic sales and dealer change records."""

from datetime import date, datetime

from starhouse.sources import feeds


def sale(sale_id, batch_no=1, **overrides) -> dict:
    return {
        "sale_id": sale_id,
        "branch_id": "B1",
        "dealer_id": "D1",
        "model_id": "Ara-M1",
        "date_id": "T1",
        "branchname": "North",
        "dealername": "Acme",
        "revenue": 100,
        "units_sold": 1,
        "sale_date": date(2024, 1, 1),
        "source_system": "web",
        "batch_no": batch_no,
        "ingested_at": datetime(2024, 1, 2, batch_no),
        **overrides,
    }


def change(change_id, day, batch_no=1, **overrides) -> dict:
    return {
        "change_id": change_id,
        "dealer_id": "D1",
        "change_type": "update",
        "dealername": "Acme",
        "territory": "North",
        "parent_dealer_id": None,
        "changed_at": january_timestamp(day),
        "batch_no": batch_no,
        "ingested_at": datetime(2024, 2, batch_no),
        **overrides,
    }


def january_timestamp(day: int) -> datetime:
    return datetime(2024, 1, day)


def make_sales_df(spark, rows):
    return spark.createDataFrame(rows, feeds.SCHEMAS["bronze_sales"]).coalesce(2)


def make_changes_df(spark, rows):
    return spark.createDataFrame(rows, feeds.SCHEMAS["dealer_changes"]).coalesce(2)
