"""An append-only sales ledger in which closed months are immutable."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from starhouse.model import MEASURES
from starhouse.operators.joins import lookup
from starhouse.operators.repeats import drop_exact_duplicates
from starhouse.plans.loading import apply_batches
from starhouse.plans.upserts import (
    exchange,
    read_candidate_rows,
    checkpoint_selected_rows,
)
from starhouse.session import run_concurrently
from starhouse.sources.warehouse import Release, Table, Warehouse

LEDGER = Table("gold", "sales_ledger")
# The currently booked values of each sale, stored so that they can be reversed later.
BOOKED_SALES = Table("silver", "booked_sales")

DETAIL_COLUMNS = ["branch_id", "dealer_id", "model_id", "sale_date"]
LEDGER_SCHEMA = (
    "sale_id bigint, batch_no int, entry_kind string, branch_id string, dealer_id string, model_id string,"
    " sale_date date, booked_month date, revenue bigint, units_sold bigint"
)


def book_sales(warehouse: Warehouse, bronze: DataFrame, open_days: int = 14) -> None:
    """Book each new batch: a new sale as a ``sale``, a changed one as a ``reversal`` and a ``correction``.

    A month stays open for ``open_days`` after its last day. An entry is posted to the month of the sale if that
    month was still open at ingestion time, and otherwise to the earliest month open at that time.
    """
    apply_batches(
        warehouse,
        LEDGER.name,
        partial(_post_ledger_entries, open_days),
        bronze,
        prepare=_deduplicate_versions,
    )


def _deduplicate_versions(rows: DataFrame) -> DataFrame:
    versions = rows.select(
        "sale_id", struct(*DETAIL_COLUMNS, *MEASURES).alias("new"), "ingested_at"
    )
    return drop_exact_duplicates(versions, ["sale_id"])


def _post_ledger_entries(
    open_days: int, release: Release, batch_no: int, versions: DataFrame
) -> None:
    booked_columns = ["sale_id", "new AS booked"]
    existing = read_candidate_rows(
        release, BOOKED_SALES, versions.selectExpr(*booked_columns), ["sale_id"]
    )
    changes = checkpoint_selected_rows(
        lookup(versions, existing, ["sale_id"]).where("NOT new <=> booked"), ["sale_id"]
    )

    entries_expr = expr(
        "inline(if(booked IS NULL, array(('sale' AS entry_kind, new AS entry, 1 AS sign)),"
        " array(('reversal' AS entry_kind, booked AS entry, -1 AS sign),"
        " ('correction' AS entry_kind, new AS entry, 1 AS sign))))"
    )
    ledger_entries = changes.rows.select(
        "sale_id", "ingested_at", entries_expr
    ).selectExpr(
        "sale_id",
        f"{batch_no} AS batch_no",
        "entry_kind",
        *[f"entry.{name}" for name in DETAIL_COLUMNS],
        f"trunc(greatest(entry.sale_date, CAST(ingested_at AS DATE) - {open_days:d}), 'month') AS booked_month",
        *[f"sign * coalesce(entry.{measure}, 0) AS {measure}" for measure in MEASURES],
    )
    run_concurrently(
        release.spark,
        [
            partial(release.append, LEDGER, ledger_entries),
            partial(
                exchange,
                release,
                BOOKED_SALES,
                changes,
                changes.rows.selectExpr(*booked_columns),
            ),
        ],
    )
