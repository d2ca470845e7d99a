"""Gold tables updated incrementally from bronze, without rereading earlier batches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, trunc

from starhouse.model import BUSINESS_GRAIN, MEASURES, model_category, with_unit_price
from starhouse.operators.facts import sum_by
from starhouse.operators.joins import lookup
from starhouse.operators.merge import union_all
from starhouse.operators.repeats import drop_exact_duplicates
from starhouse.plans.loading import apply_batches
from starhouse.plans.upserts import (
    PARTITION_MASK_COLUMN,
    exchange,
    read_candidate_rows,
    checkpoint_selected_rows,
    find_matching_rows,
)
from starhouse.session import run_concurrently
from starhouse.sources.warehouse import Release, Table, Warehouse

SALES_BY_GRAIN = Table("gold", "sales_by_grain")
SALES_CHANGES = Table("gold", "sales_changes")
MONTHLY_SUMMARY = Table("gold", "monthly_category_sales")
SUMMARY_LEDGER = Table("silver", "monthly_category_ledger")

OLD_MEASURES = [f"old_{measure}" for measure in MEASURES]
SUMMARY_GROUPS = ["sale_month", "model_category"]
SUMMARY_AMOUNTS = ["sale_count", *MEASURES]


def keep_change_feed(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Upsert a fact table by business key and append each batch's inserts and updates to a change table."""
    apply_batches(
        warehouse,
        SALES_CHANGES.name,
        _upsert_and_publish_changes,
        bronze,
        prepare=_sum_to_grain,
    )


def _sum_to_grain(rows: DataFrame) -> DataFrame:
    return sum_by(rows, BUSINESS_GRAIN, MEASURES)


def _upsert_and_publish_changes(
    release: Release, batch_no: int, grains: DataFrame
) -> None:
    """Upsert one batch's aggregates by looking them up in the fact table, without re-aggregating existing rows."""
    existing = read_candidate_rows(release, SALES_BY_GRAIN, grains, BUSINESS_GRAIN)
    existing = existing.withColumnsRenamed(dict(zip(MEASURES, OLD_MEASURES)))
    is_changed = " OR ".join(f"NOT {measure} <=> old_{measure}" for measure in MEASURES)
    new_or_changed = lookup(grains, existing, BUSINESS_GRAIN, match_nulls=True).where(
        f"{PARTITION_MASK_COLUMN} IS NULL OR {is_changed}"
    )
    change_kind = (
        f"if({PARTITION_MASK_COLUMN} IS NULL, 'insert', 'update') AS change_kind"
    )
    columns = [
        f"{batch_no} AS batch_no",
        *BUSINESS_GRAIN,
        change_kind,
        *OLD_MEASURES,
        *MEASURES,
    ]
    changes = checkpoint_selected_rows(
        new_or_changed.selectExpr(*columns, PARTITION_MASK_COLUMN), BUSINESS_GRAIN
    )
    upsert_rows = changes.rows.select(grains.columns)
    run_concurrently(
        release.spark,
        [
            partial(release.append, SALES_CHANGES, changes.rows),
            partial(
                exchange,
                release,
                SALES_BY_GRAIN,
                changes,
                upsert_rows,
                match_nulls=True,
            ),
        ],
    )


def keep_monthly_summary(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Incrementally update sales totals per month and category, using the latest version of each sale."""
    apply_batches(
        warehouse,
        MONTHLY_SUMMARY.name,
        _refresh_summary,
        bronze,
        prepare=_build_ledger_entries,
    )


def _build_ledger_entries(rows: DataFrame) -> DataFrame:
    """Return each sale's contribution to the summary for one batch."""
    entries = rows.select(
        "sale_id",
        trunc("sale_date", "month").alias("sale_month"),
        model_category().alias("model_category"),
        lit(1).alias("sale_count"),
        *[coalesce(measure, lit(0)).alias(measure) for measure in MEASURES],
    )
    return drop_exact_duplicates(entries, ["sale_id"])


def _refresh_summary(release: Release, batch_no: int, entries: DataFrame) -> None:
    """Add one batch to the summary. Each sale's entry is stored in a ledger so that a correction can reverse it."""
    superseded = find_matching_rows(release, SUMMARY_LEDGER, entries, ["sale_id"])
    reversals = superseded.rows.selectExpr(
        *SUMMARY_GROUPS, *[f"-{amount} AS {amount}" for amount in SUMMARY_AMOUNTS]
    )
    combined = union_all(
        [release.read(MONTHLY_SUMMARY, like=entries), entries, reversals]
    )
    summary = with_unit_price(
        sum_by(combined, SUMMARY_GROUPS, SUMMARY_AMOUNTS).where("sale_count > 0")
    )
    run_concurrently(
        release.spark,
        [
            partial(release.replace, MONTHLY_SUMMARY, summary),
            partial(exchange, release, SUMMARY_LEDGER, superseded, entries),
        ],
    )
