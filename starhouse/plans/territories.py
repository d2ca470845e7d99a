"""Sales by territory as reported after each load, with existing sales reassigned on late-arriving dealer changes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct

from starhouse.model import MEASURES
from starhouse.operators.facts import sum_by
from starhouse.operators.joins import (
    SizedDataFrame,
    estimate_byte_size,
    checkpoint_for_join,
    lacking_key,
    lookup,
    sparse_semi_join,
    sparse_join,
)
from starhouse.operators.merge import union_all
from starhouse.operators.repeats import drop_exact_duplicates
from starhouse.operators.timeline import as_of_join
from starhouse.plans.dealers import absorb_changes
from starhouse.plans.loading import apply_batches
from starhouse.plans.upserts import (
    PARTITION_MASK_COLUMN,
    exchange,
    read_with_partition_mask,
    checkpoint_selected_rows,
)
from starhouse.session import run_concurrently
from starhouse.sources.scratch import checkpoint, checkpoint_measured
from starhouse.sources.warehouse import Release, Table, Warehouse

HISTORY = Table("silver", "reported_territory_history")
SALES_WITH_TERRITORY = Table("silver", "sales_with_territory")
REPORTS = Table("gold", "territory_sales_reports")

SALE_COLUMNS = ["sale_id", "dealer_id", "sale_date", *MEASURES]
GROUP_COLUMNS = ["sale_month", "territory"]
METRIC_COLUMNS = ["sale_count", *MEASURES, "moved_in_count"]
REPORT_SCHEMA = "batch_no int, sale_month date, territory string, " + ", ".join(
    f"{name} bigint" for name in METRIC_COLUMNS
)


def update_reports(warehouse: Warehouse, bronze: DataFrame, changes: DataFrame) -> None:
    """Load each new batch of both feeds and append a cumulative sales report. Earlier reports are immutable.

    A sale is assigned to its dealer's territory as of the end of the sale date. ``moved_in_count`` counts the sales
    that the previous report assigned to a different territory.
    """
    apply_batches(
        warehouse, REPORTS.name, _load_batch, bronze, changes, prepare=_prepare_sales
    )


def _prepare_sales(rows: DataFrame) -> DataFrame:
    return drop_exact_duplicates(rows.select(SALE_COLUMNS), ["sale_id"]).fillna(
        0, MEASURES
    )


def _load_batch(
    release: Release, batch_no: int, sales: DataFrame, changes: DataFrame
) -> None:
    """Load a batch, assigning territories only to its sales and to stored sales on or after a new change to their dealer."""
    update_history = partial(absorb_changes, release, HISTORY, changes, "territory")
    candidates, _ = run_concurrently(
        release.spark,
        [partial(_get_sales_to_assign, release, sales, changes), update_history],
    )
    territory_history = release.read(HISTORY).selectExpr(
        "dealer_id",
        "CAST(valid_from AS DATE) AS sale_date",
        "valid_from",
        "valid_to",
        "territory",
    )
    assigned_sales = as_of_join(
        candidates, territory_history, ["dealer_id"], "sale_date", ["sale_id"], "begun"
    ).selectExpr(
        *candidates.columns,
        "if(CAST(begun.valid_to AS DATE) <= sale_date, NULL, begun.territory) AS territory",
    )
    changed_sales = checkpoint_selected_rows(
        assigned_sales.where(
            ~struct(*SALE_COLUMNS, "territory").eqNullSafe(col("old"))
        ),
        ["sale_id"],
    )
    run_concurrently(
        release.spark,
        [
            partial(
                release.append,
                REPORTS,
                _build_report(release, batch_no, changed_sales.rows),
            ),
            partial(
                exchange,
                release,
                SALES_WITH_TERRITORY,
                changed_sales,
                changed_sales.rows.select(*SALE_COLUMNS, "territory"),
            ),
        ],
    )


def _get_sales_to_assign(
    release: Release, sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the latest version of each affected sale, with its stored row in the ``old`` column."""
    template_df = sales.withColumn("territory", lit(None).cast("string"))
    stored_sales = read_with_partition_mask(release, SALES_WITH_TERRITORY, template_df)
    old_struct = struct(*template_df.columns).alias("old")
    first_change_dates = checkpoint_for_join(
        changes.groupBy("dealer_id").agg(expr("CAST(min(changed_at) AS DATE) AS since"))
    )
    affected_sales = (
        lookup(stored_sales, first_change_dates, ["dealer_id"])
        .where("sale_date >= since")
        .drop("since")
    )
    matched_sales = (
        sparse_semi_join(stored_sales, sales, ["sale_id"])
        if release.layout(SALES_WITH_TERRITORY)
        else stored_sales
    )
    matched_sales, metrics = checkpoint_measured(
        matched_sales,
        rows=count("*"),
        size=estimate_byte_size(matched_sales),
        id_size=estimate_byte_size(matched_sales.select("sale_id")),
    )
    superseded = SizedDataFrame(
        matched_sales.select("sale_id", old_struct, PARTITION_MASK_COLUMN),
        metrics["rows"],
        metrics["size"],
    )
    superseded_ids = SizedDataFrame(
        matched_sales.select("sale_id"), metrics["rows"], metrics["id_size"]
    )
    join_old_rows = sparse_join(lookup, sales, superseded, ["sale_id"])
    drop_superseded = sparse_join(
        lacking_key, affected_sales, superseded_ids, ["sale_id"]
    )
    return checkpoint(
        join_old_rows(sales).union(
            drop_superseded(affected_sales).select(
                *SALE_COLUMNS, old_struct, PARTITION_MASK_COLUMN
            )
        )
    )


def _build_report(
    release: Release, batch_no: int, changed_sales: DataFrame
) -> DataFrame:
    """Build the report from the previous one by adding the changed sales and reversing their old values."""
    additions = changed_sales.selectExpr(
        "trunc(sale_date, 'month') AS sale_month",
        "territory",
        "1 AS sale_count",
        *MEASURES,
        "int(old IS NOT NULL AND NOT old.territory <=> territory) AS moved_in_count",
    )
    reversals = changed_sales.where("old IS NOT NULL").selectExpr(
        "trunc(old.sale_date, 'month') AS sale_month",
        "old.territory",
        "-1 AS sale_count",
        *[f"-old.{measure} AS {measure}" for measure in MEASURES],
    )
    report_parts = [additions, reversals]
    if (previous_batch_no := release.notes.get(REPORTS.name)) is not None:
        report_parts.append(
            release.read(REPORTS)
            .where(f"batch_no = {previous_batch_no}")
            .drop("moved_in_count")
        )
    totals = (
        sum_by(union_all(report_parts), GROUP_COLUMNS, METRIC_COLUMNS)
        .where("sale_count > 0")
        .fillna(0, ["moved_in_count"])
    )
    return totals.selectExpr(f"{batch_no} AS batch_no", "*")
