"""Load the star schema with data quality checks that keep invalid rows and abnormally priced sales out of gold."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from starhouse.model import MEASURES
from starhouse.operators.facts import sum_by
from starhouse.operators.joins import checkpoint_for_join, lookup
from starhouse.operators.ordering import WIDE_DECIMAL_TYPE
from starhouse.operators.repeats import collapse_duplicate_keys
from starhouse.plans import silver, star
from starhouse.plans.loading import apply_batches
from starhouse.plans.upserts import exchange, find_matching_rows
from starhouse.session import run_concurrently
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Release, Table, Warehouse

SCREENED_SALES = Table("silver", "screened_sales")
QUARANTINE = Table("audit", "screening_quarantine")
DEALER_TOTALS = Table("silver", "screened_dealer_totals")

ABNORMAL_PRICE_FACTOR = 4


def load_screened(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Deduplicate each new batch, validate it against previous batches, and load passing rows into the star schema.

    Rows that fail a rule are quarantined as ``invalid``. All of a dealer's valid rows in a batch are quarantined as
    ``held`` if their revenue per unit is over four times, or under a quarter of, that of the dealer's valid rows in
    all previous batches.
    """
    apply_batches(
        warehouse,
        SCREENED_SALES.name,
        _screen_batch,
        bronze,
        prepare=_with_failure_reasons,
    )
    star.load_new_batches(
        warehouse, warehouse.read_or_empty(SCREENED_SALES, bronze.schema)
    )


def _with_failure_reasons(rows: DataFrame) -> DataFrame:
    deduplicated = collapse_duplicate_keys(
        rows, ["sale_id"], lambda candidates: candidates.distinct()
    )
    return deduplicated.withColumn("reasons", silver.get_failed_rules())


def _screen_batch(release: Release, batch_no: int, rows: DataFrame) -> None:
    decimal_measures = {
        measure: col(measure).cast(WIDE_DECIMAL_TYPE) for measure in MEASURES
    }
    batch_totals = checkpoint(
        sum_by(
            rows.where("reasons = ''").withColumns(decimal_measures),
            ["dealer_id"],
            MEASURES,
        )
    )
    stored_totals = find_matching_rows(
        release, DEALER_TOTALS, batch_totals, ["dealer_id"]
    )
    current = batch_totals.select("dealer_id", struct(*MEASURES).alias("now"))
    baseline = stored_totals.rows.select("dealer_id", struct(*MEASURES).alias("before"))
    outliers = (
        lookup(current, baseline, ["dealer_id"])
        .where(_is_price_outlier())
        .selectExpr("dealer_id", "'held' AS outcome")
    )

    flagged = lookup(rows, checkpoint_for_join(outliers), ["dealer_id"])
    flagged = flagged.withColumn(
        "outcome", expr("if(reasons = '', outcome, 'invalid')")
    )
    reasons = expr("if(outcome = 'held', 'abnormal_price', reasons)")
    quarantined = flagged.where("outcome IS NOT NULL").withColumn("reasons", reasons)
    updated_totals = sum_by(
        stored_totals.rows.union(batch_totals), ["dealer_id"], MEASURES
    )
    run_concurrently(
        release.spark,
        [
            partial(
                release.append,
                SCREENED_SALES,
                flagged.where("outcome IS NULL").drop("reasons", "outcome"),
            ),
            partial(release.append, QUARANTINE, quarantined),
            partial(exchange, release, DEALER_TOTALS, stored_totals, updated_totals),
        ],
    )


def _is_price_outlier() -> Column:
    """Flag abnormal unit prices, ignoring returns. Cross-multiply so that a price exactly at the threshold passes."""
    current = expr("now.revenue * before.units_sold")
    baseline = expr("before.revenue * now.units_sold")
    has_prices = expr(
        "now.revenue > 0 AND now.units_sold > 0 AND before.revenue > 0 AND before.units_sold > 0"
    )
    return has_prices & (
        (current > baseline * ABNORMAL_PRICE_FACTOR)
        | (current * ABNORMAL_PRICE_FACTOR < baseline)
    )
