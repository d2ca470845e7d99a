"""Maintain the star schema and dealer name history from out-of-order streams."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, count, lit
from pyspark.sql.streaming import StreamingQuery

from starhouse.model import DIMENSIONS, FACT_COLUMNS, GRAIN, MEASURES, with_unit_price
from starhouse.operators.dimensions import Dimension, extract_members
from starhouse.operators.facts import sum_by, aggregate_to_grain, with_mapped_keys
from starhouse.operators.joins import checkpoint_for_join, prefilter_by_keys
from starhouse.operators.merge import union_all
from starhouse.operators.repeats import repartition_bounded
from starhouse.plans import dealers, silver, star
from starhouse.plans.upserts import exchange, find_matching_rows
from starhouse.session import run_concurrently
from starhouse.sources.scratch import checkpoint_measured
from starhouse.sources.warehouse import Release, Table, Warehouse
from starhouse.streaming.running import UNTIL_CAUGHT_UP, Trigger, start_warehouse_sink

NAME_HISTORY = Table("silver", "dealer_name_history")
LATE_STREAMED_SALES = Table("audit", "sales_streamed_after_their_load")


def keep_star(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Upsert the dimensions and then the fact table for each micro-batch. Batch loads may alternate with the stream.

    A source batch may span micro-batches and arrive out of order, so silver state tables track the batch number of
    each streamed member and grain: a higher batch replaces it, the same one adds to it and a lower one is ignored.
    Batches up to the last fully loaded one are closed, and their late rows go to an audit table.
    """
    return start_warehouse_sink(
        silver.enrich(sales).writeStream,
        warehouse,
        "star_stream",
        upsert_delivery,
        trigger,
    )


def upsert_delivery(release: Release, sales: DataFrame) -> None:
    """Upsert one micro-batch, re-aggregating earlier data only for the affected keys."""
    if (last_batch := release.notes.get(star.LAST_BATCH_KEY)) is not None:
        late_sales, sales = sales.where(f"batch_no <= {last_batch}"), sales.where(
            f"(batch_no <= {last_batch}) IS NOT TRUE"
        )
        if not late_sales.isEmpty():
            release.append(LATE_STREAMED_SALES, late_sales)

    latest_members = run_concurrently(
        release.spark,
        [partial(_get_latest_members, release, sales, dim) for dim in DIMENSIONS],
    )
    keyed_sales = with_mapped_keys(
        sales, star.upsert_dimensions(release, dict(zip(DIMENSIONS, latest_members)))
    )
    incoming, metrics = checkpoint_measured(
        sum_by(keyed_sales, [*GRAIN, "batch_no"], MEASURES), rows=count("*")
    )
    sums = _union_with_previous_sums(release, incoming, metrics["rows"])
    fact_rows = with_unit_price(
        aggregate_to_grain(sums, GRAIN, MEASURES, version="batch_no")
    )
    run_concurrently(
        release.spark,
        [
            partial(star.merge_fact, release, fact_rows.select(FACT_COLUMNS)),
            partial(release.append, star.STREAMED_GRAINS, incoming),
        ],
    )
    # The stream will not redeliver these rows, so rolling back an earlier load must not remove them.
    release.notes.update({star.PRE_LOAD_RELEASE_KEY: None, star.FACT_PENDING_KEY: None})


def _union_with_previous_sums(
    release: Release, incoming: DataFrame, row_count: int
) -> DataFrame:
    """Union the micro-batch's sums with previous sums for the same grain keys, partitioned by grain."""
    if not release.layout(star.STREAMED_GRAINS):
        return repartition_bounded(incoming, GRAIN, row_count)
    existing = prefilter_by_keys(
        release.read(star.STREAMED_GRAINS), incoming, GRAIN, row_count
    )
    # Each grain key has few rows per micro-batch, so there is no skew and the filter and sum can share a shuffle.
    sums = repartition_bounded(
        union_all([existing, incoming.withColumn("_delivered", lit(True))]),
        GRAIN,
        row_count,
    )
    is_affected = bool_or("_delivered").over(Window.partitionBy(*GRAIN))
    return (
        sums.withColumn("_delivered", is_affected)
        .where("_delivered")
        .drop("_delivered")
    )


def _get_latest_members(
    release: Release, sales: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the micro-batch's dimension members, each with the attributes from its highest streamed batch."""
    if dimension not in star.STREAMED_MEMBERS:
        return extract_members(sales, dimension)
    table = star.STREAMED_MEMBERS[dimension]
    key_cols = [dimension.key]
    versioned_dim = replace(dimension, attributes=("batch_no", *dimension.attributes))
    incoming = checkpoint_for_join(extract_members(sales, versioned_dim))
    existing = find_matching_rows(release, table, incoming, key_cols)
    return exchange(
        release,
        table,
        existing,
        extract_members(existing.rows.union(incoming), versioned_dim),
    ).drop("batch_no")


def keep_dealer_names(
    warehouse: Warehouse, changes: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain the SCD Type 2 history of dealer names, correcting versions affected by late-arriving changes."""

    def process_batch(release: Release, rows: DataFrame) -> None:
        dealers.absorb_changes(release, NAME_HISTORY, rows, "dealername")

    return start_warehouse_sink(
        changes.writeStream, warehouse, NAME_HISTORY.name, process_batch, trigger
    )
