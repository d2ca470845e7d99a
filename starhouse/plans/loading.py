"""Shared helpers for incremental jobs: process batches in order, exactly once."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.operators.merge import union_all
from starhouse.session import running_ahead
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def list_batch_numbers(*feeds: DataFrame, after: int | None = None) -> list[int]:
    """Return the feeds' distinct batch numbers in ascending order. Only one row per batch is collected."""
    batch_numbers = union_all(feed.select("batch_no") for feed in feeds)
    if after is not None:
        batch_numbers = batch_numbers.where(col("batch_no") > after)
    return sorted(row.batch_no for row in batch_numbers.distinct().collect())


def filter_batch(feed: DataFrame, batch_no: int) -> DataFrame:
    """Filter a feed to one batch. Predicate pushdown lets the scan skip the row groups of other batches."""
    return feed.where(f"batch_no = {batch_no:d}")


def apply_once(
    warehouse: Warehouse,
    job_name: str,
    step_no: int,
    step: Callable[..., object],
    *inputs: object,
) -> bool:
    """Call ``step(release, *inputs)`` as step ``step_no`` of a job. Return False if the job has already reached it.

    Progress is committed atomically with the step's tables, so a rerun can neither skip nor repeat the step.
    """
    last_applied = warehouse.current.notes.get(job_name)
    if last_applied is not None and step_no <= last_applied:
        log.info("%s: step %d is already applied", job_name, step_no)
        return False
    with warehouse.release() as release:
        step(release, *inputs)
        release.notes[job_name] = step_no
    log.info("%s: applied step %d", job_name, step_no)
    return True


def apply_batches(
    warehouse: Warehouse,
    job_name: str,
    step: Callable[..., object],
    *feeds: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``step(release, batch_no, *batches)`` for each unprocessed batch, passing one DataFrame per feed.

    ``prepare`` preprocesses the first feed's batch, e.g. to deduplicate it, and must not depend on table state.
    Upcoming batches are prepared and checkpointed while the current one is applied.
    """

    def load_inputs(batch_no: int) -> list[DataFrame]:
        first, *others = (filter_batch(feed, batch_no) for feed in feeds)
        return [checkpoint(prepare(first)) if prepare else first, *others]

    batch_numbers = list_batch_numbers(
        *feeds, after=warehouse.current.notes.get(job_name)
    )
    with running_ahead(
        warehouse.spark, [partial(load_inputs, batch_no) for batch_no in batch_numbers]
    ) as prefetched:
        for batch_no, batches in zip(batch_numbers, prefetched):
            apply_once(warehouse, job_name, batch_no, step, batch_no, *batches)
