"""Materialize intermediate results in the cluster's shared scratch directory so that they survive executor loss."""

import tempfile
import time
import uuid
from collections.abc import Callable
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starhouse.sources import files

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OBSERVATION_SECONDS = 60


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="starhouse-")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder()


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{unique_name(label)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch directory, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_and_free(rows: DataFrame) -> DataFrame:
    """Checkpoint the small result of large shuffles, and have Spark clean up the shuffle files immediately."""
    conf = rows.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP)
    # A DataFrame captures this setting on creation, so the session's value can be restored right afterwards.
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with_cleanup = rows.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP, original_value)
    return checkpoint(with_cleanup)


def checkpoint_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute global aggregates in the same pass."""
    return write_with_metrics(checkpoint, rows, **aggregates)


class IterationStore:
    """Parquet storage for an iterative algorithm in which each result derives from and replaces the previous one.

    A checkpoint retains Spark's size estimate, and every join multiplies estimates. After a dozen iterations the
    estimate has millions of digits and query planning hangs. Reading from files resets it to the actual size.
    """

    def __init__(self):
        self._latest: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame and read it back, deleting the previous iteration's output."""
        spark = rows.sparkSession
        path = new_scratch_path(rows.sparkSession, "pass")
        rows.write.parquet(path)
        previous_path, self._latest = self._latest, path
        if previous_path:
            files.remove(spark, previous_path)
        return spark.read.schema(rows.schema).parquet(path)


def save_iteration(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint_measured``, but write and retain Parquet files, for loops that reread every iteration."""
    return write_with_metrics(IterationStore().save, rows, **aggregates)


def write_with_metrics(
    write: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the rows with ``write``, which returns the written data, and observe global aggregates in the same pass.

    Metrics arrive as a listener event, which is dropped if the queue is full. On timeout, the written data is
    aggregated instead.
    """
    metric_cols = [expr.alias(name) for name, expr in aggregates.items()]
    observation = Observation()
    written = write(rows.observe(observation, *metric_cols))
    metrics_future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if metrics_future.isCompleted():
            return written, observation.get
        time.sleep(0.002)
    return written, written.agg(*metric_cols).first().asDict()
