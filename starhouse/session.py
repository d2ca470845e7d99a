"""Spark session configuration, plus parallelism helpers that improve cluster utilization for small jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings only take effect at application startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Metrics observed during a write arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load reuses a few hundred generated classes in every batch; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the codegen stage ID from class names so identical classes from different plans are compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each stream has its own session. All sessions use the same JARs, so they can share generated classes too.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each sort and hash table starts by zeroing one memory page. This size still lets a task address 32 GiB.
    "spark.buffer.pageSize": "4m",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Values set by the cluster or spark-submit take precedence over these defaults.
SQL_DEFAULTS = {
    # Broadcasting a dimension of this size is much cheaper than shuffling the sales data for the join.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Spark renders the plan description on every adaptive (AQE) plan update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("starhouse").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_tuning_threshold(spark: SparkSession, name: str, default: int) -> int:
    """Read the size threshold ``spark.starhouse.<name>``. Thresholds affect plan selection but not results."""
    return int(spark.conf.get(f"spark.starhouse.{name}", str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for small inputs that will expand and must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores, ahead of per-row work that is much more expensive than the read.

    Scans with at least one partition per core are returned unchanged, so large inputs avoid the extra shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def running_ahead(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], at_once: int = 3
) -> Iterator[Iterator[T]]:
    """Run jobs on up to ``at_once`` background threads and yield an iterator of results in submission order.

    Exiting the context cancels pending jobs and waits for running jobs to finish.
    """
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        yield pool.map(
            lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs]
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in order, or raise the first failure."""
    jobs = list(jobs)
    with running_ahead(spark, jobs, at_once=max(len(jobs), 1)) as results:
        return list(results)
