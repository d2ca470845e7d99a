"""Read streams from a landing directory and write their micro-batches to the warehouse exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starhouse.plans.loading import apply_once
from starhouse.sources import files, scratch
from starhouse.sources.warehouse import Release, Warehouse

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to a job to keep it running.
UNTIL_CAUGHT_UP: Trigger = {"availableNow": True}

MAX_BYTES_PER_BATCH = 256 << 30
SMALL_STATE_PARTITIONS = 8


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory recursively. A large backlog is split across micro-batches.

    The stream uses a separate session with a copy of the configuration, so job-specific settings stay isolated.
    """
    stream_session = spark.newSession()
    inherited_conf = stream_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            stream_session.conf.set(name, value)
    reader = stream_session.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def start_parquet_sink(
    rows: DataFrame, folder: str, progress: str, trigger: Trigger
) -> StreamingQuery:
    """Append the stream to a Parquet directory. The file sink's commit log prevents duplicates on restart."""
    return rows.writeStream.trigger(**trigger).start(
        folder, "parquet", checkpointLocation=progress
    )


def start_warehouse_sink(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Release, DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Commit each micro-batch together with its batch ID in one release, making replays idempotent."""

    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        if not apply_once(warehouse, job_name, batch_id, process_batch, rows):
            # A stateful query must evaluate even a skipped micro-batch to keep its state store up to date.
            rows.write.format("noop").mode("overwrite").save()

    return (
        writer.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{warehouse.root}/_streams/{job_name}")
    )


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle partitions so that a stream with little state starts with few state stores.

    A stream copies its session's configuration on start. Pass the session created by ``read_landing_stream``.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(conf_key)
    spark.conf.set(conf_key, min(int(original_partitions), SMALL_STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)


def replay(
    table: DataFrame, start: Callable[[DataFrame], StreamingQuery], num_chunks: int = 3
) -> None:
    """Run a streaming job over a static table, for backfills or testing.

    Rows are split into chunks regardless of their batch or timestamp. The job starts once per chunk and stops
    when it has caught up, so every chunk after the first exercises a stream restart.
    """
    spark = table.sparkSession
    root = scratch.new_scratch_path(spark, "replay")
    chunked = table.withColumn("delivery", monotonically_increasing_id() % num_chunks)
    # These files are read once, so dictionary encoding would cost more than it saves.
    chunked.write.option("parquet.enable.dictionary", "false").parquet(
        f"{root}/waiting", partitionBy="delivery"
    )
    pending_dirs = [
        name
        for name in files.list_names(spark, f"{root}/waiting")
        if name.startswith("delivery=")
    ]
    if not pending_dirs:
        pending_dirs = ["empty"]
        table.write.parquet(f"{root}/waiting/empty")
    for index, name in enumerate(pending_dirs):
        files.move(spark, f"{root}/waiting/{name}", f"{root}/landing/{index}")
        start(
            read_landing_stream(spark, f"{root}/landing", table.schema)
        ).awaitTermination()
