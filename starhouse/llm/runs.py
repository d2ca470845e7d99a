"""Resumable corpus pipelines that checkpoint each stage's output, so an interrupted run skips completed stages."""

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, lit, octet_length, xxhash64

from starhouse.llm import corpus
from starhouse.operators.joins import lacking_key
from starhouse.operators.merge import union_all
from starhouse.sources import editions, files

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLES = ("documents", "benchmark")
INPUTS_MARKER = "_INPUTS"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    out_dir: str,
    **settings: object,
) -> dict[str, DataFrame]:
    """Write each stage's output to ``<out_dir>/<name>`` and return the input documents and stage outputs by name.

    A stage's directory is published only once it is complete, and stages with existing output are skipped. Nothing
    is overwritten or deleted: ``FileExistsError`` is raised if ``out_dir`` contains anything other than a run with
    the same stages, ``settings`` and input files.
    """
    out_dir = files.qualify_path(spark, out_dir)
    inputs = {table: corpus.read(spark, corpus_dir, table) for table in INPUT_TABLES}
    _init_or_validate_output_dir(
        spark,
        out_dir,
        repr(
            [
                *map(_fingerprint_files, inputs.values()),
                *(name for name, _ in stages),
                settings,
            ]
        ),
    )
    docs = inputs["documents"]
    results = {"documents": docs}
    for name, stage in stages:
        stage_dir = f"{out_dir}/{name}"
        if files.exists(spark, f"{stage_dir}/{editions.VERSION_MARKER}"):
            log.info("%s is already finished", name)
        else:
            with editions.new_edition(spark, stage_dir) as temp_dir:
                stage(spark, docs, corpus_dir).write.parquet(temp_dir)
            log.info("%s is finished", name)
        docs = results[name] = spark.read.parquet(stage_dir)
    return results


def summarize_stage_sizes(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stage's row count and text size, in order. ``text_bytes`` is null if there is no text column."""

    def summarize_stage(step: int, name: str, df: DataFrame) -> DataFrame:
        text_bytes = (
            coalesce(F.sum(octet_length("text")), lit(0))
            if "text" in df.columns
            else lit(None)
        )
        counts = df.agg(
            count("*").alias("rows"), text_bytes.cast("long").alias("text_bytes")
        )
        return counts.select(lit(step).alias("step"), lit(name).alias("stage"), "*")

    return union_all(
        summarize_stage(step, *result) for step, result in enumerate(results.items())
    ).orderBy("step")


def find_dropped_ids(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dropped ``doc_id`` with the ``stage`` that removed its last row. Null is treated as an id."""
    stage_ids = [
        (name, df.select("doc_id").distinct())
        for name, df in results.items()
        if "text" in df.columns
    ]
    return union_all(
        lacking_key(input_ids, output_ids, ["doc_id"], match_nulls=True).withColumn(
            "stage", lit(name)
        )
        for (_, input_ids), (name, output_ids) in pairwise(stage_ids)
    )


def _fingerprint_files(table: DataFrame) -> str:
    """Hash a table's file metadata to detect added, removed or rewritten files. No data columns are read."""
    file_metadata = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return str(file_metadata.agg(bit_xor(xxhash64(*file_metadata.columns))).first()[0])


def _init_or_validate_output_dir(
    spark: SparkSession, out_dir: str, run_signature: str
) -> None:
    marker_path = f"{out_dir}/{INPUTS_MARKER}"
    if not files.list_names(spark, out_dir):
        files.create_text(spark, marker_path, run_signature)
    elif (
        not files.exists(spark, marker_path)
        or files.read_text(spark, marker_path) != run_signature
    ):
        raise FileExistsError(
            f"{out_dir} holds something other than a run on these inputs; choose a new folder"
        )
