"""Helpers for running vectorized text processing in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starhouse
from starhouse.functions.names import quoted
from starhouse.sources import files
from starhouse.sources.scratch import new_scratch_path, unique_name

# Vectorized code needs dozens of bytes of memory per byte of text, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 20
# Bytes added to each text's length when sizing a slice, so that slices of empty texts are bounded too.
TEXT_OVERHEAD = 64
# Several copies of a batch are in memory at once across the executor and its Python worker, all off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

TextFunction = Callable[..., Mapping[str, Sequence]]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return col(quoted(name))


def utf8(name: str) -> Column:
    """Convert a text column to valid UTF-8 bytes. Nulls become empty and invalid sequences become U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit(""))).cast(
        "binary"
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``size`` bytes each. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + TEXT_OVERHEAD, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def with_text_fields(
    rows: DataFrame,
    text_column: str,
    func: TextFunction,
    output_ddl: str,
    *extra_columns: Column
) -> DataFrame:
    """Add the ``output_ddl`` columns that ``func`` computes from a list of UTF-8 texts, replacing any of the same name.

    Only the text and ``extra_columns`` are serialized to Python. ``func`` receives the latter as Arrow arrays.
    """
    schema = ddl_to_arrow_schema(output_ddl)

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [
            func(
                texts[row_slice].to_pylist(),
                *[array[row_slice] for array in extra_arrays]
            )
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    batch_udf = arrow_udf(process_batch, output_ddl).asNondeterministic()
    result_column = unique_name("result")
    with_result = rows.withColumn(
        result_column, batch_udf(utf8(text_column), *extra_columns)
    )
    return with_result.withColumns(
        {name: col(result_column)[name] for name in schema.names}
    ).drop(result_column)


def sample_distinct(rows: DataFrame, size: int, population: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``size`` out of about ``population`` distinct rows."""
    row_hash = xxhash64(*map(column, rows.columns))
    n_buckets = 1 << 48
    sampled = rows.where(
        pmod(row_hash, lit(n_buckets))
        < min(n_buckets, n_buckets * size // max(population, 1))
    )
    return sampled.distinct().orderBy(row_hash).limit(size)


def prepare_session(spark: SparkSession) -> None:
    """Make this library importable on the executors and set a small Arrow batch size unless one is configured."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute this library to the executors, for applications started without ``--py-files``."""
    package_dir = Path(starhouse.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    archive_path = new_scratch_path(spark, package_dir.name) + ".zip"
    files.create(spark, archive_path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, archive_path))
