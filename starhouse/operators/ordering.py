"""Global row numbers, running totals and medians that avoid moving the table to a single partition.

Rows are range-partitioned into slices of similar size. Each slice is processed independently and then offset by
the total of the preceding slices, which requires only one aggregate value per slice.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit, log1p, signum

from starhouse.operators.joins import checkpoint_for_join, filled, lookup
from starhouse.session import get_tuning_threshold
from starhouse.sources.scratch import checkpoint_measured

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1
WIDE_DECIMAL_TYPE = "decimal(38,0)"
# Resolution of the median histogram: values within one bin differ by about 0.4%.
BINS_PER_LOG_UNIT = 256
# Sorting this many rows in one task takes about a second, roughly the cost of range-partitioning them.
HOT_KEY_ROWS = 250_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    return get_tuning_threshold(spark, "hotKeyRows", HOT_KEY_ROWS)


def range_partition(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition and sort the rows by ``order``, returning the result and the number of slices.

    Adds the partition id as ``SLICE_COLUMN`` and the row index within it as ``POSITION_COLUMN``, both zero-based.
    Spark samples to choose the range boundaries, so the result is checkpointed to keep them stable across passes.
    Rows that tie on ``order`` cannot be split across partitions, so it should uniquely identify a row.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.selectExpr(
        "*",
        f"spark_partition_id() AS {SLICE_COLUMN}",
        f"monotonically_increasing_id() & {ROW_INDEX_MASK} AS {POSITION_COLUMN}",
    )
    partitioned_df, metrics = checkpoint_measured(indexed_df, last=F.max(SLICE_COLUMN))
    return partitioned_df, (metrics["last"] or 0) + 1


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    counted: int | None = None,
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start``, determined by ``order`` regardless of partitioning.

    ``counted`` is the row count, if known. At or below the hot key threshold, the rows are numbered in a single
    partition, which avoids sampling, shuffling and checkpointing.
    """
    if counted is not None and counted <= get_hot_key_threshold(rows.sparkSession):
        row_index = expr(f"monotonically_increasing_id() & {ROW_INDEX_MASK}")
        return (
            rows.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn(name, row_index + start)
        )
    partitioned_df, num_slices = range_partition(rows, order)
    row_number = (
        _compute_slice_offset(partitioned_df, num_slices, lit(1), "bigint")
        + col(POSITION_COLUMN)
        + start
    )
    return partitioned_df.withColumn(name, row_number).drop(
        SLICE_COLUMN, POSITION_COLUMN
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running total of each integer amount, including the current row, in a column named after its keyword.

    The totals are decimals because a sum over the whole table can overflow a bigint.
    """
    partitioned_df, num_slices = range_partition(rows, order)
    cumulative_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_running_total(amount: Column) -> Column:
        amount = coalesce(amount, lit(0)).cast(WIDE_DECIMAL_TYPE)
        return _compute_slice_offset(
            partitioned_df, num_slices, amount, WIDE_DECIMAL_TYPE
        ) + F.sum(amount).over(cumulative_window)

    return partitioned_df.withColumns(
        {name: compute_running_total(amount) for name, amount in amounts.items()}
    ).drop(SLICE_COLUMN, POSITION_COLUMN)


def compute_lower_medians(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the exact ``median`` and ``row_count`` of each key's finite values.

    For an even count, the median is the lower of the two middle values.

    Spark's exact percentile collects all values of a key in one task. This instead locates the median's rank in
    a histogram bin, then in a slice of that bin, and finally at a single value. The input is scanned twice, and
    only the values in the median bins are sorted.
    """

    def filter_to_median_bucket(
        candidates: DataFrame, median_buckets: DataFrame, bucket_column: str
    ) -> DataFrame:
        return filled(
            lookup(
                candidates, median_buckets, [*keys, bucket_column], match_nulls=True
            ),
            ["wanted"],
        )

    histogram_bin = floor(
        signum(value_column) * log1p(F.abs(value_column)) * BINS_PER_LOG_UNIT
    )
    binned_df = rows.where(F.abs(value_column) < math.inf).select(
        *keys, value_column, histogram_bin.alias("_bin")
    )
    bin_counts = (
        binned_df.groupBy(*keys, "_bin")
        .agg(count("*").alias("held"))
        .withColumn("row_count", F.sum("held").over(Window.partitionBy(*keys)))
        .withColumn("wanted", expr("(row_count + 1) div 2"))
    )
    median_bin_df = filter_to_median_bucket(
        binned_df,
        checkpoint_for_join(_find_bucket_for_rank(bin_counts, keys, "_bin")),
        "_bin",
    )

    group_columns = [*keys, "row_count", "wanted"]
    value_counts, _ = range_partition(
        median_bin_df.groupBy(*group_columns, value_column).agg(
            count("*").alias("held")
        ),
        [*keys, value_column],
    )
    slice_counts = value_counts.groupBy(*group_columns, SLICE_COLUMN).agg(
        F.sum("held").alias("held")
    )
    median_slice_df = filter_to_median_bucket(
        value_counts.drop("row_count", "wanted"),
        _find_bucket_for_rank(slice_counts, keys, SLICE_COLUMN),
        SLICE_COLUMN,
    )
    return _find_bucket_for_rank(median_slice_df, keys, POSITION_COLUMN).select(
        *keys, col(value_column).alias("median"), "row_count"
    )


def _find_bucket_for_rank(
    buckets: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the bucket containing each key's target rank, with the rank made relative to that bucket.

    ``held`` is the bucket's row count and ``wanted`` is the target rank.
    """
    preceding_count = F.sum("held").over(
        Window.partitionBy(*keys).orderBy(order)
    ) - col("held")
    return (
        buckets.withColumn("wanted", col("wanted") - preceding_count)
        .where("wanted BETWEEN 1 AND held")
        .drop("held")
    )


def _compute_slice_offset(
    partitioned_df: DataFrame, num_slices: int, amount: Column, data_type: str
) -> Column:
    slice_totals = (
        dict(partitioned_df.groupBy(SLICE_COLUMN).agg(F.sum(amount)).collect())
        if num_slices > 1
        else {}
    )
    offsets = accumulate(
        (int(slice_totals.get(slice_id, 0)) for slice_id in range(num_slices - 1)),
        initial=0,
    )
    return expr(
        f"CAST(array({', '.join(map(str, offsets))}) AS ARRAY<{data_type}>)[{SLICE_COLUMN}]"
    )
