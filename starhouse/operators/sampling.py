"""Deterministic, size-limited previews and samples for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from starhouse.operators.joins import lookup
from starhouse.session import get_shuffle_partitions


def preview(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order``, numbered in ``row_no``."""
    # Every partition emits its own top rows, so coalesce a scan of many files to about one task per core.
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(rows.sparkSession),
    )
    top_rows = rows.coalesce(num_partitions).orderBy(*order).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def top_n_per_group(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows with their rank. Spark applies the limit per task before shuffling."""
    ranked_df = rows.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(*group_columns).orderBy(*order)),
    )
    return ranked_df.where(col(rank_column) <= limit)


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    id_columns: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct rows per stratum, adding the exact stratum size as ``stratum_rows``.

    Rows with the same ``id_columns`` are duplicates. The rows with the lowest hashes of those columns are selected,
    so the sample is independent of row order and file layout.
    """
    dedup_columns = list(dict.fromkeys([*strata, *id_columns]))
    stratum_sizes = (
        rows.select(dedup_columns)
        .distinct()
        .groupBy(*strata)
        .agg(count("*").alias("stratum_rows"))
    )
    id_hash = xxhash64(*id_columns, lit(seed))
    sampled_df = top_n_per_group(
        rows.dropDuplicates(dedup_columns),
        strata,
        [id_hash, *id_columns],
        size,
        "_draw",
    ).drop("_draw")
    return lookup(sampled_df, stratum_sizes, strata, match_nulls=True)
