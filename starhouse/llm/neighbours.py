"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A router, fitted on a bounded sample, assigns each row to one partition and routes each query to its most probable
partitions, where the candidates are ranked by exact distance. Rows and queries are cogrouped in blocks of bounded
size, so an oversized or frequently probed partition is spread across many tasks.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from starhouse.llm.router import DISTANCE_BATCH_ROWS, Router, fit_router
from starhouse.llm.tasks import ddl_to_arrow_schema, column, sample_distinct
from starhouse.session import get_shuffle_partitions
from starhouse.sources.scratch import checkpoint

BLOCK_ROWS = 4096
MIN_SAMPLE_PER_PARTITION = 32
# Well above the relative rounding error of squared distances computed with a matrix product.
ROUNDING_MARGIN = 1e-10
BLOCK_PAIR_KEYS = ["part", "row_block", "query_block"]
CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, probe int"


@dataclass(frozen=True)
class Index:
    """The router, all valid rows (``vec_id``, ``vector``) with their ``part``, and the row count per partition."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray


class Calibration(NamedTuple):
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    partitions: int | None = None,
    sample_size: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Index:
    """Fit the router on at most ``sample_size`` distinct vectors and assign each row to a partition.

    The number of partitions defaults to half the square root of the row count, capped by what the sample supports.

    Rows are dropped if their id is null, or their vector is null, empty, all zero, contains a null or non-finite
    component, or does not have the most common length. Duplicate rows are all indexed. Other columns are ignored, and
    an empty table produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    length_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dimensions, row_count = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.where(size("vector") == dimensions)
    sample = _to_matrix(
        sample_distinct(valid_df.select("vector"), sample_size, row_count).toArrow()[
            "vector"
        ],
        dimensions,
    )
    router = fit_router(
        sample,
        partitions
        or min(math.isqrt(row_count) // 2, len(sample) // MIN_SAMPLE_PER_PARTITION),
    )
    salt = xxhash64(monotonically_increasing_id())
    indexed_df = checkpoint(
        valid_df.withColumns({"part": _predict_partitions(router, 1)[0], "salt": salt})
    )
    return Index(router, indexed_df, _count_rows_per_partition(indexed_df, router))


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    probes: int,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest rows in its ``probes`` most probable partitions.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision distance between the
    original vectors. Ties are broken by the smaller id, and rows with the query's own id are excluded.

    The probe count is increased if the probed partitions could contain fewer than ``k`` other rows. Probing every
    partition is a brute-force search. Queries are validated like indexed rows and deduplicated by id, keeping the
    smallest vector. The result is empty if there are no queries or candidates.
    """
    valid_queries = _prepare_queries(index, queries, id_column, vector_column)
    return _search_index(index, valid_queries, k, probes, block_rows).drop("probe")


def calibrate_probes(
    index: Index,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    trial_queries: int = 300,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Calibration:
    """Find the fewest probes that reach ``target_recall`` against brute force, on at most ``trial_queries`` queries."""
    sampled_queries = (
        _prepare_queries(index, queries, id_column, vector_column)
        .orderBy(xxhash64("query_id"))
        .limit(trial_queries)
    )
    ground_truth = _search_index(
        index, sampled_queries, k, index.router.partitions, BLOCK_ROWS
    )
    cumulative_hits = np.cumsum(
        _count_rows_per_partition(
            ground_truth.select(col("probe").alias("part")), index.router
        )
    )
    recalls = (
        cumulative_hits / cumulative_hits[-1] if cumulative_hits[-1] else np.ones(1)
    )
    probes = min(int(np.searchsorted(recalls, target_recall)) + 1, len(recalls))
    return Calibration(probes, float(recalls[probes - 1]))


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        column(id_column).cast("long").alias("vec_id"),
        column(vector_column).alias("vector"),
    )
    # NaN sorts above infinity, so the min and max are enough to detect non-finite components and all-zero vectors.
    min_value = array_min("vector")
    max_value = array_max("vector")
    has_no_nulls = size(array_compact("vector")) == size("vector")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    is_nonzero = (min_value < 0) | (max_value > 0)
    return df.where(isnotnull("vec_id") & has_no_nulls & is_finite & is_nonzero)


def _prepare_queries(
    index: Index, queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_df = _filter_valid_vectors(queries, id_column, vector_column).where(
        size("vector") == index.router.dimensions
    )
    return valid_df.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )


def _predict_partitions(router: Router, top_k: int) -> Column:
    def predict_batch(vectors: pa.Array) -> pa.Array:
        partition_ids = router.likeliest(
            _to_matrix(vectors, router.dimensions), top_k
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(0, partition_ids.size + 1, top_k), partition_ids.ravel()
        )

    return arrow_udf(predict_batch, "array<int>")("vector")


def _count_rows_per_partition(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition_id, 0) for partition_id in range(router.partitions)]
    )


def _search_index(
    index: Index, queries: DataFrame, k: int, probes: int, block_rows: int
) -> DataFrame:
    """Return the ranked neighbours, each with the 0-based ``probe`` that found it."""
    min_probes = int(np.searchsorted(np.cumsum(np.sort(index.sizes)), k + 1)) + 1
    probes = min(max(probes, min_probes), index.router.partitions)
    routed_df = checkpoint(
        queries.withColumn("parts", _predict_partitions(index.router, probes))
    )
    probes_df = routed_df.select(
        "query_id", "vector", posexplode("parts").alias("probe", "part")
    )

    def count_blocks(partition_sizes: np.ndarray) -> Column:
        block_counts = np.maximum(-(-partition_sizes // block_rows), 1)
        return from_json(lit(str(block_counts.tolist())), "array<long>")[col("part")]

    def group_by_block_pair(
        df: DataFrame,
        block_key: str,
        block_id: Column,
        other_key: str,
        num_other_blocks: Column,
    ) -> DataFrame:
        replicated_df = df.withColumn(block_key, block_id).withColumn(
            other_key, explode(sequence(lit(0), num_other_blocks - 1))
        )
        # Block pairs are small in bytes but compute-heavy, so their shuffle partitions must not be coalesced.
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *BLOCK_PAIR_KEYS
        ).groupBy(*BLOCK_PAIR_KEYS)

    num_row_blocks = count_blocks(index.sizes)
    num_query_blocks = count_blocks(_count_rows_per_partition(probes_df, index.router))
    query_groups = group_by_block_pair(
        probes_df,
        "query_block",
        pmod(xxhash64("query_id"), num_query_blocks),
        "row_block",
        num_row_blocks,
    )
    row_groups = group_by_block_pair(
        index.rows,
        "row_block",
        pmod("salt", num_row_blocks),
        "query_block",
        num_query_blocks,
    )
    schema = ddl_to_arrow_schema(CANDIDATES_SCHEMA)
    dimensions = index.router.dimensions
    candidates = query_groups.cogroup(row_groups).applyInArrow(
        lambda query_block, rows: _rerank(query_block, rows, k, dimensions, schema),
        CANDIDATES_SCHEMA,
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "probe"
    ).where(col("rank") <= k)


def _rerank(
    queries: pa.Table, rows: pa.Table, k: int, dimensions: int, schema: pa.Schema
) -> pa.Table:
    """Return each query's ``k`` nearest rows in a block pair, first pruning distant rows with a matrix product."""
    results = [schema.empty_table()]
    if not len(rows):
        return results[0]
    vectors = _to_matrix(rows["vector"], dimensions)
    vec_ids = rows["vec_id"].to_numpy()
    squared_norms = (vectors**2).sum(1)
    kth = min(k, len(vec_ids)) - 1
    for batch in queries.combine_chunks().to_batches(DISTANCE_BATCH_ROWS):
        query_vectors, query_ids = (
            _to_matrix(batch["vector"], dimensions),
            batch["query_id"].to_numpy(),
        )
        has_different_id = query_ids[:, None] != vec_ids
        approx_scores = np.where(
            has_different_id, squared_norms - 2 * query_vectors @ vectors.T, np.inf
        )
        cutoffs = np.partition(approx_scores, kth)[:, kth] + ROUNDING_MARGIN * (
            squared_norms.max() + (query_vectors**2).sum(1)
        )
        query_idx, row_idx = np.nonzero(
            has_different_id & ~(approx_scores > cutoffs[:, None])
        )
        distances = np.sqrt(
            sum(
                (query_vectors[query_idx, dim] - vectors[row_idx, dim]) ** 2
                for dim in range(dimensions)
            )
        )
        order = np.lexsort((vec_ids[row_idx], distances, query_idx))
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_ids[query_idx[top_k_idx]],
            vec_ids[row_idx[top_k_idx]],
            distances[top_k_idx],
            batch["probe"].take(query_idx[top_k_idx]),
        ]
        results.append(pa.table(columns, schema=schema))
    return pa.concat_tables(results)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
