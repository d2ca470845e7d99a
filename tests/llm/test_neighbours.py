import math

import numpy as np
import pytest

from starhouse.llm import corpus, queries
from starhouse.llm.neighbours import build_index, calibrate_probes, search
from starhouse.llm.router import partition_graph, build_knn_graph
from tests.support import assert_same_rows


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def make_clustered_vectors(n_vectors, n_clusters=8, dimensions=12):
    rng = np.random.default_rng(0)
    centres = 6 * rng.normal(size=(n_clusters, dimensions))
    return centres[np.arange(n_vectors) % n_clusters] + rng.normal(
        size=(n_vectors, dimensions)
    )


def brute_force_neighbours(rows, query_rows, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id, query in query_rows:
        scores = np.sqrt(
            sum((vectors[:, axis] - value) ** 2 for axis, value in enumerate(query))
        )
        nearest = sorted(
            zip(scores[ids != query_id].tolist(), ids[ids != query_id].tolist())
        )[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        )


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    return len(
        ground_truth & {(row.query_id, row.vec_id, row.score) for row in actual}
    ) / len(ground_truth)


def test_graph_partitions_are_balanced_and_cut_few_edges():
    neighbours = build_knn_graph(make_clustered_vectors(800), 10)
    partition_ids = partition_graph(neighbours, 8)
    assert (
        95 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 105
    )
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.05


def test_clustered_data_reaches_high_recall_with_few_probes(spark):
    rows = list(enumerate(make_clustered_vectors(1500).tolist()))
    index = build_index(table(spark, rows), partitions=16, sample_size=600)
    probes, measured_recall = calibrate_probes(index, table(spark, rows[:60]), 10)
    held_out = rows[700:760]
    assert index.sizes.sum() == 1500 and probes <= 4 and measured_recall >= 0.96
    actual = search(index, table(spark, held_out), 10, probes).collect()
    assert recall(actual, brute_force_neighbours(rows, held_out, 10)) >= 0.9


def test_probing_all_partitions_in_small_blocks_matches_brute_force_on_skewed_data(
    spark, at_scale
):
    vectors = make_clustered_vectors(200).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 100))
    index = build_index(table(spark, rows), partitions=4)
    query_rows = rows[::10]
    assert_same_rows(
        search(index, table(spark, query_rows), 5, 4, block_rows=16),
        list(brute_force_neighbours(rows, query_rows, 5)),
    )


def test_query_meets_target_recall(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    rows = (
        corpus.read(spark, corpus_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = list(
        brute_force_neighbours(rows, [row for row in rows if row.vec_id % 100 == 0], 10)
    )
    actual = queries.nearest_neighbours(spark, corpus_dir).collect()
    assert len(actual) == len(expected)
    assert (
        recall(actual, expected) == pytest.approx(actual[0].measured_recall)
        and recall(actual, expected) >= 0.9
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, -1.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'x' AS part", "'y' AS vector", "'z' AS score"
    )
    result_df = search(build_index(vectors_df, partitions=3), vectors_df, 10, probes=1)
    assert_same_rows(
        result_df, list(brute_force_neighbours(valid_rows, valid_rows[:3], 10))
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "one row"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = table(spark, rows)
    index = build_index(vectors_df)
    assert calibrate_probes(index, vectors_df, 10) == (1, 1.0)
    assert search(index, vectors_df, 10, 1).collect() == []
