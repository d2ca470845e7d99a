import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starhouse.llm import corpus, queries
from starhouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import documents, generate_prose
from tests.support import assert_same_rows


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [
            b" ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        groups.update(
            dict.fromkeys(groups[src] | groups[dst], groups[src] | groups[dst])
        )
    return groups


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    groups = components(fingerprints, find_near_pairs(fingerprints, 2))
    for doc_id, value in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_ball_pairs_yield_same_connected_components_as_brute_force(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = [0, -1]
    for _ in range(90):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 5, 9, 17, 31, 32, 40, 55, 62, 63], rng.randint(0, 6)
            )
        )
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    pairs = find_near_duplicate_pairs(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        distance,
    ).collect()
    assert set(map(frozenset, pairs)) <= set(
        map(frozenset, find_near_pairs(fingerprints, distance))
    )
    assert components(fingerprints, pairs) == components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_query_matches_brute_force(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    rows = (
        corpus.read(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force_clusters(rows)
    ]
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


EDGE_CASE_ROWS = [
    *[
        (4, None),
        (3, ""),
        (9, " \n"),
        (None, "only this"),
        (None, "ONE\ttwo"),
        (7, "one two"),
        (7, "one two"),
    ],
    *[(7, "another text under the same id"), (8, "É"), (10, "é"), (11, "a b c d")],
    *[(12, generate_prose(30_000, 1)), (13, generate_prose(30_000, 1) + " More.")],
    *[(doc_id, "the same text in many documents") for doc_id in range(20, 40)],
]


def test_handles_edge_case_rows(spark, at_scale):
    groups_df = find_near_duplicate_groups(
        documents(spark, EDGE_CASE_ROWS).selectExpr(
            "*", "1 AS fingerprint", "2 AS component_id"
        )
    )
    unsigned_rows = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in groups_df.collect()
    ]
    assert_same_rows(unsigned_rows, list(brute_force_clusters(EDGE_CASE_ROWS)))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS).selectExpr("*", "'mine' AS fingerprint")
    )
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "left(text, 4)", "fingerprint"),
        [
            (doc_id, text[:4], "mine")
            for doc_id, text in (
                EDGE_CASE_ROWS[i] for i in (1, 3, 5, 7, 8, 9, 10, 11, 13)
            )
        ],
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
