import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import queries
from starhouse.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from starhouse.llm.substrings import remove_repeated_passages
from tests.llm.sql import assert_equals_sql
from tests.llm.texts import documents, words
from tests.support import assert_same_rows

document_passages = st.tuples(
    st.integers(0, 4), st.lists(st.integers(1, 3), min_size=1, max_size=99)
)


def brute_force_repeated_substrings(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, tokens in tokenized:
        starts = range(len(tokens) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_ids[tuple(tokens[start : start + window])] < doc_id
        )
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield doc_id, len(tokens), len(removed), b" ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join(row.kept_text.encode().split()),
        )
        for row in result
    ]
    assert_same_rows(actual, list(brute_force_repeated_substrings(rows, window)))


def to_dense_ranks(values):
    return np.unique(values, return_inverse=True)[1]


@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=200),
    st.randoms(use_true_random=False),
)
def test_wavelet_tree_rank_and_range_minimum(values, rng):
    symbols = to_dense_ranks(values)
    tree = WaveletTree(symbols)
    ranges = np.array(
        [sorted(rng.sample(range(len(symbols) + 1), 2)) for _ in range(10)]
    ).T
    query_symbols = np.array([rng.choice(symbols.tolist()) for _ in range(10)])
    counts = [
        [(symbols[:end] == symbol).sum() for end, symbol in zip(ends, query_symbols)]
        for ends in ranges
    ]
    assert tree.rank(query_symbols, ranges).tolist() == counts
    assert tree.smallest(ranges).tolist() == [
        symbols[start:stop].min() for start, stop in ranges.T
    ]


@settings(deadline=None, max_examples=40)
@given(st.lists(document_passages, min_size=1, max_size=6), st.integers(1, 8))
def test_matching_statistics_and_long_matches_equal_brute_force(passages, threshold):
    symbols = to_dense_ranks(
        [symbol for _, passage in passages for symbol in (*passage, SEPARATOR)]
    )
    doc_ids = to_dense_ranks(
        [doc_id for doc_id, passage in passages for _ in range(len(passage) + 1)]
    )
    expected = []
    for doc_id, passage in passages:
        earlier_text = b"\0".join(
            bytes(other) for other_id, other in passages if other_id < doc_id
        )
        for end in range(1, len(passage) + 1):
            expected.append(
                max(
                    n
                    for n in range(end + 1)
                    if bytes(passage[end - n : end]) in earlier_text
                )
            )
        expected.append(0)

    index = FMIndex(symbols, doc_ids)
    ends = np.arange(len(symbols)) + 1
    assert (
        index.matching_statistics(symbols, doc_ids, np.zeros_like(ends), ends).tolist()
        == expected
    )
    actual = [
        pos
        for interval in zip(*index.long_matches(symbols, doc_ids, threshold))
        for pos in range(*interval)
    ]
    assert actual == [
        end - threshold for end, length in zip(ends, expected) if length >= threshold
    ]


def test_index_is_smaller_than_raw_word_ids():
    symbols = to_dense_ranks(np.random.default_rng(0).zipf(1.6, 50_000) % 300) + 1
    symbols[499::500] = SEPARATOR
    assert (
        FMIndex(to_dense_ranks(symbols), np.arange(50_000) // 500).nbytes
        < 0.75 * symbols.astype(np.int32).nbytes
    )


def test_removes_duplicate_passage_from_later_document_and_preserves_whitespace(spark):
    rows = [
        (2, "Né\tone  two\nthree four.\n\nThe end"),
        (1, "one two three four. And on"),
        (3, "One two three"),
    ]
    result = remove_repeated_passages(documents(spark, rows), 3)
    assert_same_rows(
        [
            (row.doc_id, row.kept_text, *map(tuple, row.removed_spans))
            for row in result.collect()
        ],
        [
            (2, "Né\tThe end", (3, 23)),
            (1, "one two three four. And on"),
            (3, "One two three"),
        ],
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(1, 500), (4, 1500), (13, 4000), (13, 1 << 20)]
)
def test_small_vocabulary_matches_brute_force_at_any_shard_size(
    spark, at_scale, window, shard_bytes
):
    rng = random.Random(window)
    fragments = [word + space for word in "ab" for space in (" ", "\n", " \t")]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 50))))
        for n in rng.sample(range(-99, 99), 40)
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=shard_bytes)


def test_skewed_duplicates_and_frequent_phrase_match_brute_force_across_shards(
    spark, at_scale
):
    original, phrase = words(60, 0), words(9, 1)
    rows = [(doc_id, " ".join(original)) for doc_id in range(100, 130)]
    rows += [
        (n, " ".join([*original[:n], f"edit{n}", *original[n:]])) for n in range(30)
    ]
    rows += [
        (200 + n, " ".join([*words(5, 10 + n % 20), *phrase, *words(5, 50 + n)]))
        for n in range(30)
    ]
    assert_matches_brute_force(spark, rows, 13, shard_bytes=3000)


def test_edge_case_rows(spark):
    shared = " ".join(words(20, 2))
    long = words(60_000, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (None, shared),
        (5, shared),
        (5, shared),
        (5, f"x {shared}"),
        (6, shared),
    ]
    rows += [
        (6, shared),
        (6, "unrelated words"),
        (7, " ".join(long)),
        (8, " ".join(long[100:59_000] + ["end"])),
    ]
    rows += [(9, "a " * 500), (10, "a " * 13), (11, shared.replace(" ", "\xa0"))]
    assert_matches_brute_force(spark, rows, 13)


def test_handles_column_name_collisions_and_empty_input(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b c")])
    colliding_df = docs.selectExpr(
        "*", "'x' AS row", "'y' AS doc", "'z' AS `first.home`", "'old' AS n_removed"
    )
    result = remove_repeated_passages(colliding_df, 2).select(
        "row", "doc", "`first.home`", "n_removed", "kept_text"
    )
    assert_same_rows(result, [("x", "y", "z", 0, "a b"), ("x", "y", "z", 2, "c")])
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_equals_sql(
        queries.substring_dedup(spark, corpus_dir),
        queries.SUBSTRING_DEDUP_SQL,
        corpus_dir,
    )
