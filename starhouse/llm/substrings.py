"""Exact substring deduplication: remove passages found in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would cost O(documents * shards), so text is partitioned first:

1. Each window of words has an *anchor* (its minimizer): the shorter n-gram inside it with the smallest hash.
   Identical windows have the same anchor, and adjacent windows usually share one.
2. An anchor's *home* is the earliest document containing it. Text whose anchors occur in no other document cannot be
   a duplicate. All other text is partitioned by home, which co-locates a copied passage, intact, with its original.
3. Each shard is indexed and then queried with its own text. Backward search computes the matching statistics
   against earlier documents, and the intervals that reach the threshold are emitted.
4. A home that is too large for one shard is split across several. Windows left unmatched in those shards are
   repartitioned by their text for a second pass, where each appears at most once per first-pass shard.

Hashes are used only for partitioning. The index compares the actual words to decide what is removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct, xxhash64

from starhouse.llm.fm_index import SEPARATOR, FMIndex
from starhouse.llm.tasks import (
    ddl_to_arrow_schema,
    column,
    iter_text_slices,
    utf8,
    with_text_fields,
)
from starhouse.llm.words import (
    Words,
    byte_to_char_spans,
    expand_counts,
    hash_ngrams,
    hash_values,
    split_intervals,
    merge_intervals,
)
from starhouse.operators.joins import checkpoint_for_join, lookup
from starhouse.session import get_shuffle_partitions
from starhouse.sources.scratch import checkpoint_and_free, unique_name

SHARD_BYTES = 3 << 20
# Longer passages are split into overlapping chunks, so that shards with equal row counts are similar in size.
PASSAGE_WINDOWS = 256
# Materializing all of a shard's windows takes many times its size in memory, so they are processed in batches.
BATCH_WINDOWS = 8192

# ``row`` distinguishes texts that share an id; ``first`` and ``stop`` index words, or windows by their first word.
ANCHORS_SCHEMA = "anchor long, doc long, row long, first int, stop int"
PASSAGES_SCHEMA = "home long, doc long, row long, first int, text binary"
MATCHES_SCHEMA = "doc long, row long, first int, stop int, text binary"
RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original input, not
    the text left after removal. ``shard_bytes`` limits the text per index and does not affect the result.

    Every input row is returned with the following columns, which replace any existing columns of the same name:
    ``n_words``, ``n_removed``, ``removed_spans`` (zero-based, end-exclusive code point offsets into the input) and
    ``kept_text`` (the input without those spans and their trailing whitespace; unchanged if nothing is removed).

    Null text is treated as empty, and long texts are never truncated. Rows that share an id are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null id cannot be ordered, so they are
    neither modified nor matched against. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    doc_id = column(id_column).cast("long")
    row_hash = xxhash64(doc_id, column(text_column))
    texts = docs.select(
        doc_id.alias("doc"), row_hash.alias("row"), utf8(text_column).alias("text")
    ).where("doc IS NOT NULL")
    duplicates = _find_duplicate_intervals(
        _find_candidate_passages(texts, min_words), min_words, shard_bytes
    )

    doc_key, row_key, intervals_column = (
        unique_name(name) for name in ("doc", "row", "intervals")
    )
    intervals_by_text = duplicates.groupBy(
        col("doc").alias(doc_key), col("row").alias(row_key)
    ).agg(collect_set(struct("first", "stop")).alias(intervals_column))
    joined = lookup(
        docs.withColumns({doc_key: doc_id, row_key: row_hash}),
        checkpoint_for_join(intervals_by_text),
        [doc_key, row_key],
    )
    return with_text_fields(
        joined, text_column, _remove_intervals, RESULT_SCHEMA, col(intervals_column)
    ).drop(doc_key, row_key, intervals_column)


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the passages whose anchors also occur in another document, each with its home document id."""
    anchors = texts.mapInArrow(
        partial(_compute_anchors, window, ddl_to_arrow_schema(ANCHORS_SCHEMA)),
        ANCHORS_SCHEMA,
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min("doc").alias("home"), F.max("doc").alias("last"))
        .where("home < last")
    )
    routes = (
        lookup(anchors, shared_anchors.select("anchor", "home"), ["anchor"])
        .where("home IS NOT NULL")
        .groupBy("row")
        .agg(sort_array(collect_set(struct("first", "stop", "home"))).alias("routes"))
    )
    candidate_texts = lookup(
        texts, checkpoint_and_free(routes).hint("merge"), ["row"]
    ).where("routes IS NOT NULL")
    return candidate_texts.mapInArrow(
        partial(_extract_passages, window, ddl_to_arrow_schema(PASSAGES_SCHEMA)),
        PASSAGES_SCHEMA,
    )


def _find_duplicate_intervals(
    passages: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the word intervals that also occur in an earlier document. Intervals may overlap."""
    n_partitions = get_shuffle_partitions(passages.sparkSession)
    search = partial(
        _search_shards, window, shard_bytes, ddl_to_arrow_schema(MATCHES_SCHEMA)
    )
    # Range partitioning, unlike hash partitioning, spreads a hot ``home`` key over many tasks. Sorting by its hash
    # first mixes homes with long and short passages.
    sort_keys = [xxhash64("home"), "home", "doc", "first"]
    passages_by_home = passages.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    first_pass_results = checkpoint_and_free(
        passages_by_home.mapInArrow(
            partial(search, _iter_passage_shards), MATCHES_SCHEMA
        )
    )

    unresolved_windows = first_pass_results.where("text IS NOT NULL").distinct()
    windows_by_text = unresolved_windows.repartition(
        n_partitions, "text"
    ).sortWithinPartitions("text", "doc")
    second_pass_results = windows_by_text.mapInArrow(
        partial(search, _iter_window_shards), MATCHES_SCHEMA
    )
    return (
        first_pass_results.where("text IS NULL")
        .unionByName(second_pass_results)
        .drop("text")
    )


def _compute_anchors(
    window: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows with the same anchor."""
    anchor_words = max(1, window // 2)
    for batch in _slice_batches(batches):
        words = Words(batch["text"].to_pylist())
        word_ids, vocabulary = words.numbered()
        min_hashes = hash_ngrams(hash_values(vocabulary)[word_ids], anchor_words)
        for _ in range(window - anchor_words):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        text_idx, first = expand_counts(np.maximum(words.counts - window + 1, 0))
        anchors = min_hashes[words.bounds[text_idx] + first].view(np.int64)
        is_run_start = (first == 0) | (anchors != np.roll(anchors, 1))
        ids = batch.select(["doc", "row"]).take(text_idx[is_run_start]).columns
        yield pa.record_batch(
            [
                anchors[is_run_start],
                *ids,
                first[is_run_start],
                first[np.roll(is_run_start, -1)] + 1,
            ],
            schema=schema,
        )


def _extract_passages(
    window: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs of windows with the same home and extract their text."""
    for batch in _slice_batches(batches):
        words = Words(batch["text"].to_pylist())
        text_idx, route_idx = expand_counts(batch["routes"].value_lengths().to_numpy())
        first, stop, home = (
            field.to_numpy() for field in batch["routes"].flatten().flatten()
        )
        is_run_start = (
            (route_idx == 0) | (home != np.roll(home, 1)) | (first != np.roll(stop, 1))
        )
        text_idx = text_idx[is_run_start]
        home = home[is_run_start]
        first = first[is_run_start]
        stop = np.minimum(
            stop[np.roll(is_run_start, -1)], words.counts[text_idx] - window + 1
        )

        run_idx, first, stop = split_intervals(first, stop, PASSAGE_WINDOWS)
        passages = words.passages(
            words.bounds[text_idx[run_idx]] + first,
            words.bounds[text_idx[run_idx]] + stop + window - 1,
        )
        ids = batch.select(["doc", "row"]).take(text_idx[run_idx]).columns
        yield pa.record_batch([home[run_idx], *ids, first, passages], schema=schema)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``shard_bytes`` of text, preserving order."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        shards = [
            combined[row_slice]
            for row_slice in iter_text_slices(combined["text"], shard_bytes)
        ]
        yield from shards[:-1]
        remainder = shards[-1:]
    yield from remainder


def _iter_passage_shards(
    filled: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each shard with a mask of the rows in its first and last home, which may extend into other shards."""
    for shard in filled:
        homes = shard["home"].to_numpy()
        yield shard, (homes == homes[0]) | (homes == homes[-1])


def _iter_window_shards(
    filled: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each second-pass shard with an all-false mask.

    The earliest occurrence of a shard's last window is carried over to the next shard, so no rows stay unresolved.
    """
    carryover = []
    for batch in filled:
        shard = pa.concat_batches([*carryover, batch])
        carryover = [shard.slice(shard["text"].index(shard["text"][-1]).as_py(), 1)]
        yield shard, np.zeros(len(shard), bool)


def _search_shards(
    window, shard_bytes, schema, shards_of, batches
) -> Iterator[pa.RecordBatch]:
    for shard, needs_second_pass in shards_of(_rebatch_by_size(batches, shard_bytes)):
        yield from _search_shard(window, schema, shard, needs_second_pass)
        pa.default_memory_pool().release_unused()


def _search_shard(
    window, schema, shard: pa.RecordBatch, needs_second_pass: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Index and search a shard, yielding duplicate intervals with null text and unresolved windows with their text."""
    words = Words(shard["text"].to_pylist())
    symbols = np.insert(words.numbered()[0] + 1, words.bounds[1:], SEPARATOR)
    passage_offsets = words.bounds + np.arange(len(words.bounds))
    doc_ranks = np.unique(shard["doc"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    symbol_doc_ranks = np.repeat(doc_ranks, words.counts + 1)

    def build_result_batch(
        starts: np.ndarray, stops: np.ndarray, texts: list[bytes | None]
    ) -> pa.RecordBatch:
        passage_idx = np.searchsorted(passage_offsets, starts, "right") - 1
        first = (
            shard["first"].to_numpy()[passage_idx]
            + starts
            - passage_offsets[passage_idx]
        )
        ids = shard.select(["doc", "row"]).take(passage_idx).columns
        return pa.record_batch(
            [*ids, first, first + stops - starts + window - 1, texts], schema=schema
        )

    starts, stops = FMIndex(symbols, symbol_doc_ranks).long_matches(
        symbols, symbol_doc_ranks, window
    )
    yield build_result_batch(starts, stops, [None] * len(starts))

    passage_idx, window_offsets = expand_counts(
        np.maximum(words.counts - window + 1, 0) * needs_second_pass
    )
    for batch_start in range(0, len(window_offsets), BATCH_WINDOWS):
        batch_slice = slice(batch_start, batch_start + BATCH_WINDOWS)
        symbol_idx = (
            passage_offsets[passage_idx[batch_slice]] + window_offsets[batch_slice]
        )
        is_unmatched = np.searchsorted(starts, symbol_idx, "right") == np.searchsorted(
            stops, symbol_idx, "right"
        )
        symbol_idx, word_idx = (
            symbol_idx[is_unmatched],
            (symbol_idx - passage_idx[batch_slice])[is_unmatched],
        )
        yield build_result_batch(
            symbol_idx,
            symbol_idx + 1,
            [
                b" ".join(text.split())
                for text in words.passages(word_idx, word_idx + window)
            ],
        )


def _remove_intervals(texts: list[bytes], intervals: pa.Array) -> dict:
    words = Words(texts)
    n_removed = [0] * len(texts)
    removed_spans = [[] for _ in texts]
    kept_texts = list(texts)
    for text_idx in np.flatnonzero(intervals.is_valid()):
        text, offset = texts[text_idx], words.offsets[text_idx]
        word_slice = slice(*words.bounds[text_idx : text_idx + 2])
        starts, ends = (
            np.append(words.starts[word_slice] - offset, len(text)),
            words.ends[word_slice] - offset,
        )
        first, stop = merge_intervals(
            *(field.to_numpy() for field in intervals[text_idx].values.flatten())
        )
        n_removed[text_idx] = (stop - first).sum()
        removed_spans[text_idx] = byte_to_char_spans(
            text, starts[first], ends[stop - 1]
        )
        kept_texts[text_idx] = b"".join(
            text[start:end]
            for start, end in zip([0, *starts[stop]], [*starts[first], len(text)])
        )
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": removed_spans,
        "kept_text": kept_texts,
    }
