"""Benchmark contamination detection: find questions and answers in a corpus with a single Aho-Corasick scan.

Corpus and benchmark are both normalised to words: A-Z is lower-cased, and every non-alphanumeric ASCII character is
a separator. Each word's id in the benchmark vocabulary is then encoded as three symbols. This keeps the automaton
small and maps match positions directly to word indices, whose offsets in the original text are known.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
)

from starhouse.llm.tasks import column, utf8, with_text_fields
from starhouse.llm.words import Words, byte_to_char_spans, merge_intervals
from starhouse.operators.ordering import with_running_totals
from starhouse.sources.scratch import IterationStore, checkpoint

SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_lowercase + string.digits).encode())
)
# An automaton uses about 250 bytes of memory on each worker per byte of benchmark text.
BENCHMARK_BYTES = 2 << 20
# Word ids are encoded in base 128. The first symbol has its high bit set, so matches cannot start inside a word.
SYMBOLS_PER_WORD = 3
MAX_VOCABULARY = 128**SYMBOLS_PER_WORD - 1
UNKNOWN_WORD_ID = 0

SPANS_TYPE = "array<struct<start: long, end: long>>"
RESULT_SCHEMA = f"n_words long, n_hit long, hit_words {SPANS_TYPE}, hit_spans {SPANS_TYPE}, item_ids array<string>"


class BenchmarkAutomaton:
    """Aho-Corasick automaton that matches every word n-gram of the given ``(item id, UTF-8 text)`` pairs."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        words = Words([text.lower() for _, text in items], SEPARATORS)
        word_ids, vocabulary = words.numbered()
        if len(vocabulary) > MAX_VOCABULARY:
            raise ValueError(
                f"one automaton holds at most {MAX_VOCABULARY} distinct words; lower benchmark_bytes"
            )
        self._numbers = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        stream = _encode_word_ids(word_ids + 1)
        items_by_pattern = defaultdict(set)
        for (item_id, _), first, count in zip(
            items, words.bounds.tolist(), words.counts.tolist()
        ):
            length = min(window, count)
            for start in range(first, first + count - length + 1 if count else first):
                items_by_pattern[
                    stream[
                        start * SYMBOLS_PER_WORD : (start + length) * SYMBOLS_PER_WORD
                    ]
                ].add(item_id)
        self._holders = [
            tuple(item_ids - {None}) for item_ids in items_by_pattern.values()
        ]
        self._lengths = np.array(
            [len(pattern) // SYMBOLS_PER_WORD for pattern in items_by_pattern], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def matches(
        self, words: Words
    ) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Yield ``(text index, matched word intervals, benchmark item ids)`` for each text with a match."""
        if not self._holders:
            return
        word_ids, vocabulary = words.numbered()
        benchmark_word_ids = np.array(
            [self._numbers.get(word, UNKNOWN_WORD_ID) for word in vocabulary], np.int32
        )
        stream = _encode_word_ids(
            np.insert(benchmark_word_ids[word_ids], words.bounds[1:], UNKNOWN_WORD_ID)
        )
        ends, patterns = (
            np.array(list(self._automaton.iter(stream)), np.int64).reshape(-1, 2).T
        )
        stops = ends // SYMBOLS_PER_WORD + 1
        text_starts = words.bounds + np.arange(len(words.bounds))
        match_offsets = np.searchsorted(stops, text_starts)
        for text_idx in np.flatnonzero(np.diff(match_offsets)).tolist():
            match_slice = slice(*match_offsets[text_idx : text_idx + 2])
            word_stops = stops[match_slice] - text_starts[text_idx]
            item_ids = {
                item_id
                for pattern in np.unique(patterns[match_slice])
                for item_id in self._holders[pattern]
            }
            yield text_idx, list(
                zip(word_stops - self._lengths[patterns[match_slice]], word_stops)
            ), item_ids


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    benchmark_bytes: int = BENCHMARK_BYTES,
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag the words of each document that are covered by a matching benchmark n-gram.

    An n-gram is ``window`` consecutive words from one of an item's ``fields``, such as its question or its answer. A
    non-empty field with fewer words is treated as a single n-gram.

    Returns every input row with the following columns added, replacing existing columns of the same name:
    ``n_words``, ``n_hit``, ``hit_words`` and ``hit_spans`` (zero-based, half-open intervals over words and over code
    points of the original text, respectively), ``item_ids`` (distinct, sorted as strings) and ``contaminated``.

    The benchmark size is computed first. If it fits in ``benchmark_bytes``, one automaton is built and the corpus is
    scanned once without a shuffle. A larger benchmark is split into chunks of that size, with one scan per chunk and
    the same result.

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate documents are
    preserved. Items that share an id count as one; an item with a null id produces hits but is omitted from
    ``item_ids``. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = explode(array(*map(utf8, fields))).alias("text")
    items = benchmark.select(
        column(item_column).cast("string").alias("item_id"), texts
    ).distinct()
    prev_results = [array().cast(SPANS_TYPE), array().cast("array<string>")]
    automaton_bc, store = None, IterationStore()
    for chunk in _parts(items, benchmark_bytes):
        if automaton_bc is not None:
            # Parquet requires unique column names. Each saved copy of the corpus replaces the previous one.
            saved = store.save(
                docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
            )
            docs, prev_results = saved.toDF(*docs.columns), [
                col("hit_words"),
                col("item_ids"),
            ]
            automaton_bc.unpersist()
        automaton = BenchmarkAutomaton(
            [(item_id, bytes(text)) for item_id, text in chunk.collect()], window
        )
        automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)
        docs = with_text_fields(
            docs,
            text_column,
            partial(_scan_for_contamination, automaton_bc),
            RESULT_SCHEMA,
            *prev_results,
        )
    return docs.withColumn("contaminated", col("n_hit") > 0)


def _parts(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into chunks of at most ``max_bytes`` bytes plus one item."""
    size = octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    if (items.agg(F.sum(size)).first()[0] or 0) <= max_bytes:
        return [items]
    chunked = with_running_totals(items, ["item_id", "text"], so_far=size)
    chunked = checkpoint(
        chunked.select(
            "item_id", "text", floor((col("so_far") - size) / max_bytes).alias("part")
        )
    )
    chunk_ids = sorted(
        chunk_id for (chunk_id,) in chunked.select("part").distinct().collect()
    )
    return [
        chunked.where(col("part") == chunk_id).drop("part") for chunk_id in chunk_ids
    ]


def _scan_for_contamination(
    automaton: Broadcast,
    texts: list[bytes],
    earlier_hits: pa.Array,
    earlier_items: pa.Array,
) -> dict:
    words = Words([text.lower() for text in texts], SEPARATORS)
    hits = [
        [(span["start"], span["end"]) for span in spans]
        for spans in earlier_hits.to_pylist()
    ]
    item_ids = earlier_items.to_pylist()
    for text_idx, intervals, matched_ids in automaton.value.matches(words):
        hits[text_idx] += intervals
        item_ids[text_idx] = sorted(matched_ids.union(item_ids[text_idx]))

    n_hit = [0] * len(texts)
    spans = [[] for _ in texts]
    for text_idx in (i for i, intervals in enumerate(hits) if intervals):
        hit_starts, hit_stops = merge_intervals(*np.array(hits[text_idx]).T)
        hits[text_idx], n_hit[text_idx] = (
            list(zip(hit_starts, hit_stops)),
            (hit_stops - hit_starts).sum(),
        )
        first_word = words.bounds[text_idx]
        offset = words.offsets[text_idx]
        starts = words.starts[first_word + hit_starts] - offset
        ends = words.ends[first_word + hit_stops - 1] - offset
        spans[text_idx] = byte_to_char_spans(texts[text_idx], starts, ends)
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "hit_words": hits,
        "hit_spans": spans,
        "item_ids": item_ids,
    }


def _encode_word_ids(word_ids: np.ndarray) -> str:
    symbols = np.column_stack(
        [word_ids >> 14 | 128, word_ids >> 7 & 127, word_ids & 127]
    )
    return symbols.astype(np.uint8).tobytes().decode("latin-1")
