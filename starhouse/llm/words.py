"""Vectorized word tokenization of text batches, used by word-level operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

WHITESPACE = b" \t\n\v\f\r"
# 2**64 divided by the golden ratio: an odd multiplier that mixes the low bits into all 64 bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in a batch of UTF-8 texts, indexed across the batch. A word is a run of non-separator bytes.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``data[offsets[t]]`` and contains the words in
    the index range ``[bounds[t], bounds[t + 1])``. ``separators`` must include the space character.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self.data = b" ".join([b"", *texts, b""])
        self._inside = np.frombuffer(
            self.data.translate(bytes(b not in separators for b in range(256))), bool
        )
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def as_arrow(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning their vocabulary indices and the batch vocabulary."""
        return numbered(self.as_arrow())

    def passages(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the original bytes spanned by each word range ``[start, stop)``."""
        return [
            self.data[a:b]
            for a, b in zip(self.starts[start].tolist(), self.ends[stop - 1].tolist())
        ]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def numbered(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the indices and the distinct values in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False)


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, values), np.uint64, len(values))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram starting at each position. N-grams at the end of the input are truncated."""
    hashes = np.zeros_like(word_hashes)
    for shift in range(min(ngram_size, len(hashes))):
        hashes[: len(hashes) - shift] += word_hashes[shift:]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two parallel arrays."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - lengths_to_offsets(counts)[index]


def split_intervals(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split intervals into chunks of at most ``size`` and return each chunk's interval index, start and stop."""
    interval_index, chunk_index = expand_counts(
        np.maximum(-((starts - stops) // size), 0)
    )
    starts = starts[interval_index] + chunk_index * size
    return interval_index, starts, np.minimum(starts + size, stops[interval_index])


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_group_start], max_stops[np.roll(is_group_start, -1)]


def byte_to_char_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int]]:
    """Convert spans of a UTF-8 text from byte offsets to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    starts, ends = (
        offsets - np.searchsorted(continuations, offsets) for offsets in (starts, ends)
    )
    return list(zip(starts.tolist(), ends.tolist()))
