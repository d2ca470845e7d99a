"""Text signals for the quality classifier: metrics for its heuristics and hashed features for its scorer."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from starhouse.llm.words import (
    HASH_MULTIPLIER,
    Words,
    hash_ngrams,
    hash_values,
    lengths_to_offsets,
)

LOWER, UPPER, DIGIT, SENTENCE_END, PUNCTUATION, SYMBOL = KINDS = range(6)
SENTENCE_ENDS = ".!?…。！？"
PROSE_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡、，"
# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was with as on be are this by from at have
    der die das und den von zu mit ist im für nicht ein eine auf sich des dem als
    le la les de et un une du en est que qui dans pour pas sur au avec par
    el los las y del se por con no una su para es al lo
""".encode().split()

FEATURE_BITS = 18
FEATURE_FAMILIES = 4
# Sort keys for per-text counts store this many hash bits in the low bits and the text index in the high bits.
KEY_BITS = 44


class Signals:
    """Quality signals for a batch of texts, as arrays with one value per text. Each distinct word is analyzed once."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts)
        self.n_words = words.counts
        self._text = words.text_numbers()
        self._numbers, vocabulary = words.numbered()
        self._word_hashes = hash_values(vocabulary)
        self._kind_counts, self._first_kind, self._last_kind = _count_character_classes(
            vocabulary
        )
        self._stutters = np.zeros(len(words), bool)
        self._stutters[1:] = (np.diff(self._numbers) == 0) & (np.diff(self._text) == 0)

        is_full_trigram = np.arange(len(words)) + 3 <= words.bounds[1:][self._text]
        trigram_hashes = hash_ngrams(self._word_hashes[self._numbers], 3)
        text_idx, _, counts = _count_hash_buckets(
            self._text[is_full_trigram], trigram_hashes[is_full_trigram], KEY_BITS
        )
        self.repeated_triples = self._total(counts - 1, text_idx) / np.maximum(
            self.n_words, 1
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Return per-text metrics. All are ratios from 0 to 1 except ``variety``: distinct words / sqrt(total words)."""
        counts = self._kind_counts
        n_letters = counts[LOWER] + counts[UPPER]
        n_non_alnum = counts[SENTENCE_END] + counts[PUNCTUATION] + counts[SYMBOL]
        is_plain_word = (
            (n_letters + counts[DIGIT] > 0)
            & (counts[SYMBOL] == 0)
            & (counts[SENTENCE_END] <= 1 + n_letters // 12)
        )
        text_idx, _, word_freqs = _count_hash_buckets(
            self._text, self._word_hashes[self._numbers], KEY_BITS
        )
        max_word_freq = np.zeros_like(self.n_words)
        np.maximum.at(max_word_freq, text_idx, word_freqs)
        n_words = np.maximum(self.n_words, 1)
        n_characters = np.maximum(self._over_words(counts.sum(0)), 1)
        return {
            "symbols": self._over_words(counts[SYMBOL]) / n_characters,
            "marks": self._over_words(n_non_alnum) / n_characters,
            "capitals": self._over_words(counts[UPPER])
            / np.maximum(self._over_words(n_letters), 1),
            "plain_words": self._over_words(is_plain_word) / n_words,
            "function_words": self._over_words(
                np.isin(self._word_hashes, hash_values(FUNCTION_WORDS))
            )
            / n_words,
            "sentence_ends": self._over_words(
                is_plain_word & (self._last_kind == SENTENCE_END)
            )
            / n_words,
            "commonest_word": max_word_freq / n_words,
            "stutters": self._total(self._stutters, self._text) / n_words,
            "repeated_triples": self.repeated_triples,
            "variety": self._total(None, text_idx) / np.sqrt(n_words),
        }

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format: text indices, hashed feature indices and values.

        The feature families are words, word shapes, consecutive word repetition and trigram repetition. Each value
        is the square root of the feature's relative frequency in its family, so every family has unit L2 norm
        regardless of text length.
        """
        shape_parts = (
            self._first_kind,
            self._last_kind,
            *np.minimum(self._kind_counts, 2),
        )
        shape_hashes = (
            np.ravel_multi_index(shape_parts, [len(KINDS)] * len(shape_parts)).astype(
                np.uint64
            )
            * HASH_MULTIPLIER
        )
        entries = []
        for vocab_hashes in (self._word_hashes, shape_hashes):
            text_idx, feature_idx, counts = _count_hash_buckets(
                self._text, vocab_hashes[self._numbers], FEATURE_BITS
            )
            entries.append((text_idx, feature_idx, counts / self.n_words[text_idx]))
        word_repeat_ratio = self._total(self._stutters, self._text) / np.maximum(
            self.n_words, 1
        )
        trigram_repeat_ratio = self.repeated_triples
        ratios = {
            b"stutter": word_repeat_ratio,
            b"next word": 1 - word_repeat_ratio,
            b"old triple": trigram_repeat_ratio,
            b"new triple": 1 - trigram_repeat_ratio,
        }
        for feature_idx, ratio in zip(
            hash_values(list(ratios)) >> np.uint64(64 - FEATURE_BITS), ratios.values()
        ):
            entries.append(
                (
                    np.arange(len(ratio)),
                    np.full(len(ratio), feature_idx, np.int64),
                    ratio,
                )
            )
        text_idx, feature_idx, ratio = map(np.concatenate, zip(*entries))
        return text_idx, feature_idx, np.sqrt(ratio)

    def _over_words(self, vocab_values: np.ndarray) -> np.ndarray:
        return self._total(vocab_values[self._numbers], self._text)

    def _total(self, values: np.ndarray | None, text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, minlength=len(self.n_words))


def _count_hash_buckets(
    text_idx: np.ndarray, hashes: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, bucket) pairs and their counts. A bucket is the top ``n_bits`` of a hash."""
    keys, counts = np.unique(
        text_idx << n_bits | (hashes >> np.uint64(64 - n_bits)).view(np.int64),
        return_counts=True,
    )
    return keys >> n_bits, keys & ((1 << n_bits) - 1), counts


def _count_character_classes(
    vocabulary: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's character counts by class, and the classes of its first and last characters."""
    code_points = np.frombuffer(
        b" ".join([*vocabulary, b""]).decode().encode("utf-32-le"), np.uint32
    )
    lengths = np.diff(np.flatnonzero(code_points == ord(" ")), prepend=-1) - 1
    code_points = code_points[code_points != ord(" ")]
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    char_classes = class_lookup[code_points]
    offsets = lengths_to_offsets(lengths)
    flat_idx = char_classes * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(flat_idx, minlength=len(KINDS) * len(lengths)).reshape(
        len(KINDS), -1
    )
    return counts, char_classes[offsets[:-1]], char_classes[offsets[1:] - 1]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character in SENTENCE_ENDS:
        return SENTENCE_END
    return (
        PUNCTUATION if character in PROSE_PUNCTUATION or character.isspace() else SYMBOL
    )
