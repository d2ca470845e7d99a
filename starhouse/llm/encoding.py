"""Batch encoding of texts to token ids, tokenizing each distinct word only once."""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from starhouse.llm.vocabulary import decode_byte_level
from starhouse.llm.words import to_binary_array, numbered, lengths_to_offsets

ID = np.dtype("<u4")
WORD_CACHE_SIZE = 200_000
MAX_CACHED_WORD_LENGTH = 40
# ASCII control characters and space, plus the UTF-8 lead bytes of all other Unicode whitespace.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Pre-tokenization regex used by byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Encoder:
    """Caching encoder that returns the same ids as tokenizing each full text, without BOS or EOS tokens.

    A byte-level tokenizer always starts a new pre-token at a space followed by a visible character, and the two sides
    of that boundary are tokenized independently. Texts are therefore split there, into what this class calls words.

    Plain words are encoded with ``tiktoken``, which is several times faster. They contain no special tokens and no
    characters at or above U+0800, where the two libraries might follow different Unicode versions.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        specials = bytes(
            added.content.encode()[0]
            for added in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[[*WHITESPACE_LEAD_BYTES, *specials]] = False
        self._is_plain = re.compile(
            rb" (?![\x00-\x20\xC2])[^\xE0-\xFF%s]{1,200}" % re.escape(specials)
        ).fullmatch

        tokens = _get_tokens_in_merge_order(
            self._tokenizer, json.loads(definition)["model"]
        )
        ranks = {decode_byte_level(token): rank for rank, token in enumerate(tokens)}
        self._merger = tiktoken.Encoding(
            "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._id_of_rank = np.array(list(map(self._tokenizer.token_to_id, tokens)), ID)
        self._bytes_of_rank = np.array(list(map(len, tokens)))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as little-endian uint32 values."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        if not len(data):
            return list(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_indices, words = numbered(to_binary_array(data, word_offsets))

        _, id_offsets, ids = (
            pa.array(self._ids_of(words), pa.large_binary())
            .take(word_indices)
            .buffers()
        )
        bounds = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [
            ids[start:stop].to_pybytes() for start, stop in pairwise(bounds.tolist())
        ]

    def _ids_of(self, words: Sequence[bytes]) -> list[bytes]:
        if len(self._known) > WORD_CACHE_SIZE:
            # Frequent words are cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), WORD_CACHE_SIZE // 2))
        cached_ids = list(map(self._known.get, words))
        new_entries = self._ask(
            [word for word, ids in zip(words, cached_ids) if ids is None]
        )
        self._known.update(
            item
            for item in new_entries.items()
            if len(item[0]) <= MAX_CACHED_WORD_LENGTH
        )
        return [ids or new_entries[word] for word, ids in zip(words, cached_ids)]

    def _ask(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Tokenize uncached words. Plain words are encoded as one string, since they are safe to concatenate."""
        plain, fallback = [], []
        for word in words:
            (plain if self._is_plain(word) else fallback).append(word)
        ranks = np.array(
            self._merger.encode_ordinary(b"".join(plain).decode()), np.int64
        )
        bounds = np.searchsorted(
            lengths_to_offsets(self._bytes_of_rank[ranks]),
            lengths_to_offsets(list(map(len, plain))),
        )
        packed_ids = self._id_of_rank[ranks].tobytes()
        token_ids = [
            packed_ids[start:stop]
            for start, stop in pairwise((bounds * ID.itemsize).tolist())
        ]
        encodings = self._tokenizer.encode_batch_fast(
            [word.decode() for word in fallback], add_special_tokens=False
        )
        token_ids += [np.array(encoding.ids, ID).tobytes() for encoding in encodings]
        return dict(zip(plain + fallback, token_ids))


def _get_tokens_in_merge_order(tokenizer: Tokenizer, model: dict) -> list[str]:
    """Return the single-byte tokens, followed by the reachable merged tokens in merge order.

    A token is reachable only if BPE merges its own bytes into it. For these tokens, merging by the rank of the
    result, as ``tiktoken`` does, is equivalent to merging by the rank of the pair.
    """
    merged = dict.fromkeys("".join(pair).replace(" ", "") for pair in model["merges"])
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    return byte_tokens + [
        token for token in merged if len(tokenizer.model.tokenize(token)) == 1
    ]


@lru_cache(1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker process's encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
