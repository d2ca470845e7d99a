"""A byte-level BPE tokenizer compiled to a deterministic finite-state transducer that outputs token counts.

The transducer reads one character at a time and is the product of two state machines. The *pre-tokenizer* splits
text into pieces as the tokenizer does: a contraction, a run of letters, digits or other symbols with an optional
leading space, or a run of whitespace. The *BPE merger* buffers the bytes of the current piece whose tokenization can
still change, and emits the rest. Merges have bounded lookahead, so the number of states is finite. There are too many
to enumerate, though, so transitions are compiled lazily and cached in a fixed-size table.
"""

import json
import re
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starhouse.llm.vocabulary import encode_byte_level
from starhouse.llm.words import HASH_MULTIPLIER

# Surrogates never occur in valid text, so two are used as sentinels for end of text and special tokens.
END, SPECIAL = "\ud800", "\ud801"
CHARACTER_BITS = 21
COUNT_BITS = 24
TABLE_BITS = 21
MAX_STATES = 400_000
START = 0

BETWEEN, LETTERS, DIGITS, SIGNS, SPACES, APOSTROPHE = range(6)
# English contractions that the byte-level pre-tokenizer treats as separate pieces, and their incomplete prefixes.
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
UNFINISHED_CONTRACTIONS = {
    contraction[:2] for contraction in CONTRACTIONS
} - CONTRACTIONS


class State(NamedTuple):
    """The current piece's class, its bytes not yet emitted, and buffered characters that may start the next piece."""

    kind: int = BETWEEN
    unsettled: str = ""
    held: str = ""


class Transducer:
    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        merges = tokenizer["model"]["merges"]
        self._ranks = {
            pair if isinstance(pair, str) else " ".join(pair): rank
            for rank, pair in enumerate(merges)
        }
        self._token_prefixes = {
            prefix
            for token in tokenizer["model"]["vocab"]
            for prefix in accumulate(token)
        }
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or SPECIAL)
        self._token_ends = lru_cache(1 << 17)(self._merge)
        self._forget()

    def symbols(self, text: str) -> str:
        """Convert a text to transducer input by replacing special tokens with ``SPECIAL`` and appending ``END``."""
        return self._specials.sub(SPECIAL, text) + END

    def step(
        self, states: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one character and return the next state ids and emitted token counts."""
        keys = states << CHARACTER_BITS | characters
        cache_entries = self._table.take(_hash_to_slots(keys), axis=0)
        transitions = cache_entries[:, 1]
        cache_misses = np.flatnonzero(cache_entries[:, 0] != keys)
        if len(cache_misses):
            new_keys, inverse_idx = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._table[_hash_to_slots(new_keys)] = np.column_stack(
                [new_keys, compiled]
            )
            transitions[cache_misses] = compiled[inverse_idx]
        return transitions >> COUNT_BITS, transitions & ((1 << COUNT_BITS) - 1)

    def trim(self) -> None:
        """Clear the cache if it exceeds ``MAX_STATES`` states. Earlier state ids must not be used after this call."""
        if len(self._states) > MAX_STATES:
            self._forget()

    def _forget(self) -> None:
        self._states, self._numbers = [State()], {State(): START}
        self._table = np.full((1 << TABLE_BITS, 2), -1)

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << CHARACTER_BITS)
        next_state, n_emitted = self._read(self._states[state_id], chr(code_point))
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._numbers[next_state] << COUNT_BITS | n_emitted

    def _read(
        self, state: State, character: str, n_emitted: int = 0
    ) -> tuple[State, int]:
        """Feed one character to the pre-tokenizer. Return the next state and ``n_emitted`` plus any finalized tokens."""
        kind = _classify_character(character)
        if state.kind == BETWEEN:
            if kind == BETWEEN:
                return state, n_emitted + (character == SPECIAL)
            if kind == SPACES or character == "'":
                return (
                    State(SPACES if kind == SPACES else APOSTROPHE, held=character),
                    n_emitted,
                )
            return self._settle(State(kind, encode_byte_level(character)), n_emitted)
        if state.kind == APOSTROPHE:
            return self._read_after_apostrophe(state.held, character, n_emitted)
        if state.kind == SPACES:
            return self._read_after_spaces(state, character, n_emitted)
        if kind == state.kind:
            return self._settle(
                State(kind, state.unsettled + encode_byte_level(character)), n_emitted
            )
        return self._read(State(), character, n_emitted + self._count(state.unsettled))

    def _read_after_apostrophe(
        self, held: str, character: str, n_emitted: int
    ) -> tuple[State, int]:
        if held + character in CONTRACTIONS:
            return State(), n_emitted + self._count(held + character)
        if held + character in UNFINISHED_CONTRACTIONS:
            return State(APOSTROPHE, held=held + character), n_emitted
        if held == "'":
            return self._read(State(SIGNS, held), character, n_emitted)
        return self._read(
            State(LETTERS, held[1:]), character, n_emitted + self._count("'")
        )

    def _read_after_spaces(
        self, state: State, character: str, n_emitted: int
    ) -> tuple[State, int]:
        """Handle a character that follows whitespace.

        A whitespace run before a word excludes its last character, which is prepended to the word if it is a space.
        """
        kind = _classify_character(character)
        last_whitespace = encode_byte_level(state.held)
        if kind == SPACES:
            return self._settle(
                State(SPACES, state.unsettled + last_whitespace, character), n_emitted
            )
        if kind == BETWEEN:
            return self._read(
                State(),
                character,
                n_emitted + self._count(state.unsettled + last_whitespace),
            )
        n_emitted += self._count(state.unsettled)
        if state.held == " ":
            return self._read(State(kind, last_whitespace), character, n_emitted)
        return self._read(State(), character, n_emitted + self._count(last_whitespace))

    def _settle(self, state: State, n_emitted: int) -> tuple[State, int]:
        """Run the BPE merger, emitting the tokens that later input cannot change.

        The token covering the last byte must start where the remaining suffix is a prefix of some token, and the
        bytes before a token merge independently of it. A token boundary common to all such starts is therefore final.
        """
        piece, common_boundaries = state.unsettled, -1
        for start in range(len(piece)):
            if piece[start:] in self._token_prefixes:
                common_boundaries &= self._token_ends(piece[:start])
        split_offset = common_boundaries.bit_length() - 1
        return State(
            state.kind, piece[split_offset:], state.held
        ), n_emitted + self._count(piece[:split_offset])

    def _count(self, piece: str) -> int:
        return self._token_ends(piece).bit_count() - 1

    def _merge(self, piece: str) -> int:
        """Apply all BPE merges to a piece and return a bitmask of its token boundary offsets, including 0."""
        tokens = list(piece)
        no_merge_rank = len(self._ranks)
        while len(tokens) > 1:
            ranks = [
                self._ranks.get(f"{left} {right}", no_merge_rank)
                for left, right in pairwise(tokens)
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == no_merge_rank:
                break
            tokens[merge_idx : merge_idx + 2] = [
                tokens[merge_idx] + tokens[merge_idx + 1]
            ]
        return sum(1 << end for end in accumulate(map(len, tokens), initial=0))


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - TABLE_BITS)).view(
        np.int64
    )


@lru_cache(1 << 16)
def _classify_character(character: str) -> int:
    """Classify a character by probing the tokenizer's own pre-tokenizer, so both use the same Unicode version."""
    if character in (END, SPECIAL):
        return BETWEEN
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    probes = {"a": LETTERS, "1": DIGITS, "!": SIGNS}
    matching_kinds = (
        kind
        for probe, kind in probes.items()
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1
    )
    return next(matching_kinds, SPACES)
