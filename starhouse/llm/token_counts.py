"""Exact token counting without materializing tokens.

Texts are split into fixed-size chunks, possibly mid-word, and all chunks run through the tokenizer's transducer in
parallel. A chunk's entry state is not known in advance, so each chunk produces a *state map* from every possible
entry state to the exit state and the number of tokens emitted. Map composition is associative, so a parallel prefix
scan computes the cumulative token count at every chunk in a logarithmic number of steps, for texts of any length.
"""

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from starhouse.llm.tasks import with_text_fields
from starhouse.llm.transducer import END, START, Transducer
from starhouse.llm.vocabulary import broadcast_tokenizer

UNUSED = -1

# Cache the transducer per worker process so that compiled transitions are reused across tasks.
_get_cached_transducer = lru_cache(1)(Transducer)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 128,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` (byte-level BPE) to every input row, without a shuffle.

    No BOS or EOS token is added, and a special token's string inside a text counts as a single token. Null and
    empty texts count as 0, and texts are never truncated. ``chunk_chars`` does not affect the counts. Each row is
    counted independently, including duplicates. Only the text column is read, and existing ``n_bytes`` and
    ``n_tokens`` columns are replaced. Empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return with_text_fields(
        docs,
        text_column,
        lambda texts: _count_batch_tokens(
            tokenizer_broadcast.value, chunk_chars, texts
        ),
        "n_bytes long, n_tokens long",
    )


def _count_batch_tokens(
    tokenizer_json: str, chunk_chars: int, texts: list[bytes]
) -> dict:
    n_tokens = count_tokens_per_text(
        _get_cached_transducer(tokenizer_json),
        [text.decode() for text in texts],
        chunk_chars,
    )
    return {"n_bytes": list(map(len, texts)), "n_tokens": n_tokens}


def count_tokens_per_text(
    transducer: Transducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    """Count the tokens in each text with a prefix scan over per-chunk state maps.

    Each text's last chunk is padded with ``END`` markers, which emit no tokens.
    """
    transducer.trim()
    padded = [
        symbols + END * (-len(symbols) % chunk_chars)
        for symbols in map(transducer.symbols, texts)
    ]
    chunks = np.frombuffer(
        "".join(padded).encode("utf-32-le", "surrogatepass"), "<u4"
    ).reshape(-1, chunk_chars)
    _, cumulative_counts = prefix_scan(*build_state_maps(transducer, chunks))
    last_chunk_idx = np.cumsum([len(symbols) // chunk_chars for symbols in padded]) - 1
    return np.diff(cumulative_counts[last_chunk_idx, 0], prepend=0)


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and entry state, return the index of the next chunk's entry state and the token count.

    Entry 0 of every chunk is the start state. The others are the possible exit states of the previous chunk, added
    until a fixed point is reached. Runs from different states converge quickly, so there are rarely more than two.
    """
    entry_states = [np.full(len(chunks), START)]
    transitions = []
    token_counts = []
    while len(pending_idx := np.flatnonzero(entry_states[-1] != UNUSED)):
        states = entry_states[-1][pending_idx]
        n_tokens = np.zeros(len(pending_idx), np.int64)
        for characters in chunks[pending_idx].T.copy():
            states, n_emitted = transducer.step(states, characters)
            n_tokens += n_emitted
        next_chunk_idx = (pending_idx + 1) % len(chunks)
        state_matches = np.column_stack(entry_states)[next_chunk_idx] == states[:, None]
        is_new = ~state_matches.any(1)
        transitions.append(
            _scatter(
                np.where(is_new, len(entry_states), state_matches.argmax(1)),
                pending_idx,
                len(chunks),
                0,
            )
        )
        token_counts.append(_scatter(n_tokens, pending_idx, len(chunks), 0))
        entry_states.append(
            _scatter(states[is_new], next_chunk_idx[is_new], len(chunks), UNUSED)
        )
    return np.column_stack(transitions), np.column_stack(token_counts)


def prefix_scan(
    transitions: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps, doubling the stride at each step (Hillis and Steele, 1986)."""
    transitions = transitions.copy()
    token_counts = token_counts.copy()
    stride = 1
    while stride < len(transitions):
        prefix_transitions = transitions[:-stride]
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], prefix_transitions, 1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], prefix_transitions, 1
        )
        stride *= 2
    return transitions, token_counts


def _scatter(
    values: np.ndarray, indices: np.ndarray, size: int, fill_value: int
) -> np.ndarray:
    result = np.full(size, fill_value)
    result[indices] = values
    return result
