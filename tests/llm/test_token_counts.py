from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import corpus, queries, transducer
from starhouse.llm.token_counts import count_tokens, prefix_scan, count_tokens_per_text
from starhouse.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import edge_case_texts, documents, generate_prose
from tests.support import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def compiled(tokenizer_file):
    return transducer.Transducer(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(edge_case_texts | st.text(max_size=20), min_size=1, max_size=8),
    chunk=st.sampled_from([1, 2, 7, 128]),
)
def test_counts_match_tokenizer_at_any_chunk_size(compiled, token_ids, texts, chunk):
    assert count_tokens_per_text(compiled, texts, chunk).tolist() == [
        len(token_ids(text)) for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", "=", " ", "\n", "0", "ab", "'", "語"])
def test_counts_match_tokenizer_for_repeated_runs_spanning_chunks(
    compiled, token_ids, unit
):
    texts = [f"x{unit * 3001}y", unit * 1000]
    assert count_tokens_per_text(compiled, texts, 37).tolist() == [
        len(token_ids(text)) for text in texts
    ]


def test_state_cache_eviction_does_not_change_counts(compiled, token_ids, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 10)
    for text in (generate_prose(100, 1), generate_prose(100, 2)):
        assert count_tokens_per_text(compiled, [text], 16).tolist() == [
            len(token_ids(text))
        ]


def test_prefix_scan_matches_sequential_composition():
    transitions, emitted = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    state, total = np.arange(4), np.zeros(4, int)
    for step, (scanned_state, scanned_total) in enumerate(
        zip(*prefix_scan(transitions, emitted))
    ):
        state, total = transitions[step][state], total + emitted[step][state]
        assert (scanned_state.tolist(), scanned_total.tolist()) == (
            state.tolist(),
            total.tolist(),
        )


def test_query_matches_tokenizer_without_shuffle(spark, corpus_dir, token_ids):
    rows = (
        corpus.read(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    counts = [
        (doc_id, len(text.encode()), len(token_ids(text))) for doc_id, text in rows
    ]
    result = queries.token_counts(spark, corpus_dir)
    assert_same_rows(result, [(*row, row[2] > 1024) for row in counts])
    assert "Exchange" not in physical_plan(result)


def test_edge_case_rows(spark, tokenizer_file, token_ids):
    rows = [
        (1, None),
        (None, ""),
        (3, "né <|endoftext|>"),
        (3, "né <|endoftext|>"),
        (4, generate_prose(200_000, 1)),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'old' AS n_tokens", "'mine' AS result"
    )
    assert_same_rows(
        count_tokens(docs, tokenizer_file).select(
            "doc_id", "n_bytes", "n_tokens", "result"
        ),
        [
            (doc_id, len((text or "").encode()), len(token_ids(text)), "mine")
            for doc_id, text in rows
        ],
    )
    assert count_tokens(docs.limit(0), tokenizer_file).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
