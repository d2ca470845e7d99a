import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import corpus, packing, queries
from starhouse.llm.encoding import ID, Encoder
from starhouse.llm.packing import Packer, Piece, assemble_sequences, pack_documents
from tests.llm.texts import edge_case_texts, documents, generate_prose
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def make_document(doc_id, length):
    return Piece(doc_id, 0, length, length, np.arange(length, dtype=ID).tobytes())


def check_contiguous_lengths(rows, group_col, offset_col):
    """Assert that each group's pieces are contiguous from offset 0 and return the total length per group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[group_col]].append(row)
    for pieces in groups.values():
        assert [piece[offset_col] for piece in pieces] == [
            0,
            *accumulate(piece.length for piece in pieces[:-1]),
        ]
    return {
        key: sum(piece.length for piece in pieces) for key, pieces in groups.items()
    }


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts | st.text(max_size=20), max_size=8))
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, ID).tolist() for ids in encoded] == list(
        map(token_ids, texts)
    )


def test_encoder_character_classes_match_tokenizer(encoder, token_ids):
    texts = [
        " a{0}b 1{0}2 !{0}? x{0}{0} y".format(chr(code_point))
        for code_point in range(0x900)
    ]
    encoded = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, ID).tolist() for ids in encoded] == list(
        map(token_ids, texts)
    )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packed = Packer(10, open_windows=2, max_padding=9).pack(
        make_document(i, size) for i, size in enumerate([5, 7, 2, 6, 4])
    )
    actual = [
        ([piece.doc_id for piece in window.pieces], is_open)
        for window, is_open in packed
    ]
    assert actual == [([1, 2], False), ([3, 4], False), ([0], False)]


def test_packer_splits_document_to_avoid_exceeding_max_padding():
    packed = Packer(10, open_windows=1, max_padding=1).pack(
        [make_document(0, 6), make_document(1, 7)]
    )
    actual = [
        ([piece[:3] for piece in window.pieces], is_open) for window, is_open in packed
    ]
    assert actual == [([(0, 0, 6), (1, 0, 4)], False), ([(1, 4, 3)], True)]


@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 6))
def test_every_token_is_packed_once_and_at_most_one_sequence_exceeds_max_padding(
    sizes, open_windows, max_padding
):
    packer = Packer(20, open_windows, max_padding)
    windows = [
        window
        for window, _ in packer.finish(
            make_document(*entry) for entry in enumerate(sizes)
        )
    ]
    assert all(
        sum(piece.length for piece in window.pieces) == 20 - window.room <= 20
        for window in windows
    )
    assert sum(window.room > max_padding for window in windows) <= 1
    pieces = sorted(piece for window in windows for piece in window.pieces)
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        make_document(*entry).ids for entry in enumerate(sizes)
    )


def test_query_packs_every_token_once_with_under_one_percent_padding(
    spark, corpus_dir, token_ids
):
    docs = corpus.read(spark, corpus_dir, "documents").collect()
    ids_by_doc = {row.doc_id: np.array([*token_ids(row.text), 1], ID) for row in docs}
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert check_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
    lengths = check_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_partial_windows_are_merged_across_multiple_levels(
    spark, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", 2)
    docs_df = documents(
        spark,
        [(doc_id, generate_prose(9 + doc_id % 5, doc_id)) for doc_id in range(120)],
    ).repartition(12)
    pieces = pack_documents(
        docs_df, tokenizer_file, 1, length=48, open_windows=2, max_padding=1
    ).collect()
    lengths = check_contiguous_lengths(pieces, "sequence_id", "offset")
    assert max(lengths) >> packing.TASK_BITS + packing.COUNT_BITS >= 2
    assert sum(length < 47 for length in lengths.values()) <= 1
    assert check_contiguous_lengths(pieces, "doc_id", "start") == {
        piece.doc_id: piece.doc_tokens for piece in pieces
    }
    assert len({piece.doc_id for piece in pieces}) == 120


def test_handles_edge_case_rows(spark, tokenizer_file, token_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, generate_prose(100_000, 1)),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'x' AS length", "'y' AS sequence_id", "true AS open"
    )
    pieces = pack_documents(docs_df, tokenizer_file, 1).collect()
    assert_same_rows(
        [
            (row.doc_id, *entry)
            for row in pieces
            for entry in enumerate(np.frombuffer(row.ids, ID).tolist(), row.start)
        ],
        [
            (doc_id, *entry)
            for doc_id, text in rows
            for entry in enumerate([*token_ids(text), 1])
        ],
    )
    assert pack_documents(docs_df.limit(0), tokenizer_file, 1).collect() == []


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 13)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, token_ids, text, padding
):
    pieces_df = pack_documents(
        documents(spark, [(7, text)]), tokenizer_file, 1, length=16, max_padding=0
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=0, length=16).collect()
    assert sequence.input_ids == [*token_ids(text), 1, *[0] * padding]
    assert (sequence.piece_offsets, sequence.doc_ids) == ([0], [7])
