import numpy as np
import pytest

import corpus_pipeline
from starhouse.llm.encoding import ID
from tests.llm.texts import generate_prose, words
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, n_chars long, keep string, n_words string, contaminated string"
SHARED = generate_prose(66, 100)
ITEM = generate_prose(30, 101)
LONG = generate_prose(40_000, 102)
CLEAN = {doc_id: generate_prose(120, doc_id) for doc_id in range(20, 40)}
# Synthetic corpus that exercises every pipeline stage.
TEXTS = {
    1: LONG,
    2: LONG,
    3: LONG + " One more.",
    4: f"{generate_prose(110, 4)}\n{SHARED}",
    5: f"{generate_prose(110, 5)}\n{SHARED}\nThe end.",
    6: f"{generate_prose(110, 6)} {ITEM}",
    7: "spam " * 300,
    8: "### ".join(words(200, 8)),
    9: None,
    10: "",
    11: SHARED,
    None: generate_prose(90, 12),
    **CLEAN,
}
EXPECTED_RETAINED_TEXTS = {
    1: LONG,
    4: TEXTS[4],
    5: f"{generate_prose(110, 5)}\nThe end.",
    None: TEXTS[None],
    **CLEAN,
}


def make_document_rows(texts):
    return [
        (doc_id, text, None, len(text or ""), "a", "b", "c")
        for doc_id, text in texts.items()
    ]


def write_test_corpus(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return write_test_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        make_document_rows(TEXTS) + make_document_rows({20: CLEAN[20]}),
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, planted, tmp_path
):
    docs_df, dropped_ids = spark.read.parquet(f"{planted}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == input_df.schema
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[7, 8, 9, 10], [2, 3, 20], [11], [6]]
    assert_same_rows(docs_df, make_document_rows(EXPECTED_RETAINED_TEXTS))


def test_pipeline_packs_exactly_the_retained_texts(spark, planted, token_ids):
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, planted).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID).tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 1]
        for doc_id, text in EXPECTED_RETAINED_TEXTS.items()
    }


def test_cli_writes_sequences_containing_all_retained_tokens(
    spark, planted, token_ids, tmp_path, capsys
):
    corpus_pipeline.main(["--corpus", planted, "--out", str(tmp_path), "--pad-id", "7"])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    packed_tokens = sorted(
        token for row in sequences for token in row.input_ids[: row.n_tokens]
    )
    assert packed_tokens == sorted(
        token
        for text in EXPECTED_RETAINED_TEXTS.values()
        for token in [*token_ids(text), 1]
    )
    assert {token for row in sequences for token in row.input_ids[row.n_tokens :]} == {
        7
    }
    assert "benchmark_decontamination" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--corpus", planted, "--out", str(tmp_path), "--pad-id", "8"]
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_test_corpus(spark, tmp_path, [])).collect()
        == []
    )
