import numpy as np
import pytest

from starhouse.llm import corpus, queries
from starhouse.llm.quality import (
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from tests.llm.texts import documents, generate_prose, words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_quality_model(corpus.read(spark, corpus_dir, "documents"))


def test_label_model_recovers_true_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.6, 0.9])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.5, 0.7, 0.95])
    is_good = rng.random(40_000) < 0.75
    is_correct = rng.random((40_000, 6)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD) * (
        rng.random((40_000, 6)) < 0.7
    )

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    assert ((label_model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(1) >= 0) == is_good
    ).mean()


def test_query_agrees_with_held_out_labels(spark, corpus_dir):
    labels_df = corpus.read(spark, corpus_dir, "labels")
    scored_rows = (
        queries.quality_scores(spark, corpus_dir).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.keep for row in scored_rows if row.quality == 1]) >= 0.99
    assert np.mean([row.keep for row in scored_rows if row.quality == 0]) <= 0.05


def test_handles_edge_case_rows(spark, model):
    # Synthetic low-quality texts.
    low_quality_texts = [
        "buy " * 50_000,
        " | ".join(words(200, 1)),
        "!! ".join(words(30, 2) * 5).upper(),
        "### ".join(words(90, 3)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, generate_prose(80, 4)),
        (5, generate_prose(80, 5)),
        (5, generate_prose(80, 5)),
    ]
    rows += [(6, generate_prose(200_000, 6)), *enumerate(low_quality_texts, 10)]
    scored_df = score_quality(
        documents(spark, rows).selectExpr("*", "'old' AS keep", "'mine' AS votes"),
        model,
    )
    assert_same_rows(
        scored_df.selectExpr("doc_id", "keep", "quality_score = 0", "votes"),
        [
            (doc_id, doc_id in (None, 5, 6), doc_id in (1, 2, 3), "mine")
            for doc_id, _ in rows
        ],
    )


def test_rejects_long_text_with_low_quality_suffix(spark, model):
    rows = [
        (1, generate_prose(3000, 1)),
        (2, generate_prose(3000, 1) + " $$$" * 30_000),
    ]
    assert_same_rows(
        score_quality(documents(spark, rows), model).select("doc_id", "keep"),
        [(1, True), (2, False)],
    )


def test_keeps_entire_clean_corpus_when_one_third_of_rows_are_duplicates(spark):
    rows = [
        (doc_id, generate_prose(5 + 7 * doc_id, doc_id)) for doc_id in range(60)
    ] + [(99, generate_prose(40, 99))] * 30
    assert score_quality(documents(spark, rows)).where("NOT keep").collect() == []


def test_scores_empty_and_all_null_corpora(spark):
    assert score_quality(documents(spark, [])).collect() == []
    assert_same_rows(
        score_quality(documents(spark, [(1, None)])), [(1, None, 0.0, False)]
    )
