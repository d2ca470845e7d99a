"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping labelling functions vote on each document. Expectation-maximisation estimates their accuracies from their
agreement (Dawid and Skene, 1979), which converts a document's votes into the probability that it is good. These soft
labels train a linear scorer on hashed features, which also scores texts on which the labelling functions abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, xxhash64

from starhouse.llm.fitting import run_gradient_descent, sigmoid
from starhouse.llm.tasks import column, sample_distinct, with_text_fields
from starhouse.llm.text_signals import FEATURE_BITS, FEATURE_FAMILIES, Signals
from starhouse.llm.words import lengths_to_offsets

GOOD, BAD = 1, -1
# The label model is fitted on one row per vote pattern, so on at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12
# Prior pseudo-counts of correct and incorrect votes, per labelling function and class.
PRIOR_RIGHT, PRIOR_WRONG = 2.0, 1.0
TRAINING_STEPS = 150
WEIGHT_DECAY = 1e-5


class LabellingFunction(NamedTuple):
    """Votes good or bad when a measure is at or beyond the ``good`` or ``bad`` threshold, and abstains in between.

    It also abstains on texts with fewer than ``min_words`` words, where the measure is unreliable.
    """

    measure: str
    good: float
    bad: float
    min_words: int = 1

    def votes(self, values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        scaled_values = (values - self.good) / (self.bad - self.good)
        return np.select(
            [n_words < self.min_words, scaled_values <= 0, scaled_values >= 1],
            [0, GOOD, BAD],
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", good=0.02, bad=0.06),
    LabellingFunction("marks", good=0.1, bad=0.2, min_words=8),
    LabellingFunction("capitals", good=0.15, bad=0.5, min_words=4),
    LabellingFunction("plain_words", good=0.9, bad=0.7),
    LabellingFunction("function_words", good=0.15, bad=0.06, min_words=25),
    LabellingFunction("sentence_ends", good=0.03, bad=0.01, min_words=60),
    LabellingFunction("commonest_word", good=0.18, bad=0.28, min_words=20),
    LabellingFunction("stutters", good=0.08, bad=0.3, min_words=4),
    LabellingFunction("repeated_triples", good=0.15, bad=0.4, min_words=6),
    LabellingFunction("variety", good=4.0, bad=3.0, min_words=25),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labelling function's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes. Abstentions are ignored."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on the distinct vote patterns and their counts until the soft labels converge."""

    def estimate_accuracy(label: int, class_counts: np.ndarray) -> np.ndarray:
        correct_votes = class_counts @ (patterns == label)
        total_votes = class_counts @ (patterns != 0)
        return (correct_votes + PRIOR_RIGHT) / (total_votes + PRIOR_RIGHT + PRIOR_WRONG)

    # Each kind of low-quality text triggers only some heuristics, so initialise as bad on two votes, not a majority.
    prob_good = ((patterns == BAD).sum(1) < 2).astype(float)
    while True:
        class_prior = (counts @ prob_good + 1) / (counts.sum() + 2)
        model = LabelModel(
            class_prior,
            estimate_accuracy(GOOD, counts * prob_good),
            estimate_accuracy(BAD, counts * (1 - prob_good)),
        )
        prev_prob_good = prob_good
        prob_good = model.posterior(patterns)
        if counts @ np.abs(prob_good - prev_prob_good) <= 1e-7 * counts.sum():
            return model


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 5000,
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on the votes for all texts, and the scorer on at most ``sample_size`` texts.

    Duplicate texts count once in both, so a large group of duplicates is not learned as a class of its own. Null
    and blank texts are excluded. If no texts remain, the scorer has zero weights and predicts 0.5.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers are supported")
    texts_df = docs.select(column(text_column).alias("text")).where(
        col("text").rlike(r"\S")
    )
    votes_df = with_text_fields(
        texts_df, "text", partial(_compute_votes, labellers), "votes array<tinyint>"
    )
    patterns = (
        votes_df.groupBy("votes")
        .agg(count_distinct(xxhash64("text")).alias("texts"))
        .toArrow()
    )
    counts = patterns["texts"].to_numpy()
    label_model = fit_label_model(
        _flatten_to_numpy(patterns["votes"]).reshape(-1, len(labellers)), counts
    )

    example_schema = "votes array<tinyint>, features array<int>, amounts array<float>"
    sample_df = sample_distinct(texts_df, sample_size, int(counts.sum()))
    examples = (
        with_text_fields(
            sample_df,
            "text",
            partial(_build_training_examples, labellers),
            example_schema,
        )
        .drop("text")
        .toArrow()
    )
    targets = label_model.posterior(
        _flatten_to_numpy(examples["votes"]).reshape(-1, len(labellers))
    )
    return QualityModel(label_model, _fit_scorer(examples, targets))


def score_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1 to each row, and a ``keep`` flag for scores at or above the threshold.

    If no model is given, one is fitted on the input. Texts with no words, including nulls, score 0, and long texts
    are not truncated. Identical texts get the same score, so duplicates share the same ``keep`` value. Only the text
    column is read, and existing columns with the two output names are replaced. An empty table produces no rows.
    """
    model = model or fit_quality_model(docs, text_column=text_column)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: list[bytes]) -> dict:
        signals = Signals(texts)
        text_idx, feature_idx, feature_values = signals.features()
        log_odds = np.bincount(
            text_idx,
            broadcast_weights.value[feature_idx] * feature_values,
            minlength=len(texts),
        )
        return {"quality_score": np.where(signals.n_words > 0, sigmoid(log_odds), 0.0)}

    scored_df = with_text_fields(docs, text_column, score_batch, "quality_score double")
    return scored_df.withColumn("keep", col("quality_score") >= threshold)


def _apply_labelling_functions(
    labellers: Sequence[LabellingFunction], signals: Signals
) -> list[list[int]]:
    measures = signals.measures()
    return np.column_stack(
        [
            labeller.votes(measures[labeller.measure], signals.n_words)
            for labeller in labellers
        ]
    ).tolist()


def _compute_votes(labellers: Sequence[LabellingFunction], texts: list[bytes]) -> dict:
    return {"votes": _apply_labelling_functions(labellers, Signals(texts))}


def _build_training_examples(
    labellers: Sequence[LabellingFunction], texts: list[bytes]
) -> dict:
    signals = Signals(texts)
    text_idx, feature_idx, feature_values = signals.features()
    order = np.argsort(text_idx, kind="stable")
    offsets = lengths_to_offsets(np.bincount(text_idx))
    return {
        "votes": _apply_labelling_functions(labellers, signals),
        "features": pa.ListArray.from_arrays(
            offsets, feature_idx[order].astype(np.int32)
        ),
        "amounts": pa.ListArray.from_arrays(
            offsets, feature_values[order].astype(np.float32)
        ),
    }


def _fit_scorer(examples: pa.Table, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on soft labels. Features present in every text act as the intercept."""
    weights = np.zeros(1 << FEATURE_BITS)
    if not len(targets):
        return weights
    feature_idx = _flatten_to_numpy(examples["features"]).astype(np.int64)
    feature_values = _flatten_to_numpy(examples["amounts"])
    feature_counts = examples["features"].combine_chunks().value_lengths().to_numpy()
    offsets = lengths_to_offsets(feature_counts)[:-1]

    def compute_gradient(current_weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                np.add.reduceat(current_weights[feature_idx] * feature_values, offsets)
            )
            - targets
        ) / len(targets)
        return (
            np.bincount(
                feature_idx,
                np.repeat(errors, feature_counts) * feature_values,
                minlength=len(current_weights),
            )
            + WEIGHT_DECAY * current_weights
        )

    return run_gradient_descent(
        compute_gradient, weights, 4 / FEATURE_FAMILIES, TRAINING_STEPS
    )


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy()
