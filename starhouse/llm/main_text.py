"""Extract the main content of a web page using a minimum cut over its text blocks.

A classifier's log-odds for each block set its capacity to the "content" or "boilerplate" terminal. Edges between
blocks that are adjacent, or close in the DOM tree, penalise giving them different labels. As a result, a short or
linked line inside an article is kept, while an isolated sentence among menus is dropped.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from starhouse.llm.block_features import (
    ARTICLE,
    PRIOR_WEIGHTS,
    SURROUNDING,
    UNMARKED,
    container,
    extract_block_features,
)
from starhouse.llm.fitting import run_gradient_descent, sigmoid
from starhouse.llm.min_cut import solve_min_cut
from starhouse.llm.page_blocks import Page
from starhouse.llm.tasks import column, sample_distinct, with_text_fields

PRIOR = np.array(list(PRIOR_WEIGHTS.values()))
# L2 regularisation strength towards the prior weights, which are the only signal for pages without semantic markup.
PRIOR_STRENGTH = 0.02
FEATURE_LEVELS = 10
TRAINING_STEPS = 200

# In log-odds: the bias a block gets from the page's markup, and the penalties for labelling two blocks differently.
MARKUP_LOG_ODDS = {ARTICLE: 1.0, UNMARKED: 0.0, SURROUNDING: -16.0}
ADJACENCY_COST = 2.4
SAME_CONTAINER_COST = 0.4
CAPACITY_PER_LOG_ODDS = 20


def fit_block_classifier(
    pages: DataFrame, sample_size: int = 2000, html_column: str = "html"
) -> np.ndarray:
    """Fit a logistic regression on the blocks of at most ``sample_size`` pages, using their markup as labels.

    Features are quantised to ``FEATURE_LEVELS`` steps and identical examples are aggregated into counts, so fewer
    than 40,000 rows are collected to the driver.
    """
    sample = sample_distinct(
        pages.select(column(html_column).alias("html")), sample_size, pages.count()
    )
    labelled = with_text_fields(
        sample, "html", _build_training_examples, "examples array<array<tinyint>>"
    )
    count_rows = sorted(
        labelled.select(explode("examples").alias("example"))
        .groupBy("example")
        .count()
        .collect()
    )
    if not count_rows:
        return PRIOR
    examples, counts = map(np.array, zip(*count_rows))
    features = examples[:, 1:] / FEATURE_LEVELS
    targets = examples[:, 0]
    frequencies = counts / counts.sum()

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            frequencies * (sigmoid(features @ weights) - targets)
        ) @ features + PRIOR_STRENGTH * (weights - PRIOR)

    return run_gradient_descent(
        gradient, PRIOR, 1 / (len(PRIOR) / 4 + PRIOR_STRENGTH), TRAINING_STEPS
    )


def extract_main_text(
    pages: DataFrame, weights: np.ndarray | None = None, html_column: str = "html"
) -> DataFrame:
    """Add the article ``text`` (including the headline), ``n_blocks`` and ``n_kept_blocks`` to every input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden elements are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with one space.
    The classifier is fitted on the input pages unless ``weights`` is provided. The pages are not shuffled.

    Null or empty HTML, or a page without an article, yields an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. A block with the same cost under either label is dropped.
    Duplicate rows are preserved. Only the HTML column is read, and existing columns with the same names as the output
    columns are replaced. Empty input returns no rows.
    """
    weights = (
        fit_block_classifier(pages, html_column=html_column)
        if weights is None
        else weights
    )
    result_schema = "text string, n_blocks int, n_kept_blocks int"
    return with_text_fields(
        pages, html_column, partial(_extract_text_batch, weights), result_schema
    )


def select_content_blocks(page: Page, weights: np.ndarray) -> list[str]:
    """Return the text of each block on the content side of the page's minimum cut."""
    if not page.blocks:
        return []
    features, labels = extract_block_features(page)
    log_odds = np.array(features) @ weights + [
        MARKUP_LOG_ODDS[label] for label in labels
    ]
    edges, last_idx_by_container = [], {}
    for idx, block in enumerate(page.blocks):
        if idx:
            edges.append((idx - 1, idx, ADJACENCY_COST / (1 + block.distance)))
        if labels[idx] != SURROUNDING:
            block_container = container(block)
            if block_container in last_idx_by_container:
                edges.append(
                    (last_idx_by_container[block_container], idx, SAME_CONTAINER_COST)
                )
            last_idx_by_container[block_container] = idx
    # There is no penalty for cutting where the markup already delimits boilerplate, such as a menu or an advert.
    smoothing_edges = (
        edge
        for edge in edges
        if (labels[edge[0]] == SURROUNDING) == (labels[edge[1]] == SURROUNDING)
    )
    is_content = solve_min_cut(
        np.rint(log_odds * CAPACITY_PER_LOG_ODDS).astype(int).tolist(),
        ((a, b, round(cost * CAPACITY_PER_LOG_ODDS)) for a, b, cost in smoothing_edges),
    )
    return [block.text for block, keep in zip(page.blocks, is_content) if keep]


def _extract_text_batch(weights: np.ndarray, sources: list[bytes]) -> dict:
    pages = [Page(source.decode()) for source in sources]
    content_blocks = [select_content_blocks(page, weights) for page in pages]
    return {
        "text": list(map(" ".join, content_blocks)),
        "n_blocks": [len(page.blocks) for page in pages],
        "n_kept_blocks": list(map(len, content_blocks)),
    }


def _build_training_examples(sources: list[bytes]) -> dict:
    """Build a ``[label, *quantised features]`` example for each markup-labelled block of each page."""

    def build_page_examples(source: bytes) -> list[list[int]]:
        labelled = (
            pair
            for pair in zip(*extract_block_features(Page(source.decode())))
            if pair[1] != UNMARKED
        )
        return [
            [int(label == ARTICLE), *(round(value * FEATURE_LEVELS) for value in row)]
            for row, label in labelled
        ]

    return {"examples": list(map(build_page_examples, sources))}
