"""Feature extraction for the classifier that labels page blocks as article text or boilerplate."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import accumulate

from starhouse.llm.page_blocks import HEADINGS, BOILERPLATE_TAGS, Block, Element, Page

# Initial weights before training, in log-odds of a block being article text. Each feature ranges from 0 to 1.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "size": 1.5,
    "linked_share": -4.0,
    "ends_sentence": 0.5,
    "prose_tag": 0.5,
    "in_core": 5.5,
    "beside_core": 3.0,
    "is_headline": 5.5,
    "in_record": -7.0,
    "stock_phrase": -1.5,
}
ARTICLE, UNMARKED, SURROUNDING = 1, 0, -1

PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
SENTENCE_ENDS = '.!?…。"”»'
# Phrases typical of notices and other page boilerplate.
BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (?:use|service)|subscribe|newsletter|sign up|log in"
    r"|advertisement|sponsored|read more|share this|follow us"
)
MAX_BOILERPLATE_CHARS = 200
# Shorter blocks may be names, dates or captions; longer blocks are treated as prose.
MAX_LABEL_CHARS = 60
# Score multipliers for the container of the lead paragraph and for text marked up as article content.
LEAD_FACTOR, MARKED_FACTOR = 8, 4


def extract_block_features(page: Page) -> tuple[list[tuple[float, ...]], list[int]]:
    """Return each block's feature vector, in ``PRIOR_WEIGHTS`` order, and its markup-derived label."""
    prose_lengths = [
        len(block.text) * (1 - block.linked_share) for block in page.blocks
    ]
    labels = _propagate_markup_labels(page, prose_lengths)
    headline_idx = _find_headline(page, labels)
    in_record = _flag_blocks_within(
        page, _find_repeated_records(page, prose_lengths, headline_idx)
    )
    candidate_lengths = [
        0 if label == SURROUNDING or is_record else length
        for length, label, is_record in zip(prose_lengths, labels, in_record)
    ]
    core = _find_core_containers(page, candidate_lengths, labels, headline_idx)
    in_core = _flag_blocks_within(page, core)
    in_article = _flag_blocks_within(
        page, _find_article_containers(page, core, headline_idx)
    )
    features = [
        (
            1.0,
            min(1.0, math.log(len(block.text)) / math.log(400)),
            block.linked_share,
            block.text[-1] in SENTENCE_ENDS,
            block.box.tag in PROSE_TAGS,
            in_core[idx],
            in_article[idx] and idx != headline_idx and not in_core[idx],
            idx == headline_idx,
            in_record[idx],
            len(block.text) < MAX_BOILERPLATE_CHARS
            and bool(BOILERPLATE_PATTERN.search(block.text.lower())),
        )
        for idx, block in enumerate(page.blocks)
    ]
    return features, labels


def container(block: Block) -> Element:
    """Return the element that contains this block and its sibling paragraphs."""
    element = block.box
    is_paragraph = (
        element.parent
        and element.stop - element.first == 1
        and not element.marks.article
    )
    return (element.parent if is_paragraph else element).container


def _flag_blocks_within(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a flag per block indicating whether it is inside any of the given elements."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _propagate_markup_labels(page: Page, prose_lengths: list[float]) -> list[int]:
    """Propagate markup labels from elements down to their blocks.

    A form, layout class or unclosed menu may wrap the whole page. Its label is ignored if it contains ``<main>``, or
    most of the prose and an ``<h1>``. A nested ``<article>`` is treated as a comment.
    """
    cumulative_lengths = [0, *accumulate(prose_lengths)]
    landmarks = defaultdict(set)
    for element in reversed(page.boxes):
        landmarks[element] |= {element.tag} & {"main", "h1", "article"}
        landmarks[element.parent] |= landmarks[element]

    element_labels = {None: UNMARKED}
    in_article = {None: False}
    for element in page.boxes:
        has_most_prose = (
            2 * (cumulative_lengths[element.stop] - cumulative_lengths[element.first])
            > cumulative_lengths[-1]
        )
        required_tags = {"h1", "article"} if element.tag in BOILERPLATE_TAGS else {"h1"}
        is_wrapper = "main" in landmarks[element] or (
            required_tags <= landmarks[element]
            and (has_most_prose or element.tag == "article")
        )
        is_comment = (
            element.tag == "article"
            and in_article[element.parent]
            and "h1" not in landmarks[element]
        )
        if element.tag == "h1" and in_article[element.parent]:
            element_labels[element] = ARTICLE
        elif (
            element_labels[element.parent] == SURROUNDING
            or is_comment
            or (element.marks.surrounding and not is_wrapper)
        ):
            element_labels[element] = SURROUNDING
        else:
            element_labels[element] = (
                ARTICLE if element.marks.article else element_labels[element.parent]
            )
        in_article[element] = in_article[element.parent] or (
            element.tag == "article" and element_labels[element] == ARTICLE
        )
    return [element_labels[block.box] for block in page.blocks]


def _find_headline(page: Page, labels: list[int]) -> int | None:
    """Return the index of the block that best matches the page title, falling back to the first ``<h1>``.

    Blocks labelled as article content take priority.
    """

    def score_headline(idx: int) -> tuple[int, bool]:
        block = page.blocks[idx]
        prefix = block.text[: len(page.title)]
        matches_title = prefix in page.title and (
            block.box.tag in HEADINGS or 2 * len(prefix) > len(page.title)
        )
        return matches_title * len(prefix), block.box.tag == "h1"

    candidates = (
        idx
        for idx, block in enumerate(page.blocks)
        if labels[idx] != SURROUNDING
        and (block.linked_share < 0.5 or labels[idx])
        and any(score_headline(idx))
    )
    return max(
        candidates, key=lambda idx: (labels[idx], *score_headline(idx)), default=None
    )


def _find_repeated_records(
    page: Page, prose_lengths: list[float], headline_idx: int | None
) -> list[Element]:
    """Find structurally similar siblings that pair a name, date or link with prose, such as comments and teasers."""

    def is_metadata(block: Block) -> bool:
        is_caption = (
            len(block.text) < MAX_LABEL_CHARS and block.text[-1] not in SENTENCE_ENDS
        )
        return block.linked_share > 0.5 or (
            is_caption and block.box.tag not in (*HEADINGS, "li", "td", "th", "dt")
        )

    def get_signature(element: Element) -> Hashable:
        boundary_blocks = page.blocks[element.first], page.blocks[element.stop - 1]
        return (
            element.parent,
            element.tag,
            *(
                (block.box.tag, block.box.depth, is_metadata(block))
                for block in boundary_blocks
            ),
        )

    cumulative_lengths = [0, *accumulate(prose_lengths)]
    candidates = [
        element
        for element in page.boxes
        if element.stop - element.first > 1
        and element.tag not in ("p", "tr")
        and not (
            headline_idx is not None and element.first <= headline_idx < element.stop
        )
        and (
            is_metadata(page.blocks[element.first])
            or page.blocks[element.stop - 1].linked_share > 0.5
        )
        and cumulative_lengths[element.stop] - cumulative_lengths[element.first]
        >= MAX_LABEL_CHARS
    ]
    signature_counts = Counter(map(get_signature, candidates))
    return [
        element
        for element in candidates
        if signature_counts[get_signature(element)] > 1
    ]


def _find_core_containers(
    page: Page, prose_lengths: list[float], labels: list[int], headline_idx: int | None
) -> set[Element]:
    """Find the container, or group of containers, with the highest weighted prose length.

    Similar siblings are scored as one group if they share a CSS class or wrap single paragraphs.
    """
    scores, members, lead_group = defaultdict(float), defaultdict(set), None
    for idx, block in enumerate(page.blocks):
        if not prose_lengths[idx]:
            continue
        element = container(block)
        is_groupable = (
            element.marks.classes
            or element.tag == "section"
            or (element.stop - element.first == 1 and element.depth > 1)
        )
        group = (
            (element.parent, element.tag, element.marks.classes)
            if is_groupable and element.tag != "article"
            else element
        )
        scores[group] += prose_lengths[idx] * (
            MARKED_FACTOR if labels[idx] == ARTICLE else 1
        )
        members[group].add(element.article or element)
        is_paragraph = prose_lengths[idx] >= MAX_LABEL_CHARS or (
            block.box.tag == "p" and block.text[-1] in SENTENCE_ENDS
        )
        is_paragraph &= block.box.tag not in HEADINGS
        if (
            lead_group is None
            and headline_idx is not None
            and idx >= headline_idx
            and is_paragraph
        ):
            lead_group = group
    return members[
        max(
            scores,
            key=lambda group: scores[group]
            * (LEAD_FACTOR if group == lead_group else 1),
            default=None,
        )
    ]


def _find_article_containers(
    page: Page, core: set[Element], headline_idx: int | None
) -> list[Element]:
    """Find elements that may contain article text outside the core containers.

    These are either marked up as article content or start with the headline.
    """
    containers = [
        element.parent
        for element in core
        if element.parent and element.parent.marks.article and not element.marks.article
    ]
    if headline_idx is not None:
        element = container(page.blocks[headline_idx])
        if (
            element in core
            and page.blocks[headline_idx].box.tag not in HEADINGS
            and not element.marks.article
        ):
            element = element.parent or element
        if (
            element.parent
            and element.first == headline_idx
            and any(
                element.first <= core_element.first < element.stop
                for core_element in core
            )
        ):
            containers.append(element)
    return containers
