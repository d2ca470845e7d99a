"""Format conversations with any chat template and derive the loss mask, treating the template as a black box.

Each successive prefix of the turns is rendered and compared with the previous one; the appended output is the new
turn's span. If the previous output is not a prefix of the new output, the template rewrites history (for example by
dropping earlier reasoning or moving the system prompt), which invalidates the spans found so far.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from starhouse.llm import chat_template
from starhouse.llm.chat_template import Turn
from starhouse.llm.tasks import ddl_to_arrow_schema, column, utf8
from starhouse.operators.joins import checkpoint_for_join, lookup

Template = Callable[[Sequence[Turn]], str]

# Two placeholder texts that differ at both ends and that a template is unlikely to escape or trim.
PROBE_TEXTS = "a", "b"
# Placeholder history used when rendering a later part of a conversation.
PREFIX_TURNS = Turn("user", PROBE_TEXTS[0]), Turn("assistant", PROBE_TEXTS[1])
BATCH_ROWS = 256

SPANS_TYPE = "array<struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>"
FORMATTED_SCHEMA = f"conv_id long, first_turn long, piece long, formatted string, spans {SPANS_TYPE}, rewrites_history boolean"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Span(NamedTuple):
    """End-exclusive code point offsets of a turn (including its markers) and of its text in the rendered output."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    formatted: str
    spans: list[Span]
    rewrites_history: bool


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
) -> DataFrame:
    """Render each conversation from its (``conv_id``, ``turn``, ``role``, ``text``) rows, ordered by ``turn``.

    Returns ``conv_id``, ``formatted``, ``spans`` (per turn: role, turn span, text span, and whether the text is in the
    ``loss`` mask) and ``rewrites_history``.

    A task buffers at most ``part_turns`` turns at a time. Longer conversations are split at turn numbers that are
    multiples of ``part_turns``, with one output row per part, ordered by ``first_turn`` and ``piece``. No turns are
    dropped. Concatenating the parts reproduces the full output, with one preamble and all separators, unless a turn's
    output depends on the content or number of preceding turns. If the template rewrites history, each part is rendered
    as a standalone conversation.

    A null text or role is treated as an empty string, and text is never truncated. Null turn numbers sort last. Ties
    are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    text_cols = [utf8(name).cast("string").alias(name) for name in ("role", "text")]
    rows = turns.select(
        *[column(name).cast("long").alias(name) for name in ("conv_id", "turn")],
        *text_cols,
    )
    turn_counts_df = rows.groupBy("conv_id").agg(
        count("*").alias("count"), F.min("turn").alias("opening")
    )
    long_conversations_df = checkpoint_for_join(
        turn_counts_df.where(col("count") > part_turns)
    )
    rows = lookup(
        rows, long_conversations_df, ["conv_id"], match_nulls=True
    ).selectExpr(
        *rows.columns,
        f"if(count IS NULL, 0, turn div {part_turns:d}) AS part",
        f"count IS NULL OR (turn div {part_turns:d}) <=> (opening div {part_turns:d}) AS is_first",
    )
    sort_keys = ["conv_id", "part", asc_nulls_last("turn"), "role", "text"]
    sorted_df = rows.repartition("conv_id", "part").sortWithinPartitions(*sort_keys)
    format_rows = partial(_format_parts, template, frozenset(loss_roles), part_turns)
    return sorted_df.mapInArrow(
        partial(_map_batch_rows, format_rows, ddl_to_arrow_schema(FORMATTED_SCHEMA)),
        FORMATTED_SCHEMA,
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute verification digests from the default template's output alone, returning one row per conversation.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` parsed turns. ``loss_sha256``
    hashes the ``loss_chars`` unescaped code points in the loss mask. Hashing is order-dependent, so the parts of each
    conversation are streamed through sequentially.
    """
    parts_df = formatted_df.select(
        "conv_id", "first_turn", "piece", "formatted", "spans"
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "piece"
    )
    return sorted_df.mapInArrow(
        partial(_map_batch_rows, _compute_digests, ddl_to_arrow_schema(DIGEST_SCHEMA)),
        DIGEST_SCHEMA,
    )


def render_incrementally(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render the conversation one turn at a time, returning the full output and each turn's span.

    If the template rewrites history, output ranges cannot be attributed to individual turns. Each span then covers
    only the turn's text in the final output, and is empty if the template omits that text.
    """
    formatted, spans = "", []
    for n_turns in range(1, len(turns) + 1):
        previous = formatted
        formatted = template(turns[:n_turns])
        if not formatted.startswith(previous):
            return _render_full_conversation(template, turns)
        spans.append(
            Span(
                len(previous),
                len(formatted),
                *_find_text_span(template, turns[:n_turns], n_turns - 1, formatted),
            )
        )
    return Rendering(formatted, spans, False)


def render_continuation(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render the output these turns append to an ongoing conversation, using placeholder turns as its history.

    A template that rewrites history is not append-only, so in that case the turns are rendered standalone.
    """
    prefix_turns = PREFIX_TURNS[:1] if turns[0].role == "assistant" else PREFIX_TURNS
    formatted, spans, rewrites_history = render_incrementally(
        template, [*prefix_turns, *turns]
    )
    if rewrites_history:
        return _render_full_conversation(template, turns)
    spans = spans[len(prefix_turns) :]
    prefix_length = spans[0].start
    return Rendering(
        formatted[prefix_length:],
        [Span(*(offset - prefix_length for offset in span)) for span in spans],
        False,
    )


def _render_full_conversation(template: Template, turns: Sequence[Turn]) -> Rendering:
    formatted = template(turns)
    text_spans = (
        _find_text_span(template, turns, turn_idx, formatted)
        for turn_idx in range(len(turns))
    )
    return Rendering(formatted, [Span(*span, *span) for span in text_spans], True)


def _find_text_span(
    template: Template, turns: Sequence[Turn], turn_idx: int, formatted: str
) -> tuple[int, int]:
    """Find the output span that depends on a turn's text by substituting probe texts and diffing the results."""
    probed_turns = (
        [*turns[:turn_idx], Turn(turns[turn_idx].role, probe), *turns[turn_idx + 1 :]]
        for probe in PROBE_TEXTS
    )
    output_a, output_b = map(template, probed_turns)
    start = min(
        _common_prefix_length(output_a, output_b),
        _common_prefix_length(output_a, formatted),
    )
    output_a, output_b, reversed_tail = (
        output[start:][::-1] for output in (output_a, output_b, formatted)
    )
    return start, len(formatted) - min(
        _common_prefix_length(output_a, output_b),
        _common_prefix_length(output_a, reversed_tail),
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search to avoid a character-by-character loop."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _format_parts(
    template: Template, loss_roles: frozenset, part_turns: int, rows: Iterable[dict]
) -> Iterator[tuple]:
    for (conv_id, _, is_first), part_rows in groupby(
        rows, itemgetter("conv_id", "part", "is_first")
    ):
        # A part only splits into multiple chunks if it has duplicate turn numbers.
        for chunk_idx, chunk in enumerate(_batched(part_rows, part_turns)):
            turns = [Turn(row["role"], row["text"]) for row in chunk]
            render = (
                render_incrementally
                if is_first and not chunk_idx
                else render_continuation
            )
            formatted, spans, rewrites_history = render(template, turns)
            span_records = [
                (turn.role, *span, turn.role in loss_roles)
                for turn, span in zip(turns, spans)
            ]
            yield conv_id, chunk[0][
                "turn"
            ], chunk_idx, formatted, span_records, rewrites_history


def _compute_digests(rows: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for formatted, spans in map(itemgetter("formatted", "spans"), parts):
            formatted_chars += len(formatted)
            for role, text in chat_template.parse(formatted):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in filter(itemgetter("loss"), spans):
                text = chat_template.unescape(
                    formatted[span["text_start"] : span["text_end"]]
                )
                loss_chars += len(text)
                loss_hash.update(text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_batch_rows(
    work, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's rows through the ``work`` generator in small batches to limit memory use."""
    chunks = (
        batch.slice(start, BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), BATCH_ROWS)
    )
    for results in _batched(
        work(row for chunk in chunks for row in chunk.to_pylist()), BATCH_ROWS
    ):
        yield pa.record_batch(list(map(list, zip(*results))), schema=schema)


def _batched(items: Iterator, size: int) -> Iterator[list]:
    return iter(lambda: list(islice(items, size)), [])
