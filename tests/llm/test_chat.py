"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import re
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from starhouse.llm import corpus
from starhouse.llm.chat import (
    format_conversations,
    compute_conversation_digests,
    render_continuation,
    render_incrementally,
)
from starhouse.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from tests.llm.texts import generate_prose
from tests.support import assert_same_rows

adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/sab \né"]), max_size=8
).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | adversarial_texts
conversations = st.lists(st.builds(Turn, roles, adversarial_texts), max_size=5)


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(3)


def expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        filled_rows,
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:]),
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [Turn(*row[2:]) for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), len(render(turns))


def get_span_texts(rendering):
    return [
        rendering.formatted[span.text_start : span.text_end] for span in rendering.spans
    ]


@given(conversations)
def test_conversation_round_trips_and_spans_cover_output(turns):
    rendering = render_incrementally(render, turns)
    assert list(parse(rendering.formatted)) == turns and not rendering.rewrites_history
    segments = [rendering.formatted[span.start : span.end] for span in rendering.spans]
    assert segments == [render([turn]) for turn in turns]
    assert list(map(unescape, get_span_texts(rendering))) == [
        turn.text for turn in turns
    ]


@given(adversarial_texts)
def test_escaped_text_contains_no_control_strings(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


def test_locates_text_spans_when_template_numbers_and_trims_turns():
    def template(turns):
        return "BEGIN " + "".join(
            f"{i}. {role}: {text.strip()}a\n" for i, (role, text) in enumerate(turns)
        )

    rendering = render_incrementally(
        template, [Turn("user", " user: a "), Turn("assistant", ""), Turn("user", "b")]
    )
    assert (
        get_span_texts(rendering) == ["user: a", "", "b"]
        and not rendering.rewrites_history
    )


def test_dropping_earlier_reasoning_flags_history_rewrite_and_spans_match_final_output():
    def template(turns):
        *history, last_turn = turns
        history_texts = [
            re.sub("<think>.*</think>", "", turn.text)
            for turn in history
            if turn.role != "system"
        ]
        return "".join(f"[{text}]" for text in [*history_texts, last_turn.text])

    answers = [
        Turn("assistant", "<think>hm</think>4"),
        Turn("assistant", "<think>so</think>6"),
    ]
    rendering = render_incrementally(template, [Turn("system", "be brief"), *answers])
    assert (
        rendering.rewrites_history and rendering.formatted == "[4][<think>so</think>6]"
    )
    assert get_span_texts(rendering) == ["", "4", "<think>so</think>6"]


def test_format_conversations_accepts_custom_template_and_loss_roles(spark):
    turns_df = table(spark, [(1, 5000, "bot", "hello"), (1, 0, "user", "hi")])
    (row,) = format_conversations(
        turns_df, lambda turns: " ".join(turn.text for turn in turns) + " END", ["bot"]
    ).collect()
    assert (row.formatted, row.rewrites_history) == ("hi hello END", True)
    assert [(span.text_start, span.text_end) for span in row.spans if span.loss] == [
        (3, 8)
    ]


def test_conversation_parts_concatenate_to_full_rendering_with_preamble_and_separators(
    spark,
):
    def template(turns):
        if any(
            turn.role != ("user", "assistant")[i % 2] for i, turn in enumerate(turns)
        ):
            raise ValueError("roles must alternate, starting with the user")
        return "BEGIN\n" + "\n--\n".join(f"{role}: {text}" for role, text in turns)

    conversation = [Turn(("user", "assistant")[i % 2], f"text {i}") for i in range(21)]
    rows = [
        (1, None if i == 20 else 40 + i, *turn) for i, turn in enumerate(conversation)
    ]
    formatted_df = format_conversations(table(spark, rows), template, part_turns=3)
    parts = formatted_df.orderBy(formatted_df.first_turn.asc_nulls_last()).collect()
    assert len(parts) == 8 and "".join(part.formatted for part in parts) == template(
        conversation
    )
    loss_texts = [
        part.formatted[span.text_start : span.text_end]
        for part in parts
        for span in part.spans
        if span.loss
    ]
    assert loss_texts == [text for role, text in conversation if role == "assistant"]


def test_detects_history_rewrite_in_single_turn_continuation():
    rendering = render_continuation(
        lambda turns: " ".join(turn.text for turn in turns) + " END",
        [Turn("user", "hi")],
    )
    assert (
        rendering.formatted,
        rendering.rewrites_history,
        get_span_texts(rendering),
    ) == ("hi END", True, ["hi"])


def test_generated_conversations_round_trip(spark, corpus_dir):
    turns_df = corpus.read(spark, corpus_dir, "conversations")
    assert_same_rows(
        compute_conversation_digests(format_conversations(turns_df)),
        list(expected_digests(turns_df.collect())),
    )


def test_handles_edge_case_rows_and_multipart_conversation(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, None, "x"),
        (1, None, "assistant", "last"),
        (None, 0, "tool", "[TEXT]"),
    ]
    rows += [
        (2, 5, "user", "b"),
        (2, 5, "assistant", "a"),
        *[(2, 5, "assistant", "same")] * 20,
        (2, -30, "user", ""),
    ]
    rows += [
        (3, 3 * turn, ("user", "assistant")[turn % 2], f"</s>{turn}")
        for turn in range(-50, 400)
    ]
    rows += [(4, 0, "assistant", generate_prose(200_000, 1))]
    turns_df = table(spark, rows).selectExpr("*", "'x' AS part", "'y' AS formatted")
    formatted_df = format_conversations(turns_df, part_turns=8)
    assert formatted_df.selectExpr("max(size(spans))").first()[0] == 8
    assert_same_rows(
        compute_conversation_digests(formatted_df), list(expected_digests(rows))
    )
    assert (
        compute_conversation_digests(format_conversations(turns_df.limit(0))).collect()
        == []
    )
