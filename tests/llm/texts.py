"""Builders for synthetic test documents."""

import random

from hypothesis import strategies

SYLLABLES = "ka lo mi ren tu sa vel don pri ex un ber é ño".split()
FUNCTION_WORDS = "the of and to a in is that".split()

# Synthetic text fragments that exercise edge cases in byte-level pre-tokenization.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b\u180e\x00'srevlmtdS019²٣!.=-_é\u0301ß語😀",
    *[
        "  ",
        "'s",
        "'re",
        "'ll",
        " the",
        "ing",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "\U00031350",
        "aaaaaaa",
        "======",
    ],
]
edge_case_texts = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40
).map("".join)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(count: int, seed: int) -> str:
    """Generate ``count`` synthetic words, grouped into sentences."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    )
