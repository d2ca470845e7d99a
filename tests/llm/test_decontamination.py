import random
import re

import pytest

from starhouse.llm import queries
from starhouse.llm.decontamination import find_contamination
from tests.llm.sql import assert_equals_sql
from tests.llm.texts import documents, generate_prose
from tests.support import assert_same_rows, physical_plan


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, benchmark_rows, ngram_size):
    for doc_id, text in rows:
        doc_words, hit_positions, item_ids = split(text), set(), set()
        for item_id, item_words in (
            (item_id, split(item)) for item_id, item in benchmark_rows if split(item)
        ):
            size = min(ngram_size, len(item_words))
            ngrams = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            starts = [
                start
                for start in range(len(doc_words))
                if tuple(doc_words[start : start + size]) in ngrams
            ]
            hit_positions.update(
                position for start in starts for position in range(start, start + size)
            )
            item_ids.update(str(item_id) for _ in starts if item_id is not None)
        yield doc_id, len(doc_words), len(hit_positions), ",".join(
            sorted(item_ids)
        ), bool(hit_positions)


def assert_matches_brute_force(spark, rows, benchmark_rows, ngram_size, **options):
    docs_df = documents(spark, rows).selectExpr(
        "*", "'old' AS item_ids", "'old' AS hit_words", "'old' AS contaminated"
    )
    result_df = find_contamination(
        docs_df, items(spark, benchmark_rows), ngram_size, **options
    )
    summary_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert_same_rows(
        summary_df, list(brute_force_contamination(rows, benchmark_rows, ngram_size))
    )


def test_question_and_answer_hit_spans_use_original_text_offsets(spark):
    # Synthetic benchmark item.
    benchmark_rows = [("q1", "What is the café's name?", "Le Chat Noir")]
    benchmark_df = spark.createDataFrame(
        benchmark_rows, "item_id string, question string, answer string"
    )
    text = "語語 Quiz: WHAT is\nthe café’s... no: what is the CAFé's name -- le chat, noir!"
    result_df = find_contamination(
        documents(spark, [(1, text)]), benchmark_df, 4, fields=["question", "answer"]
    )
    (row,) = result_df.collect()
    assert [text[start:end] for start, end in row.hit_spans] == [
        "what is the CAFé's name -- le chat, noir"
    ]
    assert (row.n_hit, row.item_ids) == (9, ["q1"])
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 60])
def test_overlapping_ngrams_match_brute_force_regardless_of_benchmark_chunk_size(
    spark, benchmark_bytes
):
    rng = random.Random(1)

    def generate_text(max_words):
        return "".join(
            rng.choice(["a", "B", "ab", "é"]) + rng.choice(" ,_\n")
            for _ in range(rng.randint(2, max_words))
        )

    benchmark_rows = [(item_id, generate_text(8)) for item_id in range(5, 16)]
    assert_matches_brute_force(
        spark,
        [(doc_id, generate_text(30)) for doc_id in range(80)],
        benchmark_rows,
        4,
        benchmark_bytes=benchmark_bytes,
    )


def test_handles_edge_case_rows(spark):
    benchmark_rows = [
        (1, None),
        (2, " ?! "),
        (3, "red fox"),
        (3, "red fox"),
        (3, "blue jay"),
        (None, "owl"),
        (10, "fox"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "Red"),
        (4, "fox"),
        (5, "an owl"),
        (5, "an owl"),
        (6, "fowl redfox"),
    ]
    rows += [
        (7, "red"),
        (8, "fox"),
        (9, "blue"),
        (10, "jay"),
        (11, generate_prose(200_000, 1) + " Blue jay"),
    ]
    assert_matches_brute_force(spark, rows, benchmark_rows, 10)


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "any text")], [], 10)
    assert_matches_brute_force(spark, [], [(1, "any text")], 10)


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert not result_df.where("contaminated").isEmpty()
    assert_equals_sql(result_df, queries.BENCHMARK_CONTAMINATION_SQL, corpus_dir)
