import random
import re

import pytest

from starhouse.llm import corpus, queries
from starhouse.llm.license_templates import TEMPLATES
from starhouse.llm.licenses import PIECE_SHINGLES, choose_lsh_params, find_licenses
from tests.llm.texts import documents, generate_prose, words
from tests.support import assert_same_rows, physical_plan


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@pytest.mark.parametrize("piece", PIECE_SHINGLES)
@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_lsh_params_use_fewest_bands_that_meet_target_recall(piece, containment):
    params = choose_lsh_params(piece, containment, 0.9999)
    assert (
        params.collision_probability
        >= 0.9999
        > params._replace(bands=params.bands - 1).collision_probability
    )
    assert (
        params.window - params.stride + 1 >= piece
    ), "a piece could fall between two windows"


def test_every_template_matches_at_every_offset_and_outranks_similar_licenses(spark):
    cases = [
        (name, template, offset)
        for name, variants in TEMPLATES.items()
        for template in variants
        for offset in range(7)
    ]
    rows = [
        (i, " ".join([*words(offset, i), text, *words(offset % 3, i)]))
        for i, (_, text, offset) in enumerate(cases)
    ]
    matches_df = find_licenses(documents(spark, rows))
    assert_same_rows(
        matches_df,
        [(i, name, 1.0, offset) for i, (name, _, offset) in enumerate(cases)],
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(matches_df)
    )


def test_altered_notices_match_brute_force_shingle_containment(spark):
    def get_shingles(tokens):
        return {tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)}

    rng = random.Random(0)
    notice = normalise_text(TEMPLATES["MIT"][-1]).split()
    rows = []
    expected = []
    for doc_id in range(200):
        altered = list(notice)
        for position in rng.sample(range(len(notice)), rng.randint(0, 6)):
            altered[position : position + rng.randint(0, 1)] = [
                "changed"
            ] * rng.randint(0, 1)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *words(doc_id % 40, doc_id),
                        "start",
                        *altered,
                        "stop",
                        *words(30, -doc_id),
                    ]
                ),
            )
        )
        containment = len(get_shingles(notice) & get_shingles(altered)) / len(
            get_shingles(notice)
        )
        expected += [(doc_id, containment)] * (containment >= 0.8)
    matches_df = find_licenses(documents(spark, rows), {"MIT": TEMPLATES["MIT"][-1:]})
    assert 100 < len(expected) < 200
    assert_same_rows(matches_df.select("doc_id", "containment"), expected)


def test_query_matches_substring_search(spark, corpus_dir):
    texts = [
        (row.doc_id, f" {normalise_text(row.text)} ")
        for row in corpus.read(spark, corpus_dir, "documents").collect()
    ]
    notices = [
        (name, f" {normalise_text(template)} ")
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    expected = {
        (doc_id, name)
        for doc_id, text in texts
        for name, notice in notices
        if notice in text
    }
    assert len({name for _, name in expected}) == 5
    assert_same_rows(
        queries.license_notices(spark, corpus_dir).select("doc_id", "license"), expected
    )


def test_query_scans_documents_once(spark, corpus_dir):
    assert (
        physical_plan(queries.license_notices(spark, corpus_dir)).count("Scan parquet")
        == 1
    )


def test_single_band_collision_rate_matches_predicted_probability(spark):
    # Each document has a single window of four shingles, three of which are in its synthetic notice.
    texts = [
        [f"w{doc_id}x{position}" for position in range(6)] for doc_id in range(400)
    ]
    templates = {str(doc_id): [" ".join(text[:5])] for doc_id, text in enumerate(texts)}
    params = choose_lsh_params(3, 0.8, recall=0.5)
    matches_df = find_licenses(
        documents(spark, list(enumerate(map(" ".join, texts)))), templates, recall=0.5
    )
    assert params.bands == 1 and matches_df.count() / len(texts) == pytest.approx(
        params.collision_probability, abs=0.075
    )


def test_handles_edge_case_rows(spark):
    multi_license_text = "ALL RIGHTS\nRESERVED. CC BY-NC 4.0. All rights reserved"
    reserved_id = "LicenseRef-All-Rights-Reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (None, "CC BY 4.0"),
        (5, multi_license_text),
        (5, multi_license_text),
    ]
    rows += [(6, generate_prose(100_000, 1) + " Under the MIT license")]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'x' AS license", "'y' AS words", "'z' AS key"
    )
    assert_same_rows(
        find_licenses(docs_df),
        [
            (None, "CC-BY-4.0", 1.0, 0),
            (5, reserved_id, 1.0, 0),
            (5, "CC-BY-NC-4.0", 1.0, 3),
            (6, "MIT", 1.0, 100_000),
        ],
    )
    assert find_licenses(docs_df.limit(0)).collect() == []


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="needs 3 words"):
        find_licenses(
            documents(spark, [(1, "any text at all")]), {"MIT": ["MIT License"]}
        )
