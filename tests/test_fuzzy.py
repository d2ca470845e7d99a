import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from starhouse.operators.fuzzy import find_fuzzy_matches
from starhouse.queries.bronze import legacy_dealer_match
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, connect_duckdb, settings

LETTERS = "ab é車\U0001f697"


def brute_force_edit_distance(left: str, right: str, max_distance: int = 2) -> int:
    """Return the Levenshtein distance by exhaustive search. Results above `max_distance` are not exact."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    if not left or not right or not max_distance:
        return max(len(left), len(right))
    return 1 + min(
        brute_force_edit_distance(left[a:], right[b:], max_distance - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("crowded_at", ["500", "3"])
def test_fuzzy_match_finds_all_pairs_within_two_edits(spark, crowded_at):
    # Synthetic names: short random strings, plus groups that share a long prefix and suffix.
    rng = random.Random(6)
    reference_names = {
        "".join(rng.choices(LETTERS, k=rng.randint(0, 14))) for _ in range(150)
    }
    reference_names |= {
        f"the united motor traders {rng.randrange(300)} limited" for _ in range(60)
    }
    reference_names |= {
        "x" * 400 + "".join(rng.choices(LETTERS, k=4)) + "y" * 300 for _ in range(12)
    }
    probes = {
        add_typos(rng, text) for text in sorted(reference_names) for _ in range(2)
    }
    expected = [
        (probe, text, brute_force_edit_distance(probe, text))
        for probe in probes
        for text in reference_names
        if brute_force_edit_distance(probe, text) <= 2
    ]

    input_dfs = [
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
        for texts in (probes, reference_names)
    ]
    with settings(spark, {"spark.starhouse.crowdedBlockTexts": crowded_at}):
        assert_same_rows(find_fuzzy_matches(*input_dfs), expected)


def brute_force_matches(data_dir):
    def normalise_name(name):
        return re.sub(
            " +",
            " ",
            (name or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        ).strip(" ")

    with connect_duckdb(data_dir) as connection:
        sales = connection.sql(
            "SELECT legacy_row_id, dealer_id, dealername FROM legacy_sales"
        ).fetchall()
        dealers_query = "SELECT dealer_id, dealername FROM stored_dim_dealer WHERE dealer_id IS NOT NULL"
        dealer_rows = connection.sql(dealers_query).fetchall()
    dealers = [
        (dealer_id, normalise_name(name))
        for dealer_id, name in dealer_rows
        if normalise_name(name)
    ]
    for row_id, source_dealer_id, name in sales:
        if not (source_dealer_id or "").strip(" "):
            probe = normalise_name(name)
            distances = [
                (brute_force_edit_distance(probe, dealer_name), dealer_id)
                for dealer_id, dealer_name in dealers
                if probe
            ]
            matches = [candidate for candidate in distances if candidate[0] <= 2]
            distance, dealer_id = min(matches, default=(None, None))
            yield row_id, dealer_id, distance, len(
                {dealer_id for _, dealer_id in matches}
            )


def test_dealer_match_on_generated_sales(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        legacy_dealer_match(spark, data_dir), list(brute_force_matches(data_dir))
    )


def test_dealer_match_counts_each_dealer_once(spark, tmp_path):
    dealers = [("D2", "Acme"), ("D2", "Acne"), ("D2", "acme"), ("D1", "ACME ")]
    dealers += [(None, "Acme"), ("D3", "  "), ("D4", None)]
    dealers += [
        ("", "Éclair"),
        ("acme", "Bolt"),
        ("acme", "acmes"),
        *[(f"H{n}", "Bolt  Cars") for n in range(40)],
    ]
    names = [
        None,
        "",
        " ",
        "a",
        "acme",
        "Acxe",
        " BOLT CAR",
        "éclair",
        "Bolt",
        "nothing like it",
    ]
    sales = [
        {"dealer_id": dealer_id, "dealername": name}
        for name in names
        for dealer_id in (None, "", "  ", "\t", "D1")
    ]
    tables = {
        "stored_dim_dealer": [(*dealer, key) for key, dealer in enumerate(dealers)],
        "legacy_sales": [
            {**sale, "legacy_row_id": row_id} for row_id, sale in enumerate(sales)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        legacy_dealer_match(spark, data_dir), list(brute_force_matches(data_dir))
    )
