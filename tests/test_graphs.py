import random

import pytest

from starhouse.operators.clusters import cluster_by_shared_value
from starhouse.operators.hierarchy import roll_up
from tests.support import assert_same_rows


def test_roll_up_matches_brute_force_traversal(spark):
    rng = random.Random(4)
    parents = {f"chain{n}": f"chain{n - 1}" for n in range(70)}
    parents |= {f"leaf{n}": "chain3" for n in range(50)}
    parents |= {f"any{n}": f"any{rng.randrange(70)}" for n in range(60)}
    parents |= {
        "alone": None,
        "self": "self",
        "": "self",
        "ring1": "ring2",
        "ring2": "ring1",
        "under_ring": "ring1",
    }
    amounts = {node: rng.randint(-5, 100) for node in parents} | {"ring1": 2**62}

    def get_path_to_root(node):
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] != path[-1]:
            if parents[path[-1]] in path:
                return []
            path.append(parents[path[-1]])
        return path

    paths = {node: get_path_to_root(node) for node in parents}
    expected = [
        (
            (
                node,
                amounts[node],
                path[-1],
                len(path) - 1,
                sum(amounts[other] for other in paths if node in paths[other]),
            )
            if path
            else (node, amounts[node], None, None, None)
        )
        for node, path in paths.items()
    ]
    rows = [(node, parent, amounts[node]) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "id string, owner string, amount bigint")
    assert_same_rows(roll_up(nodes_df, "id", "owner", "amount"), expected)


def test_roll_up_terminates_on_cycle_without_root(spark):
    nodes_df = spark.createDataFrame(
        [("a", "b", 1), ("b", "a", 2)], "id string, owner string, amount bigint"
    )
    assert_same_rows(
        roll_up(nodes_df, "id", "owner", "amount"),
        [("a", 1, None, None, None), ("b", 2, None, None, None)],
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_clusters_match_brute_force_connected_components(spark, shuffled):
    rng = random.Random(5)
    chain = [f"c{n:03d}" for n in range(150)]
    if shuffled:
        rng.shuffle(chain)
    rows = [
        (member, f"link{n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(f"h{n}", "popular") for n in range(100)]
    rows += [(f"r{rng.randrange(80)}", f"v{rng.randrange(80)}") for _ in range(90)]
    rows += [
        ("nameless1", None),
        ("nameless2", None),
        (None, "popular"),
        (None, "link0"),
        ("", "v1"),
    ]

    cluster_by_member = {member: {member} for member, _ in rows if member is not None}
    for shared_value in {value for _, value in rows} - {None}:
        merged = set().union(
            *[
                cluster_by_member[member]
                for member, value in rows
                if value == shared_value and member is not None
            ]
        )
        cluster_by_member.update(dict.fromkeys(merged, merged))

    actual_df = cluster_by_shared_value(
        spark.createDataFrame(rows * 2, "id string, name string"), "id", "name"
    )
    assert_same_rows(
        actual_df,
        [
            (member, min(cluster), len(cluster))
            for member, cluster in cluster_by_member.items()
        ],
    )


def test_roll_up_handles_deep_hierarchy(spark):
    chain_df = spark.range(20_000).selectExpr("id", "id - 1 AS owner", "1L AS amount")
    expected_df = chain_df.selectExpr(
        "id", "amount", "0 AS root", "id AS depth", "20000 - id AS total"
    )
    assert_same_rows(roll_up(chain_df, "id", "owner", "amount"), expected_df)


def test_long_chain_forms_single_cluster(spark):
    chain_df = spark.range(5_000).selectExpr("id", "explode(array(id, id + 1)) AS link")
    assert_same_rows(
        cluster_by_shared_value(chain_df, "id", "link"),
        [(member, 0, 5_000) for member in range(5_000)],
    )
