"""Check every query against its reference SQL.

The edge-case tables run with lowered thresholds to trigger the plans used for large inputs. The cases are independent
and mostly wait on small Spark jobs, so the selected ones run in a thread pool, each with its own SparkSession.
"""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starhouse.queries.catalogue import discover_queries
from tests.odd_tables import make_minimal_tables, make_edge_case_tables, write_tables
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_matches_sql,
    physical_plan,
    settings,
)

QUERIES = discover_queries()


def check(spark, name, data_dir, options):
    query = QUERIES[name]
    with settings(spark, options):
        result = query.run(spark, data_dir)
        if query.sql:
            assert_matches_sql(result, query.sql, data_dir)
        else:
            result.collect()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    inputs = {
        "generated": (str(data_root / "sf0.001"), {}),
        "odd": (
            write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1)),
            LARGE_SCALE_CONFIG,
        ),
        "barest": (
            write_tables(tmp_path_factory.mktemp("barest"), make_minimal_tables()),
            {},
        ),
        "empty": (write_tables(tmp_path_factory.mktemp("empty"), {}), {}),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max(1, os.cpu_count() * 3 // 4))
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark.newSession(), case["name"], *inputs[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "odd", "barest", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()
