"""Check that every query with a reference SQL definition returns the same result as that SQL.

Single-threaded planning dominates the runtime of small queries, so comparisons run concurrently
and each test waits for its own result.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cuadre.definitions import has_definition
from cuadre.registry import QUERIES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_definition,
    get_physical_plan,
)

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


def compare(spark, root, name):
    result_df = QUERIES[name](spark, root)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_definition(result_df, root, name)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    root = request.getfixturevalue(f"{request.param}_root")
    session = spark.newSession()
    if request.param == "messy":
        for key, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(key, value)
    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
        and test.callspec.params["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, session, root, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_DEFINITIONS]
)
def test_estimation_queries_return_no_rows_for_empty_input(spark, empty_root, name):
    assert QUERIES[name](spark, empty_root).collect() == []
