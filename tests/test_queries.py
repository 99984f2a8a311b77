"""Every query runs on sample, edge-case and empty data, and matches its SQL definition, if any."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from ratinglab.queries import get_available_queries
from tests.support import (
    assert_tables_equal,
    physical_plan,
    recorded_writes,
    run_sql,
    load_sql_definitions,
)

QUERIES = get_available_queries()
SQL_DEFINITIONS = load_sql_definitions()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""

    def run_query(name, data_dir):
        with recorded_writes() as written_dfs:
            result = QUERIES[name](spark, data_dir)
        return result.toArrow(), "".join(map(physical_plan, [*written_dfs, result]))

    selected = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data).folder)
        for name, data in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(request, runs, name, data):
    result, plan = runs[name, data].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in SQL_DEFINITIONS:
        assert_tables_equal(
            result, run_sql(SQL_DEFINITIONS[name], request.getfixturevalue(data).folder)
        )
    elif data == "sample":
        assert result.num_rows > 0


def test_queries_have_common_signature_and_docstrings():
    for query in QUERIES.values():
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
        assert inspect.getdoc(query)


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 1], "value": [0.5, None]},
        {"id": [1, 2], "value": [None, 0.5]},
        {"id": [1, 2], "value": [0.500001, None]},
        {"id": [1, 2], "value": [0.5, float("nan")]},
        {"id": [1.0, 2.0], "value": [0.5, None]},
        {"id": [1, 2, 2], "value": [0.5, None, None]},
    ],
)
def test_assert_tables_equal_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_tables_equal(
            pa.table({"id": [1, 2], "value": [0.5, None]}), pa.table(other)
        )
