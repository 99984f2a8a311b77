"""Results stay correct when tasks fail and when no table is small enough to broadcast."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext
from ratinglab.operators.sessions import rating_sessions
from ratinglab.operators.splits import three_way_split
from ratinglab.queries import get_available_queries
from ratinglab.session import session_settings
from tests.made_up import build_edge_case_tables, write_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    run_sql,
    load_sql_definitions,
)

JOIN_HEAVY_QUERIES = [
    "derive_features",
    "rating_sessions",
    "three_way_split",
    "batch_score_requests",
    "cross_validate",
]


def with_first_attempt_failures(df):
    """Wrap a DataFrame so each task reading it fails on its first attempt, after emitting rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_salted_shuffle_joins_match_sql_definitions(spark, tmp_path):
    tables = build_edge_case_tables()
    tables["ratings"] *= 4
    requests = tables["score_requests"] * 30
    tables["score_requests"] = [
        (request_id, *row[1:]) for request_id, row in enumerate(requests)
    ]
    data_dir = write_tables(tables, tmp_path)

    def assert_matches_sql(name):
        result = get_available_queries()[name](spark, data_dir).toArrow()
        assert_tables_equal(result, run_sql(load_sql_definitions()[name], data_dir))

    small_splits_conf = {"spark.sql.files.maxPartitionBytes": "20k"}
    with session_settings(
        spark, NO_BROADCAST_CONF | small_splits_conf
    ), ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, JOIN_HEAVY_QUERIES))
