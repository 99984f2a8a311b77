"""Tests for the shuffle volume of expensive jobs when their tables are too large to broadcast.

The ratings in this file are synthetic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratinglab.operators.splits import assign_folds
from ratinglab.queries import get_available_queries
from ratinglab.session import session_settings
from ratinglab.sources.tables import TableStore
from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    physical_plan,
    recorded_writes,
    run_sql,
    measure_shuffle_bytes,
    load_sql_definitions,
)

N_RATINGS = 60_000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "6k"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write unsorted, skewed tables in which one user has 10% of the ratings."""
    rng = np.random.default_rng(1)
    path = tmp_path_factory.mktemp("movement")

    def generate_ratings(n):
        return {
            "user_id": rng.integers(1, 1500, n) * (rng.random(n) > 0.1),
            "item_id": (1500 * rng.random(n) ** 2).astype(np.int64),
            "rating": rng.integers(1, 11, n) / 2,
            "epoch_s": rng.integers(1_400_000_000, 1_700_000_000, n),
        }

    ids = np.arange(1500)
    logged_at = pa.array(
        (1_700_000_000 + 9000 * ids) * 10**6, pa.timestamp("us", "UTC")
    )
    tables = {
        "ratings": generate_ratings(N_RATINGS),
        "probe_ratings": generate_ratings(500),
        "rating_feed": {
            "event_id": ids,
            **generate_ratings(len(ids)),
            "logged_at": logged_at,
        },
        "movies": {
            "item_id": ids + 3,
            "title": [f"Movie {i} ({1990 + i % 5})" for i in ids],
            "genres": [("Drama", "Comedy|Drama", None)[i % 3] for i in ids],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_fold_assignment_does_not_shuffle_hashes(spark, folder):
    ratings_df = TableStore(spark, folder).train
    baseline_bytes = sum(
        measure_shuffle_bytes(spark, ratings_df.repartition(8).toArrow)
    )
    assert (
        0
        < sum(measure_shuffle_bytes(spark, lambda: assign_folds(ratings_df)))
        < baseline_bytes + 8 * N_RATINGS
    )


@pytest.mark.parametrize("n_copies", [0, 20_000])
def test_large_table_folds_follow_hash_order_regardless_of_ties(
    spark, folder, n_copies
):
    ratings_df = TableStore(spark, folder).train
    ratings_df = ratings_df.union(
        spark.range(n_copies).selectExpr("1L", "2L", "1.0D + id % 3", "3L")
    )
    expected = assign_folds(ratings_df, 7).drop("epoch_s").toArrow()
    with session_settings(spark, NO_BROADCAST_CONF), recorded_writes() as written_dfs:
        assert_tables_equal(
            assign_folds(ratings_df, 7, drop=["epoch_s"]).toArrow(), expected
        )
    assert not any("epoch_s" in df.columns for df in written_dfs)


def test_yearly_backtest_avoids_sort_merge_join_on_user_id(spark, folder):
    with session_settings(spark, NO_BROADCAST_CONF), recorded_writes() as written_dfs:
        result_df = get_available_queries()["yearly_backtest"](spark, folder)
        assert "SortMergeJoin [user_id" not in "".join(
            map(physical_plan, [*written_dfs, result_df])
        )
        assert_tables_equal(
            result_df.toArrow(),
            run_sql(load_sql_definitions()["yearly_backtest"], folder),
        )
