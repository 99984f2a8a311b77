"""Tests that fitting uses bounded blocks when the user table just exceeds the broadcast threshold.

The ratings and movies in this file are synthetic.
"""

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratinglab.queries import get_available_queries
from ratinglab.session import session_settings
from tests.support import (
    assert_tables_equal,
    run_sql,
    measure_shuffle_bytes,
    load_sql_definitions,
)
from tests.test_large_catalogues import N_RATINGS, write_catalogue_tables

N_USERS = 1000
BYTES_PER_USER = 88


@pytest.fixture(scope="module")
def borderline(spark, tmp_path_factory) -> tuple[str, dict[str, str]]:
    """Provide data with an underestimated user count and a broadcast limit set to that estimate."""
    path = tmp_path_factory.mktemp("borderline")
    for seed in count():
        user_ids = np.random.default_rng(seed).integers(2**62, size=N_USERS)
        users_df = spark.createDataFrame(pa.table({"id": user_ids}))
        (approx_count,) = users_df.selectExpr("approx_count_distinct(id)").first()
        if approx_count < 0.98 * N_USERS:
            break
    data_dir = write_catalogue_tables(
        path, N_USERS, n_rated=200, n_listed=200, n_genres=5
    )
    ratings = pq.read_table(path / "ratings.parquet")
    ratings = ratings.set_column(
        0, "user_id", pa.array(user_ids).take(ratings["user_id"])
    )
    pq.write_table(ratings, path / "ratings.parquet")
    return data_dir, {
        "spark.sql.autoBroadcastJoinThreshold": str(
            ceil(approx_count * BYTES_PER_USER / 6)
        )
    }


@pytest.mark.parametrize(
    "name", ["plain_effects", "regularized_effects", "year_effect"]
)
def test_ratings_are_not_sorted_by_user_when_user_count_is_underestimated(
    spark, borderline, name
):
    (data_dir, conf), query, results = borderline, get_available_queries()[name], []
    with session_settings(spark, conf):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: results.append(query(spark, data_dir).toArrow())
        )
    assert_tables_equal(results[0], run_sql(load_sql_definitions()[name], data_dir))
    assert 0 < sum(shuffle_bytes) / N_RATINGS < 16
