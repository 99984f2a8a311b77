"""Ratings are not reshuffled when the catalogue or its genre lists are too large to broadcast.

The ratings and movies in this file are synthetic.
"""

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

N_RATINGS = 60_000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "6k"}

MAX_SHUFFLE_BYTES_MANY_GENRES = {
    "tuned_model": 60,
    "tuning_curve": 50,
    "best_lambda": 50,
    "cross_validate": 50,
}
MAX_SHUFFLE_BYTES_MANY_UNRATED = {
    "refresh_model": 16,
    "plain_effects": 8,
    "regularized_effects": 8,
    "year_effect": 8,
}


def write_catalogue_tables(
    path, n_users: int, n_rated: int, n_listed: int, n_genres: int
) -> str:
    """Write tables with a hot user key, uncatalogued movies and movies with null genres."""
    rng = np.random.default_rng(1)
    ids = np.arange(n_listed)

    def generate_ratings(n):
        return {
            "user_id": rng.integers(1, n_users, n) * (rng.random(n) > 0.1),
            "item_id": rng.integers(0, n_rated, n),
            "rating": rng.integers(1, 11, n) / 2,
            "epoch_s": rng.integers(1_600_000_000, 1_700_000_000, n),
        }

    logged_at = pa.array(np.arange(500), pa.timestamp("us", "UTC"))
    tables = {
        "ratings": generate_ratings(N_RATINGS),
        "probe_ratings": generate_ratings(N_RATINGS // 2),
        "rating_feed": {
            "event_id": np.arange(500),
            **generate_ratings(500),
            "logged_at": logged_at,
        },
        "movies": {
            "item_id": ids + 3,
            "title": [f"Movie {i} ({1990 + i % 5})" for i in ids],
            "genres": [f"Drama|Kind {i}" if i else None for i in ids % n_genres],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def measure_shuffle_bytes_per_rating(spark, name: str, data_dir: str) -> float:
    """Run a query, check it against its SQL definition, and return shuffle bytes per rating."""
    query, results = get_available_queries()[name], []
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: results.append(query(spark, data_dir).toArrow())
        )
    assert_tables_equal(results[0], run_sql(load_sql_definitions()[name], data_dir))
    return sum(shuffle_bytes) / N_RATINGS


@pytest.mark.parametrize("name", MAX_SHUFFLE_BYTES_MANY_GENRES)
def test_joining_many_genre_lists_does_not_reshuffle_ratings(spark, tmp_path, name):
    data_dir = write_catalogue_tables(
        tmp_path, n_users=600, n_rated=400, n_listed=400, n_genres=200
    )
    assert (
        0
        < measure_shuffle_bytes_per_rating(spark, name, data_dir)
        < MAX_SHUFFLE_BYTES_MANY_GENRES[name]
    )


@pytest.mark.parametrize("name", MAX_SHUFFLE_BYTES_MANY_UNRATED)
def test_joining_mostly_unrated_catalogue_does_not_reshuffle_ratings(
    spark, tmp_path, name
):
    data_dir = write_catalogue_tables(
        tmp_path, n_users=200, n_rated=200, n_listed=3000, n_genres=5
    )
    assert (
        0
        < measure_shuffle_bytes_per_rating(spark, name, data_dir)
        < MAX_SHUFFLE_BYTES_MANY_UNRATED[name]
    )
