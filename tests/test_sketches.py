"""Sketch estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from ratinglab.queries import sketches, sql
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["larger_sample", "odd"])
def tables(request):
    """Return each dataset; the larger sample has more users than the frequent-keys sketch holds."""
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(tables):
    exact = run_sql(
        f"""SELECT primary_genre, rating_year, count(*), count(DISTINCT user_id),
                   count(DISTINCT item_id)
            FROM {sql.TRAIN} GROUP BY primary_genre, ROLLUP (rating_year)""",
        tables.folder,
    )
    expected = {row[:2]: row[2:] for row in zip(*exact.to_pydict().values())}
    estimates = sketches.approx_distinct_raters(tables.spark, tables.folder).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        n_ratings, n_users, n_items = expected[row.primary_genre, row.rating_year]
        assert row.n_ratings == n_ratings
        assert abs(row.approx_users - n_users) <= max(2, 0.05 * n_users)
        assert abs(row.approx_items - n_items) <= max(2, 0.05 * n_items)


def test_activity_quantiles_are_observed_counts_within_rank_error(tables):
    exact = run_sql(
        f"SELECT rating_year, count(*) AS n FROM {sql.VALID_RATINGS} GROUP BY rating_year, user_id",
        tables.folder,
    ).to_pandas()
    estimates = sketches.approx_activity_quantiles(
        tables.spark, tables.folder
    ).collect()
    assert len(estimates) == 5 * exact.rating_year.nunique()
    for row in estimates:
        counts = np.sort(exact.n[exact.rating_year == row.rating_year])
        ranks = np.flatnonzero(counts == row.approx_count) + 1
        assert row.n_users == len(counts)
        assert np.abs(ranks - row.p * len(counts)).min() <= 0.005 * len(counts) + 1


def test_frequent_keys_match_exact_counts(tables):
    ratings = tables.train.toPandas()
    expected = [
        (kind, key, count)
        for kind in ("user", "item")
        for key, count in ratings[f"{kind}_id"].value_counts().items()
        if count * 500 >= len(ratings)
    ]
    actual = sketches.approx_frequent_keys(tables.spark, tables.folder)
    assert to_multiset(actual) == to_multiset(expected)
