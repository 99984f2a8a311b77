"""Approximate user similarity search is checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pytest

from ratinglab.operators import user_similarity
from ratinglab.operators.user_similarity import approx_similar_users, choose_lsh_params
from ratinglab.sources.tables import create_small_table
from tests.support import to_multiset, create_ratings_df


def brute_force_similar_users(ratings):
    items_by_user = {}
    for row in ratings.collect():
        items_by_user.setdefault(row.user_id, set()).add(row.item_id)
    item_sets = sorted(
        (user, items) for user, items in items_by_user.items() if len(items) >= 10
    )
    pairs = (
        (
            user_a,
            user_b,
            len(items_a & items_b),
            len(items_a & items_b) / len(items_a | items_b),
        )
        for (user_a, items_a), (user_b, items_b) in combinations(item_sets, 2)
    )
    return to_multiset(pair for pair in pairs if pair[3] >= 0.6)


def assert_high_recall(actual, expected):
    assert not actual - expected
    assert actual.total() >= int(0.97 * expected.total()) > 0
    assert all(pair in actual for pair in expected if pair[3] == 1)


def test_similar_users_have_high_recall_and_no_false_positives(tables):
    actual = to_multiset(approx_similar_users(tables.train))
    assert_high_recall(actual, brute_force_similar_users(tables.train))


def test_bucket_splitting_and_set_sharding_preserve_all_pairs(spark):
    rng = random.Random(3)
    popular_items = list(range(8))
    item_lists = [
        popular_items + rng.sample(range(100, 130), rng.randint(2, 9))
        for _ in range(120)
    ]
    item_lists += (
        [list(range(500, 520))] * 15 + [list(range(500, 525))] * 2 + [popular_items] * 3
    )
    ratings = create_ratings_df(
        spark,
        [
            (user, item, 3.0, 0)
            for user, items in enumerate(item_lists)
            for item in items
        ],
    )
    baseline = to_multiset(approx_similar_users(ratings, small_bucket=1000))
    assert_high_recall(baseline, brute_force_similar_users(ratings))
    assert (
        to_multiset(approx_similar_users(ratings, small_bucket=2, movies_per_shard=12))
        == baseline
    )


def test_oversized_item_set_is_pruned_before_splitting_large_bucket(spark, monkeypatch):
    bucket_rows = [(set_id, 10 + set_id % 3, 7) for set_id in range(50)] + [
        (99, 10**7, 7)
    ]
    buckets = create_small_table(
        spark, bucket_rows, "set_id bigint, size bigint, bucket bigint"
    )
    split_set_ids = set()

    def record_set_ids(large_buckets, *_):
        split_set_ids.update(row.set_id for row in large_buckets.collect())
        return large_buckets

    monkeypatch.setattr(user_similarity, "_split_by_rare_movies", record_set_ids)
    assert user_similarity._generate_candidate_pairs(
        buckets, None, 0.6, 32
    ).count() == comb(50, 2)
    assert split_set_ids == set(range(50))


@pytest.mark.parametrize(
    ("min_jaccard", "min_movies"), [(0.6, 10), (0.3, 2), (0.9, 50)]
)
def test_lsh_params_bound_worst_case_miss_rate(min_jaccard, min_movies):
    band_size, n_permutations = choose_lsh_params(
        min_jaccard, min_movies, miss_rate=0.01
    )
    for union in range(min_movies, 120):
        for intersection in range(max(2 * min_movies - union, 0), union):
            if intersection / union >= min_jaccard:
                p_one_end, p_both_ends = (
                    comb(intersection, n) / comb(union, n)
                    for n in (band_size, 2 * band_size)
                )
                assert (1 - 2 * p_one_end + p_both_ends) ** n_permutations <= 0.01
