"""Tests that shuffle volume for rating blocks stays low as movie and category counts grow.

The ratings and movies in this file are synthetic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratinglab.models.effects import GENRES, ID_EFFECTS, RATING_YEAR, Effect
from ratinglab.models.family import BiasFamily, ModelVariant
from ratinglab.operators.placement import placed
from tests.support import assert_tables_equal
from tests.test_large_catalogues import (
    measure_shuffle_bytes_per_rating,
    write_catalogue_tables,
)


def test_blocks_do_not_shuffle_sums_per_genres_and_year_pair(spark, tmp_path):
    data_dir = write_catalogue_tables(
        tmp_path, n_users=100, n_rated=3000, n_listed=3000, n_genres=1
    )
    ids = np.arange(3000)
    movies = {
        "item_id": ids + 3,
        "title": [
            f"Movie ({1900 + offset})" if offset else "Undated" for offset in ids // 30
        ],
        "genres": [f"Kind {genre_id}" if genre_id else None for genre_id in ids % 30],
    }
    pq.write_table(pa.table(movies), tmp_path / "movies.parquet")
    assert 0 < measure_shuffle_bytes_per_rating(spark, "tuning_curve", data_dir) < 80


def test_block_partitioning_preserves_category_effects(spark, odd):
    effects = (*ID_EFFECTS, GENRES, Effect("release", "release_year"), RATING_YEAR)
    variants = [
        ModelVariant(0, "rating > 2"),
        ModelVariant((1, 2, 3, 4, 5)),
        ModelVariant((1, 2, 0, 7, 5)),
        ModelVariant(1, "false"),
    ]
    expected = BiasFamily.fit(odd.train, effects, variants, odd.movies)
    with placed(odd.train, "user_id", "item_id", 3) as placement:
        actual = BiasFamily.fit(placement, effects, variants, odd.movies)
    for effect_index in (2, 3, 4):
        for variant_index in range(len(variants)):
            tables = (
                family.effect_table(effect_index, variant_index).toArrow()
                for family in (actual, expected)
            )
            assert_tables_equal(*tables)


def test_movie_to_block_shuffle_size_is_bounded(spark, tmp_path):
    data_dir = write_catalogue_tables(
        tmp_path, n_users=100, n_rated=6000, n_listed=6000, n_genres=2
    )
    assert 0 < measure_shuffle_bytes_per_rating(spark, "best_lambda", data_dir) < 43
