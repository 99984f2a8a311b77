"""Monthly retraining promotes only better models, and drift is measured against historical data."""

from datetime import UTC, date, datetime

import pytest

from ratinglab.models.bias import fit_bias_model
from ratinglab.operators.drift import compute_monthly_drift
from ratinglab.plans import promotion
from ratinglab.plans.promotion import ModelRegistry
from ratinglab.sources.tables import FEED_SCHEMA, RATING_COLUMNS, create_small_table
from tests.support import (
    assert_tables_equal,
    to_multiset,
    create_movies_df,
    create_ratings_df,
)

# All historical ratings are 3. Monthly ratings rise, fall and rise again; April has no events.
MONTHLY_RATING = {1: 5.0, 2: 5.0, 3: 1.0, 5: 3.0, 6: 5.0}


@pytest.fixture(scope="module")
def service(spark):
    """Return the historical ratings, feed events and movie catalogue of a small rating service."""
    history = create_ratings_df(spark, [(user, 1, 3.0, 0) for user in range(20)])
    events = [
        (
            100 * month + user,
            user,
            1,
            rating,
            0,
            datetime(2023, month, 28, 23, tzinfo=UTC),
        )
        for month, rating in MONTHLY_RATING.items()
        for user in range(10)
    ]
    return (
        history,
        create_small_table(spark, events, FEED_SCHEMA),
        create_movies_df(spark, [(1, "A", "Drama")]),
    )


def collect_outcomes(decisions):
    rows = sorted(decisions.collect())
    return [
        (r.log_month.month, r.version, r.n_train, r.serving_version, r.promoted)
        for r in rows
    ]


EXPECTED_OUTCOMES = [
    (2, 1, 30, 0, True),
    (3, 2, 40, 1, False),
    (5, 3, 50, 1, True),
    (6, 4, 60, 3, False),
]


def test_registry_saves_only_improved_models_and_serves_latest(
    spark, service, tmp_path
):
    history, events, movies = service
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.serving_version() is None
    assert (
        collect_outcomes(registry.retrain(*service, months_per_fit=3))
        == EXPECTED_OUTCOMES
    )
    assert registry.serving_version() == 3

    train = history.union(events.where("event_id < 500").select(*RATING_COLUMNS))
    expected = fit_bias_model(train, movies).effect_rows()
    assert_tables_equal(
        registry.model(movies).effect_rows().toArrow(), expected.toArrow()
    )
    assert [registry.model(movies, version).n_ratings for version in (0, 1)] == [20, 30]
    with pytest.raises(FileNotFoundError):
        registry.model(movies, 2)


def test_interrupted_retrain_keeps_serving_version_and_resumes(
    spark, service, tmp_path
):
    def fail_write(*_):
        raise ConnectionError("stopped on purpose")

    registry = ModelRegistry(spark, str(tmp_path))
    assert (
        collect_outcomes(registry.retrain(*service, before=date(2023, 5, 1)))
        == EXPECTED_OUTCOMES[:2]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(promotion, "write_table", fail_write)
        registry.retrain(*service)
    assert (
        tmp_path / "version=3" / "model"
    ).exists() and registry.serving_version() == 1
    assert collect_outcomes(registry.retrain(*service)) == EXPECTED_OUTCOMES
    assert collect_outcomes(registry.retrain(*service)) == EXPECTED_OUTCOMES


def test_drift_distinguishes_null_from_empty_and_counts_unseen_values(
    spark, join_strategy
):
    movies = create_movies_df(
        spark, [(1, "A (1999)", "Drama"), (2, "B", ""), (3, "C", None)]
    )
    train = create_ratings_df(spark, [(1, 1, 3.0, 0)] * 3 + [(2, 3, 4.5, 0)])
    events = create_ratings_df(spark, [(1, 2, 3.0, 0), (9, 404, 3.0, 86_400 * 31 - 1)])
    report = compute_monthly_drift(
        train, events, movies, ["user_id", "genres", "is_half_rating"]
    )
    assert to_multiset(report.drop("rating_month")) == to_multiset(
        [
            ("user_id", 2, 0.5, 1, 1),
            ("genres", 2, 0.75, 1, 1),
            ("is_half_rating", 2, 0.25, 0, 0),
        ]
    )


def test_empty_history_reports_all_values_unseen_and_skips_training(
    spark, service, tmp_path
):
    history, events, movies = service
    report = compute_monthly_drift(history.limit(0), events, movies, ["rating"])
    assert report.collect() == [(date(1970, 1, 1), "rating", 50, None, 3, 50)]
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.retrain(history.limit(0), events, movies).collect() == []
    assert registry.serving_version() is None
