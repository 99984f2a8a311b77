"""Tests for the bias model against hand-computed values and naive reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline

from ratinglab.models import evaluation, uncertainty
from ratinglab.models.bias import BiasEstimator, BiasModel, fit_bias_model
from ratinglab.models.effects import GENRES, ITEM, RATING_YEAR, USER, Effect
from ratinglab.operators.features import add_features
from ratinglab.operators.splits import assign_folds
from tests.made_up import INVALID_RATINGS
from tests.support import (
    assert_tables_equal,
    with_injected_failure,
    create_movies_df,
    create_ratings_df,
)

Y2000, Y2001 = 946_684_800, 978_307_200
MOVIES = [
    (1, "a", "Drama|War"),
    (2, "b", "Comedy"),
    (3, "c", "Comedy"),
    (4, "d", "IMAX"),
]
TRAIN = [
    (1, 1, 5.0, Y2000),
    (1, 2, 4.5, Y2001),
    (2, 1, 4.0, Y2000),
    (2, 3, 0.5, Y2000),
    (3, 2, 1.0, Y2001),
    (3, 3, 1.5, Y2001),
    (4, 2, 5.0, Y2000),
    (4, 3, 2.5, Y2001),
]
# The last two rows have an unseen user and an unseen movie.
TEST = [
    (4, 1, 5.0, Y2001),
    (1, 3, 2.0, Y2000),
    (2, 2, 3.0, Y2001),
    (3, 1, 3.5, Y2000),
    (9, 1, 4.0, Y2000),
    (1, 4, 3.0, Y2000),
]
EXPECTED_EFFECTS = {
    0: {
        "item": {1: 3 / 2, 2: 1 / 2, 3: -3 / 2},
        "user": {1: 3 / 4, 2: -3 / 4, 3: -5 / 4, 4: 5 / 4},
        "genres": {"Drama|War": 0, "Comedy": 0},
        "year": {2000: 0, 2001: 0},
        "predictions": [5.75, 2.25, 2.75, 3.25, None, None],
        "errors": (4, 2, 0.433013, 0.216506, 1),
    },
    2: {
        "item": {1: 3 / 4, 2: 3 / 10, 3: -9 / 10},
        "user": {1: 49 / 80, 2: -27 / 80, 3: -29 / 40, 4: 21 / 40},
        "genres": {"Drama|War": 49 / 160, "Comedy": -43 / 320},
        "year": {2000: 127 / 960, 2001: -3 / 40},
        "predictions": [721 / 160, 1301 / 480, 881 / 320, 665 / 192, None, None],
        "errors": (4, 2, 0.450210, 0.450210, 0),
    },
}


@pytest.mark.parametrize("lam", EXPECTED_EFFECTS)
def test_model_matches_hand_computed_values(spark, join_strategy, lam):
    expected = EXPECTED_EFFECTS[lam]
    model = fit_bias_model(
        create_ratings_df(spark, TRAIN), create_movies_df(spark, MOVIES), lam
    )
    assert (model.mu, model.n_ratings) == (3, 8)
    for name in model.fitted:
        assert dict(model.values(name).collect()) == pytest.approx(expected[name])
    scored_df = model.transform(create_ratings_df(spark, TEST))
    predictions = {row[:4]: row.pred for row in scored_df.collect()}
    assert [predictions[row] for row in TEST] == pytest.approx(expected["predictions"])
    errors = tuple(evaluation.summarize_errors(scored_df).first())
    assert errors == pytest.approx(expected["errors"], abs=1e-6)


def test_estimator_ignores_invalid_rows_and_accepts_param_map(spark):
    estimator = BiasEstimator(create_movies_df(spark, MOVIES))
    pipeline = Pipeline(stages=[estimator])
    model = pipeline.fit(
        create_ratings_df(spark, TRAIN + INVALID_RATINGS), {estimator.lam: 2}
    )
    assert model.transform(
        create_ratings_df(spark, TEST[:1])
    ).first().pred == pytest.approx(721 / 160)


def test_effects_support_arbitrary_features_and_order(odd):
    effects = [
        GENRES,
        USER,
        RATING_YEAR,
        ITEM,
        Effect("am", "is_am"),
        Effect("age", "age_years"),
    ]
    scored_df = fit_bias_model(odd.train, odd.movies, 3, effects).transform(odd.train)
    pdf = add_features(
        scored_df, odd.movies, [effect.key for effect in effects]
    ).toPandas()
    residual = pdf.rating - pdf.rating.mean()
    for effect in effects:
        groups = residual.groupby(pdf[effect.key], dropna=False)
        residual = residual - groups.transform("sum") / (groups.transform("size") + 3)
    np.testing.assert_allclose(pdf.pred, pdf.rating - residual, atol=1e-9)


def test_fit_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="negative"):
        fit_bias_model(create_ratings_df(spark, TRAIN), lam=-1, effects=[ITEM])
    with pytest.raises(ValueError, match="catalogue"):
        fit_bias_model(create_ratings_df(spark, TRAIN), effects=[GENRES])


def test_saved_model_round_trips_and_survives_failed_save(odd, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        BiasModel.load(odd.spark, path)
    model = fit_bias_model(odd.train, odd.movies)
    model.save(path)
    with pytest.raises(FileExistsError):
        model.save(path, version=0)

    failing_effects = [
        replace(effect, table=with_injected_failure(effect.table))
        for effect in model.fitted.values()
    ]
    with pytest.raises(Exception, match="interrupted"):
        BiasModel(1.0, 1, failing_effects).save(path)
    loaded = BiasModel.load(odd.spark, path, odd.movies)
    assert_tables_equal(loaded.effect_rows().toArrow(), model.effect_rows().toArrow())
    assert_tables_equal(
        loaded.serve(odd.probe).toArrow(), model.serve(odd.probe).toArrow()
    )


@pytest.mark.parametrize("n_rows", [4, 60, None])
def test_standard_errors_match_reference_bootstrap(sample, n_rows):
    model = fit_bias_model(sample.train, sample.movies)
    test_df = create_ratings_df(sample.spark, sample.probe.collect()[:n_rows])
    actual = uncertainty.bootstrap_effect_gains(model, test_df).toPandas()

    pdf = model.attach(test_df).toPandas()
    effects = pdf[[f"{name}_effect" for name in model.fitted]].fillna(0).to_numpy()
    staged_predictions = model.mu + np.c_[np.zeros(len(pdf)), effects].cumsum(axis=1)
    losses = (pdf.rating.to_numpy()[:, None] - staged_predictions.clip(0.5, 5)) ** 2
    resample_indices = np.random.default_rng(0).integers(
        len(pdf), size=(4000, len(pdf))
    )
    gains = -np.diff(np.sqrt(losses[resample_indices].mean(axis=1)))
    np.testing.assert_allclose(
        actual.gain, -np.diff(np.sqrt(losses.mean(axis=0))), atol=1e-12
    )
    np.testing.assert_allclose(actual.std_error, gains.std(axis=0), rtol=0.1)
