"""Both ridge regressions match a direct solution of their normal equations."""

import numpy as np
import pandas as pd

from ratinglab.models.bias import BiasModel
from ratinglab.models.ridge import fit_ridge
from ratinglab.operators.features import add_features
from ratinglab.queries import models


def exact_ridge_effects(ratings: pd.DataFrame) -> pd.Series:
    one_hot = {
        kind: pd.get_dummies(ratings[f"{kind}_id"], dtype=float)
        for kind in ("item", "user")
    }
    design = pd.concat(one_hot, axis=1)
    gram = design.T.to_numpy() @ design.to_numpy() + 4.6 * np.eye(design.shape[1])
    centred = ratings.rating - ratings.rating.mean()
    return pd.Series(np.linalg.solve(gram, design.T @ centred), design.columns)


def test_ridge_effects_match_closed_form_and_save_model_and_report(tables, tmp_path):
    ratings = tables.train.toPandas()
    expected = ratings.rating.mean() + exact_ridge_effects(ratings)
    actual = models.ridge_effects(tables.spark, tables.folder, str(tmp_path)).toPandas()
    means = actual.set_index(["effect", "key_id"]).adjusted_mean
    assert len(means) == len(expected) and actual.n_ratings.sum() == 2 * len(ratings)

    report = tables.spark.read.parquet(str(tmp_path / "convergence")).first()
    assert report.converged and report.iterations > 0
    assert np.abs(means[expected.index] - expected).max() <= report.error_bound
    np.testing.assert_allclose(means[expected.index], expected, rtol=1e-3)
    assert list(BiasModel.load(tables.spark, str(tmp_path / "model")).fitted) == [
        "item",
        "user",
    ]


def test_fit_ridge_reports_non_convergence_with_valid_error_bound(odd, join_strategy):
    model, convergence = fit_ridge(odd.train, max_iterations=2)
    assert (convergence.iterations, convergence.converged) == (2, False)
    expected = exact_ridge_effects(odd.train.toPandas())
    for kind in ("item", "user"):
        errors = [
            abs(value - expected[kind, key])
            for key, value in model.values(kind).collect()
        ]
        assert 0 < max(errors) <= convergence.error_bound


def test_feature_regression_matches_closed_form(tables, tmp_path):
    predicted = models.feature_regression(tables.spark, tables.folder, str(tmp_path))
    features = ["genres", "age_years", "is_am", "rating_year"]
    train, test, probe = (
        add_features(df, tables.movies, features).toPandas().dropna(subset="age_years")
        for df in (tables.train, predicted, tables.probe)
    )
    assert len(test) == len(probe) == predicted.count()

    def build_design_matrix(pdf):
        one_hot = pd.get_dummies(pdf[["genres", "rating_year"]].map(repr))
        return one_hot.assign(age=pdf.age_years, am=pdf.is_am, intercept=1).astype(
            float
        )

    x_train = build_design_matrix(train)
    penalty = np.diag(4.6 * (x_train.columns != "intercept"))
    coefficients = np.linalg.solve(
        x_train.T @ x_train + penalty, x_train.T @ train.rating
    )
    expected = (
        build_design_matrix(test).reindex(columns=x_train.columns, fill_value=0)
        @ coefficients
    )
    np.testing.assert_allclose(test.pred, expected, rtol=1e-7)
    saved = tables.spark.read.parquet(str(tmp_path / "coefficients")).toPandas()
    np.testing.assert_allclose(np.sort(saved.value), np.sort(coefficients), atol=1e-7)
