"""Closed-form ridge regression of ratings on genre lists and time features.

Every row has exactly one genre list, so the genre block of the normal equations is diagonal and can
be eliminated with an aggregation, regardless of its cardinality. This leaves a dense system of
three numeric terms and one term per rating year: at most 140 unknowns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import array_sql, number_sql
from ratinglab.functions.numeric import DEFAULT_LAMBDA
from ratinglab.operators.features import add_features
from ratinglab.operators.joins import lookup
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import create_small_table

_DENSE_FEATURES = ("rating_year", "age_years", "is_am")


@dataclass(frozen=True)
class DesignTerm:
    """A dense design matrix column: its name, categorical level (if any) and SQL expression."""

    name: str
    level: str | None
    sql: str


_NUMERIC_TERMS = (
    DesignTerm("intercept", None, "1D"),
    DesignTerm("age_years", None, "double(age_years)"),
    DesignTerm("is_am", None, "double(is_am)"),
)


@dataclass(frozen=True)
class FeatureRegression:
    """A fitted model: ``dense`` coefficients and a lookup of ``genres`` to ``genres_value``."""

    dense: dict[DesignTerm, float | None]
    by_genres: DataFrame

    def coefficients(self) -> DataFrame:
        """Return all coefficients as rows of ``term``, ``level`` and ``value``."""
        rows = [(term.name, term.level, value) for term, value in self.dense.items()]
        schema = "term string, level string, value double"
        genre_coefs = self.by_genres.select(F.lit("genres"), "genres", "genres_value")
        return create_small_table(genre_coefs.sparkSession, rows, schema).union(
            genre_coefs
        )

    def predict(self, df: DataFrame, movies: DataFrame) -> DataFrame:
        """Add ``pred``, dropping rows without a release year. Unseen categories contribute 0."""
        terms = [
            f"{number_sql(value)} * {term.sql}" for term, value in self.dense.items()
        ]
        prediction = F.expr(" + ".join([*terms, "coalesce(genres_value, 0)"]))
        enriched = lookup(
            _add_regression_features(df, movies),
            self.by_genres,
            "genres",
            null_safe=True,
        )
        return enriched.select(*df.columns, prediction.alias("pred"))


def fit_feature_regression(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> FeatureRegression:
    """Fit on the rows with a release year, penalising all coefficients except the intercept."""
    if lam <= 0:
        raise ValueError(
            "the categories are collinear, so the shrinkage must be positive"
        )
    group_totals = materialize(
        _add_regression_features(ratings, movies)
        .groupBy("genres", *_DENSE_FEATURES)
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    years = sorted(
        year for (year,) in group_totals.select("rating_year").distinct().collect()
    )
    terms = [
        *_NUMERIC_TERMS,
        *(
            DesignTerm("rating_year", str(year), f"double(rating_year = {year})")
            for year in years
        ),
    ]

    # Append the rating to the dense terms so one Gram matrix gives both sides of the equations.
    genre_sums = array_sql([*(f"sum(n * {term.sql})" for term in terms), "sum(total)"])
    genres = group_totals.groupBy("genres").agg(
        F.expr(genre_sums).alias("vector"), (1 / (F.sum("n") + lam)).alias("weight")
    )
    design_row = array_sql([*(term.sql for term in terms), "sum(total) / sum(n)"])
    design = group_totals.groupBy(*_DENSE_FEATURES).agg(
        F.expr(design_row).alias("vector"), F.sum("n").alias("weight")
    )
    coefs = [None] * len(terms)
    if years:
        vectors = design.select("vector", "weight").union(
            genres.select("vector", -genres.weight)
        )
        gram = _gram_matrix(vectors, len(terms) + 1)
        penalty = np.diag([0.0] + [lam] * (len(terms) - 1))
        coefs = np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1]).tolist()

    fitted_terms = [
        f"{number_sql(coef)} * vector[{index}]" for index, coef in enumerate(coefs)
    ]
    residual_sql = " - ".join([f"vector[{len(terms)}]", *fitted_terms])
    by_genres = genres.selectExpr(
        "genres", f"weight * ({residual_sql}) AS genres_value"
    )
    return FeatureRegression(dict(zip(terms, coefs)), materialize(by_genres))


def _add_regression_features(df: DataFrame, movies: DataFrame) -> DataFrame:
    return add_features(df, movies, ["genres", *_DENSE_FEATURES]).where(
        F.isnotnull("age_years")
    )


def _gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum the outer product of each ``vector`` with itself, weighted by ``weight``."""
    entries = vectors.select("*", F.posexplode("vector").alias("row_no", "entry"))
    row_sums = array_sql(
        f"sum(weight * entry * vector[{column}])" for column in range(size)
    )
    rows = entries.groupBy("row_no").agg(F.expr(row_sums)).collect()
    return np.array([row for _, row in sorted(rows)])
