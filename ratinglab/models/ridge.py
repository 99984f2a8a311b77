"""Fit movie and user effects jointly as a ridge regression, iterating to convergence.

Given the movie effects, the optimal user effects are a closed-form aggregate. Substituting them
leaves a positive definite system in the movie effects alone, solved by conjugate gradients. Each
iteration aggregates the ratings twice, once by user and once by movie. Alternating least squares
needs the same two aggregations per iteration but many times more iterations.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.numeric import DEFAULT_LAMBDA, squared
from ratinglab.models.bias import BiasModel, FittedEffect
from ratinglab.models.effects import ITEM, USER
from ratinglab.operators.joins import repeated_lookup
from ratinglab.session import run_concurrently
from ratinglab.sources.scratch import release_materialized, materialize
from ratinglab.sources.tables import create_small_table

logger = logging.getLogger(__name__)

Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ConvergenceInfo:
    """Solver convergence status. Every effect is within ``error_bound`` of its exact value."""

    iterations: int
    converged: bool
    error_bound: float

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return this record as a single-row DataFrame."""
        row = (self.iterations, self.converged, self.error_bound)
        return create_small_table(
            spark, [row], "iterations int, converged boolean, error_bound double"
        )


def fit_ridge(
    ratings: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 2e-4,
    max_iterations: int = 200,
) -> tuple[BiasModel, ConvergenceInfo]:
    """Minimise the squared error plus ``lam`` times the sum of the squared effects.

    The normal equations are diagonally dominant by ``lam``, so the largest residual divided by
    ``lam`` bounds the error of every effect. The fit converges when this is within ``tolerance``.
    """
    if lam <= 0:
        raise ValueError(
            "a joint fit needs a positive shrinkage to have a unique solution"
        )
    links = materialize(
        ratings.groupBy("user_id", "item_id").agg(
            F.count("*").alias("n_rows"), F.sum("rating").alias("rating_sum")
        )
    )
    users, items = run_concurrently(
        ratings.sparkSession,
        partial(_totals, links, "user_id"),
        partial(_totals, links, "item_id"),
    )
    n_ratings, mu = items.agg(
        F.sum("n_ratings"), F.sum("total") / F.sum("n_ratings")
    ).first()

    with (
        repeated_lookup(links, "item_id", items) as with_items,
        repeated_lookup(links, "user_id", users) as with_users,
    ):
        system = _MovieNormalEquations(
            with_items, with_users, F.lit(mu).cast("double"), lam
        )
        solution, convergence = system.solve(items, tolerance, max_iterations)
        item_effects = solution.select("item_id", "n_ratings", "value")
        user_effects = materialize(system.best_user_effects(item_effects))
    release_materialized(links, users, items)

    log = logger.info if convergence.converged else logger.warning
    log("ridge fit ended with %s", convergence)
    fitted = [
        FittedEffect(ITEM, lam, item_effects),
        FittedEffect(USER, lam, user_effects),
    ]
    return BiasModel(mu, n_ratings or 0, fitted), convergence


def _totals(links: DataFrame, key: str) -> DataFrame:
    aggs = F.sum("n_rows").alias("n_ratings"), F.sum("rating_sum").alias("total")
    return materialize(links.groupBy(key).agg(*aggs))


@dataclass(frozen=True)
class _MovieNormalEquations:
    """The normal equations for the movie effects, with the user effects eliminated."""

    with_items: Lookup
    with_users: Lookup
    mu: Column
    lam: float

    def solve(
        self, items: DataFrame, tolerance: float, max_iterations: int
    ) -> tuple[DataFrame, ConvergenceInfo]:
        """Run Jacobi-preconditioned conjugate gradients, starting from the single-pass effects.

        The state has one row per movie: its effect ``value``, ``residual`` and ``direction``.
        """
        value = F.col("value")
        residual = F.col("residual")
        direction = F.col("direction")
        diagonal = F.col("n_ratings") + self.lam
        matvec = diagonal * direction - F.col("from_users")
        residual_aggs = F.sum(squared(residual) / diagonal), F.max(F.abs(residual))

        initial_value = (F.col("total") - F.col("n_ratings") * self.mu) / diagonal
        state = items.select("item_id", "n_ratings", initial_value.alias("value"))
        materialized = self._add_user_sums(state, self.best_user_effects(state))
        state = materialized.withColumns(
            {"residual": -F.col("from_users"), "direction": F.lit(0.0)}
        )
        iterations, prev_norm_sq = 0, float("inf")
        while True:
            norm_sq, max_residual = state.agg(*residual_aggs).first()
            error_bound = (max_residual or 0.0) / self.lam
            if error_bound <= tolerance or iterations == max_iterations:
                return state, ConvergenceInfo(
                    iterations, error_bound <= tolerance, error_bound
                )

            next_direction = residual / diagonal + norm_sq / prev_norm_sq * direction
            stale = materialized
            materialized = self._follow(state.withColumn("direction", next_direction))
            release_materialized(stale)
            step_size = norm_sq / materialized.agg(F.sum(direction * matvec)).first()[0]
            state = materialized.withColumns(
                {
                    "value": value + step_size * direction,
                    "residual": residual - step_size * matvec,
                }
            )
            iterations, prev_norm_sq = iterations + 1, norm_sq

    def best_user_effects(self, item_effects: DataFrame) -> DataFrame:
        """Compute the user effects that minimise the objective for the given movie effects."""
        residual = F.col("rating_sum") - F.col("n_rows") * (self.mu + F.col("value"))
        return self._user_offsets(item_effects.select("item_id", "value"), residual)

    def _follow(self, state: DataFrame) -> DataFrame:
        """Materialize the state with ``from_users`` recomputed for its search ``direction``."""
        directions = state.select("item_id", "direction")
        offsets = self._user_offsets(directions, F.col("n_rows") * F.col("direction"))
        return self._add_user_sums(state.drop("from_users"), offsets)

    def _user_offsets(self, item_values: DataFrame, contribution: Column) -> DataFrame:
        n_ratings = F.sum("n_rows")
        regularized_mean = F.sum(contribution) / (n_ratings + self.lam)
        by_user = self.with_items(item_values).groupBy("user_id")
        return by_user.agg(
            n_ratings.alias("n_ratings"), regularized_mean.alias("value")
        )

    def _add_user_sums(self, state: DataFrame, user_values: DataFrame) -> DataFrame:
        """Add ``from_users``, the sum of user values over each movie's ratings, and materialize."""
        by_item = self.with_users(user_values.select("user_id", "value")).groupBy(
            "item_id"
        )
        sums = by_item.agg(F.sum(F.col("n_rows") * F.col("value")).alias("from_users"))
        return materialize(state.join(sums, "item_id"))
