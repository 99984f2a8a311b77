"""Retrain the bias model monthly and promote a new version only if it beats the serving one.

Each month's candidate is trained on the rating history and all events logged before that month. The
candidate and the serving version are then evaluated on that month's events, held out from both.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.numeric import DEFAULT_LAMBDA, SCORE_DECIMALS, rmse
from ratinglab.functions.times import month_start
from ratinglab.models.bias import BiasModel, fit_bias_model
from ratinglab.models.effects import (
    RATING_YEAR_EFFECTS,
    USER,
    prepare_for_lookups,
    drop_unused_timestamp,
)
from ratinglab.models.family import BiasFamily, ModelVariant
from ratinglab.session import run_concurrently
from ratinglab.sources.scratch import materialize, scratch_scope
from ratinglab.sources.tables import RATING_COLUMNS, create_small_table, write_table
from ratinglab.sources.versioned import VersionStore, committing

MONTHS_PER_FIT = 12

_DECISION_SCHEMA = (
    "log_month date, version int, n_train bigint, n_test bigint, rmse double, "
    "serving_version int, serving_rmse double, promoted boolean"
)


class PromotionDecision(NamedTuple):
    """Metrics for a monthly candidate and the serving version, and the promotion outcome."""

    log_month: date
    version: int
    n_train: int
    n_test: int
    rmse: float
    serving_version: int
    serving_rmse: float
    promoted: bool


class ModelRegistry:
    """A folder of numbered versions, each with its ``decision`` and, if promoted, its ``model``.

    Version 0 has no decision and serves until another is promoted. Versions are committed
    atomically, so a rejected or partially written model is never served, even if a job fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionStore(spark, folder)

    def decisions(self) -> DataFrame:
        """Return one row per recorded ``PromotionDecision``."""
        return self._versions.read(
            "decision", _DECISION_SCHEMA, self._versions.newest_first(0)
        )

    def serving_version(self) -> int | None:
        """Return the last promoted version, 0 if there is none, or ``None`` if no model exists."""
        decision = self._last_decision()
        if decision is None:
            return self._versions.latest()
        return decision.version if decision.promoted else decision.serving_version

    def model(self, movies: DataFrame, version: int | None = None) -> BiasModel:
        """Load version 0 or a promoted version. Defaults to the serving version."""
        folder = self._versions.find(
            self.serving_version() if version is None else version
        )
        return BiasModel.load(self._spark, f"{folder}/model", movies)

    def retrain(
        self,
        history: DataFrame,
        events: DataFrame,
        movies: DataFrame,
        lam: float = DEFAULT_LAMBDA,
        before: date = date.max,
        months_per_fit: int = MONTHS_PER_FIT,
    ) -> DataFrame:
        """Train and evaluate a candidate for each pending month, and return all decisions.

        A UTC month is pending if it has events and is later than the last evaluated month.
        ``history`` must hold valid ratings, and ``events`` valid, deduplicated events with
        ``logged_at``. The first month is used only for training. Decisions are final, so pass the
        first day of the current month as ``before`` to exclude that incomplete month. Nothing is
        fitted if ``history`` is empty.

        Candidates are fitted in batches of ``months_per_fit``. Each batch takes the same number of
        passes over the data as a single fit.
        """
        if history.isEmpty():
            return self.decisions()
        with scratch_scope(self._spark):
            log_month = month_start(F.unix_seconds("logged_at")).alias("log_month")
            logged = materialize(events.select(*RATING_COLUMNS, log_month))
            months = sorted(
                month for (month,) in logged.select("log_month").distinct().collect()
            )
            ratings = history.select(*RATING_COLUMNS).unionByName(
                logged, allowMissingColumns=True
            )
            if not self._versions.has(0):
                with committing(self._spark, self._versions.folder(0)) as folder:
                    fit_bias_model(history, movies, lam).save(f"{folder}/model")

            last_decision = self._last_decision()
            last_month = date.min if last_decision is None else last_decision.log_month
            for batch in batched(
                (m for m in months[1:] if last_month < m < before), months_per_fit
            ):
                with scratch_scope(self._spark):
                    variants = [
                        ModelVariant(lam, _logged_before_sql(month)) for month in batch
                    ]
                    candidates = BiasFamily.fit(
                        ratings, RATING_YEAR_EFFECTS, variants, movies
                    )
                    self._judge(candidates, batch, logged)
        return self.decisions()

    def _judge(
        self, candidates: BiasFamily, months: Sequence[date], events: DataFrame
    ) -> None:
        """Evaluate each month's candidate in order and commit its promotion decision.

        The serving version for a month is not known in advance, so its events are also scored by
        every model that could be serving: the earlier candidates and the current serving model.
        """
        serving_version, first_version = self.serving_version(), self._versions.next()
        month_idx = (
            F.array_position(F.lit(list(months)), F.col("log_month")).cast("int") - 1
        )
        test = events.withColumn("place", month_idx).where("place >= 0")
        effects = candidates.effects
        test = drop_unused_timestamp(test.drop("log_month"), effects)
        user_effects = candidates.effect_table(effects.index(USER), len(months) - 1)
        with prepare_for_lookups(test, effects, len(months), user_effects) as prepared:
            candidate_preds = candidates.score(
                prepared, F.explode(F.sequence(F.lit(0), "place"))
            )
            serving_preds = self.model(candidates.movies, serving_version).serve(
                prepared
            )
            candidate_metrics, serving_metrics = run_concurrently(
                self._spark,
                candidate_preds.groupBy("variant", "place").agg(rmse("served")).collect,
                serving_preds.groupBy("place").agg(F.count("*"), rmse()).collect,
            )

        rmses = {
            (first_version + variant, idx): error
            for variant, idx, error in candidate_metrics
        }
        rmses |= {(serving_version, idx): error for idx, _, error in serving_metrics}
        for idx, n_test, _ in sorted(serving_metrics):
            month = months[idx]
            version = first_version + idx
            n_train = candidates.n_ratings[idx]
            candidate_rmse = rmses[version, idx]
            serving_rmse = rmses[serving_version, idx]
            promoted = round(candidate_rmse, SCORE_DECIMALS) < round(
                serving_rmse, SCORE_DECIMALS
            )
            decision = PromotionDecision(
                month,
                version,
                n_train,
                n_test,
                candidate_rmse,
                serving_version,
                serving_rmse,
                promoted,
            )
            with committing(self._spark, self._versions.folder(version)) as folder:
                if promoted:
                    BiasModel.of(candidates, idx).save(f"{folder}/model")
                    serving_version = version
                decision_df = create_small_table(
                    self._spark, [decision], _DECISION_SCHEMA
                )
                write_table(decision_df, folder, "decision")

    def _last_decision(self) -> PromotionDecision | None:
        latest = self._versions.latest()
        if not latest:
            return None
        return PromotionDecision(
            *self._versions.read("decision", _DECISION_SCHEMA, [latest]).first()
        )


def _logged_before_sql(month: date) -> str:
    return f"(log_month IS NULL OR log_month < DATE '{month}')"
