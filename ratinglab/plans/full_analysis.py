"""End-to-end pipeline from two text inputs to reports, a saved model and a leaderboard.

Each stage writes one output subfolder, reads only the output of upstream stages, and writes a
commit marker on completion. A rerun skips the committed stages and recomputes the others.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.models.bias import BiasModel
from ratinglab.models.diagnostics import prediction_histogram
from ratinglab.models.evaluation import model_leaderboard
from ratinglab.operators.features import add_features
from ratinglab.operators.relational import append_rows
from ratinglab.plans import training
from ratinglab.plans.ingest import read_catalogue, validate_rating_lines
from ratinglab.plans.report import publish_exploration_report
from ratinglab.plans.settings import AnalysisSettings
from ratinglab.session import run_concurrently
from ratinglab.sources.scratch import scratch_scope
from ratinglab.sources.tables import (
    RATING_COLUMNS,
    create_small_table,
    write_table,
    write_tables,
)
from ratinglab.sources.text import read_lines
from ratinglab.sources.versioned import VersionStore, committing, is_committed

logger = logging.getLogger(__name__)

DEVELOPMENT_SPLITS = ("train", "validation", "excluded")


@dataclass(frozen=True)
class FullAnalysis:
    """A resumable pipeline run. Different inputs or settings need a separate output ``folder``."""

    spark: SparkSession
    ratings_path: str
    movies_path: str
    folder: str
    settings: AnalysisSettings = AnalysisSettings()

    def run(self) -> DataFrame:
        """Run all uncommitted stages and return the leaderboard."""
        self._complete(self.ingest)
        self._check_inputs()
        self._complete(self.datasets)
        self._complete(self.report, self.ladder, self.tuning)
        self._complete(self.tuned)
        self._complete(self.results)
        return self._read("results/model_leaderboard")

    def ingest(self, folder: str) -> None:
        """Write valid ``ratings``, ``quarantine``, ``movies``, ``inputs`` and ``settings``."""
        lines = read_lines(self.spark, self.ratings_path).drop("line_order")
        paths = [(self.ratings_path, self.movies_path)]
        tables = {
            "movies": read_catalogue(self.spark, self.movies_path),
            "inputs": create_small_table(
                self.spark, paths, "ratings_path string, movies_path string"
            ),
            "settings": self.settings.to_table(self.spark),
        }
        write_tables(validate_rating_lines(lines) | tables, folder)

    def datasets(self, folder: str) -> None:
        """Write each split with its features.

        Development rows with a missing or filtered-out genre go to ``excluded``.
        """
        movies = self._read("ingest/movies")
        labelled = self.settings.split(self._read("ingest/ratings"), movies)
        splits = {
            name: labelled.where(F.col("split") == name).select(*RATING_COLUMNS)
            for name in (*DEVELOPMENT_SPLITS, "holdout")
        }
        write_tables(
            {name: add_features(df, movies) for name, df in splits.items()}, folder
        )

    def report(self, folder: str) -> None:
        """Publish the exploration report for all splits except the holdout."""
        dev_ratings = append_rows(*map(self._ratings, DEVELOPMENT_SPLITS))
        publish_exploration_report(dev_ratings, self._read("ingest/movies"), folder)

    def ladder(self, folder: str) -> None:
        """Evaluate models with incrementally added effects and write the ``model_ladder`` table."""
        train = self._ratings("train")
        holdout = self._ratings("holdout")
        training.write_model_ladder(train, holdout, self._read("ingest/movies"), folder)

    def tuning(self, folder: str) -> None:
        """Write the ``fold_scores`` and ``tuning_curve`` tables."""
        movies = self._read("ingest/movies")
        training.write_tuning_curve(
            self._ratings("train"), movies, folder, self.settings
        )

    def tuned(self, folder: str) -> None:
        """Publish the tuned ``model``, unless there were too few ratings for tuning."""
        if self._tuned_model() is None:
            movies = self._read("ingest/movies")
            curve = self._read("tuning/tuning_curve")
            training.publish_tuned_model(self._ratings("train"), movies, curve, folder)

    def results(self, folder: str) -> None:
        """Write the ``tuned_model`` errors, ``model_leaderboard`` and ``prediction_histogram``."""
        model = self._tuned_model()
        holdout = self._ratings("holdout")
        errors = write_table(
            training.tuned_model_errors(model, holdout), folder, "tuned_model"
        )
        unscored = holdout.withColumn("pred", F.lit(None).cast("double"))
        scored = unscored if model is None else model.transform(holdout)
        tables = {
            "model_leaderboard": model_leaderboard(
                self._read("ladder/model_ladder"), errors
            ),
            "prediction_histogram": prediction_histogram(scored),
        }
        write_tables(tables, folder)

    def _check_inputs(self) -> None:
        """Raise if the saved inputs or settings differ, to avoid reusing another run's output."""
        saved_paths = tuple(self._read("ingest/inputs").first())
        if saved_paths != (self.ratings_path, self.movies_path):
            raise ValueError(
                f"{self.folder} holds the analysis of other inputs: {saved_paths}"
            )
        saved_settings = self._read("ingest/settings").first()
        if saved_settings != self.settings.to_table(self.spark).first():
            raise ValueError(
                f"{self.folder} holds an analysis with other settings: {saved_settings}"
            )

    def _complete(self, *stages: Callable[[str], None]) -> None:
        """Run independent stages concurrently."""
        run_concurrently(
            self.spark, *(partial(self._run_stage, stage) for stage in stages)
        )

    def _run_stage(self, stage: Callable[[str], None]) -> None:
        folder = f"{self.folder}/{stage.__name__}"
        if is_committed(self.spark, folder):
            logger.info("stage %s is already finished", stage.__name__)
            return
        logger.info("running stage %s", stage.__name__)
        with scratch_scope(self.spark), committing(self.spark, folder):
            stage(folder)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def _ratings(self, split: str) -> DataFrame:
        return self._read(f"datasets/{split}").select(*RATING_COLUMNS)

    def _tuned_model(self) -> BiasModel | None:
        path = training.model_path(f"{self.folder}/tuned")
        if VersionStore(self.spark, path).latest() is None:
            return None
        return BiasModel.load(self.spark, path, self._read("ingest/movies"))
