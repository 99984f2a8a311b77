"""A ``pyspark.ml`` bias model: the global mean ``mu`` plus one regularised offset per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import number_sql
from ratinglab.functions.numeric import DEFAULT_LAMBDA
from ratinglab.functions.scale import MAX_RATING, MIN_RATING, clamp, is_valid_row
from ratinglab.models.effects import (
    RATING_YEAR_EFFECTS,
    Effect,
    Rows,
    join_effect_tables,
)
from ratinglab.models.family import BiasFamily, ModelVariant
from ratinglab.operators.placement import Placement
from ratinglab.operators.relational import append_rows
from ratinglab.sources.tables import create_small_table, write_tables
from ratinglab.sources.versioned import VersionStore, committing

_SUMMARY_SCHEMA = (
    "step int, effect string, key string, key_type string, is_category boolean, lam double, "
    "mu double, n_ratings bigint"
)


@dataclass(frozen=True)
class FittedEffect:
    """An effect, its shrinkage ``lam`` and a ``table`` of its key, ``n_ratings`` and ``value``."""

    effect: Effect
    lam: float
    table: DataFrame


class BiasModel(Model):
    """A fitted bias model. ``mu`` is null if there were no training rows.

    ``movies`` is the catalogue used to look up genres and release year at scoring time. It is not
    saved with the model, so a loaded model can score movies added after training.
    """

    def __init__(
        self,
        mu: float | None,
        n_ratings: int,
        fitted: Sequence[FittedEffect],
        movies: DataFrame | None = None,
    ):
        super().__init__()
        self.mu = mu
        self.n_ratings = n_ratings
        self.fitted = {term.effect.name: term for term in fitted}
        self.movies = movies
        self._spark = fitted[0].table.sparkSession

    @classmethod
    def of(cls, family: BiasFamily, index: int) -> "BiasModel":
        """Build a model from the variant of ``family`` at ``index``."""
        variant = family.variants[index]
        fitted = [
            FittedEffect(effect, variant.lam_at(step), family.effect_table(step, index))
            for step, effect in enumerate(family.effects)
        ]
        return cls(family.means[index], family.n_ratings[index], fitted, family.movies)

    def values(self, name: str) -> DataFrame:
        """Return the key and ``NAME_effect`` columns of one effect."""
        term = self.fitted[name]
        return term.table.select(
            term.effect.key, F.col("value").alias(f"{name}_effect")
        )

    def attach(
        self,
        rows: Rows,
        features: Sequence[str] = (),
        extra_tables: Mapping[Effect, DataFrame] | None = None,
    ) -> DataFrame:
        """Add each effect's key, ``NAME_effect`` and ``NAME_support`` (its training row count).

        The last two are null for unseen keys. Any additional ``features`` and the columns of
        ``extra_tables`` are added in the same joins.
        """
        tables = {
            term.effect: term.table.toDF(
                term.effect.key, f"{name}_support", f"{name}_effect"
            )
            for name, term in self.fitted.items()
        }
        return join_effect_tables(
            rows, {**tables, **(extra_tables or {})}, self.movies, features
        )

    def prediction(
        self, n_effects: int | None = None, fill_unseen: bool = False
    ) -> Column:
        """Return ``mu`` plus the first ``n_effects`` effects (all by default).

        Requires the columns added by ``attach``. An unseen key makes the sum null, or contributes
        0 if ``fill_unseen`` is set.
        """
        template = "coalesce({}_effect, 0)" if fill_unseen else "{}_effect"
        terms = [template.format(name) for name in self.fitted][:n_effects]
        return F.expr(" + ".join([number_sql(self.mu), *terms]))

    def corrected(self, correction: Column) -> Column:
        """Return the prediction plus another model's correction, clamped to the rating scale.

        Requires the columns added by ``attach``. The result is never null: a null correction counts
        as 0, and a model with no training rows falls back to the midpoint of the scale.
        """
        total = self.prediction(fill_unseen=True) + F.coalesce(correction, F.lit(0.0))
        return F.coalesce(clamp(total), F.lit((MIN_RATING + MAX_RATING) / 2))

    def _transform(self, dataset: Rows) -> DataFrame:
        """Add an unclamped ``pred``, which is null if any key is unseen."""
        columns = (dataset.facts if isinstance(dataset, Placement) else dataset).columns
        return self.attach(dataset).select(*columns, self.prediction().alias("pred"))

    def serve(self, rows: Rows) -> DataFrame:
        """Add the effects and a ``pred`` clamped to the rating scale, even for unseen keys.

        ``n_known`` counts the row's keys that were seen in training.
        """
        n_known = " + ".join(f"int({name}_effect IS NOT NULL)" for name in self.fitted)
        return self.attach(rows).withColumns(
            {
                "pred": clamp(self.prediction(fill_unseen=True)),
                "n_known": F.expr(n_known),
            }
        )

    def mean_residuals(self, ratings: Rows) -> DataFrame:
        """Return the mean residual (rating minus prediction) per user and movie as ``value``."""
        residual = F.col("rating") - self.prediction(fill_unseen=True)
        pairs = self.attach(ratings).groupBy("user_id", "item_id")
        return pairs.agg(F.avg(residual).alias("value"))

    def effect_rows(self) -> DataFrame:
        """Return the model as one table of ``effect``, ``effect_key``, ``n_ratings``, ``value``."""
        schema = "effect string, effect_key string, n_ratings bigint, value double"
        mean = create_small_table(
            self._spark, [("mu", None, self.n_ratings, self.mu)], schema
        )
        effects = [
            term.table.select(
                F.lit(name), F.col(term.effect.key).cast("string"), "n_ratings", "value"
            ).toDF(*mean.columns)
            for name, term in self.fitted.items()
        ]
        return append_rows(mean, *effects)

    def save(self, path: str, version: int | None = None) -> "BiasModel":
        """Save the model as ``version`` of ``path`` (by default the next) and return the copy.

        Jobs that load from ``path`` see the previous version until this one is committed.
        """
        versions = VersionStore(self._spark, path)
        version = versions.next() if version is None else version
        if versions.has(version):
            raise FileExistsError(f"{path} already has a version {version}")
        tables = {f"{name}_effects": term.table for name, term in self.fitted.items()}
        tables["summary"] = self._summary()
        with committing(self._spark, versions.folder(version)) as folder:
            saved_tables = write_tables(tables, folder)
        fitted = [
            FittedEffect(term.effect, term.lam, saved_tables[f"{name}_effects"])
            for name, term in self.fitted.items()
        ]
        return BiasModel(self.mu, self.n_ratings, fitted, self.movies)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        movies: DataFrame | None = None,
        version: int | None = None,
    ) -> "BiasModel":
        """Load a saved model, defaulting to the latest committed version."""
        folder = VersionStore(spark, path).find(version)
        summary = sorted(
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").collect()
        )
        fitted = []
        for row in summary:
            schema = f"{row.key} {row.key_type}, n_ratings bigint, value double"
            table = spark.read.schema(schema).parquet(f"{folder}/{row.effect}_effects")
            effect = Effect(row.effect, row.key, row.is_category)
            fitted.append(FittedEffect(effect, row.lam, table))
        return cls(summary[0].mu, summary[0].n_ratings, fitted, movies)

    def _summary(self) -> DataFrame:
        """Return the metadata that ``load`` needs, with one row per effect."""
        rows = []
        for step, term in enumerate(self.fitted.values()):
            effect = term.effect
            key_type = dict(term.table.dtypes)[term.effect.key]
            definition = (effect.name, effect.key, key_type, effect.is_category)
            rows.append((step, *definition, term.lam, self.mu, self.n_ratings))
        return create_small_table(self._spark, rows, _SUMMARY_SCHEMA)


class BiasEstimator(Estimator):
    """Fits a ``BiasModel`` on the valid rows of a DataFrame, alone or as an ML pipeline stage."""

    lam = Param(
        Params._dummy(), "lam", "shrinkage of every effect", TypeConverters.toFloat
    )

    def __init__(
        self,
        movies: DataFrame | None = None,
        lam: float = DEFAULT_LAMBDA,
        effects: Sequence[Effect] = RATING_YEAR_EFFECTS,
    ):
        super().__init__()
        self.movies = movies
        self.effects = tuple(effects)
        self._set(lam=lam)

    def _fit(self, dataset: DataFrame) -> BiasModel:
        valid = dataset.where(is_valid_row())
        return fit_bias_model(
            valid, self.movies, self.getOrDefault(self.lam), self.effects
        )


def fit_bias_model(
    ratings: Rows,
    movies: DataFrame | None = None,
    lam: float = DEFAULT_LAMBDA,
    effects: Sequence[Effect] = RATING_YEAR_EFFECTS,
) -> BiasModel:
    """Fit the effects sequentially on valid ratings with shrinkage ``lam``; 0 gives plain means."""
    return BiasModel.of(
        BiasFamily.fit(ratings, effects, [ModelVariant(lam)], movies), 0
    )
