"""Queries that fit, save, refresh and score with linear rating models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.scale import clamp
from ratinglab.models import evaluation
from ratinglab.models.bias import fit_bias_model
from ratinglab.models.effects import RATING_YEAR_EFFECTS
from ratinglab.models.regression import fit_feature_regression
from ratinglab.plans import training
from ratinglab.plans.promotion import ModelRegistry
from ratinglab.queries import sql
from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import RATING_COLUMNS, TableStore, write_table


def _fit_unregularized_effect(tables: TableStore, step: int) -> DataFrame:
    effects = RATING_YEAR_EFFECTS[:step]
    return (
        fit_bias_model(tables.train, tables.movies, 0, effects)
        .fitted[effects[-1].name]
        .table
    )


def _unregularized_effect_sql(name: str) -> str:
    key = sql.RATING_YEAR_KEYS[name]
    return f"""
        SELECT {key}, count(*) AS n_ratings, min({name}_effect) AS value
        FROM {sql.fitted(lam="0")} GROUP BY {key}
    """


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and global mean of valid ratings. The mean is every model's baseline."""
    ratings = TableStore(spark, data_dir).train
    return ratings.agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mu"))


GLOBAL_MEAN_SQL = (
    f"SELECT count(*) AS n_ratings, avg(rating) AS mu FROM {sql.VALID_RATINGS}"
)


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's bias: its average deviation from the global mean."""
    return _fit_unregularized_effect(TableStore(spark, data_dir), 1)


ITEM_EFFECT_SQL = _unregularized_effect_sql("item")


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's bias: the mean residual after the movie effect."""
    return _fit_unregularized_effect(TableStore(spark, data_dir), 2)


USER_EFFECT_SQL = _unregularized_effect_sql("user")


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre combination's mean residual after the movie and user effects."""
    return _fit_unregularized_effect(TableStore(spark, data_dir), 3)


GENRE_EFFECT_SQL = _unregularized_effect_sql("genres")


def year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating year's mean residual after the movie, user and genre effects."""
    return _fit_unregularized_effect(TableStore(spark, data_dir), 4)


YEAR_EFFECT_SQL = _unregularized_effect_sql("year")


def plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean and unregularized movie, user, genre and year effects as one table."""
    tables = TableStore(spark, data_dir)
    return fit_bias_model(tables.train, tables.movies, lam=0).effect_rows()


PLAIN_EFFECTS_SQL = f"SELECT * FROM {sql.effect_rows(sql.fitted(lam='0'))}"


def regularized_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the regularized bias model, and return its effects as one table."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return training.publish_model(tables.train, tables.movies, output_dir).effect_rows()


REGULARIZED_EFFECTS_SQL = f"SELECT * FROM {sql.effect_rows(sql.fitted())}"


def refresh_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh a saved bias model from the rating feed, and return its effects as one table."""
    tables = TableStore(spark, data_dir)
    model = training.RefreshableModel(
        tables.train, tables.movies, output or new_scratch_path(spark)
    )
    model.current()
    return model.refresh(tables.rating_feed).effect_rows()


_HISTORY_AND_EVENTS = f"""(
    SELECT {sql.RATING_FIELDS} FROM ratings
    UNION ALL SELECT {sql.RATING_FIELDS} FROM {sql.EVENTS})"""
REFRESH_MODEL_SQL = f"""
    SELECT * FROM {sql.effect_rows(sql.fitted(sql.with_movies(sql.filter_valid(_HISTORY_AND_EVENTS))))}
"""


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the bias model for each logged month and promote it if it beats the serving model.

    ``output`` is a ``ModelRegistry`` directory. Months with a recorded decision are skipped.
    """
    tables = TableStore(spark, data_dir)
    registry = ModelRegistry(spark, output or new_scratch_path(spark))
    return registry.retrain(tables.train, tables.events, tables.movies)


_VERSION_ERRORS = sql.with_predictions(
    "(SELECT logged.*, version FROM logged JOIN months ON month_no >= version)",
    "(SELECT everything.*, version FROM everything JOIN months ON month_no < version)",
    variant="version",
)
RETRAIN_AND_PROMOTE_SQL = f"""
    WITH RECURSIVE dated AS MATERIALIZED (
        SELECT *, date_trunc('month', make_timestamp(epoch_us(logged_at)))::DATE AS log_month
        FROM {sql.with_movies(sql.EVENTS)} WHERE EXISTS {sql.VALID_RATINGS}),
    months AS MATERIALIZED (
        SELECT log_month, (row_number() OVER (ORDER BY log_month) - 1)::INTEGER AS version
        FROM dated GROUP BY log_month),
    logged AS MATERIALIZED (
        SELECT {sql.RATING_FIELDS}, genres, rating_year, version AS month_no
        FROM dated JOIN months USING (log_month)),
    everything AS (
        FROM logged UNION ALL SELECT {sql.RATING_FIELDS}, genres, rating_year, -1 FROM {sql.TRAIN}),
    errors AS MATERIALIZED (
        SELECT version, month_no, count(*) AS n_test, {sql.rmse("served")} AS rmse
        FROM {_VERSION_ERRORS} GROUP BY ALL),
    decisions (version, n_test, rmse, serving_version, serving_rmse, promoted) AS (
        SELECT 0, 0::BIGINT, 0::DOUBLE, 0, 0::DOUBLE, true
        UNION ALL
        SELECT own.version, own.n_test, own.rmse, bar.version, bar.rmse,
               round(own.rmse, 9) < round(bar.rmse, 9)
        FROM decisions previous
        JOIN errors own ON own.version = previous.version + 1 AND own.month_no = own.version
        JOIN errors bar ON bar.month_no = own.version
            AND bar.version = if(previous.promoted, previous.version, previous.serving_version))
    SELECT log_month, version,
           (SELECT count(*) FROM everything WHERE month_no < version) AS n_train,
           n_test, rmse, serving_version, serving_rmse, promoted
    FROM decisions JOIN months USING (version) WHERE version > 0
"""


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each held-out rating to the four effects that make up its prediction."""
    tables = TableStore(spark, data_dir)
    model = fit_bias_model(tables.train, tables.movies)
    effect_cols = [f"{name}_effect" for name in model.fitted]
    return model.attach(tables.probe).select(*RATING_COLUMNS, *effect_cols)


ATTACH_EFFECTS_SQL = f"""
    SELECT {sql.RATING_FIELDS}, item_effect, user_effect, genres_effect, year_effect
    FROM {sql.with_predictions()}
"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with one to four effects, and clamp the final prediction."""
    tables = TableStore(spark, data_dir)
    model = fit_bias_model(tables.train, tables.movies)
    pred_names = ("pred_item", "pred_user", "pred_genres", "pred")
    pred_cols = [
        model.prediction(step).alias(name)
        for step, name in enumerate(pred_names, start=1)
    ]
    predictions = model.attach(tables.probe).select(*RATING_COLUMNS, *pred_cols)
    return predictions.withColumn("pred_clamped", clamp("pred"))


PREDICT_RATINGS_SQL = f"""
    SELECT {sql.RATING_FIELDS}, mu + item_effect AS pred_item, pred_item + user_effect AS pred_user,
           pred_user + genres_effect AS pred_genres, pred, {sql.clamp("pred")} AS pred_clamped
    FROM {sql.with_predictions()}
"""


def drop_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out ratings, dropping rows with a key that was not seen in training."""
    tables = TableStore(spark, data_dir)
    model = fit_bias_model(tables.train, tables.movies)
    return evaluation.drop_unscored(model.transform(tables.probe))


DROP_UNSCORED_SQL = f"SELECT {sql.RATING_FIELDS}, pred FROM {sql.with_predictions()} WHERE pred IS NOT NULL"


def clamp_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and clamped unregularized holdout predictions; raw ones are often out of range."""
    tables = TableStore(spark, data_dir)
    predictions = fit_bias_model(tables.train, tables.movies, lam=0).transform(
        tables.probe
    )
    return predictions.withColumn("pred_clamped", clamp("pred"))


CLAMP_PREDICTION_SQL = f"""
    SELECT {sql.RATING_FIELDS}, pred, {sql.clamp("pred")} AS pred_clamped FROM {sql.with_predictions(lam="0")}
"""


def batch_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every request with a saved model, including cold-start users and movies.

    Uses the latest model under ``output``. If there is none, one is fitted and saved first.
    """
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    model = training.saved_model(tables.train, tables.movies, output_dir)
    return training.score_requests(tables.score_requests, model, output_dir)


_REQUESTS = sql.with_movies(
    f"(SELECT *, {sql.RATING_YEAR} AS rating_year FROM score_requests)"
)
BATCH_SCORE_REQUESTS_SQL = f"""
    SELECT request_id, user_id, item_id, served AS pred,
           list_count([item_effect, user_effect, genres_effect, year_effect])::INTEGER AS n_known
    FROM {sql.with_predictions(_REQUESTS)}
"""


def ridge_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly to convergence, and return them as adjusted means."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    model = training.publish_ridge_model(tables.train, output_dir)
    effects = model.effect_rows().where(F.col("effect") != "mu")
    return effects.select(
        "effect",
        F.col("effect_key").cast("bigint").alias("key_id"),
        "n_ratings",
        (F.col("value") + F.lit(model.mu)).alias("adjusted_mean"),
    )


def feature_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict held-out ratings with a ridge regression on genre lists and time features."""
    tables = TableStore(spark, data_dir)
    model = fit_feature_regression(tables.train, tables.movies)
    write_table(model.coefficients(), output or new_scratch_path(spark), "coefficients")
    return model.predict(tables.probe, tables.movies)
