"""Evaluation metrics, error diagnostics and experiments for the bias model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.models import diagnostics, evaluation, experiments, uncertainty
from ratinglab.models.bias import fit_bias_model
from ratinglab.models.effects import RELEASE_YEAR_EFFECTS, prepare_for_lookups
from ratinglab.plans import training
from ratinglab.queries import sql
from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import TableStore


def _score_probe_set(tables: TableStore) -> DataFrame:
    return fit_bias_model(tables.train, tables.movies).transform(tables.probe)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean rating and the training RMSE of using it as a baseline prediction."""
    ratings = TableStore(spark, data_dir).train
    return ratings.agg(
        F.avg("rating").alias("mu"), F.stddev_pop("rating").alias("rmse")
    )


MEAN_BASELINE_SQL = (
    f"SELECT min(mu) AS mu, {sql.rmse('mu')} AS rmse FROM {sql.fitted(keys={})}"
)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's held-out RMSE and the counts of scored and unscored rows."""
    metrics = evaluation.summarize_errors(_score_probe_set(TableStore(spark, data_dir)))
    return metrics.select("n_scored", "n_unscored", "rmse")


RMSE_SQL = f"""
    SELECT count(pred) AS n_scored, count(*) - count(pred) AS n_unscored, {sql.rmse("pred")} AS rmse
    FROM {sql.with_predictions()}
"""


def fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the bias model with release year as its fourth effect and return its held-out RMSE."""
    tables = TableStore(spark, data_dir)
    model = fit_bias_model(tables.train, tables.movies, effects=RELEASE_YEAR_EFFECTS)
    return evaluation.summarize_errors(model.transform(tables.probe)).select(
        F.lit(model.n_ratings).cast("bigint").alias("n_train"),
        F.lit(model.mu).cast("double").alias("mu"),
        "n_scored",
        "n_unscored",
        "rmse",
    )


FIT_AND_SCORE_SQL = f"""
    SELECT (SELECT count(*) FROM {sql.VALID_RATINGS}) AS n_train,
           (SELECT avg(rating) FROM {sql.VALID_RATINGS}) AS mu,
           count(pred) AS n_scored, count(*) - count(pred) AS n_unscored, {sql.rmse("pred")} AS rmse
    FROM {sql.with_predictions(keys=sql.RELEASE_YEAR_KEYS)}
"""


def model_ladder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the error reduction as each effect is added to the unregularized bias model."""
    tables = TableStore(spark, data_dir)
    folder = output or new_scratch_path(spark)
    return training.write_model_ladder(
        tables.train, tables.probe, tables.movies, folder
    )


MODEL_LADDER_SQL = f"SELECT * FROM {sql.ladder()}"


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the clamped predictions for each actual rating."""
    return diagnostics.prediction_histogram(
        _score_probe_set(TableStore(spark, data_dir))
    )


PREDICTION_HISTOGRAM_SQL = f"""
    SELECT *, n_rows / (0.07::DOUBLE * sum(n_rows) OVER (PARTITION BY rating)) AS density FROM (
        SELECT rating, rating <> floor(rating) AS is_half_rating,
               ceil(served / 0.07 - 0.5)::INTEGER AS bin, count(*) AS n_rows
        FROM {sql.with_predictions()} WHERE pred IS NOT NULL GROUP BY ALL)
"""


def error_by_actual_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bias and RMSE per actual rating, to show over- and underprediction at the extremes."""
    return diagnostics.error_by_actual_rating(
        _score_probe_set(TableStore(spark, data_dir))
    )


ERROR_BY_ACTUAL_RATING_SQL = f"""
    SELECT rating, count(*) AS n_rows, avg(served) AS mean_pred, stddev_samp(served) AS sd_pred,
           avg(served - rating) AS bias, {sql.rmse("served")} AS rmse
    FROM {sql.with_predictions()} WHERE pred IS NOT NULL GROUP BY rating
"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out RMSE bucketed by the user's and the movie's number of training ratings."""
    tables = TableStore(spark, data_dir)
    return diagnostics.error_by_support(
        fit_bias_model(tables.train, tables.movies), tables.probe
    )


ERROR_BY_SUPPORT_SQL = f"""
    SELECT coalesce(pow(10, floor(log10(user_support + 0.5))), 0)::BIGINT AS user_band,
           coalesce(pow(10, floor(log10(item_support + 0.5))), 0)::BIGINT AS item_band,
           count(*) AS n_rows, {sql.rmse("served")} AS rmse
    FROM {sql.with_predictions()} GROUP BY ALL
"""


def erratic_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose training RMSE is well above the overall training RMSE."""
    tables = TableStore(spark, data_dir)
    with prepare_for_lookups(tables.train) as train:
        return diagnostics.find_high_error_users(
            fit_bias_model(train, tables.movies), train
        )


ERRATIC_RATERS_SQL = f"""
    WITH explained AS MATERIALIZED {sql.with_predictions(sql.TRAIN)}
    SELECT * FROM (
        SELECT user_id, count(*) AS n_ratings, {sql.rmse("served")} AS user_rmse,
               user_rmse / (SELECT nullif({sql.rmse("served")}, 0) FROM explained) AS ratio
        FROM explained GROUP BY user_id)
    WHERE n_ratings >= 10 AND ratio > 1.5
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG per user on the held-out ratings."""
    tables = TableStore(spark, data_dir)
    return diagnostics.compute_ndcg_per_user(
        fit_bias_model(tables.train, tables.movies), tables.probe
    )


RANKING_QUALITY_SQL = f"""
    SELECT user_id, count(*) AS n_rows, sum(rating / log2(place + 1)) FILTER (place <= 10) AS dcg,
           dcg / sum(rating / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ndcg
    FROM (
        SELECT user_id, rating,
               list_sum([mu, item_effect, user_effect, genres_effect, year_effect]) AS score,
               row_number() OVER (
                   PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id, rating) AS place,
               row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_place
        FROM {sql.with_predictions()})
    GROUP BY user_id HAVING count(*) >= 2
"""


def bootstrap_effect_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each effect's held-out error reduction to separate gains from sampling noise."""
    tables = TableStore(spark, data_dir)
    model = fit_bias_model(tables.train, tables.movies)
    return uncertainty.bootstrap_effect_gains(model, tables.probe)


def refit_without_unreliable_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether excluding heavy and constant raters improves RMSE for the remaining users."""
    tables = TableStore(spark, data_dir)
    return experiments.refit_without_unreliable_raters(
        tables.train, tables.probe, tables.movies
    )


_IS_RELIABLE = "user_id NOT IN (SELECT user_id FROM unreliable)"
REFIT_WITHOUT_UNRELIABLE_RATERS_SQL = f"""
    WITH unreliable AS (
        SELECT user_id FROM {sql.VALID_RATINGS} GROUP BY user_id, rating_year HAVING count(*) > 2160
        UNION
        SELECT user_id FROM {sql.VALID_RATINGS} GROUP BY user_id HAVING count(DISTINCT rating) = 1),
    reliable_train AS (SELECT * FROM {sql.TRAIN} WHERE {_IS_RELIABLE}),
    reliable_test AS (SELECT * FROM {sql.PROBE} WHERE {_IS_RELIABLE})
    SELECT 'all' AS variant, (SELECT count(*) FROM {sql.TRAIN}) AS n_train, count(*) AS n_test,
           {sql.rmse("served")} AS rmse
    FROM {sql.with_predictions("reliable_test")}
    UNION ALL
    SELECT 'reliable', (SELECT count(*) FROM reliable_train), count(*), {sql.rmse("served")}
    FROM {sql.with_predictions("reliable_test", "reliable_train")}
"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest movie and user effects on each year, training on all earlier years."""
    return experiments.yearly_backtest(TableStore(spark, data_dir).train)


YEARLY_BACKTEST_SQL = f"""
    WITH past AS (
        SELECT * FROM {sql.VALID_RATINGS}
        JOIN (SELECT DISTINCT rating_year AS test_year FROM {sql.VALID_RATINGS})
            ON rating_year < test_year),
    present AS (SELECT *, rating_year AS test_year FROM {sql.VALID_RATINGS})
    SELECT rating_year, n_train, count(*) AS n_test, count(*) - count(pred) AS n_cold,
           {sql.rmse("served")} AS rmse
    FROM {sql.with_predictions("present", "past", sql.ID_KEYS, variant="test_year")}
    JOIN (SELECT test_year, count(*) AS n_train FROM past GROUP BY ALL) USING (test_year)
    GROUP BY ALL
"""


def compare_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out RMSE with each time feature as the model's fourth effect."""
    tables = TableStore(spark, data_dir)
    return experiments.compare_time_effects(tables.train, tables.probe, tables.movies)


COMPARE_TIME_EFFECTS_SQL = " UNION ALL ".join(
    f"""(
    WITH train AS (SELECT *, {feature_sql} AS level FROM {sql.TRAIN}),
    test AS (SELECT *, {feature_sql} AS level FROM {sql.PROBE})
    SELECT '{feature}' AS feature, (SELECT count(DISTINCT [level]) FROM train) AS n_keys,
           {sql.rmse("served")} AS rmse
    FROM {sql.with_predictions("test", "train", sql.TIME_INVARIANT_KEYS | {"time": "level"})})
    """
    for feature, feature_sql in {
        "rating_year": "rating_year",
        "rating_month": f"strftime({sql.UTC_TIME}, '%Y-%m')",
        "day_of_year": f"dayofyear({sql.UTC_TIME})",
        "is_am": f"hour({sql.UTC_TIME}) < 12",
        "release_year": "release_year",
        "age_years": "rating_year - release_year",
    }.items()
)
