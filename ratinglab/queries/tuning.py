"""Queries that tune the regularization parameter (lambda), and end-to-end analyses that use it."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.models import tuning
from ratinglab.plans import training
from ratinglab.plans.full_analysis import FullAnalysis
from ratinglab.queries import sql
from ratinglab.sources.replay import restore_movie_file, restore_rating_files
from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import TableStore


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five lambda values with five-fold cross-validation on deterministic folds."""
    tables = TableStore(spark, data_dir)
    return tuning.cross_validate(tables.train, tables.movies)


CROSS_VALIDATE_SQL = f"SELECT * FROM {sql.fold_scores()}"


def tuning_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the mean cross-validation RMSE for each lambda, flagging the best one."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return training.write_tuning_curve(tables.train, tables.movies, output_dir)


TUNING_CURVE_SQL = f"SELECT * FROM {sql.tuning_curve()}"


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lambda with the lowest mean cross-validation RMSE, along with that RMSE."""
    return (
        tuning.tuning_curve(cross_validate(spark, data_dir))
        .where("is_best")
        .drop("is_best")
    )


BEST_LAMBDA_SQL = f"SELECT lam, mean_rmse FROM {sql.tuning_curve()} WHERE is_best"


def tuned_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune lambda, refit and save the model, and report its holdout error."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return training.tune_and_evaluate(
        tables.train, tables.probe, tables.movies, output_dir
    )


TUNED_MODEL_SQL = f"SELECT * FROM {sql.tuned_model()}"


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all seven models by error, with each one's percent change from the previous model."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return training.write_model_leaderboard(
        tables.train, tables.probe, tables.movies, output_dir
    )


MODEL_LEADERBOARD_SQL = f"SELECT * FROM {sql.leaderboard()}"


def run_full_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the restartable pipeline from raw text files to reports, saved model and leaderboard."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    ratings_path = restore_rating_files(tables.rating_lines, output_dir)
    movies_path = restore_movie_file(tables.movie_lines, output_dir)
    return FullAnalysis(spark, ratings_path, movies_path, output_dir).run()


_TRAINABLE = f"""(
    SELECT * FROM {sql.with_movies("first_draw", "catalogue")}
    WHERE NOT taken AND primary_genre IS NOT NULL)"""
RUN_FULL_ANALYSIS_SQL = f"""
    WITH catalogue AS MATERIALIZED {sql.DELIVERED_MOVIES},
    first_draw AS MATERIALIZED {sql.held_out(sql.filter_valid(sql.RATING_LINES), "holdout")},
    holdout_rows AS (SELECT * FROM first_draw WHERE taken),
    train_rows AS (SELECT * FROM {sql.held_out(_TRAINABLE, "validation")} WHERE NOT taken),
    holdout AS MATERIALIZED {sql.with_movies(sql.filter_valid("holdout_rows"), "catalogue")},
    train AS MATERIALIZED {sql.with_movies(sql.filter_valid("train_rows"), "catalogue")}
    SELECT * FROM {sql.leaderboard("train", "holdout")}
"""


def separate_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 25 pairs of movie and user lambdas by holdout RMSE, flagging the best pair."""
    tables = TableStore(spark, data_dir)
    return tuning.separate_lambda_search(tables.train, tables.probe)


SEPARATE_LAMBDA_SEARCH_SQL = f"""
    WITH lams AS (SELECT unnest([0, 1, 2, 5, 10]::DOUBLE[]) AS lam),
    grid AS (SELECT a.lam AS lam_item, b.lam AS lam_user, [a.lam, b.lam] AS pair
             FROM lams a, lams b),
    train AS (SELECT * FROM {sql.VALID_RATINGS}, grid),
    test AS (SELECT * FROM {sql.VALID_PROBES}, grid)
    SELECT *, rmse IS NOT NULL
              AND row_number() OVER (ORDER BY round(rmse, 12), lam_item, lam_user) = 1 AS is_best
    FROM (
        SELECT lam_item, lam_user, {sql.rmse("served")} AS rmse
        FROM grid
        LEFT JOIN {sql.with_predictions("test", "train", sql.ID_KEYS, "lam_NAME", "pair")}
            USING (lam_item, lam_user)
        GROUP BY ALL)
"""


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best lambda in [0, 20] by narrowing the search interval, not from a fixed grid."""
    tables = TableStore(spark, data_dir)
    return tuning.refine_lambda(tables.train, tables.probe)
