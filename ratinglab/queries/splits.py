"""Reproducible samples, holdouts and folds of the valid ratings."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import splits
from ratinglab.operators.relational import find_missing_rows
from ratinglab.plans import datasets
from ratinglab.queries import sql
from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import TableStore


def stratified_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a reproducible 10% sample stratified by rating, and write it and its complement."""
    ratings = TableStore(spark, data_dir).train
    output_dir = output or new_scratch_path(spark)
    return datasets.write_stratified_sample(ratings, output_dir)["sample"]


def prepare_model_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write dev and holdout sets with features. Every holdout key also occurs in the dev set."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return datasets.prepare_model_datasets(tables.train, tables.movies, output_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 10% of each rating stratum as ``drawn``, ordered by MD5 so any tool can reproduce it."""
    return splits.mark_stratified_sample(
        TableStore(spark, data_dir).train, splits.row_digest("holdout")
    )


STRATIFIED_SPLIT_SQL = f"SELECT * FROM {sql.drawn(sql.VALID_RATINGS, 'holdout')}"


def warm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the 10% sample, except rows whose user or movie would be missing from training."""
    ratings = TableStore(spark, data_dir).train
    return splits.split_holdout_by_digest(ratings, splits.row_digest("holdout")).drop(
        "stratum"
    )


WARM_HOLDOUT_SQL = f"""
    SELECT {sql.RATING_FIELDS}, drawn, if(taken, 'holdout', 'dev') AS split
    FROM {sql.held_out(sql.VALID_RATINGS, "holdout")}
"""


def three_way_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings into about 81% train, 9% validation and 10% holdout, reproducibly."""
    ratings = TableStore(spark, data_dir).train
    output_dir = output or new_scratch_path(spark)
    return datasets.write_three_way_split(ratings, output_dir)


THREE_WAY_SPLIT_SQL = f"""
    WITH first_draw AS MATERIALIZED {sql.held_out(sql.VALID_RATINGS, "holdout")}
    SELECT {sql.RATING_FIELDS}, 'holdout' AS split FROM first_draw WHERE taken
    UNION ALL
    SELECT {sql.RATING_FIELDS}, if(taken, 'validation', 'train')
    FROM {sql.held_out("(SELECT * FROM first_draw WHERE NOT taken)", "validation")}
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the ratings to five reproducible random folds of nearly equal size."""
    return splits.assign_folds(TableStore(spark, data_dir).train)


ASSIGN_FOLDS_SQL = (
    f"SELECT {sql.RATING_FIELDS}, fold FROM {sql.with_folds(sql.VALID_RATINGS)}"
)


def keep_known_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep test ratings whose user and movie occur in training, and move the rest to training."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return datasets.write_warm_test_set(tables.train, tables.probe, output_dir)


KEEP_KNOWN_KEYS_SQL = f"""
    SELECT *, known_user AND known_item AS kept FROM (
        SELECT {sql.RATING_FIELDS},
               user_id IN (SELECT user_id FROM {sql.VALID_RATINGS}) AS known_user,
               item_id IN (SELECT item_id FROM {sql.VALID_RATINGS}) AS known_item
        FROM {sql.VALID_PROBES})
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings missing from the warm-start test set, matching on all columns."""
    tables = TableStore(spark, data_dir)
    warm_ratings = splits.mark_known_keys(tables.probe, tables.train).where("kept")
    return find_missing_rows(tables.probe, warm_ratings)


REJECTED_ROWS_SQL = (
    f"SELECT {sql.RATING_FIELDS} FROM ({KEEP_KNOWN_KEYS_SQL}) WHERE NOT kept"
)
