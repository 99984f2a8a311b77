"""Error analysis of model predictions by rating, training support and user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName
from ratinglab.functions.numeric import score_desc, power_of_ten_floor, rmse, squared
from ratinglab.functions.scale import clamp, is_half_rating
from ratinglab.models.bias import BiasModel
from ratinglab.models.effects import Rows
from ratinglab.models.evaluation import drop_unscored
from ratinglab.operators.ordering import top_k
from ratinglab.sources.scratch import materialize

BIN_WIDTH = 0.07


def prediction_histogram(scored: DataFrame, width: float = BIN_WIDTH) -> DataFrame:
    """Return a histogram of clamped predictions for each actual rating.

    Bins are right-closed and centred on ``bin * width``.
    """
    bin_index = F.ceil(clamp("pred") / width - 0.5).cast("int").alias("bin")
    bins = (
        drop_unscored(scored)
        .groupBy("rating", bin_index)
        .agg(F.count("*").alias("n_rows"))
    )
    density = F.col("n_rows") / (
        width * F.sum("n_rows").over(Window.partitionBy("rating"))
    )
    is_half = is_half_rating().alias("is_half_rating")
    return bins.select("rating", is_half, "bin", "n_rows", density.alias("density"))


def error_by_actual_rating(scored: DataFrame) -> DataFrame:
    """Return the mean, standard deviation, bias and RMSE of clamped predictions per rating."""
    clamped = drop_unscored(scored).withColumn("pred", clamp("pred"))
    return clamped.groupBy("rating").agg(
        F.count("*").alias("n_rows"),
        F.avg("pred").alias("mean_pred"),
        F.stddev_samp("pred").alias("sd_pred"),
        (F.avg("pred") - F.col("rating")).alias("bias"),
        rmse().alias("rmse"),
    )


def error_by_support(model: BiasModel, test: DataFrame) -> DataFrame:
    """Return RMSE by user and movie training row counts, bucketed by powers of ten."""
    bands = [
        F.coalesce(power_of_ten_floor(f"{name}_support"), F.lit(0)).alias(
            f"{name}_band"
        )
        for name in ("user", "item")
    ]
    return (
        model.serve(test)
        .groupBy(*bands)
        .agg(F.count("*").alias("n_rows"), rmse().alias("rmse"))
    )


def find_high_error_users(
    model: BiasModel, ratings: Rows, min_ratings: int = 10, min_ratio: float = 1.5
) -> DataFrame:
    """Return users with at least ``min_ratings`` and over ``min_ratio`` times the overall RMSE."""
    square_sum = F.sum(squared(F.col("rating") - F.col("pred"))).alias("square_sum")
    users = materialize(
        model.serve(ratings)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), square_sum)
    )
    overall = users.agg(F.sqrt(F.sum("square_sum") / F.sum("n_ratings"))).scalar()
    error = F.sqrt(F.col("square_sum") / F.col("n_ratings"))
    user_errors = users.select(
        "user_id",
        "n_ratings",
        error.alias("user_rmse"),
        F.try_divide(error, overall).alias("ratio"),
    )
    return user_errors.where(
        (F.col("n_ratings") >= min_ratings) & (F.col("ratio") > min_ratio)
    )


def compute_ndcg_per_user(
    model: BiasModel, test: DataFrame, depth: int = 10
) -> DataFrame:
    """Return DCG and NDCG at ``depth`` for each user with at least two test rows."""

    def compute_dcg(rows: DataFrame, order: list[ColumnOrName], name: str) -> DataFrame:
        discounted_gain = F.col("rating") / F.log2(F.col("position") + 1)
        top_rows = top_k(rows, ["user_id"], order, depth)
        return top_rows.groupBy("user_id").agg(F.sum(discounted_gain).alias(name))

    scored = model.attach(test).withColumn("score", model.prediction(fill_unseen=True))
    dcg = compute_dcg(scored, [score_desc("score"), "item_id", "rating"], "dcg")
    ideal_dcg = compute_dcg(test, [F.desc("rating")], "ideal")
    users = (
        test.groupBy("user_id")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )
    ndcg = F.least(F.col("dcg") / F.col("ideal"), F.lit(1.0)).alias("ndcg")
    gains = users.join(dcg, "user_id").join(ideal_dcg, "user_id")
    return gains.select("user_id", "n_rows", "dcg", ndcg)
