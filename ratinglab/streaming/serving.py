"""Streaming jobs that serve predictions and evaluate them against subsequent ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.numeric import squared
from ratinglab.functions.times import SECONDS_PER_DAY, period_number, rating_day
from ratinglab.models.bias import BiasModel
from ratinglab.sources.keyed import RunningTotalsTable
from ratinglab.sources.versioned import AppendOnlyTable
from ratinglab.streaming.job import StreamJob, deduplicate_valid_events


class RequestScorer(StreamJob):
    """Scores each request in a stream with a fixed model."""

    def __init__(self, spark: SparkSession, job_dir: str, model: BiasModel):
        super().__init__(spark, job_dir)
        self._model = model
        schema = "request_id bigint, user_id bigint, item_id bigint, pred double"
        self._predictions = AppendOnlyTable(spark, f"{job_dir}/predictions", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._predictions.append(self._model.serve(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._predictions.read()


class ErrorMonitor(StreamJob):
    """Tracks a fixed model's daily error and number of cold-start events (unseen user or item)."""

    def __init__(self, spark: SparkSession, job_dir: str, model: BiasModel):
        super().__init__(spark, job_dir)
        self._model = model
        self._totals = RunningTotalsTable(
            spark,
            f"{job_dir}/daily_errors",
            "rating_day date, n_ratings bigint, n_cold bigint, pred_sum double, rating_sum double, "
            "square_sum double",
            keys=["rating_day"],
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_valid_events(feed_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        by_day = self._model.serve(batch_df).groupBy(rating_day().alias("rating_day"))
        totals_df = by_day.agg(
            F.count("*").alias("n_ratings"),
            F.count_if(F.isnull("user_effect") | F.isnull("item_effect")).alias(
                "n_cold"
            ),
            F.sum("pred").alias("pred_sum"),
            F.sum("rating").alias("rating_sum"),
            F.sum(squared(F.col("rating") - F.col("pred"))).alias("square_sum"),
        )
        self._totals.merge(totals_df, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "rating_day",
            "n_ratings",
            "n_cold",
            "pred_sum / n_ratings AS mean_pred",
            "rating_sum / n_ratings AS mean_rating",
            "sqrt(square_sum / n_ratings) AS rmse",
        )


class RequestOutcomes(StreamJob):
    """Joins each request to ratings for the same user and item in the next ``max_wait_s`` seconds.

    Either side of the stream-stream join may be arbitrarily late, so both are retained in state.
    The join key includes a time bucket (``period``), which spreads a hot user-item pair over many
    keys and avoids comparing each event with that pair's entire history.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, max_wait_s: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, job_dir)
        self._max_wait_s = max_wait_s
        self._matches = AppendOnlyTable(
            spark,
            f"{job_dir}/matches",
            "request_id bigint, event_id bigint, user_id bigint, item_id bigint, rating double, "
            "wait_s bigint",
        )

    def transform(self, requests_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        period = period_number("epoch_s", self._max_wait_s)
        bucketed_requests_df = requests_df.dropna(
            subset=["user_id", "item_id", "epoch_s"]
        ).select(
            "request_id",
            "user_id",
            "item_id",
            F.col("epoch_s").alias("asked_s"),
            F.explode(F.array(period, period + 1)).alias("period"),
        )
        events_df = (
            deduplicate_valid_events(feed_df)
            .drop("logged_at")
            .withColumn("period", period)
        )
        return (
            bucketed_requests_df.join(events_df, ["user_id", "item_id", "period"])
            .withColumn("wait_s", F.col("epoch_s") - F.col("asked_s"))
            .where(F.col("wait_s").between(0, self._max_wait_s))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._matches.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()
