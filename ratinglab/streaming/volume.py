"""Streaming jobs that maintain rating counts and means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.numeric import DEFAULT_LAMBDA, shrunk_mean
from ratinglab.functions.times import SECONDS_PER_DAY, rated_at, rating_day
from ratinglab.operators.features import add_features
from ratinglab.sources.keyed import RunningTotalsTable, UpsertTable
from ratinglab.sources.tables import FEED_SCHEMA
from ratinglab.sources.versioned import AppendOnlyTable
from ratinglab.streaming.job import StreamJob, deduplicate_valid_events


class MoviePopularity(StreamJob):
    """Maintains each movie's rating count, mean and shrunk mean from the event feed.

    Every rating changes the global mean and therefore every shrunk mean. Only counts and sums are
    stored, so a batch writes just the movies it affects.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str, lam: float = DEFAULT_LAMBDA):
        super().__init__(spark, job_dir)
        self._lam = lam
        schema = "item_id bigint, n_ratings bigint, rating_sum double"
        self._totals = UpsertTable(
            spark, f"{job_dir}/movie_totals", schema, ["item_id"]
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        by_movie = deduplicate_valid_events(feed_df).groupBy("item_id")
        return by_movie.agg(
            F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        totals_df = self._totals.read()
        global_mean = totals_df.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
        return totals_df.select(
            "item_id",
            "n_ratings",
            (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"),
            shrunk_mean("rating_sum", "n_ratings", global_mean, self._lam).alias(
                "shrunk_mean"
            ),
        )


class DailyGenreVolume(StreamJob):
    """Aggregates ratings by day and primary genre, routing late events to ``late_events``.

    Lateness is the delay between event time and ``logged_at``; processing time has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        movies: DataFrame,
        grace_s: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, job_dir)
        self._movies = movies
        self._grace_s = grace_s
        self._totals = RunningTotalsTable(
            spark,
            f"{job_dir}/daily_totals",
            "rating_day date, primary_genre string, n_ratings bigint, rating_sum double, "
            "n_late bigint",
            keys=["rating_day", "primary_genre"],
        )
        self.late_events = AppendOnlyTable(spark, f"{job_dir}/late_events", FEED_SCHEMA)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        deadline = rated_at(F.col("epoch_s") + self._grace_s)
        return deduplicate_valid_events(feed_df).withColumn(
            "is_late", F.col("logged_at") > deadline
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_rating = F.when(~F.col("is_late"), F.col("rating"))
        totals_df = (
            add_features(batch_df, self._movies, ["primary_genre"])
            .groupBy(rating_day().alias("rating_day"), "primary_genre")
            .agg(
                F.count(on_time_rating).alias("n_ratings"),
                F.sum(on_time_rating).alias("rating_sum"),
                F.count_if("is_late").alias("n_late"),
            )
        )
        self.late_events.append(batch_df.where("is_late"), batch_id)
        self._totals.merge(totals_df, batch_id)

    def read(self) -> DataFrame:
        mean_rating = F.try_divide("rating_sum", "n_ratings").alias("mean_rating")
        return self._totals.read().select(
            *self._totals.keys, "n_ratings", mean_rating, "n_late"
        )
