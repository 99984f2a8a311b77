"""Streaming jobs that ingest ratings into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.scale import is_valid_row
from ratinglab.operators.features import add_features
from ratinglab.sources.keyed import UpsertTable
from ratinglab.sources.tables import RATING_SCHEMA
from ratinglab.sources.text import parse_rating_lines
from ratinglab.sources.versioned import AppendOnlyTable
from ratinglab.streaming.job import StreamJob


class RatingFileLoader(StreamJob):
    """Parses raw lines, enriches valid ratings with title and genres, and quarantines the rest."""

    def __init__(self, spark: SparkSession, job_dir: str, movies: DataFrame):
        super().__init__(spark, job_dir)
        self._movies = movies
        self._ratings = AppendOnlyTable(
            spark, f"{job_dir}/ratings", f"{RATING_SCHEMA}, title string, genres string"
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{job_dir}/quarantine",
            "file_name string, line string, reason string",
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return parse_rating_lines(lines_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = add_features(
            batch_df.where(F.isnull("reason")), self._movies, ["title", "genres"]
        )
        self._ratings.append(valid_df, batch_id)
        self.quarantine.append(batch_df.where(F.isnotnull("reason")), batch_id)

    def read(self) -> DataFrame:
        return self._ratings.read()


class LatestRatings(StreamJob):
    """Upserts the latest rating for each user and movie from the event feed.

    Ties are broken by the highest ``event_id`` (null, and so lowest, for the initial snapshot) and
    then by the highest rating. Upserts are idempotent, so the job needs no streaming state. Users
    are hashed into ``n_buckets`` separately compacted buckets; do not change it between runs.
    """

    def __init__(self, spark: SparkSession, job_dir: str, n_buckets: int = 8):
        super().__init__(spark, job_dir)
        self._ratings = UpsertTable(
            spark,
            f"{job_dir}/latest_ratings",
            f"{RATING_SCHEMA}, event_id bigint",
            keys=["user_id", "item_id"],
            precedence=["epoch_s", "event_id", "rating"],
            bucket=f"pmod(xxhash64(user_id), {n_buckets:d})",
        )

    def start_from(self, ratings_df: DataFrame) -> None:
        """Bootstrap from the valid rows of an existing table. Subsequent calls are no-ops."""
        valid_df = ratings_df.where(is_valid_row())
        self._ratings.start_from(
            valid_df.withColumn("event_id", F.lit(None).cast("bigint"))
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.where(is_valid_row())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ratings.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._ratings.read()
