"""Streaming jobs that monitor user rating behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.times import rating_day
from ratinglab.operators.joins import lookup
from ratinglab.operators.sessions import (
    SESSION_GAP_S,
    merge_partial_sessions,
    assign_session_numbers,
    build_partial_sessions,
)
from ratinglab.operators.users import MAX_DAILY_RATE, aggregate_user_totals
from ratinglab.sources.keyed import UpsertTable
from ratinglab.sources.scratch import materialize
from ratinglab.sources.versioned import AppendOnlyTable
from ratinglab.streaming.job import StreamJob, deduplicate_valid_events

# One week at the default session gap.
_GAPS_PER_TIME_BUCKET = 336


class HeavyRaterAlerts(StreamJob):
    """Tracks user-days with more than ``daily_limit`` ratings and adds each to ``alerts`` once.

    An alert is written by the batch that first exceeds the limit and holds the day's totals as of
    that batch. User-days are bucketed by week, and a batch reads only the weeks it affects.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, job_dir: str, daily_limit: int = MAX_DAILY_RATE
    ):
        super().__init__(spark, job_dir)
        self._daily_limit = daily_limit
        schema = (
            "user_id bigint, rating_day date, n_ratings bigint, first_epoch_s bigint, "
            "last_epoch_s bigint"
        )
        self._days = UpsertTable(
            spark,
            f"{job_dir}/heavy_days",
            schema,
            keys=["user_id", "rating_day"],
            bucket="floor(unix_date(rating_day) / 7)",
        )
        self.alerts = AppendOnlyTable(spark, f"{job_dir}/alerts", schema)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        by_user_day = deduplicate_valid_events(feed_df).groupBy(
            "user_id", rating_day().alias("rating_day")
        )
        return by_user_day.agg(
            F.count("*").alias("n_ratings"),
            F.min("epoch_s").alias("first_epoch_s"),
            F.max("epoch_s").alias("last_epoch_s"),
        ).where(F.col("n_ratings") > self._daily_limit)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerted_df = self._days.history(near=batch_df, before=batch_id)
        self.alerts.append(
            batch_df.join(alerted_df, self._days.keys, "left_anti"), batch_id
        )
        self._days.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._days.read()


class ConstantRaters(StreamJob):
    """Tracks users whose ratings so far all have the same value."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._users = UpsertTable(
            spark,
            f"{job_dir}/constant_raters",
            "user_id bigint, n_ratings bigint, lowest double, highest double",
            keys=["user_id"],
            deleted_if="lowest < highest",
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return aggregate_user_totals(deduplicate_valid_events(feed_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._users.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._users.read().select(
            "user_id", F.col("lowest").alias("rating"), "n_ratings"
        )


class RatingSessions(StreamJob):
    """Sessionizes ratings by user, including open sessions, and updates sessions for late events.

    A session is stored as one partial session per time bucket (``span``) that it covers. A batch
    reads only the buckets of its events and merges its partial sessions with only the stored ones
    in range. Those are deleted and the merged rows written in a single commit, so even a user who
    is always active costs only a few hundred rows per bucket. Sessions that cross bucket boundaries
    are merged on read.
    """

    def __init__(self, spark: SparkSession, job_dir: str, gap_s: int = SESSION_GAP_S):
        super().__init__(spark, job_dir)
        self._gap_s = gap_s
        self._pieces = UpsertTable(
            spark,
            f"{job_dir}/sessions",
            "user_id bigint, start_s bigint, end_s bigint, n_ratings bigint, rating_sum double",
            keys=["user_id", "start_s"],
            deleted_if="n_ratings = 0",
            bucket=self._span_sql("start_s"),
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_valid_events(feed_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = self._pieces.columns
        group_keys = ["user_id", "span"]
        time_bucket = F.expr(self._span_sql("start_s"))
        partials_df = materialize(
            build_partial_sessions(batch_df, self._gap_s).select(*columns)
        )
        bounds_df = partials_df.groupBy("user_id", time_bucket.alias("span")).agg(
            (F.min("start_s") - self._gap_s).alias("from_s"),
            (F.max("end_s") + self._gap_s).alias("until_s"),
        )
        # Partial sessions only grow, so if an old version of a key is in range, newer ones are too.
        history_df = self._pieces.history(near=partials_df, before=batch_id).withColumn(
            "span", time_bucket
        )
        overlap_condition = "end_s >= from_s AND start_s <= until_s"
        overlapping_df = lookup(history_df, bounds_df, group_keys, "inner").where(
            overlap_condition
        )
        affected_df = materialize(self._pieces.resolve(overlapping_df))
        merged_df = self._joined_up(
            affected_df.union(partials_df).withColumn("span", time_bucket), group_keys
        )
        self._pieces.merge(
            merged_df.union(affected_df.withColumn("n_ratings", F.lit(0))), batch_id
        )

    def read(self) -> DataFrame:
        partials_df = self._pieces.read()
        first_bucket, last_bucket = (
            self._span_sql(f"{bound} {self._gap_s}")
            for bound in ("start_s -", "end_s +")
        )
        near_boundary = F.expr(f"{first_bucket} < {last_bucket}")
        sessions_df = partials_df.where(~near_boundary).union(
            self._joined_up(partials_df.where(near_boundary), ["user_id"])
        )
        mean_rating = F.col("rating_sum") / F.col("n_ratings")
        return sessions_df.withColumn("mean_rating", mean_rating).drop("rating_sum")

    def _joined_up(self, partials_df: DataFrame, group_keys: list[str]) -> DataFrame:
        numbered_df = assign_session_numbers(partials_df, self._gap_s, group_keys)
        return merge_partial_sessions(numbered_df, group_keys).select(
            *self._pieces.columns
        )

    def _span_sql(self, time_expr: str) -> str:
        return f"floor(({time_expr}) / {self._gap_s * _GAPS_PER_TIME_BUCKET})"
