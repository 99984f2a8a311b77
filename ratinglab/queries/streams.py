"""Streaming queries that replay the stored logs until all available input is processed.

Rerunning a query with the same ``output`` resumes the replay from its checkpoint. To process live
input, use the classes in ``ratinglab.streaming`` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.plans import training
from ratinglab.queries import sql
from ratinglab.queries.models import BATCH_SCORE_REQUESTS_SQL
from ratinglab.sources.replay import replay_lines
from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import TableStore
from ratinglab.streaming import ingest, serving, users, volume


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rating files as they arrive, validating each line and adding title and genres."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    job = ingest.RatingFileLoader(spark, output_dir, tables.movies)
    return job.catch_up(replay_lines(tables.rating_lines, output_dir))


STREAM_INGEST_RATING_FILES_SQL = f"""
    SELECT {sql.RATING_FIELDS}, title, genres FROM {sql.with_movies(sql.filter_valid(sql.RATING_LINES))}
"""


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user and movie from the rating feed."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    job = ingest.LatestRatings(spark, output_dir)
    job.start_from(tables.ratings)
    return job.replay(tables.rating_feed)


STREAM_LATEST_RATINGS_SQL = f"""
    SELECT {sql.RATING_FIELDS}, event_id
    FROM (SELECT * FROM {sql.VALID_RATINGS} UNION ALL BY NAME SELECT * FROM {sql.EVENTS})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY epoch_s DESC, event_id DESC NULLS LAST, rating DESC) = 1
"""


def stream_movie_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and regularized mean."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return volume.MoviePopularity(spark, output_dir).replay(tables.rating_feed)


STREAM_MOVIE_POPULARITY_SQL = f"""
    SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           min(mu + item_effect) AS shrunk_mean
    FROM {sql.fitted(sql.EVENTS, {"item": "item_id"})} GROUP BY item_id
"""


def stream_daily_genre_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate ratings by day and primary genre, counting those over a day late separately."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return volume.DailyGenreVolume(spark, output_dir, tables.movies).replay(
        tables.rating_feed
    )


STREAM_DAILY_GENRE_VOLUME_SQL = f"""
    SELECT rating_day, primary_genre, count(*) FILTER (NOT is_late) AS n_ratings,
           avg(rating) FILTER (NOT is_late) AS mean_rating, count(*) FILTER (is_late) AS n_late
    FROM (
        SELECT *, epoch_us(logged_at) > (epoch_s + 86400) * 1000000 AS is_late
        FROM {sql.with_movies(sql.EVENTS)})
    GROUP BY ALL
"""


def stream_heavy_rater_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a user gives more than six ratings in one day."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return users.HeavyRaterAlerts(spark, output_dir).replay(tables.rating_feed)


STREAM_HEAVY_RATER_ALERTS_SQL = f"""
    SELECT user_id, rating_day, count(*) AS n_ratings, min(epoch_s) AS first_epoch_s,
           max(epoch_s) AS last_epoch_s
    FROM {sql.EVENTS} GROUP BY ALL HAVING count(*) > 6
"""


def stream_constant_raters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the users who have given only one distinct rating value so far."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return users.ConstantRaters(spark, output_dir).replay(tables.rating_feed)


STREAM_CONSTANT_RATERS_SQL = f"""
    SELECT user_id, min(rating) AS rating, count(*) AS n_ratings
    FROM {sql.EVENTS} GROUP BY user_id HAVING count(DISTINCT rating) = 1
"""


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the rating feed by user, updating sessions when late events arrive."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return users.RatingSessions(spark, output_dir).replay(tables.rating_feed)


STREAM_RATING_SESSIONS_SQL = f"""
    SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS n_ratings,
           avg(rating) AS mean_rating
    FROM {sql.with_sessions(sql.EVENTS)} GROUP BY user_id, session_no
"""


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a stream of prediction requests with a saved bias model."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    model = training.saved_model(tables.train, tables.movies, output_dir, version=0)
    return serving.RequestScorer(spark, output_dir, model).replay(tables.score_requests)


STREAM_SCORE_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (n_known) FROM ({BATCH_SCORE_REQUESTS_SQL})"
)


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track a saved model's daily RMSE against incoming ratings."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    model = training.saved_model(tables.train, tables.movies, output_dir, version=0)
    return serving.ErrorMonitor(spark, output_dir, model).replay(tables.rating_feed)


STREAM_ERROR_MONITOR_SQL = f"""
    SELECT rating_day, count(*) AS n_ratings,
           count(*) FILTER (item_effect IS NULL OR user_effect IS NULL) AS n_cold,
           avg(served) AS mean_pred, avg(rating) AS mean_rating, {sql.rmse("served")} AS rmse
    FROM {sql.with_predictions(sql.with_movies(sql.EVENTS))} GROUP BY rating_day
"""


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join prediction requests to the ratings that follow within a day."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return serving.RequestOutcomes(spark, output_dir).replay(
        tables.score_requests, tables.rating_feed
    )


STREAM_REQUEST_OUTCOMES_SQL = f"""
    SELECT request_id, event_id, user_id, item_id, rating, e.epoch_s - r.epoch_s AS wait_s
    FROM score_requests r JOIN {sql.EVENTS} e USING (user_id, item_id)
    WHERE wait_s BETWEEN 0 AND 86400
"""
