"""Rating statistics by movie, title, genre and release year, using valid ratings only."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import movies, trends
from ratinglab.operators.users import aggregate_user_totals
from ratinglab.plans import datasets
from ratinglab.queries import sql
from ratinglab.sources.scratch import materialize, new_scratch_path
from ratinglab.sources.tables import TableStore


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableStore(spark, data_dir)
    return movies.aggregate_movie_totals(tables.train, tables.movies)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's rating count, mean rating and primary genre."""
    return movies.item_popularity(_load_movie_totals(spark, data_dir))


ITEM_POPULARITY_SQL = f"""
    SELECT item_id, primary_genre, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {sql.TRAIN} GROUP BY ALL
"""


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of movie mean rating on rating count for each primary genre."""
    return trends.fit_popularity_trend(_load_movie_totals(spark, data_dir))


POPULARITY_TREND_SQL = f"""
    SELECT primary_genre, count(*) AS n_items,
           CASE WHEN count(DISTINCT n_ratings) > 1
                THEN regr_slope(mean_rating, n_ratings / 1000) END AS slope,
           avg(mean_rating) - slope * avg(n_ratings / 1000) AS intercept
    FROM ({ITEM_POPULARITY_SQL}) GROUP BY primary_genre
"""


def dispersion_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of movie means per rating-count bucket."""
    return movies.dispersion_by_popularity(
        movies.aggregate_movie_totals(TableStore(spark, data_dir).train)
    )


DISPERSION_BY_POPULARITY_SQL = f"""
    SELECT pow(2, floor(log2(n_ratings + 0.5)))::BIGINT AS min_ratings, count(*) AS n_items,
           avg(mean_rating) AS mean_of_means, stddev_samp(mean_rating) AS sd_of_means
    FROM ({ITEM_POPULARITY_SQL}) GROUP BY ALL
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users, movie ids, titles and genre categories."""
    user_totals = aggregate_user_totals(TableStore(spark, data_dir).train)
    return movies.distinct_counts(_load_movie_totals(spark, data_dir), user_totals)


DISTINCT_COUNTS_SQL = f"""
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, count(DISTINCT [title]) AS n_titles,
           count(DISTINCT [genres]) AS n_genre_strings,
           count(DISTINCT [primary_genre]) AS n_primary_genres
    FROM {sql.TRAIN}
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple rated movie ids, with each id's rating count."""
    return movies.find_duplicate_titles(_load_movie_totals(spark, data_dir))


DUPLICATE_TITLES_SQL = f"""
    SELECT item_id, title, count(*) AS n_ratings, count(*) OVER (PARTITION BY title) AS n_ids
    FROM {sql.TRAIN} WHERE title IS NOT NULL GROUP BY item_id, title QUALIFY n_ids > 1
"""


def consolidate_duplicate_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map the ratings of movies listed under multiple ids to one canonical id per title."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return datasets.consolidate_duplicate_titles(
        tables.train, tables.movies, output_dir
    )


CONSOLIDATE_DUPLICATE_TITLES_SQL = f"""
    SELECT {sql.RATING_FIELDS}, coalesce(smallest_id, item_id) AS canonical_id
    FROM {sql.VALID_RATINGS} LEFT JOIN (
        SELECT item_id, min(item_id) OVER (PARTITION BY translate(
            trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS smallest_id
        FROM movies WHERE trim(title, ' ') <> ''
    ) USING (item_id)
"""


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and movies for each pair of genre combination and primary genre."""
    return movies.genre_pair_counts(_load_movie_totals(spark, data_dir))


GENRE_PAIR_COUNTS_SQL = f"""
    SELECT genres, primary_genre, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items
    FROM {sql.TRAIN} GROUP BY ALL
"""


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation of ratings per release year."""
    return movies.release_year_stats(_load_movie_totals(spark, data_dir))


RELEASE_YEAR_STATS_SQL = f"""
    SELECT release_year, count(*) AS n_ratings, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating
    FROM {sql.TRAIN} GROUP BY release_year
"""


def smoothed_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per release year, smoothed with LOESS (a local quadratic fit)."""
    return trends.fit_loess_year_trend(_load_movie_totals(spark, data_dir))


SMOOTHED_YEAR_TREND_SQL = f"""
    WITH points AS (SELECT * FROM ({RELEASE_YEAR_STATS_SQL}) WHERE release_year IS NOT NULL),
    neighbours AS (
        SELECT here.release_year, here.mean_rating, there.mean_rating AS y,
               (there.release_year - here.release_year)::DOUBLE AS d,
               1.5 * max(abs(d)) OVER (PARTITION BY here.release_year) AS reach,
               pow(1 - pow(abs(d) / reach, 3), 3) AS w
        FROM points here, points there),
    linear AS (
        SELECT *, sum(w * d) OVER fit / sum(w) OVER fit AS a
        FROM neighbours WINDOW fit AS (PARTITION BY release_year)),
    basis AS (
        SELECT *, d - a AS p1,
               d * d - sum(w * d * d) OVER fit / sum(w) OVER fit
                     - p1 * sum(w * d * d * p1) OVER fit / sum(w * p1 * p1) OVER fit AS p2
        FROM linear WINDOW fit AS (PARTITION BY release_year))
    SELECT release_year, mean_rating,
           CASE WHEN count(*) >= 3 THEN sum(w * y) / sum(w)
               + sum(p1) FILTER (d = 0) * sum(w * y * p1) / sum(w * p1 * p1)
               + sum(p2) FILTER (d = 0) * sum(w * y * p2) / sum(w * p2 * p2) END AS smoothed
    FROM basis GROUP BY release_year, mean_rating
"""


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by primary genre and years between release and rating."""
    tables = TableStore(spark, data_dir)
    return movies.rating_by_movie_age(tables.train, tables.movies)


RATING_BY_MOVIE_AGE_SQL = f"""
    SELECT primary_genre, rating_year - release_year AS age_years, count(*) AS n_ratings,
           avg(rating) AS mean_rating
    FROM {sql.TRAIN} WHERE release_year IS NOT NULL GROUP BY ALL
"""


def monthly_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's monthly rating count and percent change from its previous rated month."""
    return movies.monthly_rating_change(TableStore(spark, data_dir).train)


MONTHLY_RATING_CHANGE_SQL = f"""
    SELECT *, lag(rating_month) OVER history AS previous_month,
           (n_ratings / lag(n_ratings) OVER history - 1) * 100 AS pct_change
    FROM (
        SELECT item_id, date_trunc('month', {sql.UTC_TIME})::DATE AS rating_month,
               count(*) AS n_ratings, avg(rating) AS mean_rating
        FROM {sql.VALID_RATINGS} GROUP BY ALL)
    WINDOW history AS (PARTITION BY item_id ORDER BY rating_month)
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per primary genre, ranked by regularized mean rating."""
    return movies.top_movies_per_genre(materialize(_load_movie_totals(spark, data_dir)))


TOP_MOVIES_PER_GENRE_SQL = f"""
    SELECT primary_genre, (row_number() OVER best)::INTEGER AS position, item_id, title, n_ratings,
           score
    FROM (
        SELECT primary_genre, item_id, title, count(*) AS n_ratings, min(mu + item_effect) AS score
        FROM {sql.fitted(keys={"item": "item_id"})} WHERE primary_genre IS NOT NULL GROUP BY ALL)
    WINDOW best AS (PARTITION BY primary_genre ORDER BY round(score, 9) DESC, item_id)
    QUALIFY position <= 10
"""
