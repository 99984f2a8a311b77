"""Queries that audit, profile and clean the rating table, and publish the exploration report."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import drift, features, quality
from ratinglab.operators.relational import distinct_rows
from ratinglab.plans import report
from ratinglab.queries import movies, sql, users
from ratinglab.sources.scratch import new_scratch_path, scratch_scope
from ratinglab.sources.tables import TableStore, write_table


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, invalid, orphaned and duplicate ratings before modelling."""
    tables = TableStore(spark, data_dir)
    return quality.audit_rating_quality(tables.ratings, tables.movies)


RATING_QUALITY_AUDIT_SQL = f"""
    UNPIVOT (
        SELECT count(*) AS "all",
               count(*) FILTER (user_id IS NULL) AS null_user,
               count(*) FILTER (item_id IS NULL) AS null_item,
               count(*) FILTER (epoch_s IS NULL) AS null_time,
               count(*) FILTER (rating IS NULL OR isnan(rating)) AS null_rating,
               count(*) FILTER (NOT isnan(rating) AND NOT {sql.IS_ON_SCALE}) AS off_scale,
               count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM movies))
                   AS unlisted_movie,
               count(*) FILTER ({sql.RATING_YEAR} < release_year) AS before_release,
               count(*) - count(DISTINCT ({sql.RATING_FIELDS})) AS repeated_row,
               count(*) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL)
                   - count(DISTINCT user_id || ':' || item_id) AS repeated_pair
        FROM {sql.with_movies("ratings")}
    ) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rating rows and count the occurrences of each."""
    return distinct_rows(TableStore(spark, data_dir).ratings)


DISTINCT_RATINGS_SQL = (
    f"SELECT {sql.RATING_FIELDS}, count(*) AS n_copies FROM ratings GROUP BY ALL"
)


def exclude_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ratings whose primary genre is unknown or one of three rare categories."""
    tables = TableStore(spark, data_dir)
    return features.exclude_categories(tables.ratings, tables.movies)


EXCLUDE_CATEGORIES_SQL = f"""
    SELECT {sql.RATING_FIELDS}, primary_genre FROM {sql.with_movies("ratings")}
    WHERE primary_genre NOT IN ('(no genres listed)', 'IMAX', 'War')
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the joined rating table: type, role, null and distinct counts."""
    tables = TableStore(spark, data_dir)
    return quality.table_profile(tables.ratings, tables.movies)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position,
           replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
           if('{name}' = 'rating', 'target', 'feature') AS role, '{description}' AS description,
           count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct
    FROM {sql.with_movies("ratings")}
    """
    for position, (name, description) in enumerate(
        quality.COLUMN_DESCRIPTIONS.items(), start=1
    )
)


def rating_drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report monthly distribution drift and unseen values for each model input in live ratings."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    with scratch_scope(spark):
        monthly_drift = drift.compute_monthly_drift(
            tables.train, tables.events, tables.movies
        )
        return write_table(monthly_drift, output_dir, "rating_drift")


def _model_inputs_sql(rows: str) -> str:
    return " UNION ALL ".join(
        f"SELECT epoch_s, '{name}' AS feature, {name}::VARCHAR AS value FROM {rows}"
        for name in ("rating", "user_id", "item_id", "genres", "release_year")
    )


RATING_DRIFT_REPORT_SQL = f"""
    WITH known AS (
        SELECT feature, value, count(*) / (SELECT count(*) FROM {sql.VALID_RATINGS}) AS p
        FROM ({_model_inputs_sql(sql.TRAIN)}) GROUP BY feature, value),
    live AS (
        SELECT date_trunc('month', {sql.UTC_TIME})::DATE AS rating_month, feature, value,
               count(*) AS n
        FROM ({_model_inputs_sql(sql.with_movies(sql.EVENTS))}) GROUP BY ALL),
    sizes AS (SELECT rating_month, feature, sum(n)::BIGINT AS n_events FROM live GROUP BY ALL),
    both_sides AS (
        SELECT rating_month, feature, value, sum(p) AS p, sum(n) AS n FROM (
            SELECT rating_month, feature, value, p, 0 AS n FROM known JOIN sizes USING (feature)
            UNION ALL SELECT rating_month, feature, value, 0, n FROM live)
        GROUP BY ALL)
    SELECT rating_month, feature, n_events,
           CASE WHEN sum(p) > 0 THEN sum(abs(p - n / n_events)) / 2 END AS distance,
           count(*) FILTER (p = 0) AS n_new_values, sum(if(p = 0, n, 0))::BIGINT AS n_new_events
    FROM both_sides JOIN sizes USING (rating_month, feature) GROUP BY ALL
"""


def publish_exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish twelve tables on users, movies, genres and release years, and return row counts."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return report.publish_exploration_report(tables.ratings, tables.movies, output_dir)


PUBLISH_EXPLORATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({query})"
    for name, query in {
        "table_profile": TABLE_PROFILE_SQL,
        "genre_pair_counts": movies.GENRE_PAIR_COUNTS_SQL,
        "item_popularity": movies.ITEM_POPULARITY_SQL,
        "popularity_trend": movies.POPULARITY_TREND_SQL,
        "activity_summary": users.ACTIVITY_SUMMARY_SQL,
        "heavy_raters": users.HEAVY_RATERS_SQL,
        "user_year_activity": users.USER_YEAR_ACTIVITY_SQL,
        "constant_raters": users.CONSTANT_RATERS_SQL,
        "distinct_counts": movies.DISTINCT_COUNTS_SQL,
        "duplicate_titles": movies.DUPLICATE_TITLES_SQL,
        "release_year_stats": movies.RELEASE_YEAR_STATS_SQL,
        "smoothed_year_trend": movies.SMOOTHED_YEAR_TREND_SQL,
    }.items()
)


def write_report_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the report tables as CSV for spreadsheets and charts, and return row counts."""
    tables = TableStore(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    return report.publish_exploration_report(
        tables.ratings, tables.movies, output_dir, "csv"
    )


WRITE_REPORT_TABLES_SQL = PUBLISH_EXPLORATION_REPORT_SQL
