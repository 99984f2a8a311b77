"""Regression trends fitted to per-movie aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.movies import release_year_stats

RATINGS_PER_UNIT = 1000
DEFAULT_SPAN = 1.5


def fit_popularity_trend(movie_totals: DataFrame) -> DataFrame:
    """Fit a least-squares line of mean rating on rating count (in thousands) per primary genre."""
    popularity = F.col("n_ratings") / RATINGS_PER_UNIT
    has_variance = F.min("n_ratings") < F.max("n_ratings")
    return movie_totals.groupBy("primary_genre").agg(
        F.count("*").alias("n_items"),
        F.when(has_variance, F.regr_slope("mean_rating", popularity)).alias("slope"),
        F.when(has_variance, F.regr_intercept("mean_rating", popularity)).alias(
            "intercept"
        ),
    )


def fit_loess_year_trend(
    movie_totals: DataFrame, span: float = DEFAULT_SPAN
) -> DataFrame:
    """Return the mean rating per release year and its LOESS fit (quadratic, tricube weights).

    Each year is one observation, with a bandwidth of ``span`` times its distance to the farthest
    year. Release years have four digits, so each fit reads a series of at most 10,000 points.
    """
    if span <= 1:
        raise ValueError(
            "span must be above 1, so that every year has a positive weight"
        )
    points = release_year_stats(movie_totals).where(F.isnotnull("release_year"))
    point = F.struct(F.col("release_year").alias("x"), F.col("mean_rating").alias("y"))
    series = F.col("series")
    year = F.col("release_year")
    bandwidth = span * F.greatest(
        year - F.array_min("series.x"), F.array_max("series.x") - year
    )
    return (
        points.withColumn(
            "series", points.agg(F.sort_array(F.collect_list(point))).scalar()
        )
        .withColumn(
            "moments",
            F.when(F.size(series) >= 3, _weighted_moments(series, year, bandwidth)),
        )
        .select(
            "release_year",
            "mean_rating",
            _solve_intercept(F.col("moments")).alias("smoothed"),
        )
    )


def _weighted_moments(series: Column, centre: Column, bandwidth: Column) -> Column:
    """Return weighted sums of u^0..u^4, then y*u^0..y*u^2, where u = (x - centre) / bandwidth."""

    def add_point(acc: Column, point: Column) -> Column:
        u = (point["x"] - centre) / acc["reach"]
        weight = (1 - F.abs(u) ** 3) ** 3
        powers = [weight * u**power for power in range(5)]
        terms = F.array(*powers, *(point["y"] * term for term in powers[:3]))
        return acc.withField(
            "values", F.zip_with(acc["values"], terms, lambda a, b: a + b)
        )

    initial = F.struct(
        bandwidth.alias("reach"), F.array_repeat(F.lit(0.0), 8).alias("values")
    )
    return F.aggregate(series, initial, add_point)["values"]


def _solve_intercept(moments: Column) -> Column:
    """Solve the normal equations of the quadratic fit for its intercept, using Cramer's rule."""
    s0, s1, s2, s3, s4, t0, t1, t2 = (moments[index] for index in range(8))
    c0 = s2 * s4 - s3 * s3
    c1 = s2 * s3 - s1 * s4
    c2 = s1 * s3 - s2 * s2
    return F.try_divide(t0 * c0 + t1 * c1 + t2 * c2, s0 * c0 + s1 * c1 + s2 * c2)
