"""Validation and clamping for the rating scale: 0.5 to 5 in steps of 0.5."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName, as_column

MIN_RATING = 0.5
MAX_RATING = 5.0


def is_on_scale(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating is one of the ten allowed values; false for NaN and null for null."""
    rating = as_column(rating)
    half_steps = rating * 2
    return rating.between(MIN_RATING, MAX_RATING) & (half_steps == F.rint(half_steps))


def is_valid_row() -> Column:
    """Check whether a row has a user id, item id, timestamp and valid rating; never null."""
    is_complete = F.expr(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL"
    )
    return is_complete & is_on_scale()


def is_half_rating(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating has a fractional part; null for null, NaN and infinity."""
    rating = as_column(rating)
    return F.when(F.abs(rating) < float("inf"), rating != F.rint(rating))


def clamp(
    value: ColumnOrName, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Clamp a prediction to the rating scale. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
