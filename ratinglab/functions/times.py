"""Calendar features derived from Unix timestamps.

All are in UTC. They are computed from epoch days, so they do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def period_number(epoch_s: ColumnOrName, period_s: int) -> Column:
    """Return the index of a timestamp's ``period_s``-second period; negative before 1970."""
    return F.floor(as_column(epoch_s) / period_s)


def rated_at(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Convert Unix seconds to a timestamp."""
    return F.timestamp_seconds(epoch_s)


def rating_day(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Convert Unix seconds to a date."""
    return F.date_from_unix_date(period_number(epoch_s, SECONDS_PER_DAY))


def rating_year(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Return the calendar year."""
    return F.year(rating_day(epoch_s))


def month_start(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(rating_day(epoch_s), "month")


def rating_month(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Return the start of the month as a timestamp."""
    return rated_at(F.unix_date(month_start(epoch_s)).cast("bigint") * SECONDS_PER_DAY)


def day_of_year(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Return the day of the year, from 1 to 366."""
    return F.dayofyear(rating_day(epoch_s))


def is_am(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Check whether the time is before noon."""
    return F.pmod(epoch_s, F.lit(SECONDS_PER_DAY)) < SECONDS_PER_DAY // 2


def age_years(
    epoch_s: ColumnOrName = "epoch_s", release_year: ColumnOrName = "release_year"
) -> Column:
    """Return the rating year minus the release year; negative if rated before the release year."""
    return rating_year(epoch_s) - as_column(release_year)
