"""Strict parsing of raw text fields. Malformed values become null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName, as_column

# Input format: the field delimiter and the valid number patterns. Spark's casts alone would
# also accept "+1", "1e3", "NaN" and tabs.
FIELD_SEPARATOR = "::"
INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def split_fields(
    line: ColumnOrName, count: int, separator: str = FIELD_SEPARATOR
) -> list[Column]:
    """Split a line left to right and return its first ``count`` fields; missing fields are null.

    Quotes are treated as literal characters.
    """
    fields = F.split(line, re.escape(separator), count + 1)
    return [F.get(fields, index) for index in range(count)]


def parse_text(text: ColumnOrName) -> Column:
    """Convert empty strings to null and leave other text unchanged."""
    return F.nullif(as_column(text), F.lit(""))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a signed 64-bit integer."""
    return _cast_matching(text, INTEGER_PATTERN, "bigint")


def parse_rating(text: ColumnOrName) -> Column:
    """Parse a decimal number without validating it against the rating scale."""
    return _cast_matching(text, DECIMAL_PATTERN, "double")


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse Unix seconds in the signed 32-bit range, which rejects millisecond timestamps."""
    return _cast_matching(text, INTEGER_PATTERN, "int").cast("bigint")


def _cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
