"""Helpers for building column expressions and SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def number_sql(value: float | None) -> str:
    """Format a number as an exact Spark SQL literal: bigint for an int, otherwise double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"{value}L" if isinstance(value, int) else f"{float(value)!r}D"


def array_sql(elements: Iterable[str]) -> str:
    """Format SQL expressions as a SQL array.

    Wide expressions are built as strings because every ``Column`` operation is a call into the JVM.
    """
    return f"array({', '.join(elements)})"


def explode_range(count: int) -> Column:
    """Explode each input row into ``count`` rows, numbered from 0."""
    return F.explode(F.expr(f"sequence(0, {count - 1})"))


def explode_rows(*rows: dict[str, object]) -> Column:
    """Explode each input row into one row per mapping of column names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
