"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` in O(n log n)."""

    def combine_at_offset(totals: Column, offset: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.when(i < offset, total).otherwise(
                combine(F.get(totals, i - offset), total)
            ),
        )

    def scan(array: Column) -> Column:
        n_steps = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        offsets = F.transform(
            F.sequence(F.lit(0), n_steps), lambda n: F.pow(2.0, n).cast("int")
        )
        return F.aggregate(offsets, array, combine_at_offset)

    return let(values, scan)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of constant rows, parsed in the JVM from a single JSON literal."""
    names = StructType.fromDDL(schema).names
    rows_json = F.lit(json.dumps([dict(zip(names, row)) for row in rows]))
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def row_key() -> Column:
    """Return a 128-bit digest of ``doc_id`` and ``text``, equal only for duplicate rows.

    Used as the join key for attaching results to documents whose ids may be null or non-unique.
    """
    prefix = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(prefix, F.lit(":"), text_or_empty())))
