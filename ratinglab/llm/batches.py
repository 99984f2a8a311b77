"""Helpers for running NumPy and Arrow code over a text column in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**19


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The default of 10,000 rows per batch suits numeric data but is too large for documents.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array of texts into chunks that fit the CPU cache, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    movable: bool = False,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, treating null as empty.

    ``movable`` marks the UDF as deterministic. Spark may then run adjacent calls in one Python
    worker, but may also duplicate the call into every filter on its result.
    """
    limit_batch_bytes(docs.sparkSession)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_texts(texts.fill_null(""))]
        )

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return (udf if movable else udf.asNondeterministic())("text")


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of ``sizes``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype("int32"), values
    )
