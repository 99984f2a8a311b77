"""Shuffle narrow rows as compressed columnar batches.

Spark shuffles row by row, so a row of a few small numbers takes several times its on-disk size.
To reduce that overhead, each task packs rows with the same target partition into Arrow batches.
"""

import struct
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ratinglab.session import register_pickle_by_value

register_pickle_by_value(__name__)

PACKED_COL = "_parcel"

_BUFFER_BYTES = 2**25
_BYTES_PER_PACKED_BATCH = 2**19
_HEADER_FORMAT = "<BQ"


def repartition_by_id(
    df: DataFrame,
    n_partitions: int,
    partition_col: str,
    cache_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Move each row to the partition whose ID is in the int column ``partition_col``.

    Joins and aggregations whose keys include ``partition_col`` need no further shuffle.
    ``cache_fn`` can cache the packed batches after the shuffle.
    """
    shuffled = pack_rows(df, partition_col).repartitionById(n_partitions, partition_col)
    return unpack_rows(
        cache_fn(shuffled) if cache_fn else shuffled, df.drop(partition_col).schema
    )


def pack_rows(df: DataFrame, partition_col: str) -> DataFrame:
    """Pack the other columns into ``PACKED_COL`` by ``partition_col``, a small non-negative int."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            row_counts = np.bincount(table[partition_col].to_numpy())
            sorted_table = table.drop_columns(partition_col).take(
                pc.sort_indices(table[partition_col])
            )
            max_rows = max(1, _BYTES_PER_PACKED_BATCH * table.num_rows // table.nbytes)
            partition_ids, payloads = [], []
            for partition_id, end in enumerate(row_counts.cumsum()):
                for start in range(end - row_counts[partition_id], end, max_rows):
                    partition_ids.append(partition_id)
                    payloads.append(
                        serialize_table(
                            sorted_table.slice(start, min(max_rows, end - start))
                        )
                    )
            yield pa.record_batch(
                {
                    partition_col: pa.array(partition_ids, pa.int32()),
                    PACKED_COL: payloads,
                }
            )

    return df.mapInArrow(pack_batches, f"{partition_col} int, {PACKED_COL} binary")


def unpack_rows(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Expand ``PACKED_COL`` into rows, followed by the other columns of ``packed_df``."""
    array_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in schema]
    )

    # Use an aggregate UDF: Spark loses the output partitioning after any other Python function.
    @F.arrow_udf(array_schema)
    def unpack_batches(payloads: pa.Array) -> object:
        return _to_struct_of_lists(pa.concat_tables(map(unwrap, payloads.to_pylist())))

    key_cols = packed_df.drop(PACKED_COL).columns
    arrays_df = packed_df.groupBy(*key_cols, F.xxhash64(PACKED_COL)).agg(
        unpack_batches(PACKED_COL).alias("_lists")
    )
    row_structs = F.arrays_zip(
        *(F.col("_lists")[name].alias(name) for name in schema.names)
    )
    return arrays_df.select(F.inline(row_structs), *key_cols)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed bytes, byte-shuffling numeric data to compress it better."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    value_types = (
        dtype.value_type if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    width = 8 if all(map(pa.types.is_primitive, value_types)) else 1
    byte_planes = np.frombuffer(sink.getvalue(), np.uint8).reshape(-1, width).T.ravel()
    return struct.pack(_HEADER_FORMAT, width, len(byte_planes)) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unwrap(parcel: bytes) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    width, uncompressed_size = struct.unpack_from(_HEADER_FORMAT, parcel)
    byte_planes = pa.decompress(
        memoryview(parcel)[struct.calcsize(_HEADER_FORMAT) :], uncompressed_size, "zstd"
    )
    ipc_bytes = np.frombuffer(byte_planes, np.uint8).reshape(width, -1).T.ravel()
    return pa.ipc.open_stream(pa.py_buffer(ipc_bytes)).read_all()


def _to_struct_of_lists(table: pa.Table) -> dict[str, np.ndarray] | pa.StructScalar:
    """Convert a table to a struct of lists. Arrow reads NumPy arrays far faster than a scalar."""
    columns = [column.combine_chunks() for column in table.columns]
    numpy_columns = list(map(_to_numpy, columns))
    if all(values is not None for values in numpy_columns):
        return dict(zip(table.column_names, numpy_columns))
    list_arrays = [
        pa.ListArray.from_arrays([0, len(column)], column) for column in columns
    ]
    return pa.StructArray.from_arrays(list_arrays, table.column_names)[0]


def _to_numpy(column: pa.Array) -> np.ndarray | None:
    """Convert a column losslessly, with nulls as ``None``. Return ``None`` if it is unsupported."""
    dtype = column.type
    if pa.types.is_integer(dtype) or pa.types.is_floating(dtype):
        if not column.null_count:
            return column.to_numpy()
        return np.where(column.is_null(), None, column.fill_null(0).to_numpy())
    if dtype in (pa.bool_(), pa.string(), pa.date32()):
        encoded = column.dictionary_encode(null_encoding="encode")
        return np.array(encoded.dictionary.to_pylist(), object)[
            encoded.indices.to_numpy()
        ]
    is_non_null_list = pa.types.is_list(dtype) and not column.null_count
    values = _to_numpy(column.values) if is_non_null_list else None
    if values is None:
        return None
    lists = (
        values[start:end] for start, end in pairwise(column.offsets.to_numpy().tolist())
    )
    return np.fromiter(lists, object, len(column))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
