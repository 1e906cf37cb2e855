"""Arrow helpers for running vectorised task code on DataFrames."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsync.llm.arrays import slice_by_size

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte strings ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode as UTF-8, treating null as empty and replacing each invalid byte with U+FFFD."""
    raw = values.cast(pa.binary()).fill_null(b"")
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (value.decode(errors="surrogateescape") for value in raw.to_pylist())
        return pa.array([_ESCAPED_BYTE.sub("�", text) for text in escaped], pa.string())


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy()
    return np.diff(flatten_bytes(values)[1])


def with_arrow_columns(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[..., Sequence],
    ddl: str,
    chunk_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to Arrow arrays of ``columns``.

    To bound memory use, each call receives at most ``chunk_size`` bytes or list elements of the
    first column, or a single oversized row. New columns replace input columns with the same names.
    """
    new_schema = StructType.fromDDL(ddl)
    new_types = arrow_schema(ddl).types
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(column) for column in columns]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in new_schema.names
    ]
    schema = StructType([df.schema[i] for i in passthrough_indices] + new_schema.fields)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                value_lengths(batch.column(input_indices[0])), chunk_size
            ):
                chunk = batch[row_slice]
                computed = zip(
                    func(*chunk.select(input_indices).columns), new_types, strict=True
                )
                new_columns = [pa.array(values, dtype) for values, dtype in computed]
                yield pa.record_batch(
                    chunk.select(passthrough_indices).columns + new_columns,
                    names=schema.names,
                )

    return df.toDF(*(f"_{i}" for i in range(len(names)))).mapInArrow(
        append_columns, schema
    )
