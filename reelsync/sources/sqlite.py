"""Read tables from multiple SQLite files in parallel.

SQLite needs random access, so the files must be on a file system mounted on every executor. One
stage splits each table into ``rowid`` ranges and a second reads the ranges, so a large file is
distributed across many tasks.
"""

import json
import logging
import os
import sqlite3
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelsync.model import LEGACY_ROWS, TABLES
from reelsync.operators.ordering import with_position
from reelsync.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

ROWS_PER_RANGE = 500_000
_ROWS_PER_BATCH = 5_000
# Minimum size of a stored row, used to bound the row count of a file with sparse rowids.
_MIN_ROW_BYTES = 6

_RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "table_name": pa.string(),
        "low": pa.int64(),
        "high": pa.int64(),
    }
)
_ROW_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "table_name": pa.string(),
        "rowid": pa.int64(),
        "payload": pa.string(),
    }
)


def _connect_read_only(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True))


def _compute_rowid_ranges(
    path: str, table: str, rows_per_range: int
) -> list[tuple[int, int] | None]:
    """Return inclusive ``rowid`` ranges that cover a table, or ``[None]`` if it has no rowids."""
    with _connect_read_only(path) as conn:
        table_info = conn.execute(
            "SELECT type = 'table' AND NOT wr FROM pragma_table_list(?)", [table]
        ).fetchone()
        if table_info is None:
            logger.warning("Skipping table %s, which %s lacks", table, path)
            return []
        if not table_info[0]:
            return [None]
        low, high = conn.execute(
            f'SELECT (SELECT min(_rowid_) FROM "{table}"), (SELECT max(_rowid_) FROM "{table}")'
        ).fetchone()
    if low is None:
        return []
    max_rows = min(high - low + 1, os.path.getsize(path) // _MIN_ROW_BYTES)
    step = (high - low) // (max_rows // rows_per_range + 1) + 1
    return [
        (start, min(start + step - 1, high)) for start in range(low, high + 1, step)
    ]


def _plan_ranges(
    files: Iterator[pa.RecordBatch], tables: Sequence[str], rows_per_range: int
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for uri in map(urlparse, batch["uri"].to_pylist()):
            if uri.scheme != "file":
                raise ValueError(
                    f"SQLite files must be on a mounted file system: {uri.geturl()}"
                )
            path = unquote(uri.path)
            ranges = [
                dict(
                    zip(
                        _RANGE_SCHEMA.names,
                        (path, table, *(span or (None, None))),
                        strict=True,
                    )
                )
                for table in tables
                for span in _compute_rowid_ranges(path, table, rows_per_range)
            ]
            yield pa.RecordBatch.from_pylist(ranges, _RANGE_SCHEMA)


def _payload_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression that serializes a row as JSON.

    Avoids SQLite's ``json_object``, which rounds reals and fails on wide tables.
    """

    def build_field_sql(name: str) -> str:
        column = '"' + name.replace('"', '""') + '"'
        key = json.dumps(name, ensure_ascii=False).replace("'", "''")
        return f"""(',{key}:' || CASE typeof({column})
            WHEN 'blob' THEN json_quote(lower(hex({column})))
            WHEN 'real' THEN replace(quote({column}), 'Inf', '9e999')
            ELSE json_quote({column}) END)"""

    return f"'{{' || substr({' || '.join(map(build_field_sql, columns))}, 2) || '}}'"


def _read_range(
    path: str, table_name: str, low: int | None, high: int | None
) -> Iterator[pa.RecordBatch]:
    rowid_expr, source = "row_number() OVER ()", f'"{table_name}"'
    if low is not None:
        rowid_expr, source = (
            "_rowid_",
            f"{source} WHERE _rowid_ BETWEEN {low} AND {high}",
        )
    with _connect_read_only(path) as conn:
        columns = [
            name
            for name, *_ in conn.execute(f"SELECT * FROM {source} LIMIT 0").description
        ]
        cursor = conn.execute(
            f"SELECT {rowid_expr}, {_payload_sql(columns)} FROM {source}"
        )
        while batch := cursor.fetchmany(_ROWS_PER_BATCH):
            lineage = [
                pa.repeat(name, len(batch))
                for name in (os.path.basename(path), table_name)
            ]
            yield pa.record_batch(
                [*lineage, *zip(*batch, strict=True)], schema=_ROW_SCHEMA
            )


def _read_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ranges:
        for rowid_range in batch.to_pylist():
            yield from _read_range(**rowid_range)


def read_sqlite(
    spark: SparkSession,
    path: str,
    tables: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Read all rows of ``tables`` from the SQLite files at ``path`` (a file, folder or glob).

    Returns ``(source_file, table_name, rowid, payload)``. The payload is a JSON object of all
    columns, with blobs hex-encoded, so the files may have different schemas. A table missing from
    a file is logged and skipped; an unreadable file raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS uri")
    )
    plan_ranges = partial(
        _plan_ranges, tables=list(tables), rows_per_range=rows_per_range
    )
    ranges = materialize(
        files.mapInArrow(plan_ranges, from_arrow_schema(_RANGE_SCHEMA))
    )
    # Add one partition per large range; small tables share partitions.
    n_large = ranges.where(
        f"double(high) - double(low) >= {rows_per_range // 2}"
    ).count()
    partitioned_ranges = ranges.repartition(
        n_large + spark.sparkContext.defaultParallelism
    )
    return partitioned_ranges.mapInArrow(_read_ranges, from_arrow_schema(_ROW_SCHEMA))


def read_sqlite_source(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue tables from SQLite files at ``path``, adding ``row_no`` in read order."""
    rows = materialize(read_sqlite(spark, path, [spec.name for spec in TABLES]))
    numbered = with_position(rows, ["source_file", "table_name", "rowid"])
    return numbered.withColumnRenamed("position", "row_no").select(
        *LEGACY_ROWS.columns, "rowid"
    )
