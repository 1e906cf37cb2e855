"""Helpers for building inputs and comparing results."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelsync import model

INPUT_TABLES = (
    *model.TABLES,
    model.LEGACY_ROWS,
    model.CATALOGUE_CHANGES,
    model.SYNC_MARKS,
    model.INDEXED_MOVIES,
    model.BULK_ACTIONS,
    model.STOP_WORDS,
    model.SEARCH_REQUESTS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    model.MOVIES.columns["actors"]: pa.list_(
        pa.struct({"id": pa.string(), "name": pa.string()})
    ),
}


def uuid_of(number):
    return str(UUID(int=number))


def at(minutes, micros=0):
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
        minutes=minutes, microseconds=micros
    )


def write_rows(path, table_schema, rows):
    """Write dictionaries to a single Parquet file, filling missing fields with null."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table_schema.columns.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_dataset(data_dir, **tables):
    """Write each input table as a single-file Parquet directory; omitted tables are empty."""
    for schema in INPUT_TABLES:
        write_rows(
            f"{data_dir}/{schema.name}.parquet/0.parquet",
            schema,
            tables.get(schema.name, []),
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        for schema in INPUT_TABLES:
            connection.register(
                schema.name, pq.read_table(f"{data_dir}/{schema.name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple((key, _normalise_value(value[key])) for key in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def to_records(data):
    """Convert a DataFrame or an Arrow table to a list of dictionaries."""
    if isinstance(data, list):
        return data
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows and their duplicate counts match, ignoring row and column order."""
    actual_counts, expected_counts = (
        Counter(map(_normalise_value, to_records(rows))) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (len(unexpected), len(missing)) == (
        0,
        0,
    ), f"surplus {unexpected[:2]}\nmissing {missing[:2]}"


def list_data_files(directory):
    """List the Parquet files under ``directory``, to check whether a run wrote any output."""
    return sorted(Path(directory).rglob("*.parquet"))


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
