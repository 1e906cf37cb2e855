"""Access to the five catalogue tables and their raw source rows."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import LEGACY_ROWS, TABLES, TableSpec
from reelsync.operators.validation import filter_by_tables
from reelsync.sources.inputs import input_path, read_input, repartition_if_small
from reelsync.sources.table import Table


class StoredTable(Protocol):
    """Interface for a migration target, either a Parquet table or a database table."""

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...


def read_catalogue(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five catalogue tables from ``data_dir``, keyed by table name."""
    return {spec.name: read_input(spark, data_dir, spec) for spec in TABLES}


def read_source_rows(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] | None = None
) -> DataFrame:
    """Read unvalidated source rows for parsing, optionally filtered to the tables in ``specs``."""
    df = read_input(spark, data_dir, LEGACY_ROWS)
    return repartition_if_small(df if specs is None else filter_by_tables(df, specs))


def open_store(
    spark: SparkSession,
    folder: str,
    seed_dir: str | None = None,
    specs: Iterable[TableSpec] = TABLES,
) -> dict[str, Table]:
    """Open the writable catalogue in ``folder``, seeding new tables from ``seed_dir`` if given."""
    return {
        spec.name: Table(
            spark, folder, spec, input_path(seed_dir, spec) if seed_dir else None
        )
        for spec in specs
    }


def read_store(store: Mapping[str, StoredTable]) -> dict[str, DataFrame]:
    """Read the current rows of each table in ``store``, keyed by table name."""
    return {name: table.read() for name, table in store.items()}
