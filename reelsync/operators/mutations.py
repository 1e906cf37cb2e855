"""Apply inserts and change log records to stored tables.

Changes to a row are ordered by ``change_id``, regardless of their timestamps or arrival order.
Each change contains the full new row.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.model import TABLES, TableSpec
from reelsync.operators.groups import last_per_key

ROW_KEY = ("table_name", "row_id")


def prepare_insert_rows(
    df: DataFrame, spec: TableSpec, load_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Match the table schema, setting entity audit timestamps and nulling other undeclared columns."""
    defaults = {
        column: F.expr(f"CAST(NULL AS {data_type})")
        for column, data_type in spec.columns.items()
        if column not in spec.field_names
    }
    if spec.stamped:
        defaults["created"] = defaults["modified"] = F.lit(load_time)
    return df.withColumns(defaults).selectExpr(*spec.columns, *keep)


def get_table_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's changes and value columns, with ``row_id`` renamed to ``id``."""
    return changes.filter(f"table_name = '{spec.name}'").selectExpr(
        "row_id AS id", "change_id", "op", "modified", "committed_at", *spec.value_names
    )


def get_latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change for each row of one table."""
    return last_per_key(get_table_changes(changes, spec), ["id"], "change_id")


def apply_changes(
    catalogue: Mapping[str, DataFrame],
    changes: DataFrame,
    specs: Sequence[TableSpec] = TABLES,
) -> dict[str, DataFrame]:
    """Return the catalogue with the ``specs`` tables updated and limited to declared fields."""
    updated_catalogue = dict(catalogue)
    for spec in specs:
        latest_changes = get_latest_changes(changes, spec)
        unchanged_rows = catalogue[spec.name].join(latest_changes, "id", "left_anti")
        updated_catalogue[spec.name] = unchanged_rows.selectExpr(
            *spec.field_names
        ).union(latest_changes.filter("op <> 'delete'").selectExpr(*spec.field_names))
    return updated_catalogue


def get_final_row_states(
    existing_rows: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each changed entity row's final state, with all stored columns and its last ``op``.

    ``modified`` comes from the latest change, even if no value differs. Existing rows keep the
    columns absent from the change log. New rows take ``created`` from their first non-delete change.
    """
    change_columns = ", ".join(["op", "modified", *spec.value_names])
    aggregated_changes = (
        get_table_changes(changes, spec)
        .groupBy("id")
        .agg(
            F.expr(f"max_by(struct({change_columns}), change_id) AS newest"),
            F.expr(
                "min_by(modified, change_id) FILTER (WHERE op <> 'delete') AS first_written"
            ),
        )
        .selectExpr("id", "newest.*", "first_written")
    )
    preserved_values = existing_rows.drop("modified", *spec.value_names).selectExpr(
        "*", "true AS was_stored"
    )
    return (
        aggregated_changes.join(preserved_values, "id", "left")
        .withColumn("created", F.expr("if(was_stored, created, first_written)"))
        .selectExpr(*spec.columns, "op")
    )
