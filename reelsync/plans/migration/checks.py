"""Data quality checks to run on source rows before migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import to_sql_list
from reelsync.model import ENTITY_TABLES, LEGACY_ROWS, LINK_TABLES, TABLES, TableSpec
from reelsync.operators.constraints import missing_parents, repeated_keys
from reelsync.operators.groups import skew_join, union_all, with_group_totals
from reelsync.operators.json_objects import is_string_sql
from reelsync.operators.validation import (
    conform,
    get_validation_errors,
    filter_by_tables,
    get_valid_rows,
    with_raw_fields,
)
from reelsync.plans.migration.load import QUARANTINE
from reelsync.sources.catalogue import read_source_rows
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import Table


def _read_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of valid source rows, parsing once for all tables."""
    valid_rows = conform(read_source_rows(spark, data_dir)).filter("size(faults) = 0")
    key_columns = dict.fromkeys(
        column for spec in TABLES for column in ("id", *spec.unique_key)
    )
    return materialize(valid_rows.selectExpr("row_no", "table_name", *key_columns))


def validate_source_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every validation error in the source rows, by field, so that it can be fixed.

    Row-level reasons are ``unknown_table`` and ``bad_payload``; field-level reasons are
    ``missing``, ``bad_uuid``, ``bad_number`` and ``bad_role``. Invalid rows are added to
    ``quarantine`` with their payloads.
    """
    parsed_rows = conform(read_source_rows(spark, data_dir))
    invalid_rows = materialize(
        parsed_rows.filter("size(faults) > 0").selectExpr(
            *LEGACY_ROWS.columns, "string(NULL) AS id", "'invalid' AS outcome", "faults"
        )
    )
    Table(spark, resolve_output_folder(spark, out_dir), QUARANTINE).insert_absent(
        invalid_rows
    )
    return get_validation_errors(invalid_rows)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary and unique key values across stored rows and valid source rows."""
    source_keys = _read_valid_keys(spark, data_dir)
    return union_all(
        repeated_keys(
            read_input(spark, data_dir, spec),
            filter_by_tables(source_keys, [spec]),
            spec,
        ).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in TABLES
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid source links whose film, person or genre has no stored or valid source row."""
    source_keys = _read_valid_keys(spark, data_dir)
    parent_ids = {
        spec.name: read_input(spark, data_dir, spec)
        .selectExpr("id")
        .union(filter_by_tables(source_keys, [spec]).selectExpr("id").distinct())
        for spec in ENTITY_TABLES
    }
    orphaned_links = union_all(
        missing_parents(filter_by_tables(source_keys, [spec]), spec, parent_ids)
        for spec in LINK_TABLES
    )
    return orphaned_links.selectExpr("row_no", "table_name", "field", "missing_id")


def source_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, null, text and other values per source file, table and field.

    Covers both declared and observed fields to expose schema drift.
    """
    source_rows = read_source_rows(spark, data_dir, TABLES)
    table_cases = " ".join(
        f"WHEN '{s.name}' THEN array({to_sql_list(s.field_names)})" for s in TABLES
    )
    declared_fields_sql = f"CASE table_name {table_cases} END"
    group_columns = ["source_file", "table_name"]
    field_counts = (
        with_raw_fields(source_rows, typed=True)
        .filter("raw IS NOT NULL")
        .selectExpr(
            *group_columns,
            "raw",
            f"explode(array_union({declared_fields_sql}, map_keys(raw))) AS field",
        )
        .selectExpr(
            *group_columns,
            "field",
            "raw[field] AS value",
            "map_contains_key(raw, field) AS given",
        )
        .groupBy(*group_columns, "field")
        .agg(
            F.expr("count(*) AS n_listed"),
            F.expr("count_if(given AND value IS NULL) AS n_null"),
            F.expr(f"count_if({is_string_sql('value')}) AS n_text"),
            F.expr(f"count_if(NOT {is_string_sql('value')}) AS n_other"),
        )
    )
    # Declared fields are emitted for every row, so the maximum count equals the row count.
    totals = with_group_totals(
        materialize(field_counts),
        group_columns,
        "field",
        F.expr("max(n_listed) AS n_rows"),
    )
    return totals.selectExpr(
        *group_columns,
        "field",
        f"array_contains({declared_fields_sql}, field) AS declared",
        "n_rows - n_null - n_text - n_other AS n_absent",
        "n_null",
        "n_text",
        "n_other",
    )


def _find_discarded_values(
    source_rows: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return field-level differences between a table's valid source and stored rows, by id."""
    parsed_rows = conform(filter_by_tables(source_rows, [spec]), [spec])
    valid_rows = get_valid_rows(
        parsed_rows, spec, keep=["table_name", "map_keys(raw) AS supplied"]
    )
    stored_values = stored.selectExpr(
        "id", f"struct({', '.join(spec.value_names)}) AS stored"
    )
    comparisons_sql = ", ".join(
        f"""struct('{name}' AS field,
                   CASE WHEN {name} <=> stored.{name} THEN NULL
                        WHEN {name} IS NULL THEN 'source_null'
                        WHEN stored.{name} IS NULL THEN 'stored_null'
                        ELSE 'changed' END AS difference)"""
        for name in spec.value_names
    )
    return (
        skew_join(valid_rows, stored_values, "id")
        .selectExpr(
            "row_no",
            "table_name",
            "id",
            "supplied",
            f"inline(array({comparisons_sql}))",
        )
        .filter("difference IS NOT NULL AND array_contains(supplied, field)")
        .drop("supplied")
    )


def migration_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source values that a migration would discard because their id already exists.

    Only fields present in a payload are compared, so a default never counts as a difference.
    """
    source_rows = read_input(spark, data_dir, LEGACY_ROWS)
    return union_all(
        _find_discarded_values(source_rows, read_input(spark, data_dir, spec), spec)
        for spec in ENTITY_TABLES
    )
