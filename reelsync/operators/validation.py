"""Parse raw source rows into typed rows with a list of validation errors."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.columns import once, to_sql_list
from reelsync.functions.parsing import parse_decimal, parse_uuid
from reelsync.model import TABLES, Field, TableSpec
from reelsync.operators.json_objects import with_json_object

_PARSE_ERROR_REASONS = {"uuid": "bad_uuid", "number": "bad_number"}


def filter_by_tables(df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the rows whose ``table_name`` matches one of ``specs``."""
    return df.filter(f"table_name IN ({to_sql_list(spec.name for spec in specs)})")


def group_tables_by_field(specs: Sequence[TableSpec]) -> dict[Field, list[str]]:
    """Map each distinct field in ``specs`` to the names of the tables that declare it."""
    tables = defaultdict(list)
    for spec in specs:
        for field in spec.fields:
            tables[field].append(spec.name)
    return tables


def with_raw_fields(df: DataFrame, typed: bool = False) -> DataFrame:
    """Add ``raw``, a map of the payload's fields, or null if the payload is not a JSON object."""
    return with_json_object(df, "raw", "payload", typed)


def _parse_field_value(field: Field) -> Column:
    raw_value = F.expr(f"raw['{field.name}']")
    value = {"uuid": parse_uuid, "number": parse_decimal}.get(field.kind, lambda x: x)(
        raw_value
    )
    if field.default is None:
        return value
    is_missing = F.expr(f"NOT map_contains_key(raw, '{field.name}')")
    return F.when(is_missing, field.default).otherwise(value)


def _field_error_sql(field: Field, tables: list[str]) -> str:
    """Return SQL for a struct holding the field's first error, with a null reason if it is valid."""
    cases = {
        f"table_name NOT IN ({to_sql_list(tables)})": "NULL",
        f"raw['{field.name}'] IS NULL": "'missing'" if field.required else "NULL",
    }
    if field.kind in _PARSE_ERROR_REASONS:
        cases[f"{field.name} IS NULL"] = f"'{_PARSE_ERROR_REASONS[field.kind]}'"
    if field.allowed:
        cases[f"{field.name} NOT IN ({to_sql_list(field.allowed)})"] = (
            f"'bad_{field.name}'"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"struct('{field.name}' AS field, CASE {when_clauses} END AS reason)"


def conform(df: DataFrame, specs: Sequence[TableSpec] = TABLES) -> DataFrame:
    """Parse and validate ``(table_name, payload, ...)`` rows in one pass, without a shuffle.

    Adds ``raw``, one typed column per field declared in ``specs``, and ``faults``, a list of
    ``(field, reason)`` errors that is empty for a valid row. Undeclared fields are not errors.
    """
    tables_by_field = group_tables_by_field(specs)
    parsed_df = with_raw_fields(df).withColumns(
        {
            field.name: _parse_field_value(field)
            for field in tables_by_field
            if field.kind == "text"
        }
    )
    # Parse fields one at a time to keep the generated methods small enough for the JVM to compile.
    for field in tables_by_field:
        if field.kind != "text":
            parsed_df = parsed_df.withColumn(
                field.name, once(_parse_field_value(field))
            )
    field_errors_sql = ", ".join(
        _field_error_sql(field, tables) for field, tables in tables_by_field.items()
    )
    errors_sql = f"""
        CASE WHEN table_name NOT IN ({to_sql_list(spec.name for spec in specs)})
                  THEN array(struct('*' AS field, 'unknown_table' AS reason))
             WHEN raw IS NULL THEN array(struct('*' AS field, 'bad_payload' AS reason))
             ELSE filter(array({field_errors_sql}), fault -> fault.reason IS NOT NULL)
        END AS faults"""
    return parsed_df.selectExpr("*", errors_sql)


def get_valid_rows(
    validated_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one table's valid rows, with ``row_no``, the declared fields and ``keep`` columns."""
    valid_df = validated_df.filter(f"table_name = '{spec.name}' AND size(faults) = 0")
    return valid_df.selectExpr("row_no", *spec.field_names, *keep)


def get_validation_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row ``(row_no, table_name, field, reason)`` per validation error."""
    return validated_df.selectExpr("row_no", "table_name", "inline(faults)")
