"""Dry runs that preview the output of individual migration steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelsync.functions.columns import to_sql_list
from reelsync.model import FILM_WORK, PERSON_FILM_WORK, TABLES, TableSpec
from reelsync.operators.constraints import absent_rows, admit
from reelsync.operators.groups import union_all
from reelsync.operators.mutations import prepare_insert_rows
from reelsync.operators.validation import conform, group_tables_by_field, get_valid_rows
from reelsync.plans.migration.load import SNAPSHOT_TIME
from reelsync.sources.catalogue import read_catalogue, read_source_rows
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize


def _read_validated_rows(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> DataFrame:
    return conform(read_source_rows(spark, data_dir, specs), specs)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid source rows as typed columns; fields belonging to other tables are null."""
    field_exprs = [
        f"if(table_name IN ({to_sql_list(tables)}), {field.name}, NULL) AS {field.name}"
        for field, tables in group_tables_by_field(TABLES).items()
    ]
    valid_rows = _read_validated_rows(spark, data_dir, *TABLES).filter(
        "size(faults) = 0"
    )
    return valid_rows.selectExpr("row_no", "table_name", *field_exprs)


def fill_missing_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid source film's optional fields and whether its rating was defaulted."""
    defaulted_expr = "NOT map_contains_key(raw, 'rating') AS rating_defaulted"
    films = get_valid_rows(
        _read_validated_rows(spark, data_dir, FILM_WORK),
        FILM_WORK,
        keep=[defaulted_expr],
    )
    return films.drop("title", "type")


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows missing required fields, each with a sorted list of those fields."""
    missing_expr = (
        "sort_array(filter(faults, fault -> fault.reason = 'missing').field) AS missing"
    )
    rows = _read_validated_rows(spark, data_dir, *TABLES).selectExpr(
        "row_no", "table_name", missing_expr
    )
    return rows.filter("size(missing) > 0")


def validate_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source credits by file and raw role value, flagging which values are accepted."""
    credits = _read_validated_rows(spark, data_dir, PERSON_FILM_WORK).filter(
        "raw IS NOT NULL"
    )
    accepted_expr = "NOT array_contains(faults.field, 'role') AS accepted"
    roles = credits.selectExpr("source_file", "role", accepted_expr)
    return roles.groupBy(*roles.columns).count().withColumnRenamed("count", "n_rows")


def normalize_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-canonical keys with their canonical form, which is null for invalid UUIDs."""
    key_structs = ", ".join(
        f"struct('{field.name}' AS field,"
        f" if(table_name IN ({to_sql_list(tables)}), raw['{field.name}'], NULL) AS given,"
        f" {field.name} AS canonical)"
        for field, tables in group_tables_by_field(TABLES).items()
        if field.kind == "uuid"
    )
    return (
        _read_validated_rows(spark, data_dir, *TABLES)
        .selectExpr("row_no", "table_name", f"inline(array({key_structs}))")
        .filter("given IS NOT NULL AND NOT given <=> canonical")
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid source row for each id that is not already in its target table."""
    valid_rows = _read_validated_rows(spark, data_dir, *TABLES).filter(
        "size(faults) = 0"
    )
    existing_keys = union_all(
        read_input(spark, data_dir, spec).selectExpr(
            f"'{spec.name}' AS table_name", "id"
        )
        for spec in TABLES
    )
    return absent_rows(
        valid_rows.selectExpr("table_name", "id", "row_no"),
        existing_keys,
        ["table_name", "id"],
    )


def stamp_on_insert(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the audit timestamps of the rows a load would insert (null for link tables)."""
    validated = materialize(
        _read_validated_rows(spark, data_dir, *TABLES).drop("raw", "payload")
    )
    catalogue = read_catalogue(spark, data_dir)
    previews = []
    for spec in TABLES:
        new_rows = absent_rows(
            get_valid_rows(validated, spec), catalogue[spec.name], ["id"]
        )
        accepted_rows = materialize(
            admit(new_rows, spec, catalogue).filter("outcome = 'inserted'")
        )
        inserts = prepare_insert_rows(accepted_rows, spec, load_time, keep=["row_no"])
        catalogue[spec.name] = catalogue[spec.name].unionByName(inserts.drop("row_no"))
        modified_expr = (
            "modified" if spec.stamped else "CAST(NULL AS TIMESTAMP) AS modified"
        )
        table_expr = f"'{spec.name}' AS table_name"
        previews.append(
            inserts.selectExpr("row_no", table_expr, "id", "created", modified_expr)
        )
    return union_all(previews)
