"""Validate JSON documents against their index mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.functions.columns import once, to_sql_list
from reelsync.model import INDEXES, IndexSpec
from reelsync.operators.json_objects import (
    as_array_sql,
    as_object_sql,
    with_json_object,
)

IS_KNOWN_INDEX = f"index_name IN ({to_sql_list(index.name for index in INDEXES)})"


def _with_parsed_body(actions: DataFrame) -> DataFrame:
    """Parse ``body`` into ``doc``, a map of typed fields; null if the body is not a JSON object."""
    return with_json_object(actions, "doc", "body", typed=True)


def _undeclared_paths_sql(index: IndexSpec) -> str:
    paths = [f"array_except(map_keys(doc), array({to_sql_list(index.columns)}))"]
    for field, subfields in index.nested.items():
        # A nested field may hold a single object instead of an array of objects.
        value = f"doc['{field}']"
        items = f"coalesce({as_array_sql(value)}, array({value}))"
        keys = f"transform({items}, item -> coalesce(map_keys({as_object_sql('item')}), array()))"
        undeclared_keys = (
            f"array_except(flatten({keys}), array({to_sql_list(subfields)}))"
        )
        paths.append(f"transform({undeclared_keys}, part -> concat('{field}.', part))")
    return f"array_distinct(concat({', '.join(paths)}))"


def with_rejection_reason(actions: DataFrame) -> DataFrame:
    """Add ``undeclared`` (field paths that are not in the index mapping) and ``refusal``.

    ``refusal`` is the first reason a strict index would reject the action, or null if accepted.
    Missing fields and value types are not checked. ``undeclared`` is null if it can't be computed.
    """
    cases = " ".join(
        f"WHEN '{index.name}' THEN {_undeclared_paths_sql(index)}" for index in INDEXES
    )
    checked = _with_parsed_body(actions).withColumn(
        "undeclared", once(F.expr(f"CASE index_name {cases} END"))
    )
    return checked.selectExpr(
        *actions.columns,
        "undeclared",
        f"""CASE WHEN NOT {IS_KNOWN_INDEX} THEN 'unknown_index'
                 WHEN doc_id IS NULL THEN 'no_id'
                 WHEN doc IS NULL THEN 'malformed'
                 WHEN size(undeclared) > 0 THEN 'undeclared_field' END AS refusal""",
    )


def _null_violation_sql(index: IndexSpec, field: str) -> str:
    value = f"doc['{field}']"
    checks = {}
    if field in index.required:
        checks["missing"] = f"{value} IS NULL"
    if field in index.lists:
        checks["null_element"] = f"exists({as_array_sql(value)}, item -> item IS NULL)"
    if field in index.nested:
        objects = f"transform({as_array_sql(value)}, item -> {as_object_sql('item')})"
        has_null = " OR ".join(
            f"person['{subfield}'] IS NULL" for subfield in index.nested[field]
        )
        checks["incomplete_person"] = (
            f"exists({objects}, person -> person IS NOT NULL AND ({has_null}))"
        )
    cases = " ".join(
        f"WHEN {check} THEN '{reason}'" for reason, check in checks.items()
    )
    return f"struct('{field}' AS field, CASE {cases} END AS reason)"


def find_null_violations(actions: DataFrame, index: IndexSpec) -> DataFrame:
    """Return one row per action and ``field`` that fails a null check, with the ``reason``."""
    fields = dict.fromkeys([*index.required, *index.lists])
    violations_sql = ", ".join(_null_violation_sql(index, field) for field in fields)
    return (
        _with_parsed_body(actions)
        .filter("doc IS NOT NULL")
        .selectExpr(*actions.columns, f"inline(array({violations_sql}))")
        .filter("reason IS NOT NULL")
    )
