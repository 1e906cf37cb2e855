"""Report validation errors in documents submitted by clients.

Both checks deduplicate actions after validation to avoid shuffling document bodies.
"""

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import BULK_ACTIONS, MOVIES
from reelsync.operators.mappings import (
    IS_KNOWN_INDEX,
    find_null_violations,
    with_rejection_reason,
)
from reelsync.sources.inputs import read_input


def strict_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the undeclared fields that cause a strict index mapping to reject each action.

    Nested person fields have paths like ``actors.age``. A body that is not a JSON object is
    reported with the single path ``$``.
    """
    actions = with_rejection_reason(
        read_input(spark, data_dir, BULK_ACTIONS).filter(IS_KNOWN_INDEX)
    )
    return actions.selectExpr(
        "action_no",
        "index_name",
        "doc_id",
        "explode(coalesce(undeclared, array('$'))) AS path",
    ).distinct()


def film_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of submitted film documents that are missing or contain disallowed nulls."""
    actions = read_input(spark, data_dir, BULK_ACTIONS).filter(
        f"index_name = '{MOVIES.name}'"
    )
    violations = find_null_violations(actions, MOVIES)
    return violations.selectExpr("action_no", "doc_id", "field", "reason").distinct()
