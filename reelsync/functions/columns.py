"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Evaluate an expensive ``expr`` once per row. Use at the top level of a projection.

    Catalyst pushes filters through plain projections by inlining the expression at every
    reference. It does not inline generator output.
    """
    return F.explode(F.array(expr))


def to_sql_list(names: Iterable[str]) -> str:
    """Format trusted names as comma-separated SQL string literals, without escaping."""
    return ", ".join(f"'{name}'" for name in names)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the labels whose condition is true."""
    labels = [F.when(conditions[label], label) for label in sorted(conditions)]
    return F.array_compact(F.array(*labels))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a numeric column, since Spark sorts NaN above every number."""
    return F.expr(f"nanvl({column}, CAST(NULL AS DOUBLE))")
