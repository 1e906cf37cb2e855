"""Row numbers and running aggregates over groups too large for one task.

Rows are range-partitioned into sorted partitions of similar size. Each partition is scanned
independently, then offset by the preceding subtotals. A group has at most one per partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.sources.scratch import materialize


def partition_by_range(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_range``, the partition id in sort order, and ``_serial``, consecutive within it.

    Range boundaries are sampled, so the result is materialized to give all readers the same ranges.
    """
    partitioned_df = df.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    return materialize(
        partitioned_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )


def assign_surrogate_keys(df: DataFrame) -> DataFrame:
    """Return ``(id, number)``, mapping each distinct, non-null ``id`` to a surrogate key.

    The keys may have gaps, but preserve the order of the ids and are much cheaper to shuffle.
    """
    ids = (
        df.select("id")
        .dropna()
        .repartitionByRange("id")
        .distinct()
        .sortWithinPartitions("id")
    )
    return materialize(ids.selectExpr("id", "monotonically_increasing_id() AS number"))


def with_position(
    df: DataFrame, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each non-null group, sorted by ``order``."""
    if not group:
        return with_position(df.selectExpr("*", "0 AS _all"), order, ["_all"]).drop(
            "_all"
        )
    partitioned_df = partition_by_range(df, group, order)
    running_count = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_range"))
    offsets = (
        partitioned_df.groupBy("_range", *group)
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_serial) AS _last"))
        .select("_range", *group, (running_count - F.col("_last")).alias("_shift"))
    )
    return partitioned_df.join(offsets, ["_range", *group]).selectExpr(
        *df.columns, "_serial + _shift AS position"
    )


def with_preceding_aggregate(
    partitioned_df: DataFrame,
    group: Sequence[str],
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the aggregate of ``value`` over the group's preceding rows, or null.

    ``partitioned_df`` holds some or all rows from :func:`partition_by_range`. ``agg_func`` must
    accept its own results as input, as ``sum``, ``min`` and ``max`` do, because the aggregate of
    the preceding partitions is prepended to each partition as an extra row.
    """

    def aggregate_preceding(partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return agg_func(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    values_df = partitioned_df.withColumn(output_col, value)
    prefix_aggregates = (
        values_df.groupBy("_range", *group)
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(output_col, aggregate_preceding(group, "_range"))
        .filter(f"{output_col} IS NOT NULL")
    )
    return (
        values_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(output_col, aggregate_preceding(["_range", *group], "_serial"))
        .filter("_serial IS NOT NULL")
    )
