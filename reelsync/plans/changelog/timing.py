"""Measure commit lag and find late changes that a sync watermarked on ``modified`` can miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.times import micros_between
from reelsync.model import CATALOGUE_CHANGES, ENTITY_TABLES
from reelsync.operators.groups import skew_join
from reelsync.operators.ordering import partition_by_range, with_preceding_aggregate
from reelsync.operators.validation import filter_by_tables
from reelsync.sources.inputs import read_input

PERCENTILES = (50, 90, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List upserts committed after the sync watermark could have reached their ``modified`` time.

    A change's watermark (``mark``) is the maximum ``modified`` previously committed to its table.
    The running maximum is taken over distinct commit timestamps, so a large transaction is one row.
    """
    upserts = (
        filter_by_tables(read_input(spark, data_dir, CATALOGUE_CHANGES), ENTITY_TABLES)
        .filter("op IN ('insert', 'update')")
        .selectExpr("change_id", "table_name", "row_id", "modified", "committed_at")
    )
    commits = upserts.groupBy("table_name", "committed_at").agg(
        F.expr("max(modified) AS newest")
    )
    partitioned = partition_by_range(commits, ["table_name"], ["committed_at"])
    watermarks = with_preceding_aggregate(
        partitioned, ["table_name"], "mark", F.max, F.col("newest")
    )
    return (
        skew_join(upserts, watermarks, ["table_name", "committed_at"])
        .filter("modified <= mark")
        .selectExpr("change_id", "table_name", "row_id", "modified", "mark")
        .distinct()
        .withColumn("behind_micros", micros_between("modified", "mark"))
    )


def approx_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit lag percentiles per table, to help size the sync lookback window."""
    changes = read_input(spark, data_dir, CATALOGUE_CHANGES)
    lags = changes.select(
        "change_id",
        "table_name",
        micros_between("modified", "committed_at").alias("lag"),
    ).distinct()
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    table_stats = lags.groupBy("table_name").agg(
        F.expr("count(*) AS n_changes"),
        F.percentile_approx("lag", quantiles, PERCENTILE_ACCURACY).alias("lags"),
    )
    return table_stats.selectExpr(
        "*",
        f"explode(map_from_arrays(array{PERCENTILES}, lags)) AS (percentile, lag_micros)",
    ).selectExpr("table_name", "percentile", "n_changes", "lag_micros")
