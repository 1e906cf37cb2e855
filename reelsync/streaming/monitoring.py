"""Compute monitoring metrics for the change stream.

Duplicate changes may arrive arbitrarily far apart and late rows must be counted, so these streams
set no watermark: their state holds every ``change_id`` seen. Use the RocksDB state store for large
change logs.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.functions.times import floor_timestamp, micros_between, to_micros
from reelsync.model import CATALOGUE_CHANGES, ENTITY_TABLES, TableSchema
from reelsync.operators.mutations import ROW_KEY
from reelsync.operators.validation import filter_by_tables
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import Table
from reelsync.streaming.runner import AVAILABLE_NOW, TriggerConfig

BURST_GAP = timedelta(minutes=30)

_HOURLY_KEY_COLUMNS = {
    "hour_start": "timestamp",
    "table_name": "string",
    "op": "string",
}
CHANGE_RATES = TableSchema(
    name="change_rates",
    columns={
        **_HOURLY_KEY_COLUMNS,
        "n_changes": "bigint",
        "n_rows": "bigint",
        "max_lag_micros": "bigint",
    },
    key=tuple(_HOURLY_KEY_COLUMNS),
)
_COUNTED_ROWS = TableSchema(
    name="counted_rows",
    columns={**_HOURLY_KEY_COLUMNS, "row_id": "string"},
    key=(*_HOURLY_KEY_COLUMNS, "row_id"),
)
EDIT_BURSTS = TableSchema(
    name="edit_bursts",
    columns={
        "table_name": "string",
        "row_id": "string",
        "first_commit": "timestamp",
        "last_commit": "timestamp",
        "n_changes": "bigint",
        "last_change": "bigint",
    },
    key=(*ROW_KEY, "first_commit"),
)


def stream_change_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``change_rates``: hourly counts and maximum commit lag per table and operation.

    Each batch adds its counts to the affected hours, then records its rows as counted for those
    hours. Both writes use the batch's tag, so a replay does not double-count.
    """
    folder = resolve_output_folder(spark, out_dir)
    state_dir = f"{folder}/state/change_rates"
    rates = Table(spark, folder, CHANGE_RATES)
    counted = Table(spark, state_dir, _COUNTED_ROWS)

    def update_hourly_rates(changes: DataFrame, tag: str) -> None:
        keys = changes.select(*_COUNTED_ROWS.key)
        new_keys = materialize(
            keys.distinct().join(counted.read(keys), keys.columns, "left_anti")
        )
        partial_totals = (
            rates.read(matching=changes.select(*_HOURLY_KEY_COLUMNS))
            .union(changes.selectExpr(*_HOURLY_KEY_COLUMNS, "1", "0", "lag"))
            .union(new_keys.selectExpr(*_HOURLY_KEY_COLUMNS, "0", "1", "NULL"))
        )
        totals = partial_totals.groupBy(*_HOURLY_KEY_COLUMNS).agg(
            F.expr("sum(n_changes) AS n_changes"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("max(max_lag_micros) AS max_lag_micros"),
        )
        rates.upsert(totals, tag=tag)
        counted.append(new_keys, tag)

    distinct_changes = (
        trigger.read(spark, data_dir, CATALOGUE_CHANGES)
        .select(
            "change_id",
            "table_name",
            "op",
            "row_id",
            floor_timestamp("committed_at", timedelta(hours=1)).alias("hour_start"),
            micros_between("modified", "committed_at").alias("lag"),
        )
        .dropDuplicates(["change_id"])
    )
    trigger.run(distinct_changes, update_hourly_rates, f"{state_dir}/checkpoint")
    return rates.read()


def merge_bursts(
    bursts: Table, changes: DataFrame, tag: str, gap: timedelta = BURST_GAP
) -> None:
    """Merge previously unseen ``changes`` into ``bursts``. A late change may merge two bursts.

    Changes are pre-aggregated into time buckets of length ``gap``, which cannot span two bursts.
    Each row key then contributes one record per bucket to the window, however often it was edited.
    """
    agg_exprs = [
        F.expr("min(first_commit) AS first_commit"),
        F.expr("max(last_commit) AS last_commit"),
        F.expr("sum(n_changes) AS n_changes"),
        F.expr("max(last_change) AS last_change"),
    ]
    events = changes.selectExpr(
        *ROW_KEY, "committed_at", "committed_at", "1L", "change_id"
    )
    buckets = (
        events.toDF(*EDIT_BURSTS.columns)
        .groupBy(*ROW_KEY, floor_timestamp("first_commit", gap).alias("slot"))
        .agg(*agg_exprs)
        .drop("slot")
    )
    existing = bursts.read(matching=changes.selectExpr(*ROW_KEY))
    window = Window.partitionBy(*ROW_KEY).orderBy("first_commit")
    previous_end = F.max("last_commit").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_burst = micros_between("reached", "first_commit") > to_micros(gap)
    merged = (
        buckets.unionByName(existing)
        .withColumn("reached", previous_end)
        .withColumn("burst", F.count_if(starts_burst).over(window))
        .groupBy(*ROW_KEY, "burst")
        .agg(*agg_exprs)
    )
    bursts.upsert(
        merged, existing.join(merged, list(EDIT_BURSTS.key), "left_anti"), tag
    )


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``edit_bursts`` by sessionizing the changes to each film, person and genre.

    A burst ends when more than 30 minutes pass without a commit to the row.
    """
    folder = resolve_output_folder(spark, out_dir)
    bursts = Table(spark, folder, EDIT_BURSTS)
    changes = (
        filter_by_tables(
            trigger.read(spark, data_dir, CATALOGUE_CHANGES), ENTITY_TABLES
        )
        .selectExpr("change_id", *ROW_KEY, "committed_at")
        .dropDuplicates(["change_id"])
    )
    trigger.run(
        changes, partial(merge_bursts, bursts), f"{folder}/state/edit_bursts/checkpoint"
    )
    return bursts.read()
