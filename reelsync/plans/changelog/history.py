"""Compact the change log into net changes, or build SCD Type 2 version histories from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import CATALOGUE_CHANGES, FILM_WORK, TableSpec
from reelsync.operators.mutations import ROW_KEY, get_table_changes
from reelsync.operators.ordering import partition_by_range, with_preceding_aggregate
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize
from reelsync.sources.table import publish


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return each row's change id range, change count, ``net_op`` and latest change."""
    non_key_columns = ", ".join(
        column for column in changes.columns if column not in ROW_KEY
    )
    row_summaries = (
        changes.distinct()
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("min(change_id) AS first_change"),
            F.expr("count(*) AS n_changes"),
            F.expr("min_by(op, change_id) = 'insert' AS is_new"),
            F.expr(f"max_by(struct({non_key_columns}), change_id) AS newest"),
        )
    )
    return row_summaries.selectExpr(
        *ROW_KEY,
        "first_change",
        "newest.change_id AS last_change",
        "n_changes",
        """if(newest.op = 'delete',
              if(is_new, 'none', 'delete'), if(is_new, 'insert', 'update')) AS net_op""",
        "newest",
    )


def compact_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the log to one net change per row, so that a lagging consumer can catch up cheaply.

    Writes ``compacted_changes`` with the change log schema. A row that was inserted and later
    deleted has the net operation ``none`` and is excluded from that table.
    """
    net_changes = materialize(
        compute_net_changes(read_input(spark, data_dir, CATALOGUE_CHANGES))
    )
    compacted = (
        net_changes.filter("net_op <> 'none'")
        .selectExpr(*ROW_KEY, "net_op", "newest.*")
        .withColumn("op", F.col("net_op"))
    )
    publish(
        compacted.selectExpr(*CATALOGUE_CHANGES.columns), out_dir, "compacted_changes"
    )
    return net_changes.drop("newest")


def _find_state_transitions(states: DataFrame) -> DataFrame:
    """Return states that differ from the previous one; ``closes`` flags those ending a version."""
    partitioned = partition_by_range(states, ["id"], ["change_id"])
    return materialize(
        with_preceding_aggregate(
            partitioned, ["id"], "before", F.max, F.expr("struct(_serial, state)")
        )
        .filter("NOT state <=> before.state")
        .withColumn("closes", F.expr("before.state IS NOT NULL"))
        .drop("before")
    )


def _build_versions(transitions: DataFrame) -> DataFrame:
    """Number the versions and derive validity periods from their start and end transitions."""
    with_version_counts = with_preceding_aggregate(
        transitions, ["id"], "opened", F.sum, F.expr("nvl2(state, 1L, 0L)")
    )
    boundaries_sql = "stack(2, true, int(coalesce(opened, 0)) + 1, false, int(opened)) AS (opens, version)"
    return (
        with_version_counts.selectExpr("*", boundaries_sql)
        .filter("if(opens, state IS NOT NULL, closes)")
        .groupBy("id", "version")
        .agg(
            F.expr("max(state) FILTER (WHERE opens) AS state"),
            F.expr("max(committed_at) FILTER (WHERE opens) AS valid_from"),
            F.expr("max(committed_at) FILTER (WHERE NOT opens) AS valid_to"),
        )
        .selectExpr("id", "version", "state.*", "valid_from", "valid_to")
    )


def build_version_history(
    stored: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build each row's SCD Type 2 history, with ``valid_from`` and ``valid_to``.

    States are range-partitioned and sorted, so a row with a very long history is spread across
    tasks. Rows without changes skip the sort.
    """
    values_sql = f"struct({', '.join(spec.value_names)})"
    logged_states = get_table_changes(changes, spec).selectExpr(
        "id",
        "change_id",
        "committed_at",
        f"if(op = 'delete', NULL, {values_sql}) AS state",
    )
    changed_ids = logged_states.selectExpr("id").distinct()
    # The stored state has a null change_id, so it sorts first.
    initial_states = stored.join(changed_ids, "id", "left_semi").selectExpr(
        "id", f"{values_sql} AS state"
    )
    states = logged_states.distinct().unionByName(
        initial_states, allowMissingColumns=True
    )
    unchanged_rows = stored.join(changed_ids, "id", "left_anti")
    return _build_versions(_find_state_transitions(states)).union(
        unchanged_rows.selectExpr("id", "1", *spec.value_names, "NULL", "NULL")
    )


def film_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``film_history``: each film's values as numbered versions with validity periods.

    A change starts a new version only if it inserts or restores the film, or alters a value.
    ``valid_from`` is null for the stored version, and ``valid_to`` is null for the current one.
    """
    history = build_version_history(
        read_input(spark, data_dir, FILM_WORK),
        read_input(spark, data_dir, CATALOGUE_CHANGES),
        FILM_WORK,
    )
    return publish(history, out_dir, "film_history")
