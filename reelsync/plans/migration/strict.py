"""Fail-fast migration: stop staging a source file at its first table with an invalid row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import TABLES, TableSpec
from reelsync.operators.groups import skew_join
from reelsync.operators.validation import conform, get_valid_rows
from reelsync.session import run_concurrently
from reelsync.sources.catalogue import read_source_rows
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import publish


def summarize_table_validation(validated: DataFrame) -> DataFrame:
    """Return row counts and a validation verdict for all five tables of each source file."""

    def build_counts_expr(spec: TableSpec) -> str:
        in_table = f"table_name = '{spec.name}'"
        is_invalid = f"{in_table} AND size(faults) > 0"
        return (
            f"struct('{spec.name}' AS table_name, count_if({in_table}) AS n_rows,"
            f" count_if({is_invalid}) AS n_invalid, min(if({is_invalid}, row_no, NULL)) AS first_invalid)"
        )

    counts_by_file = validated.groupBy("source_file").agg(
        F.expr(f"array({', '.join(map(build_counts_expr, TABLES))}) AS tables")
    )
    return counts_by_file.selectExpr(
        "*", "posexplode(tables) AS (step, counts)"
    ).selectExpr(
        "source_file",
        "counts.*",
        """CASE WHEN exists(slice(tables, 1, step), earlier -> earlier.n_invalid > 0)
                     THEN 'not_reached'
                WHEN counts.n_invalid > 0 THEN 'failed'
                ELSE 'passed' END AS verdict""",
    )


def migrate_fail_fast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each source file table by table, stopping at the first table with an invalid row.

    That table is marked ``failed`` and later ones ``not_reached``; none of their rows are written.
    Typed rows from ``passed`` tables are written to ``staging``. Files are processed independently.
    Key constraints are not checked here.
    """
    staging_dir = f"{resolve_output_folder(spark, out_dir)}/staging"
    validated = materialize(
        conform(read_source_rows(spark, data_dir)).drop("raw", "payload")
    )
    summary = materialize(summarize_table_validation(validated))

    def stage_table(spec: TableSpec) -> None:
        passed_files = summary.filter(
            f"table_name = '{spec.name}' AND verdict = 'passed'"
        )
        rows = get_valid_rows(validated, spec, keep=["source_file"])
        publish(
            skew_join(rows, passed_files, "source_file", "left_semi"),
            staging_dir,
            spec.name,
        )

    run_concurrently(spark, [partial(stage_table, spec) for spec in TABLES])
    return summary
