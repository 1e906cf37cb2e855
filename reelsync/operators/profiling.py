"""Data profiling for tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelsync.operators.groups import union_all


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row ``(table_name, column_name, column_type, n_rows, n_filled)`` per column."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, '{data_type}' AS column_type,"
            f" count(*) AS n_rows, count({column}) AS n_filled)"
            for column, data_type in df.dtypes
        )
        stats_df = df.selectExpr(f"array({stats_sql}) AS columns")
        return stats_df.selectExpr(f"'{table_name}' AS table_name", "inline(columns)")

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())
