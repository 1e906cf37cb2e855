"""Track the changes that a change stream consumer has applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import CATALOGUE_CHANGES, TableSchema
from reelsync.operators.groups import last_per_key
from reelsync.operators.mutations import ROW_KEY
from reelsync.sources.scratch import materialize
from reelsync.sources.table import Table

APPLIED_CHANGES = TableSchema(
    name="applied_changes", columns=CATALOGUE_CHANGES.columns, key=ROW_KEY
)


class AppliedChanges:
    """Stores the latest applied change for each row.

    Deletes are kept as tombstones so that a late-arriving change cannot restore a deleted row.
    Consumers must record changes only after writing the resulting output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, folder, APPLIED_CHANGES)

    def read(self, changes: DataFrame) -> DataFrame:
        """Return the recorded changes for the row keys in ``changes``."""
        return self._table.read(changes.selectExpr(*ROW_KEY))

    def log(self) -> DataFrame:
        """Scan all recorded changes. The result may include superseded changes."""
        return self._table.versions()

    def news_in(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per row, unless it or a newer one was already applied."""
        applied = self.read(changes).selectExpr(
            "table_name AS known_table",
            "row_id AS known_row",
            "change_id AS known_change",
        )
        is_stale = F.expr(
            "table_name = known_table AND row_id = known_row AND change_id <= known_change"
        )
        latest_changes = last_per_key(changes, ROW_KEY, "change_id")
        return materialize(latest_changes.join(applied, is_stale, "left_anti"))

    def record(self, new_changes: DataFrame) -> None:
        """Mark the changes returned by :meth:`news_in` as applied."""
        self._table.upsert(new_changes)
