"""Service entry point: migrate the source data, then sync the three indexes."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import GENRES, LEGACY_ROWS, MOVIES, PERSONS
from reelsync.plans.migration.load import QUARANTINE, migrate
from reelsync.plans.sync.cycle import Sync
from reelsync.plans.sync.documents import open_indexes
from reelsync.sources.catalogue import open_store, read_store
from reelsync.sources.inputs import input_path, repartition_if_small
from reelsync.sources.jdbc import Database
from reelsync.sources.marks import WatermarkLog
from reelsync.sources.scratch import resolve_output_folder, temporary_scratch
from reelsync.sources.sqlite import read_sqlite_source
from reelsync.sources.table import Table


def run_service(
    spark: SparkSession,
    source_path: str,
    target_dir: str,
    state_dir: str,
    load_time: datetime | None = None,
    database: Database | None = None,
) -> dict[str, Table]:
    """Run the migration and sync once, and return the document tables.

    ``source_path`` is a ``.parquet`` table of source rows, or a folder or glob of SQLite files.
    The five catalogue tables, three document tables and quarantine table are stored in
    ``target_dir``, and the watermarks in ``state_dir``; all are created if missing. A feed without
    a watermark gets a full load, and rerunning on the same source is a no-op. If ``database`` is
    given, the catalogue tables are stored there instead, and external edits to them are also synced.
    """
    indexes = open_indexes(spark, target_dir)
    store = database.open_store(spark) if database else open_store(spark, target_dir)
    read_affected = database and partial(database.read_affected, spark)
    with temporary_scratch(spark):
        if source_path.endswith(".parquet"):
            source_df = repartition_if_small(
                spark.read.schema(LEGACY_ROWS.ddl).parquet(source_path)
            )
        else:
            source_df = read_sqlite_source(spark, source_path)
        migrate(
            source_df,
            store,
            Table(spark, target_dir, QUARANTINE),
            load_time or datetime.now(UTC),
        )
        Sync(
            read_store(store),
            indexes,
            WatermarkLog(spark, state_dir),
            affected=read_affected,
        ).run()
    return indexes


def service_first_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the initial load into empty stores, and return one summary row per document.

    ``label`` is the document's title or name. Film rows also include genre and people counts.
    """
    folder = resolve_output_folder(spark, out_dir)
    source_path = input_path(data_dir, LEGACY_ROWS)
    documents = read_store(
        run_service(spark, source_path, f"{folder}/target", f"{folder}/state")
    )
    summary = documents[MOVIES.name].selectExpr(
        f"'{MOVIES.name}' AS index_name",
        "id",
        "title AS label",
        "size(genre) AS n_genres",
        "size(actors) AS n_actors",
        "size(writers) AS n_writers",
        "size(director) AS n_directors",
    )
    for index, label_col in ((GENRES, "name"), (PERSONS, "full_name")):
        index_summary = documents[index.name].selectExpr(
            f"'{index.name}' AS index_name", "id", f"{label_col} AS label"
        )
        summary = summary.unionByName(index_summary, allowMissingColumns=True)
    return summary
