"""Apply the change log to the stored tables and their documents."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import (
    CATALOGUE_CHANGES,
    ENTITY_TABLES,
    FILM_WORK,
    LINK_TABLES,
    MOVIES,
)
from reelsync.operators.changes import find_films_with_changed_links
from reelsync.operators.constraints import with_cascade_cause
from reelsync.operators.documents import build_documents
from reelsync.operators.groups import union_all
from reelsync.operators.mutations import (
    apply_changes,
    get_table_changes,
    get_latest_changes,
    get_final_row_states,
)
from reelsync.operators.rebuild import rebuild_films
from reelsync.plans.sync.documents import open_index
from reelsync.session import run_concurrently
from reelsync.sources.catalogue import open_store, read_catalogue, read_store
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import publish

DEFAULT_RECOVERY_POINT = datetime(2025, 1, 4, tzinfo=UTC)


def merge_film_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the logged film inserts, updates and deletes into ``film_work``, and return it.

    The merge is a single atomic write, so a failure leaves the table unchanged. Replaying the same
    log is idempotent.
    """
    film_table = open_store(
        spark, resolve_output_folder(spark, out_dir), data_dir, [FILM_WORK]
    )[FILM_WORK.name]
    changes = read_input(spark, data_dir, CATALOGUE_CHANGES)
    final_states = get_final_row_states(film_table.read(), changes, FILM_WORK)
    deletes = get_latest_changes(changes, FILM_WORK).filter("op = 'delete'")
    film_table.upsert(final_states.filter("op <> 'delete'"), deletes)
    return film_table.read()


def stamp_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final audit timestamps of each film, person and genre upserted by the log."""
    changes = read_input(spark, data_dir, CATALOGUE_CHANGES)
    return union_all(
        get_final_row_states(read_input(spark, data_dir, spec), changes, spec)
        .filter("op <> 'delete'")
        .selectExpr(f"'{spec.name}' AS table_name", "id", "created", "modified")
        for spec in ENTITY_TABLES
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the logged deletes of films, persons and genres, cascading to the link tables.

    Returns the deleted rows; ``cause`` is ``direct`` or the table of the deleted parent. Links are
    deleted before their parents, so an interrupted run leaves no orphaned links.
    """
    store = open_store(spark, resolve_output_folder(spark, out_dir), seed_dir=data_dir)
    catalogue = read_store(store)
    deletes = read_input(spark, data_dir, CATALOGUE_CHANGES).filter("op = 'delete'")
    parent_deletes = {
        spec.name: catalogue[spec.name]
        .join(
            get_table_changes(deletes, spec).selectExpr("id").distinct(),
            "id",
            "left_semi",
        )
        .selectExpr("id", "'direct' AS cause")
        for spec in ENTITY_TABLES
    }
    link_deletes = {
        spec.name: with_cascade_cause(
            catalogue[spec.name], spec, parent_deletes
        ).filter("cause IS NOT NULL")
        for spec in LINK_TABLES
    }
    deleted_rows = materialize(
        union_all(
            df.selectExpr(f"'{name}' AS table_name", "id", "cause")
            for name, df in (parent_deletes | link_deletes).items()
        )
    )
    affected_tables = {
        name for (name,) in deleted_rows.select("table_name").distinct().collect()
    }
    for table_group in (link_deletes, parent_deletes):
        delete_tasks = [
            partial(
                store[name].delete, deleted_rows.filter(F.col("table_name") == name)
            )
            for name in affected_tables.intersection(table_group)
        ]
        run_concurrently(spark, delete_tasks)
    return deleted_rows


def rebuild_relinked_films(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the films whose credits or genre links changed, and upsert them into ``movies``.

    An incremental sync on modified time misses these changes. If a link moved to another film, both
    films are rebuilt. The sync watermarks are not updated.
    """
    catalogue = read_catalogue(spark, data_dir)
    changes = read_input(spark, data_dir, CATALOGUE_CHANGES)
    affected_films = union_all(
        find_films_with_changed_links(
            catalogue[spec.name], get_latest_changes(changes, spec)
        )
        for spec in LINK_TABLES
    )
    documents = materialize(
        rebuild_films(catalogue, affected_films, changes, LINK_TABLES)
    )
    open_index(spark, resolve_output_folder(spark, out_dir), MOVIES).upsert(documents)
    return documents


def film_documents_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instant: datetime = DEFAULT_RECOVERY_POINT,
) -> DataFrame:
    """Rebuild all film documents as of ``instant``, for point-in-time recovery after a bad edit.

    Applies the changes committed at or before ``instant``. The documents are written to a separate
    table, ``movies_as_of_<instant>``.
    """
    changes = read_input(spark, data_dir, CATALOGUE_CHANGES)
    committed_changes = changes.filter(F.col("committed_at") <= instant)
    documents = build_documents(
        apply_changes(read_catalogue(spark, data_dir), committed_changes), MOVIES
    )
    return publish(
        documents, out_dir, f"movies_as_of_{instant.astimezone(UTC):%Y%m%dT%H%M%SZ}"
    )
