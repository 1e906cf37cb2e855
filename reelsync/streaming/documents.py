"""Incrementally update the three document tables from the change stream."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import (
    CATALOGUE_CHANGES,
    ENTITY_TABLES,
    FILM_WORK,
    INDEXES,
    LINK_TABLES,
    MOVIES,
    TABLES,
    IndexSpec,
    TableSpec,
)
from reelsync.operators.changes import (
    LINK_TO_FILMS,
    map_to_film_ids,
    find_films_with_changed_links,
)
from reelsync.operators.documents import Catalogue, build_documents
from reelsync.operators.groups import union_all
from reelsync.operators.mutations import get_table_changes
from reelsync.operators.rebuild import rebuild_films
from reelsync.operators.sieve import Sieve
from reelsync.operators.validation import filter_by_tables
from reelsync.plans.sync.documents import open_indexes
from reelsync.session import run_concurrently
from reelsync.sources import storage
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.scratch import resolve_output_folder
from reelsync.streaming.applied import AppliedChanges
from reelsync.streaming.runner import AVAILABLE_NOW, TriggerConfig


class DocumentUpdater:
    """Applies change batches for the tables in ``specs`` on top of a ``snapshot``.

    Documents depend only on the snapshot and the latest change per row, so changes may arrive out
    of order. Replays are idempotent: a batch rewrites the same documents if its changes have not
    been recorded yet, and is a no-op otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot: Catalogue,
        folder: str,
        state: str,
        specs: Sequence[TableSpec] = TABLES,
    ):
        self.spark = spark
        self.snapshot = snapshot
        self.specs = specs
        self.indexes = open_indexes(spark, folder)
        self.applied = AppliedChanges(spark, state)
        self._loaded_note = f"{state}/full_load_done"

    def load_once(self) -> None:
        """Run the initial full load of the document tables from the snapshot, unless already done.

        Data written by other jobs is replaced, since it may be stale or incomplete.
        """
        if storage.exists(self.spark, self._loaded_note):
            return
        load_tasks = [
            partial(
                self.indexes[index.name].replace, build_documents(self.snapshot, index)
            )
            for index in INDEXES
        ]
        run_concurrently(self.spark, load_tasks)
        storage.write_text_atomically(self.spark, self._loaded_note, "")

    def apply(self, changes: DataFrame) -> None:
        """Rebuild or delete only the documents affected by ``changes``."""
        new_changes = self.applied.news_in(filter_by_tables(changes, self.specs))
        table_names = {
            name
            for (name,) in new_changes.selectExpr("table_name").distinct().collect()
        }
        changed_specs = [spec for spec in self.specs if spec.name in table_names]
        if not changed_specs:
            return
        write_tasks = [partial(self._update_movies, new_changes, changed_specs)] + [
            partial(self._update_flat, index, get_table_changes(new_changes, spec))
            for index in INDEXES
            for spec in changed_specs
            if index is not MOVIES and index.source == spec.name
        ]
        run_concurrently(self.spark, write_tasks)
        self.applied.record(new_changes)

    def _update_movies(
        self, new_changes: DataFrame, changed_specs: Sequence[TableSpec]
    ) -> None:
        applied = self.applied.log()
        # Keep superseded links: removing them would shuffle the link tables, and at worst they
        # cause a redundant rebuild of an unchanged film.
        links = {
            spec.name: union_all(
                rows.selectExpr(*spec.field_names)
                for rows in (self.snapshot[spec.name], get_table_changes(applied, spec))
            )
            for spec in LINK_TABLES
        }

        def find_affected_films(spec: TableSpec) -> DataFrame:
            table_changes = get_table_changes(new_changes, spec)
            if spec.name in links:
                return find_films_with_changed_links(links[spec.name], table_changes)
            candidate_links = {}
            if spec.name in LINK_TO_FILMS:
                table, column = LINK_TO_FILMS[spec.name]
                candidate_links[table] = Sieve(table_changes).candidates(
                    links[table], column
                )
            return map_to_film_ids(
                candidate_links, spec.name, table_changes.selectExpr("id")
            )

        affected = union_all(map(find_affected_films, changed_specs))
        rebuilt = rebuild_films(
            self.snapshot, affected, applied.unionByName(new_changes), self.specs
        )
        deleted = get_table_changes(new_changes, FILM_WORK).filter("op = 'delete'")
        self.indexes[MOVIES.name].upsert(rebuilt, deleted)

    def _update_flat(self, index: IndexSpec, new_changes: DataFrame) -> None:
        documents = build_documents(
            {index.source: new_changes.filter("op <> 'delete'")}, index
        )
        self.indexes[index.name].upsert(
            documents, new_changes.join(documents, "id", "left_anti")
        )


def _run_document_stream(
    changes: DataFrame,
    data_dir: str,
    out_dir: str | None,
    specs: Sequence[TableSpec],
    trigger: TriggerConfig,
) -> DataFrame:
    spark = changes.sparkSession
    folder = resolve_output_folder(spark, out_dir)
    state_dir = f"{folder}/state/documents"
    updater = DocumentUpdater(
        spark, read_catalogue(spark, data_dir), folder, state_dir, specs
    )
    updater.load_once()
    trigger.run(
        changes, lambda batch, _: updater.apply(batch), f"{state_dir}/checkpoint"
    )
    return updater.indexes[MOVIES.name].read_in_place()


def continuous_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sync film, person and genre inserts and updates to the documents, and return ``movies``.

    Like the sync based on modification time, this ignores deletes and link table changes.
    """
    upserts = trigger.read(spark, data_dir, CATALOGUE_CHANGES).filter(
        "op IN ('insert', 'update')"
    )
    return _run_document_stream(
        filter_by_tables(upserts, ENTITY_TABLES),
        data_dir,
        out_dir,
        ENTITY_TABLES,
        trigger,
    )


def stream_sync_with_deletes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sync all changes so that the documents match a full rebuild, and return ``movies``."""
    changes = trigger.read(spark, data_dir, CATALOGUE_CHANGES)
    return _run_document_stream(changes, data_dir, out_dir, TABLES, trigger)
