"""A merge-on-read Parquet table that supports append, upsert and replace.

Plain Parquet cannot be updated in place, so every write goes to a new numbered subfolder and is
committed once Spark adds the ``_SUCCESS`` marker. Failed writes are invisible to readers, the cost
of an upsert is proportional to the rows it writes, and no file is ever overwritten or deleted.
Concurrent writers are not supported.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import TableSchema
from reelsync.operators.groups import last_per_key, union_all
from reelsync.session import create_literal_df
from reelsync.sources import storage
from reelsync.sources.scratch import materialize, resolve_output_folder

# When a read would merge more commits than this, the latest ones are compacted into one.
MAX_LIVE_WRITES = 16
_METADATA_FILE = "_table.json"
# Commit kinds that only insert rows.
_INSERT_ONLY_KINDS = ("snapshot", "append")


class _Commit(NamedTuple):
    """A commit folder named ``last-kind[.first][-tag]``, covering writes ``first`` to ``last``."""

    path: str
    kind: str
    first: int = 0
    last: int = 0
    tag: str = ""


def _anti_join_with_bitmap(scan: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a file ``scan`` that do not match any of ``keys``.

    Only the key columns are joined. Matches are stored in a per-file bitmap with one bit per row,
    which stays small enough to broadcast even when the keys are far too large.
    """
    indexed = scan.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.row_index DIV 64 AS _word",
        "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
    )
    matches = indexed.join(keys, keys.columns, "left_semi").groupBy("_file", "_word")
    bitmap = materialize(matches.agg(F.expr("bit_or(_bit) AS _bits")))
    return indexed.join(bitmap, ["_file", "_word"], "left").filter(
        "nvl(_bits & _bit, 0) = 0"
    )


class Table:
    """A table stored at ``folder/<schema.name>``, created if it does not exist.

    A new table starts empty, or with the rows at the Parquet path ``seed``, which are referenced
    rather than copied. A write may include an idempotency ``tag``, such as a streaming batch ID;
    replaying the latest tagged write is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: TableSchema,
        seed: str | None = None,
    ):
        self.spark = spark
        self.layout = schema
        self.path = f"{folder}/{schema.name}"
        metadata_path = f"{self.path}/{_METADATA_FILE}"
        if storage.exists(spark, metadata_path):
            metadata = json.loads(storage.read_text_file(spark, metadata_path))
        else:
            seed = seed and storage.qualify_path(spark, seed)
            metadata = {
                "columns": dict(schema.columns),
                "key": schema.key,
                "seed": seed,
            }
            storage.write_text_atomically(spark, metadata_path, json.dumps(metadata))
        if metadata["columns"] != schema.columns:
            raise ValueError(
                f"{self.path} exists with another schema: {metadata['columns']}"
            )
        self._seed = [_Commit(metadata["seed"], "snapshot")] if metadata["seed"] else []

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame.

        ``matching`` filters the result to the given values of one or more key columns. The filter
        is applied before deltas are merged, so a small ``matching`` avoids shuffling the table.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if matching is None:
                return rows
            return rows.join(matching.distinct(), matching.columns, "left_semi")

        base_commits, delta_commits = self._added_and_edits()
        parts = [filter_by_keys(self._scan(base_commits))]
        if delta_commits:
            changes = self._newest_edits(delta_commits, filter_by_keys)
            unchanged = parts[0].join(changes, list(self.layout.key), "left_anti")
            parts = [unchanged, changes.filter("_deleted IS NOT TRUE")]
        return union_all(part.selectExpr(*self.layout.columns) for part in parts)

    def read_in_place(self) -> DataFrame:
        """Return the same rows as :meth:`read`, optimized for wide tables with many updates.

        Avoids shuffling the base rows to merge the deltas. The trade-off is that it eagerly runs a
        job over the keys, and the result depends on scratch data.
        """
        base_commits, delta_commits = self._added_and_edits()
        if not (base_commits and delta_commits):
            return self.read()
        unchanged = _anti_join_with_bitmap(
            self._scan(base_commits), self._scan(delta_commits).select(*self.layout.key)
        )
        parts = [
            unchanged,
            self._newest_edits(delta_commits).filter("_deleted IS NOT TRUE"),
        ]
        return union_all(part.selectExpr(*self.layout.columns) for part in parts)

    def versions(self) -> DataFrame:
        """Scan the table without a shuffle. The result may include superseded or deleted rows."""
        return self._scan(self._live_writes())

    def is_new(self) -> bool:
        """Return whether the table has neither a seed nor a committed write."""
        return not (self._seed or self._live_writes())

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Replace the table contents with ``rows``, superseding the seed and earlier commits."""
        self._write("snapshot", rows.selectExpr(*self.layout.columns), tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows``. Their keys must not already exist in the table."""
        self._write("append", rows.selectExpr(*self.layout.columns), tag)

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert the ``rows`` whose keys do not exist yet. Skips the write if all keys exist."""
        if not self.is_new():
            key_cols = list(self.layout.key)
            rows = rows.join(
                self.read(matching=rows.selectExpr(*key_cols)), key_cols, "left_anti"
            )
            if rows.isEmpty():
                return
        self.append(rows)

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Upsert complete ``rows`` and delete the ``deleted`` keys in a single commit.

        Each key may appear at most once across both inputs.
        """
        if self.is_new():
            self.replace(rows, tag)
            return
        changes = rows.selectExpr(*self.layout.columns, "false AS _deleted")
        if deleted is not None:
            tombstones = deleted.selectExpr(*self.layout.key, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write("upsert", changes, tag)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.upsert(self._scan([]), deleted=keys)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, preserving the latest tag."""
        tags = [commit.tag for commit in self._live_writes() if commit.tag]
        self._save(self.read(), "snapshot", *tags[-1:])

    def _added_and_edits(self) -> tuple[list[_Commit], list[_Commit]]:
        """Split the live commits into base (before the first upsert) and delta (the rest)."""
        commits = self._live_writes()
        base_commits = []
        while commits and commits[0].kind in _INSERT_ONLY_KINDS:
            base_commits.append(commits.pop(0))
        return base_commits, commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_literal_df(self.spark, [], self.layout.ddl)
        return self.spark.read.schema(self.layout.ddl).parquet(
            *(commit.path for commit in commits)
        )

    def _newest_edits(
        self,
        commits: list[_Commit],
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.layout.ddl}, _deleted boolean")
        if len(commits) == 1:
            return row_filter(reader.parquet(commits[0].path))
        changes = union_all(
            reader.parquet(commit.path).selectExpr("*", f"{commit_index} AS _number")
            for commit_index, commit in enumerate(commits)
        )
        return last_per_key(row_filter(changes), self.layout.key, "_number").drop(
            "_number"
        )

    def _live_writes(self) -> list[_Commit]:
        """Return the latest snapshot and the later commits not superseded by compaction."""
        live_commits = []
        for name in reversed(storage.list_numbered_folders(self.spark, self.path)):
            last, label, *tag = name.split("-", 2)
            kind, _, first = label.partition(".")
            commit = _Commit(
                f"{self.path}/{name}", kind, int(first or last), int(last), *tag
            )
            was_compacted = live_commits and commit.last >= live_commits[0].first
            if not was_compacted and storage.exists(
                self.spark, f"{commit.path}/_SUCCESS"
            ):
                live_commits.insert(0, commit)
                if commit.kind == "snapshot":
                    return live_commits
        return self._seed + live_commits

    def _write(self, kind: str, rows: DataFrame, tag: str) -> None:
        live_commits = self._live_writes()
        if tag and any(commit.tag == tag for commit in live_commits):
            return
        if kind != "snapshot" and len(live_commits) >= MAX_LIVE_WRITES:
            self._fold([commit for commit in live_commits if commit.kind != "snapshot"])
        self._save(rows, kind, tag)

    def _fold(self, commits: list[_Commit]) -> None:
        """Compact the most recent commits into one.

        Compaction starts at the oldest commit that covers no more writes than all later commits
        combined. Each rewrite moves a row into a commit covering twice as many writes, so write
        amplification is logarithmic in the total number of writes.
        """
        latest = commits[-1].last
        while (
            len(commits) > 2
            and commits[0].last - commits[0].first >= latest - commits[0].last
        ):
            commits = commits[1:]
        if all(commit.kind in _INSERT_ONLY_KINDS for commit in commits):
            self._save(self._scan(commits), f"append.{commits[0].first}")
        else:
            self._save(self._newest_edits(commits), f"upsert.{commits[0].first}")

    def _save(self, rows: DataFrame, kind: str, tag: str = "") -> None:
        label = f"{kind}-{tag}" if tag else kind
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        # Use zstd because Snappy, the default, barely compresses random IDs.
        writer.parquet(
            f"{storage.next_numbered_folder(self.spark, self.path)}-{label}",
            compression="zstd",
        )


def open_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Open an existing table in ``folder`` using its stored schema."""
    metadata = json.loads(
        storage.read_text_file(spark, f"{folder}/{name}/{_METADATA_FILE}")
    )
    schema = TableSchema(
        name=name, columns=metadata["columns"], key=tuple(metadata["key"])
    )
    return Table(spark, folder, schema)


def publish(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Replace the contents of table ``name`` with ``rows`` and return the written rows."""
    spark = rows.sparkSession
    schema = TableSchema(name=name, columns=dict(rows.dtypes), key=())
    table = Table(spark, resolve_output_folder(spark, out_dir), schema)
    table.replace(rows)
    return table.read()
