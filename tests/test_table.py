"""Tests for the writable Parquet table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from reelsync.model import TableSchema
from reelsync.session import create_literal_df
from reelsync.sources.table import MAX_LIVE_WRITES, Table
from tests.support import list_data_files, get_executed_plan, write_rows

NOTES_LAYOUT = TableSchema(name="notes", columns={"id": "string", "note": "string"})


@pytest.fixture
def notes(spark):
    return lambda **rows: create_literal_df(spark, rows.items(), NOTES_LAYOUT.ddl)


@pytest.fixture
def table(spark, tmp_path, out_dir):
    seed_path = f"{tmp_path}/seed.parquet"
    write_rows(
        seed_path,
        NOTES_LAYOUT,
        [{"id": "a", "note": "seed"}, {"id": "b", "note": "seed"}],
    )
    return Table(spark, out_dir, NOTES_LAYOUT, seed_path)


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_new_table_is_empty_with_declared_schema(spark, out_dir):
    table = Table(spark, out_dir, NOTES_LAYOUT)
    assert table.is_new() and content(table) == []
    assert dict(table.read().dtypes) == NOTES_LAYOUT.columns


def test_writes_apply_in_order_and_persist_across_instances(
    spark, out_dir, table, notes
):
    table.append(notes(c="appended"))
    table.upsert(notes(a=None, d="new"), deleted=notes(b="", unknown=""))
    table.delete(notes(d=""))
    table.append(notes(b="back"))
    assert content(Table(spark, out_dir, NOTES_LAYOUT)) == [
        ("a", None),
        ("b", "back"),
        ("c", "appended"),
    ]
    table.replace(notes(z="only"))
    assert content(table) == [("z", "only")]


def test_read_filters_by_keys(table, notes):
    table.upsert(notes(c="new", d="new"), deleted=notes(b=""))
    keys_df = notes(a="", b="", c="", unknown="").select("id")
    assert sorted(table.read(keys_df.union(keys_df)).collect()) == [
        ("a", "seed"),
        ("c", "new"),
    ]


def test_read_returns_snapshot(table, notes):
    snapshot_df = table.read()
    table.upsert(notes(a="later"))
    assert {row.note for row in snapshot_df.collect()} == {"seed"}


def test_failed_write_is_not_committed(table, notes):
    failing_df = table.read().selectExpr(
        "id", "if(id = 'a', note, raise_error('no')) AS note"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    table.append(notes(c="next"))
    assert content(table) == [("a", "seed"), ("b", "seed"), ("c", "next")]


def test_tagged_write_is_idempotent(table, notes):
    for _ in range(2):
        table.append(notes(c="once"), tag="batch-0")
    table.compact()
    table.append(notes(c="once"), tag="batch-0")
    assert content(table) == [("a", "seed"), ("b", "seed"), ("c", "once")]
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_insert_absent_never_changes_existing_rows(table, notes, out_dir):
    table.insert_absent(notes(a="ignored", c="new"))
    files_before = list_data_files(out_dir)
    table.insert_absent(notes(c="again"))
    assert content(table) == [("a", "seed"), ("b", "seed"), ("c", "new")]
    assert list_data_files(out_dir) == files_before


def test_auto_compaction_does_not_rewrite_seed(table, notes):
    table.append(notes(c="appended"))
    table.delete(notes(b=""))
    for i in range(MAX_LIVE_WRITES):
        table.upsert(notes(d=str(i)))
    assert content(table) == [
        ("a", "seed"),
        ("c", "appended"),
        ("d", str(MAX_LIVE_WRITES - 1)),
    ]
    files = table.read().inputFiles()
    assert len({path.rpartition("/")[0] for path in files}) == 5
    assert any(path.endswith("seed.parquet") for path in files)


def test_compacted_appends_are_read_without_shuffle(table, notes):
    for i in range(MAX_LIVE_WRITES + 1):
        table.append(notes(**{f"n{i}": ""}))
    assert len(set(content(table))) == table.read().count() == 2 + MAX_LIVE_WRITES + 1
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4
    assert "Exchange" not in get_executed_plan(table.read())


def test_schema_mismatch_is_rejected(spark, out_dir, table):
    with pytest.raises(ValueError, match="another schema"):
        Table(
            spark,
            out_dir,
            TableSchema(name=table.layout.name, columns={"id": "bigint"}),
        )


def test_compaction_limits_write_amplification(table, notes, out_dir, monkeypatch):
    monkeypatch.setattr("reelsync.sources.table.MAX_LIVE_WRITES", 6)
    for i in range(20):
        table.upsert(notes(**{f"n{i}": "new", "a": str(i)}))
    assert len(content(table)) == 22 and content(table)[0] == ("a", "19")
    copies_per_key = Counter(
        key
        for path in list_data_files(out_dir)
        for key in pq.read_table(path)["id"].to_pylist()
    )
    n_compactions = copies_per_key.pop("a") - 20
    assert max(copies_per_key.values()) - 1 == 2 < n_compactions
