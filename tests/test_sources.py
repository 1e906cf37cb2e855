"""Tests for SQLite and JDBC sources, the scratch directory and the CLI."""

import json
import sqlite3
from contextlib import closing
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from reelsync import cli
from reelsync.session import run_concurrently
from reelsync.sources.scratch import materialize, new_scratch_path, temporary_scratch
from reelsync.sources.sqlite import read_sqlite
from reelsync.sources.storage import exists
from tests.support import uuid_of


def _create_sqlite_db(path, script):
    path.parent.mkdir(exist_ok=True)
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)


def test_sqlite_ranges_cover_every_row_once(spark, tmp_path):
    rowids = [-(2**62), *range(200), 2**62]
    values = ", ".join(f"({rowid})" for rowid in rowids)
    _create_sqlite_db(
        tmp_path / "big ü 100%.db",
        f"""CREATE TABLE sparse (n INTEGER PRIMARY KEY); INSERT INTO sparse VALUES {values};
            CREATE TABLE dense AS SELECT n FROM sparse; CREATE TABLE unwanted AS SELECT 1 AS n;""",
    )
    _create_sqlite_db(
        tmp_path / "other.db",
        """CREATE TABLE dense (n); CREATE TABLE keyed (n PRIMARY KEY, raw, note) WITHOUT ROWID;
           INSERT INTO keyed VALUES (1.5, x'00ff', 'я"');""",
    )
    df = read_sqlite(
        spark, str(tmp_path), ["dense", "sparse", "keyed"], rows_per_range=17
    )
    expected = [
        ("big ü 100%.db", name, {"n": n})
        for name in ("dense", "sparse")
        for n in rowids
    ]
    expected.append(("other.db", "keyed", {"n": 1.5, "raw": "00ff", "note": 'я"'}))
    actual = [(row[0], row[1], json.loads(row.payload)) for row in sorted(df.collect())]
    assert actual == expected
    partition_ids = (
        df.filter("table_name = 'dense'").selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids.count() == 12


def test_read_sqlite_preserves_values_in_wide_table(spark, tmp_path):
    extra_columns = ", ".join(f"{number} AS c{number}" for number in range(200))
    columns = f"""0.1 + 0.2 AS [it's "x"], -9e999 AS low, NULL AS none, '[1]' AS text, {extra_columns}"""
    _create_sqlite_db(tmp_path / "wide.db", f"CREATE TABLE wide AS SELECT {columns};")
    actual = json.loads(read_sqlite(spark, str(tmp_path), ["wide"]).first().payload)
    expected = {
        'it\'s "x"': 0.1 + 0.2,
        "low": float("-inf"),
        "none": None,
        "text": "[1]",
    }
    assert actual == expected | {f"c{number}": number for number in range(200)}


def test_invalid_sqlite_file_raises(spark, tmp_path):
    (tmp_path / "broken.db").write_text("Made up for the test: this is no database.")
    with pytest.raises(PythonException, match="not a database"):
        read_sqlite(spark, str(tmp_path), ["person"]).collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(root.removeprefix("file:") in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_scratch_removes_only_its_own_data(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        (temp_files,) = run_concurrently(
            spark, [lambda: materialize(existing_df).inputFiles()]
        )
    assert temp_files and not any(exists(spark, path) for path in temp_files)
    assert existing_df.count() == 3


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(*arguments):
        cli.main(list(map(str, arguments)))
        return capsys.readouterr().out

    return run


def test_service_builds_documents_from_sqlite_files(
    command, tmp_path, out_dir, written
):
    film_id, person_id = uuid_of(0xA), uuid_of(0xB)
    _create_sqlite_db(
        tmp_path / "source" / "films.db",
        f"""CREATE TABLE film_work AS SELECT '{film_id.upper()}' id, 'Тихие реки' title, 'movie' type;
            CREATE TABLE person_film_work AS
            SELECT '{uuid_of(1)}' id, '{film_id}' film_work_id, '{person_id}' person_id, 'actor' role;""",
    )
    _create_sqlite_db(
        tmp_path / "source" / "people.db",
        f"CREATE TABLE person AS SELECT '{person_id}' id, 'Ann Lee' full_name;",
    )
    command(
        "service",
        "--source",
        tmp_path / "source",
        "--target",
        out_dir,
        "--state",
        out_dir,
    )
    movies = written("movies").select("id", "title", "imdb_rating", "actors")
    assert movies.collect() == [(film_id, "Тихие реки", 0.0, [(person_id, "Ann Lee")])]


def test_new_source_file_does_not_duplicate_quarantined_rows(
    command, tmp_path, out_dir, written
):
    for name in ("b.db", "a.db"):
        _create_sqlite_db(
            tmp_path / "source" / name, "CREATE TABLE person AS SELECT 'no uuid' id;"
        )
        command(
            "service",
            "--source",
            tmp_path / "source",
            "--target",
            out_dir,
            "--state",
            out_dir,
        )
    quarantined = written("quarantine").select("source_file", "row_no").collect()
    assert sorted(quarantined) == [("a.db", 1), ("b.db", 1)]
