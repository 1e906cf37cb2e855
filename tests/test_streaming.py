"""Streaming results are independent of batch boundaries, restarts, crashes and replays."""

import json
import os
from pathlib import Path

import pytest

from reelsync import streaming
from reelsync.model import BULK_ACTIONS, CATALOGUE_CHANGES, LEGACY_ROWS
from reelsync.plans import bulk, sync
from reelsync.plans.bulk.expected_sql import VALIDATED_ACTIONS, UPSERT_DOCUMENTS
from reelsync.plans.changelog.expected_sql import tables_after_changes_sql
from reelsync.streaming import expected_sql
from reelsync.streaming.runner import TriggerConfig
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    to_records,
    run_sql,
    write_dataset,
    write_rows,
)


def _build_flat_documents_sql(condition):
    with_clause = f"WITH {tables_after_changes_sql(condition)}"
    return {
        "persons": f"{with_clause} FROM new_person WHERE full_name IS NOT NULL",
        "genres": f"{with_clause} FROM new_genre WHERE name IS NOT NULL",
    }


# Job name -> (input schema, last table written per batch, expected SQL for its other tables).
STREAMS = {
    "continuous_sync": (
        CATALOGUE_CHANGES,
        "applied_changes",
        _build_flat_documents_sql("op <> 'delete'"),
    ),
    "stream_sync_with_deletes": (
        CATALOGUE_CHANGES,
        "applied_changes",
        _build_flat_documents_sql("true"),
    ),
    "stream_term_table": (CATALOGUE_CHANGES, "applied_changes", {}),
    "stream_change_rates": (CATALOGUE_CHANGES, "change_rates", {}),
    "stream_edit_bursts": (CATALOGUE_CHANGES, "edit_bursts", {}),
    "stream_bulk_load": (
        BULK_ACTIONS,
        "failing_documents",
        {
            "document_bodies": UPSERT_DOCUMENTS,
            "movies": f"""SELECT doc_id AS id, body ->> 'title' AS title FROM ({UPSERT_DOCUMENTS})
                          WHERE index_name = 'movies'""",
            "dead_letters": f"""WITH {VALIDATED_ACTIONS}
                                SELECT action_no, refusal FROM judged WHERE refusal IS NOT NULL""",
        },
    ),
    "stream_insert_if_absent": (
        LEGACY_ROWS,
        "person",
        {
            "person": f"""SELECT id, full_name FROM person UNION ALL
                          SELECT id, full_name FROM ({expected_sql.STREAM_INSERT_IF_ABSENT})"""
        },
    ),
}


def _append_input_file(data_dir, schema, file_number, rows):
    """Add a file to an input table. The stream reads files in order of modification time."""
    path = f"{data_dir}/{schema.name}.parquet/{file_number}.parquet"
    write_rows(path, schema, rows)
    os.utime(path, (at(file_number).timestamp(),) * 2)


def _delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash between writing and committing."""
    last_commit = max(Path(out_dir).glob("state/*/checkpoint/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_and_replay(
    spark, tmp_path, out_dir, written, crash_at, name
):
    schema, last_table, other_tables = STREAMS[name]
    tables = generate_edge_case_tables()
    rows = tables.pop(schema.name)
    batch_size = len(rows) // 3
    data_dir = write_dataset(tmp_path, **tables)

    def run_stream():
        return getattr(streaming, name)(
            spark, data_dir, out_dir, TriggerConfig(files_per_batch=1)
        )

    _append_input_file(data_dir, schema, 0, rows[:batch_size])
    run_stream()
    _append_input_file(data_dir, schema, 1, rows[batch_size : 2 * batch_size])
    _append_input_file(data_dir, schema, 2, rows[2 * batch_size :])
    with crash_at(last_table):
        run_stream()
    expected = run_sql(getattr(expected_sql, name.upper()), data_dir)
    assert_same_rows(run_stream(), expected)
    _delete_last_commit(out_dir)
    assert_same_rows(run_stream(), expected)
    for table, sql in other_tables.items():
        expected = run_sql(sql, data_dir)
        assert_same_rows(written(table).select(*expected.column_names), expected)


def _make_change_row(change_id, table_name, op, row_id, minute=0, micros=0, **values):
    timestamps = {"modified": at(minute), "committed_at": at(minute, micros)}
    keys = {
        "change_id": change_id,
        "table_name": table_name,
        "op": op,
        "row_id": row_id,
    }
    return keys | timestamps | values


def test_reassigned_credit_rebuilds_only_affected_films(spark, tmp_path, out_dir):
    credit = {"person_id": "p", "role": "director"}
    data_dir = write_dataset(
        tmp_path,
        film_work=[
            {"id": film, "title": film} for film in ("from", "to", "other", "gone")
        ],
        person=[{"id": "p", "full_name": "Ann Lee"}],
        person_film_work=[{"id": "c", "film_work_id": "from", **credit}],
    )
    _append_input_file(
        data_dir,
        CATALOGUE_CHANGES,
        0,
        [_make_change_row(5, "film_work", "delete", "gone")],
    )
    streaming.stream_sync_with_deletes(spark, data_dir, out_dir)
    files_before = set(list_data_files(f"{out_dir}/movies"))

    late_update = _make_change_row(4, "film_work", "update", "gone", title="Revived")
    credit_update = _make_change_row(
        6, "person_film_work", "update", "c", film_work_id="to", **credit
    )
    _append_input_file(data_dir, CATALOGUE_CHANGES, 1, [late_update, credit_update])
    movies_df = streaming.stream_sync_with_deletes(spark, data_dir, out_dir)

    directors = dict(movies_df.select("id", "director").collect())
    assert directors == {"from": [], "to": ["Ann Lee"], "other": []}
    rewritten_df = spark.read.parquet(
        *map(str, set(list_data_files(f"{out_dir}/movies")) - files_before)
    )
    assert sorted(row.id for row in rewritten_df.collect()) == ["from", "to"]


def test_late_change_merges_two_bursts(spark, tmp_path, out_dir):
    def compute_bursts():
        rows = to_records(streaming.stream_edit_bursts(spark, data_dir, out_dir))
        return sorted((row["first_commit"], row["n_changes"]) for row in rows)

    def make_update(change_id, *time_parts):
        return _make_change_row(change_id, "person", "update", "p", *time_parts)

    data_dir = write_dataset(tmp_path)
    _append_input_file(
        data_dir,
        CATALOGUE_CHANGES,
        0,
        [make_update(1, 0), make_update(3, 60), make_update(4, 90, 1)],
    )
    assert compute_bursts() == [(at(0), 1), (at(60), 1), (at(90, 1), 1)]
    _append_input_file(
        data_dir, CATALOGUE_CHANGES, 1, [make_update(2, 30), make_update(1, 0)]
    )
    assert compute_bursts() == [(at(0), 3), (at(90, 1), 1)]


def test_jobs_share_document_tables_in_same_output_dir(
    spark, small_dir, out_dir, written
):
    sync.create_document_tables(spark, small_dir, out_dir)
    expected_synced = run_sql(expected_sql.CONTINUOUS_SYNC, small_dir)
    assert_same_rows(
        streaming.continuous_sync(spark, small_dir, out_dir), expected_synced
    )

    upserted_df = bulk.upsert_documents(spark, small_dir, out_dir)
    assert_same_rows(upserted_df, run_sql(UPSERT_DOCUMENTS, small_dir))
    upserted_movies = upserted_df.filter("index_name = 'movies'").collect()
    titles = {row["id"]: row["title"] for row in to_records(expected_synced)}
    titles |= {row.doc_id: json.loads(row.body).get("title") for row in upserted_movies}
    assert sorted(written("movies").select("id", "title").collect()) == sorted(
        titles.items()
    )
