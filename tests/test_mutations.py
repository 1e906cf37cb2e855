"""Tests for the outputs and idempotency of merges, deletes and bulk loads."""

import json
import math
from pathlib import Path

from reelsync.model import CATALOGUE_CHANGES, GENRES, MOVIES, PERSONS, TABLES
from reelsync.plans import bulk, changelog, reports
from reelsync.plans.bulk import expected_sql as bulk_sql
from reelsync.plans.reports import expected_sql as reports_sql
from reelsync.plans.sync.expected_sql import FILM_DOCUMENTS
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    read_rows,
    to_records,
    run_sql,
)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, out_dir, written, crash_at):
    with crash_at("film_work"):
        changelog.merge_film_changes(spark, awkward_dir, out_dir)
    assert_same_rows(written("film_work"), read_rows(awkward_dir, "film_work"))
    first_result = changelog.merge_film_changes(spark, awkward_dir, out_dir)
    assert_same_rows(
        changelog.merge_film_changes(spark, awkward_dir, out_dir), first_result
    )


def test_cascade_delete_removes_exactly_the_reported_rows(
    spark, awkward_dir, out_dir, written
):
    deleted_keys = {
        row[:2]
        for row in changelog.cascade_delete(spark, awkward_dir, out_dir).collect()
    }
    for spec in TABLES:
        expected = [
            r
            for r in read_rows(awkward_dir, spec.name)
            if (spec.name, r["id"]) not in deleted_keys
        ]
        assert_same_rows(written(spec.name), expected)
    files = list_data_files(out_dir)
    assert changelog.cascade_delete(spark, awkward_dir, out_dir).isEmpty()
    assert list_data_files(out_dir) == files


def test_compacted_log_keeps_latest_values_per_key(
    spark, awkward_dir, out_dir, written
):
    net_changes = changelog.compact_change_log(spark, awkward_dir, out_dir).filter(
        "net_op <> 'none'"
    )
    changes = {
        row["change_id"]: row for row in read_rows(awkward_dir, CATALOGUE_CHANGES.name)
    }
    expected = [
        changes[row.last_change] | {"op": row.net_op} for row in net_changes.collect()
    ]
    assert_same_rows(written("compacted_changes"), expected)


def test_relinked_films_are_upserted_without_watermarks(
    spark, awkward_dir, out_dir, written
):
    rebuilt = changelog.rebuild_relinked_films(spark, awkward_dir, out_dir)
    assert_same_rows(written("movies"), rebuilt)
    assert [path.name for path in Path(out_dir).iterdir()] == ["movies"]


def test_snapshot_before_first_change_matches_initial_state(
    spark, awkward_dir, out_dir, written
):
    changelog.film_documents_as_of(spark, awkward_dir, out_dir, instant=at(-1))
    assert_same_rows(
        written("movies_as_of_20241231T235900Z"), run_sql(FILM_DOCUMENTS, awkward_dir)
    )


def test_commit_lag_percentiles_are_within_rank_tolerance(spark, sample_dir):
    changes = {
        row["change_id"]: row for row in read_rows(sample_dir, CATALOGUE_CHANGES.name)
    }
    rows = changelog.approx_commit_lag(spark, sample_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 4 * len(TABLES)
    for row in rows:
        lags = sorted(
            (change["committed_at"] - change["modified"]) // (at(0, 1) - at(0))
            for change in changes.values()
            if change["table_name"] == row.table_name
        )
        target_rank = row.percentile / 100 * len(lags)
        assert row.n_changes == len(lags)
        acceptable_lags = [
            lag for rank, lag in enumerate(lags, 1) if abs(rank - target_rank) <= 1
        ]
        assert row.lag_micros in acceptable_lags


def test_person_merge_recovers_after_crash(
    spark, awkward_dir, out_dir, written, crash_at
):
    with crash_at("person"):
        reports.merge_duplicate_persons(spark, awkward_dir, out_dir)
    reports.merge_duplicate_persons(spark, awkward_dir, out_dir)

    actions = to_records(run_sql(reports_sql.MERGE_DUPLICATE_PERSONS, awkward_dir))
    credits = {row["id"]: row for row in read_rows(awkward_dir, "person_film_work")}
    for action in actions:
        credits[action["credit_id"]]["person_id"] = action["new_person_id"]
        if action["action"] == "drop":
            del credits[action["credit_id"]]
    assert_same_rows(written("person_film_work"), list(credits.values()))
    film_ids = {
        action["film_work_id"] for action in actions if action["action"] != "keep"
    }
    assert_same_rows(
        written("films_to_rebuild"), [{"id": film_id} for film_id in film_ids]
    )

    def normalize_names(rows):
        return sorted(" ".join(row["full_name"].lower().split()) for row in rows)

    all_names = normalize_names(read_rows(awkward_dir, "person"))
    assert normalize_names(to_records(written("person"))) == sorted(set(all_names))


def test_bulk_load_is_idempotent_after_crash(
    spark, awkward_dir, out_dir, written, crash_at
):
    with crash_at("handled_actions"):
        bulk.upsert_documents(spark, awkward_dir, out_dir)
    rejected_sql = f"""WITH {bulk_sql.VALIDATED_ACTIONS}
                  SELECT body, refusal FROM judged WHERE refusal IS NOT NULL"""
    for _ in range(2):
        documents = bulk.upsert_documents(spark, awkward_dir, out_dir)
        assert_same_rows(documents, run_sql(bulk_sql.UPSERT_DOCUMENTS, awkward_dir))
        assert_same_rows(
            written("load_report"), run_sql(bulk_sql.LOAD_REPORT, awkward_dir)
        )
        dead_letters = written("dead_letters").select("body", "refusal")
        assert_same_rows(dead_letters, run_sql(rejected_sql, awkward_dir))


def test_bulk_export_round_trips_documents(spark, awkward_dir, out_dir):
    exported = bulk.bulk_action_export(spark, awkward_dir, out_dir).collect()
    for index, table in (
        (MOVIES, "indexed_movies"),
        (GENRES, "genre"),
        (PERSONS, "person"),
    ):
        expected = {}
        for row in read_rows(awkward_dir, table):
            if not math.isfinite(row.get("imdb_rating") or 0):
                row["imdb_rating"] = None
            action = f'{{"index":{{"_index":"{index.name}","_id":"{row["id"]}"}}}}'
            expected[action] = {column: row[column] for column in index.columns}
        pairs = []
        for path in Path(out_dir).glob(f"bulk_export/*/index_name={index.name}/part-*"):
            *lines, trailing_text = path.read_text().split("\n")
            assert trailing_text == ""
            pairs += zip(lines[::2], lines[1::2], strict=True)
        assert sorted(pairs) == sorted(
            row[2:] for row in exported if row.index_name == index.name
        )
        assert {action: json.loads(source) for action, source in pairs} == expected
