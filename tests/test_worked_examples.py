"""Tests on small catalogues with hand-computed results. The malformed JSON is synthetic."""

import json
from datetime import timedelta

import pytest

from reelsync.plans import bulk, changelog, migration, search, sync, text
from reelsync.sources.marks import WatermarkLog
from tests.support import assert_same_rows, at, list_data_files, uuid_of, write_dataset

A, B, C, D = map(uuid_of, (0xA, 0xB, 0xC, 0xD))
STOP_WORDS = [{"word": "the", "lang": "en"}, {"word": "и", "lang": "ru"}]


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def source(*rows):
    return [
        {
            "row_no": row_no,
            "source_file": "a.db",
            "table_name": table_name,
            "payload": payload,
        }
        for row_no, (table_name, fields) in enumerate(rows, 1)
        for payload in [fields if isinstance(fields, str) else json.dumps(fields)]
    ]


@pytest.fixture
def data(tmp_path):
    return lambda **tables: write_dataset(tmp_path / "in", **tables)


def test_lookback_recovers_only_late_commits_within_window(
    spark, data, out_dir, written
):
    data_dir = data(
        film_work=table(
            "id title modified", ("seen", "S", at(100)), ("old", "O", at(90))
        ),
        catalogue_changes=table(
            "change_id table_name op row_id title modified committed_at",
            (1, "film_work", "insert", "late", "L", at(91), at(201)),
            (2, "film_work", "insert", "too late", "T", at(90), at(201)),
            (3, "film_work", "insert", "new", "N", at(101), at(202)),
            (4, "film_work", "delete", "new", None, at(300), at(300)),
        ),
    )
    expected = table(
        "feed old_mark n_new n_recovered n_reread n_missed new_mark",
        ("film_work_modified", at(100), 1, 1, 1, 1, at(101)),
    )
    for _ in range(2):
        report_df = sync.sync_with_lookback(
            spark, data_dir, out_dir, timedelta(minutes=10), at(200)
        )
        assert_same_rows(report_df.dropna(), expected)
        assert sorted(row.id for row in written("movies").collect()) == [
            "late",
            "new",
            "seen",
        ]
        assert WatermarkLog(spark, out_dir).read()["film_work_modified"] == at(101)


def test_text_term_table_counts_term_frequencies(spark, data):
    data_dir = data(
        film_work=table(
            "id title description", ("f", "The Dogs, the DOG", "Книги и книга")
        ),
        person=table("id full_name", ("p", "Running")),
        genre=table("id name description", ("x", "Ponies", "")),
        person_film_work=table(
            "id person_id film_work_id role", ("1", "p", "f", "actor")
        ),
        stop_words=STOP_WORDS,
    )
    expected = table(
        "index_name field term doc_id tf",
        ("movies", "title", "dog", "f", 2),
        ("movies", "description", "книг", "f", 2),
        ("movies", "actors_names", "run", "f", 1),
        ("movies", "actors.name", "run", "f", 1),
        ("persons", "full_name", "run", "p", 1),
        ("genres", "name", "poni", "x", 1),
    )
    assert_same_rows(text.text_term_table(spark, data_dir), expected)


def test_term_search_matches_and_relevance_scores(spark, data, out_dir, written):
    data_dir = data(
        film_work=table(
            "id title description rating",
            ("f", "dog dog cat", None, 5.0),
            ("g", "the dog", "cats", 8.0),
            ("h", "red fox", "", None),
        ),
        search_requests=table(
            "request_id kind query_text min_rating",
            (1, "words", "Cat dogs DOG", None),
            (2, "words", "dog", 8.0),
            (3, "words", "the", None),
        ),
        stop_words=STOP_WORDS,
    )
    expected_matches = table(
        "request_id film_id title_terms", (1, "f", 2), (1, "g", 1), (2, "g", 1)
    )
    assert_same_rows(search.search_all_terms(spark, data_dir), expected_matches)

    # Titles: N = 3, mean length 2, idf(dog) = ln 1.6, idf(cat) = ln(8/3). Descriptions: ln(4/3).
    expected = table(
        "request_id rank film_id score",
        (1, 1, "f", 1.3809),
        (1, 2, "g", 0.8785),
        (2, 1, "g", 0.5909),
        (2, 2, "f", 0.5666),
    )
    index_dfs = text.positional_term_table(spark, data_dir, out_dir), written(
        "film_field_lengths"
    )
    for ranked_df in (
        search.search_ranked(spark, data_dir, *args) for args in ((), index_dfs)
    ):
        assert_same_rows(
            ranked_df.selectExpr("* EXCEPT (score)", "round(score, 4) score"), expected
        )


def test_migration_key_checks_and_insert_timestamps(spark, data):
    credit = {"id": A, "film_work_id": D, "person_id": C, "role": "actor"}
    data_dir = data(
        person=table("id full_name", (A, "Ann")),
        legacy_rows=source(
            ("person", {"id": A.upper(), "full_name": "Ann"}),
            ("person", {"id": B, "full_name": "Ann"}),
            ("person", {"id": C, "full_name": "Ann "}),
            ("person", {"id": D}),
            ("person_film_work", credit),
            ("person_film_work", credit | {"id": B, "person_id": f"{{{D}}}"}),
        ),
    )
    expected_duplicates = table(
        "table_name key_kind key_value stored_rows source_rows",
        ("person", "primary", A, 1, 1),
        ("person", "unique", "Ann", 1, 2),
    )
    assert_same_rows(migration.unique_key_check(spark, data_dir), expected_duplicates)
    expected_orphans = table(
        "row_no field missing_id",
        (5, "film_work_id", D),
        (6, "film_work_id", D),
        (6, "person_id", D),
    )
    assert_same_rows(
        migration.foreign_key_check(spark, data_dir).drop("table_name"),
        expected_orphans,
    )
    expected_timestamps = table(
        "row_no table_name id created modified", (3, "person", C, at(0), at(0))
    )
    assert_same_rows(migration.stamp_on_insert(spark, data_dir), expected_timestamps)


def test_duplicate_json_keys_are_allowed_at_any_depth(spark, data, out_dir, written):
    valid_body = '{"id":"1","actors":[{"id":"a","id":"a"}]}'
    rejected_body = '{"id":"2","title":"","genre":[],"writers":{"age":1,"age":2}}'
    wrong_type_body = '{"imdb_rating":"high","genre":7,"title":"Kept","id":"3"}'
    data_dir = data(
        bulk_actions=table(
            "action_no index_name doc_id body",
            *(
                (n, "movies", str(n), body)
                for n, body in enumerate(
                    [valid_body, rejected_body, wrong_type_body], 1
                )
            ),
        )
    )
    upserted_df = bulk.upsert_documents(spark, data_dir, out_dir).select(
        "doc_id", "body"
    )
    assert dict(upserted_df.collect()) == {"1": valid_body, "3": wrong_type_body}
    movies = written("movies").select("id", "title", "imdb_rating", "actors").collect()
    assert sorted(movies) == [
        ("1", None, None, [("a", None)]),
        ("3", "Kept", None, None),
    ]
    assert bulk.strict_mapping_check(spark, data_dir).collect() == [
        (2, "movies", "2", "writers.age")
    ]
    violations = dict(
        bulk.film_shape_check(spark, data_dir).select("field", "reason").collect()
    )
    assert violations == {
        "title": "missing",
        "genre": "missing",
        "actors": "incomplete_person",
    }


def test_film_version_history_tracks_validity_intervals(spark, data):
    data_dir = data(
        film_work=table("id title", ("f", "One")),
        catalogue_changes=table(
            "change_id table_name op row_id title committed_at",
            (4, "film_work", "insert", "f", "Two", at(4)),
            (1, "film_work", "update", "f", "One", at(1)),
            (2, "film_work", "update", "f", "Two", at(2)),
            (2, "film_work", "update", "f", "Two", at(2)),
            (3, "film_work", "delete", "f", None, at(3)),
        ),
    )
    expected = table(
        "version title valid_from valid_to",
        (1, "One", None, at(2)),
        (2, "Two", at(2), at(3)),
        (3, "Two", at(4), None),
    )
    assert_same_rows(
        changelog.film_version_history(spark, data_dir).select(*expected[0]), expected
    )


def test_late_change_audit_reports_changes_at_or_behind_watermark(spark, data):
    data_dir = data(
        catalogue_changes=table(
            "change_id table_name op row_id modified committed_at",
            (1, "person", "update", "p", at(10), at(11)),
            (2, "person", "update", "same commit", at(3), at(11)),
            (3, "person", "insert", "behind", at(9), at(12)),
            (4, "person", "update", "level", at(10), at(13)),
            (5, "person", "delete", "no edit", at(1), at(14)),
            (6, "genre", "update", "other table", at(1), at(15)),
        )
    )
    expected = table(
        "row_id mark behind_micros",
        ("behind", at(10), 60_000_000),
        ("level", at(10), 0),
    )
    assert_same_rows(
        changelog.late_change_audit(spark, data_dir).select(*expected[0]), expected
    )


def test_cascade_delete_writes_only_tombstones(spark, data, out_dir, written):
    data_dir = data(
        film_work=table("id title", ("f", "F")),
        person=table("id full_name", ("p", "Ann"), ("q", "Bo")),
        person_film_work=table(
            "id person_id film_work_id", ("1", "p", "f"), ("2", "q", "f")
        ),
        catalogue_changes=table(
            "change_id table_name op row_id", (1, "person", "delete", "p")
        ),
    )
    changelog.cascade_delete(spark, data_dir, out_dir)
    assert [row.id for row in written("person_film_work").collect()] == ["2"]
    tombstones_df = spark.read.parquet(*map(str, list_data_files(out_dir)))
    assert sorted(row.id for row in tombstones_df.collect()) == ["1", "p"]
