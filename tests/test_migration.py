"""Tests for migration job outputs, including after interruptions and reruns."""

import json

from reelsync.model import TABLES
from reelsync.plans import migration
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    uuid_of,
    write_dataset,
)


def _make_legacy_rows(*rows):
    return [
        {
            "row_no": row_no,
            "source_file": file,
            "table_name": table,
            "payload": json.dumps(fields),
        }
        for row_no, (file, table, fields) in enumerate(rows, 1)
    ]


def _make_credit_row(credit_no, film_no, person_no, role="actor"):
    keys = {
        "id": uuid_of(credit_no),
        "film_work_id": uuid_of(film_no),
        "person_id": uuid_of(person_no),
    }
    return "a", "person_film_work", {**keys, "role": role}


def test_fail_fast_stages_only_validated_tables(spark, tmp_path, out_dir, written):
    rows = _make_legacy_rows(
        ("bad", "genre", {"id": uuid_of(1), "name": "Drama"}),
        ("bad", "person", {"id": uuid_of(2), "full_name": "Ann Lee"}),
        ("bad", "person", {"id": "abc", "full_name": "Bob Ray"}),
        ("bad", "film_work", {"id": uuid_of(4), "title": "Lost", "type": "movie"}),
        (
            "ok",
            "film_work",
            {"id": uuid_of(5), "title": "Kept", "type": "movie", "rating": "7.5"},
        ),
    )
    migration.migrate_fail_fast(
        spark, write_dataset(tmp_path, legacy_rows=rows), out_dir
    )
    staged = {spec.name: written(f"staging/{spec.name}").collect() for spec in TABLES}
    assert [row.row_no for table in staged.values() for row in table] == [1, 5]
    assert staged["film_work"][0].rating == 7.5


def test_invalid_rows_are_quarantined_with_payload(
    spark, awkward_dir, out_dir, written
):
    errors = migration.validate_source_rows(spark, awkward_dir, out_dir)
    invalid_row_nos = {row.row_no for row in errors.collect()}
    expected = [
        row
        for row in read_rows(awkward_dir, "legacy_rows")
        if row["row_no"] in invalid_row_nos
    ]
    assert_same_rows(written("quarantine").select(*expected[0]), expected)
