"""Tests for incremental sync by modified time: documents, watermarks and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest

from reelsync.model import INDEXES, MOVIES
from reelsync.plans import sync
from reelsync.sources.marks import WatermarkLog
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    to_records,
    write_dataset,
)

PERSON_NAMES = {
    "p1": "Ann Lee",
    "p2": "Bob Ray",
    "p3": "Иван Петров",
    "p4": "No Credits",
}
CREDITS = "f1 p1 actor, f1 p2 actor, f1 p1 writer, f1 p3 director, f2 p3 director, f3 p1 actor"
GENRE_LINKS = "f1 g2, f1 g1, f2 g1, f4 g1"


@pytest.fixture
def tables():
    def parse_links(spec, *columns):
        entries = spec.split(", ")
        return [
            dict(zip(columns, entry.split(), strict=True), id=entry)
            for entry in entries
        ]

    genres = {"g1": "Drama", "g2": "Sci-Fi", "g3": "Unused"}
    audit_fields = {"modified": at(0)}
    return {
        "film_work": [
            {"id": f"f{n}", "title": f"Film {n}", **audit_fields} for n in range(1, 5)
        ],
        "person": [
            {"id": key, "full_name": name, **audit_fields}
            for key, name in PERSON_NAMES.items()
        ],
        "genre": [
            {"id": key, "name": name, **audit_fields} for key, name in genres.items()
        ],
        "person_film_work": parse_links(CREDITS, "film_work_id", "person_id", "role"),
        "genre_film_work": parse_links(GENRE_LINKS, "film_work_id", "genre_id"),
    }


def test_film_document_array_columns(spark, tables, tmp_path):
    documents_df = sync.film_documents(
        spark, write_dataset(tmp_path, **tables)
    ).orderBy("id")
    ann, bob, ivan = (PERSON_NAMES[key] for key in ("p1", "p2", "p3"))
    assert documents_df.select(*MOVIES.lists).collect() == [
        (
            ["Drama", "Sci-Fi"],
            [ivan],
            [ann, bob],
            [ann],
            [("p1", ann), ("p2", bob)],
            [("p1", ann)],
        ),
        (["Drama"], [ivan], None, None, [], []),
        ([], [], [ann], None, [("p1", ann)], []),
        (["Drama"], [], None, None, [], []),
    ]


def test_service_restart_is_idempotent(spark, awkward_dir, out_dir):
    first_run_df = sync.service_first_run(spark, awkward_dir, out_dir)
    assert all(WatermarkLog(spark, f"{out_dir}/state").read().values())
    files_before = list_data_files(out_dir)
    assert_same_rows(sync.service_first_run(spark, awkward_dir, out_dir), first_run_df)
    assert list_data_files(out_dir) == files_before


def test_drift_is_reported_and_repair_is_idempotent(
    spark, awkward_dir, out_dir, written
):
    drift_df = sync.index_drift_audit(spark, awkward_dir, out_dir)
    assert_same_rows(
        written("ids_to_delete"), drift_df.filter("status = 'orphan'").select("id")
    )
    assert_same_rows(
        written("ids_to_rebuild"), drift_df.filter("status <> 'orphan'").select("id")
    )
    sync.repair_index_drift(spark, awkward_dir, out_dir)
    files_before = list_data_files(out_dir)
    sync.repair_index_drift(spark, awkward_dir, out_dir)
    assert list_data_files(out_dir) == files_before


def test_document_tables_are_created_with_their_schemas(spark, awkward_dir):
    column_metadata = to_records(sync.create_document_tables(spark, awkward_dir))
    for index in INDEXES:
        index_columns = [
            row for row in column_metadata if row["table_name"] == index.name
        ]
        assert {
            row["column_name"]: row["column_type"] for row in index_columns
        } == index.columns
        assert {row["n_rows"] for row in index_columns} == {
            40 if index is MOVIES else 0
        }


def test_pagination_flags_ties_across_page_boundaries(spark, tmp_path, as_on_a_cluster):
    films = [
        {"id": f"f{n}", "modified": at(minute)}
        for n, minute in enumerate([1, 2, 2, 3, 4])
    ]
    pages_df = sync.changed_pages(
        spark, write_dataset(tmp_path, film_work=films), page_size=2
    )
    actual = [
        (r["page"], r["page_mark"], r["splits_tie"])
        for r in to_records(pages_df.orderBy("id"))
    ]
    assert actual == [(1, at(2), True)] * 2 + [(2, at(3), False)] * 2 + [
        (3, at(4), False)
    ]


def test_order_by_modified_sorts_nulls_last(spark, awkward_dir):
    rows = to_records(sync.order_by_modified(spark, awkward_dir))
    assert rows[-1]["modified"] is None
    assert rows == sorted(
        rows, key=lambda row: (row["modified"] or at(10**6), row["id"])
    )
