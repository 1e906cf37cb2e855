"""Build the search documents and keep them in sync with the stored tables."""

from reelsync.plans.sync.backlog import (
    affected_films,
    changed_page,
    changed_pages,
    changed_since,
    films_by_genre,
    films_by_ids,
    films_by_person,
    genre_documents,
    high_water_mark,
    mark_to_iso,
    order_by_modified,
    person_documents,
)
from reelsync.plans.sync.documents import (
    create_document_tables,
    empty_list_defaults,
    film_credits_export,
    film_credits_join,
    film_documents,
    film_genre_names,
    film_genres_join,
    film_names_by_role,
    film_people_by_role,
    person_json,
    shape_film_documents,
)
from reelsync.plans.sync.drift import index_drift_audit, repair_index_drift
from reelsync.plans.sync.lookback import sync_with_lookback
from reelsync.plans.sync.service import service_first_run

__all__ = [
    "affected_films",
    "changed_page",
    "changed_pages",
    "changed_since",
    "create_document_tables",
    "empty_list_defaults",
    "film_credits_export",
    "film_credits_join",
    "film_documents",
    "film_genre_names",
    "film_genres_join",
    "film_names_by_role",
    "film_people_by_role",
    "films_by_genre",
    "films_by_ids",
    "films_by_person",
    "genre_documents",
    "high_water_mark",
    "index_drift_audit",
    "mark_to_iso",
    "order_by_modified",
    "person_documents",
    "person_json",
    "repair_index_drift",
    "service_first_run",
    "shape_film_documents",
    "sync_with_lookback",
]
