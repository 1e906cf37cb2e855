"""Catalogue summary and deduplication jobs."""

from reelsync.plans.reports.duplicates import (
    duplicate_film_candidates,
    merge_duplicate_persons,
    person_name_clusters,
)
from reelsync.plans.reports.summaries import (
    catalogue_completeness,
    change_fanout,
    genre_summaries,
    person_filmographies,
)

__all__ = [
    "catalogue_completeness",
    "change_fanout",
    "duplicate_film_candidates",
    "genre_summaries",
    "merge_duplicate_persons",
    "person_filmographies",
    "person_name_clusters",
]
