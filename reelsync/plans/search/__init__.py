"""Run saved search requests and precompute listings."""

from reelsync.plans.search.listings import sort_by_raw_title, top_films_per_genre
from reelsync.plans.search.lookups import (
    search_all_terms,
    search_genre_facets,
    search_nested_person,
    search_phrase,
    search_ranked,
)
from reelsync.plans.search.suggestions import complete_titles, suggest_spellings

__all__ = [
    "complete_titles",
    "search_all_terms",
    "search_genre_facets",
    "search_nested_person",
    "search_phrase",
    "search_ranked",
    "sort_by_raw_title",
    "suggest_spellings",
    "top_films_per_genre",
]
