"""Apply, compact and audit the row-level change log."""

from reelsync.plans.changelog.apply import (
    cascade_delete,
    film_documents_as_of,
    merge_film_changes,
    rebuild_relinked_films,
    stamp_on_update,
)
from reelsync.plans.changelog.history import compact_change_log, film_version_history
from reelsync.plans.changelog.timing import approx_commit_lag, late_change_audit

__all__ = [
    "approx_commit_lag",
    "cascade_delete",
    "compact_change_log",
    "film_documents_as_of",
    "film_version_history",
    "late_change_audit",
    "merge_film_changes",
    "rebuild_relinked_films",
    "stamp_on_update",
]
