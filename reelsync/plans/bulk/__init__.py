"""Load, validate and export documents in bulk."""

from reelsync.plans.bulk.checks import film_shape_check, strict_mapping_check
from reelsync.plans.bulk.export import bulk_action_export
from reelsync.plans.bulk.load import load_report, upsert_documents

__all__ = [
    "bulk_action_export",
    "film_shape_check",
    "load_report",
    "strict_mapping_check",
    "upsert_documents",
]
