"""Validate source rows and load them into the target tables."""

from reelsync.plans.migration.checks import (
    foreign_key_check,
    migration_reconcile,
    source_schema_profile,
    unique_key_check,
    validate_source_rows,
)
from reelsync.plans.migration.previews import (
    conform_to_schema,
    fill_missing_defaults,
    insert_if_absent,
    normalize_uuid,
    stamp_on_insert,
    validate_enum,
    validate_required,
)
from reelsync.plans.migration.strict import migrate_fail_fast

__all__ = [
    "conform_to_schema",
    "fill_missing_defaults",
    "foreign_key_check",
    "insert_if_absent",
    "migrate_fail_fast",
    "migration_reconcile",
    "normalize_uuid",
    "source_schema_profile",
    "stamp_on_insert",
    "unique_key_check",
    "validate_enum",
    "validate_required",
    "validate_source_rows",
]
