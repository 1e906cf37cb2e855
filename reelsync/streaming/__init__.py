"""Structured Streaming jobs. Each resumes from the checkpoint in its ``out_dir``."""

from reelsync.streaming.documents import continuous_sync, stream_sync_with_deletes
from reelsync.streaming.ingest import stream_bulk_load, stream_insert_if_absent
from reelsync.streaming.monitoring import stream_change_rates, stream_edit_bursts
from reelsync.streaming.terms import stream_term_table

__all__ = [
    "continuous_sync",
    "stream_bulk_load",
    "stream_change_rates",
    "stream_edit_bursts",
    "stream_insert_if_absent",
    "stream_sync_with_deletes",
    "stream_term_table",
]
