"""Sync watermarks: the latest ``modified`` timestamp processed by each feed."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelsync.functions.times import from_micros
from reelsync.model import FEEDS, SYNC_MARKS
from reelsync.session import create_literal_df
from reelsync.sources.inputs import read_input
from reelsync.sources.table import Table

Watermarks = Mapping[str, datetime | None]


def get_latest_watermarks(log_df: DataFrame) -> Watermarks:
    """Return the maximum watermark for each feed, or None for a feed without one.

    Uses the maximum rather than the last saved value, so a delayed write cannot rewind a feed.
    """
    row = log_df.selectExpr(
        *(
            f"unix_micros(max(high_water) FILTER (WHERE feed = '{feed.name}'))"
            for feed in FEEDS
        )
    ).first()
    return {
        feed.name: from_micros(micros) for feed, micros in zip(FEEDS, row, strict=True)
    }


def read_watermarks(spark: SparkSession, data_dir: str) -> Watermarks:
    """Read the latest watermark for each feed from ``data_dir``."""
    return get_latest_watermarks(read_input(spark, data_dir, SYNC_MARKS))


class WatermarkLog:
    """An append-only table that persists watermarks across runs."""

    def __init__(self, spark: SparkSession, folder: str, seed: str | None = None):
        self._table = Table(spark, folder, SYNC_MARKS, seed)

    def read(self) -> Watermarks:
        """Return the latest watermark for each feed."""
        return get_latest_watermarks(self._table.read())

    def save(self, watermarks: Watermarks) -> None:
        """Atomically save the watermarks of multiple feeds."""
        now = datetime.now(UTC)
        rows = [(feed, watermark, now) for feed, watermark in watermarks.items()]
        self._table.append(create_literal_df(self._table.spark, rows, SYNC_MARKS.ddl))
