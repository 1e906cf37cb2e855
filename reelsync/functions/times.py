"""Time expressions whose results do not depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a ``unix_micros`` value to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed between the timestamp columns ``start`` and ``end``."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def floor_timestamp(column: str, interval: timedelta) -> Column:
    """Round the timestamp ``column`` down to a UTC-aligned ``interval`` boundary."""
    micros = f"unix_micros({column})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, {to_micros(interval)}))")


def iso_utc(column: str) -> Column:
    """Format a timestamp column as ISO 8601 in UTC, e.g. ``2024-03-05T07:00:00.000000+00:00``."""
    utc_timestamp = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({column}) * INTERVAL 1 MICROSECOND"
    )
    return F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
