"""Date and timestamp helpers. Timestamps are naive UTC, regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_dt_interval,
    substring_index,
    translate,
    unix_micros,
    when,
)

_ISO_DATE_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d *+\z"


def iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces. Returns null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss for use in file names.

    Avoids ``date_format``, which converts through the session time zone and would shift
    timestamps that fall in a daylight saving gap.
    """
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC."""
    dt = dt or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime | None = None) -> Column:
    """Convert a datetime (default: now) to a ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to the equivalent ``timestamp_ntz`` in UTC."""
    epoch_seconds = unix_micros(timestamp).cast("decimal(19,0)") / 1_000_000
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + make_dt_interval(
        secs=epoch_seconds
    )
