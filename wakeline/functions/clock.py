"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided because they convert through the
session time zone and shift timestamps around daylight-saving transitions.
"""

from datetime import datetime, timedelta, timezone

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def moment(value: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, converting timezone-aware values to UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def interval_literal(length: timedelta) -> str:
    """Return a SQL interval literal."""
    return f"INTERVAL '{length.total_seconds():.6f}' SECOND"


def from_micros(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, {EPOCH})"


def seconds_between(start: str, end: str) -> str:
    """Compute ``end - start`` in seconds, as an exact decimal."""
    return f"CAST(({end}) - ({start}) AS DECIMAL(18,6))"


def interval_start(timestamp: str, length: timedelta) -> str:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of the given length."""
    offset_seconds = (
        f"pmod({seconds_between(EPOCH, timestamp)}, {length.total_seconds():.6f})"
    )
    return f"({timestamp} - make_dt_interval(0, 0, 0, {offset_seconds}))"


def interval_end(timestamp: str, length: timedelta) -> str:
    """Return the first interval boundary strictly after ``timestamp``."""
    return f"({interval_start(timestamp, length)} + {interval_literal(length)})"


def format_timestamp_seconds(timestamp: str) -> str:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return f"substring(CAST({timestamp} AS STRING), 1, 19)"
