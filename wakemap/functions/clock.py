"""Arithmetic on report timestamps, which are UTC values stored as ``TIMESTAMP_NTZ``.

These helpers avoid ``unix_timestamp`` and ``date_trunc``, which convert through the session time
zone and are affected by its daylight saving transitions.
"""

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return f"bigint({timestamp} - {_EPOCH})"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return f"{_EPOCH} + ({seconds}) * INTERVAL '1' SECOND"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"CAST(date({timestamp}) AS timestamp_ntz) + hour({timestamp}) * INTERVAL '1' HOUR"
