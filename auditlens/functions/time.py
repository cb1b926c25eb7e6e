"""Time arithmetic on zone-less timestamps.

The log stores wall-clock times without zone. These helpers stay in that type
and never depend on the session time zone: epoch values treat the stored time
as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00, the stored time read as UTC."""
    ts = _col(ts)
    seconds = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + (
        F.hour(ts) * 3_600 + F.minute(ts) * 60)
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact difference ``end - start`` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def epoch_seconds_ceil(ts: str | Column) -> Column:
    """Epoch seconds rounded up to a whole second (exact integer arithmetic)."""
    return F.floor((epoch_micros(ts) + F.lit(999_999)) / F.lit(1_000_000)).cast("long")


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Integer index of the ``seconds``-wide bucket holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def day_of(ts: str | Column) -> Column:
    return _col(ts).cast("date")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def week_start(d: str | Column) -> Column:
    """Monday of the week of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "week")


def hour_start(ts: str | Column) -> Column:
    """The stored time truncated to the hour, still without zone."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")
