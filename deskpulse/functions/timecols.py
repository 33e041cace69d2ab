"""Time and rounding expressions that do not depend on the session time zone.

Every expression here works on the instant itself (microseconds since the epoch), so results are
the same whatever ``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, divisor: int) -> Column:
    """Exact floor division of a long column by a positive integer constant."""
    d = F.lit(int(divisor))
    return ((x - F.pmod(x, d)) / d).cast("long")


def ts_lit(value: datetime | str | Column) -> Column:
    """A timestamp literal; naive datetimes and ``YYYY-MM-DD HH:MM:SS`` text are read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col(ts)), MICROS_PER_DAY).cast("int"))


def monday_of(d: str | Column) -> Column:
    """The Monday on or before a date (1970-01-01 was a Thursday)."""
    days = F.unix_date(col(d))
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def week_start(ts: str | Column) -> Column:
    """Monday of the UTC date of an instant."""
    return monday_of(utc_date(ts))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional wall-clock hours from start to end; null if either is null."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, floored."""
    return floor_div(micros_between(start, end), MICROS_PER_MINUTE)


def exact_micros(start: str | Column, end: str | Column) -> Column:
    """A duration as an exact decimal, so sums of many durations do not depend on their order."""
    return micros_between(start, end).cast("decimal(20,0)")


def mean_hours(sum_micros: Column, count: Column) -> Column:
    """Mean hours from an exact sum of microseconds and a count; null when the count is 0."""
    return F.try_divide(sum_micros.cast("double"), count.cast("double")) / F.lit(float(MICROS_PER_HOUR))


def round2(x: Column) -> Column:
    """Round half to even at two decimals, as pandas does."""
    return F.rint(x * 100.0) / 100.0


def round_half_up(x: Column, digits: int = 1) -> Column:
    """Round half away from zero for non-negative values, at ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.floor(x * scale + 0.5) / scale


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half to even at 2 decimals; 0 when whole is 0."""
    return F.coalesce(round2(F.try_divide(part.cast("double") * 100.0, whole.cast("double"))), F.lit(0.0))


def add_micros(ts: str | Column, micros: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(col(ts)) + micros)
