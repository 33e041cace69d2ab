"""Business-hours arithmetic as closed-form column expressions.

Working time is counted without loops: an instant is turned into local wall-clock microseconds
in the calendar's zone, days are numbered, and working days are counted and located with two
inverse functions over the weekly pattern:

* ``rank(n)``: working days before day ``n``;
* ``nth(i)``: the day number of the ``i``-th working day (counting from 0).

With those, "the next working day", "the k-th working day after" and "working days between"
are arithmetic. The multi-step functions add their intermediate values as columns in
successive projections, so each expression stays small, Catalyst does not inline one large
expression into every place it is used, and whole-stage code generation keeps compiling.
Office hours must fall on whole minutes; a daylight-saving jump inside office hours is not
modelled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_CALENDAR, BusinessCalendar
from deskpulse.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, col, floor_div

# Day numbers count from Monday 1969-12-29, so that weekday = day mod 7 with Monday = 0.
_MONDAY_SHIFT = 3
_UTC_NAMES = ("UTC", "Z", "ETC/UTC", "GMT", "ETC/GMT")


def _is_utc(cal: BusinessCalendar) -> bool:
    return cal.zone.upper() in _UTC_NAMES


def local_micros(ts: str | Column, cal: BusinessCalendar) -> Column:
    """Wall-clock microseconds of an instant in the calendar's zone."""
    c = col(ts)
    return F.unix_micros(c) if _is_utc(cal) else F.unix_micros(F.from_utc_timestamp(c, cal.zone))


def from_local_micros(local: Column, cal: BusinessCalendar) -> Column:
    """The instant whose wall-clock time in the calendar's zone is ``local``."""
    ts = F.timestamp_micros(local)
    return ts if _is_utc(cal) else F.to_utc_timestamp(ts, cal.zone)


def day_number(local: Column) -> Column:
    """Monday-based day number of local wall-clock microseconds."""
    return floor_div(local, MICROS_PER_DAY) + _MONDAY_SHIFT


def day_start(day: Column) -> Column:
    """Local microseconds of midnight of a Monday-based day number."""
    return (day - _MONDAY_SHIFT) * F.lit(MICROS_PER_DAY)


def weekday(day: Column) -> Column:
    return F.pmod(day, F.lit(7))


def is_working_day(day: Column, cal: BusinessCalendar) -> Column:
    return weekday(day).isin(*cal.days)


def rank(day: Column, cal: BusinessCalendar) -> Column:
    """Number of working days strictly before ``day``."""
    before = F.lit(0)
    wd = weekday(day)
    for w in cal.days:
        before = before + F.when(wd > F.lit(w), 1).otherwise(0)
    return floor_div(day, 7) * len(cal.days) + before


def nth(index: Column, cal: BusinessCalendar) -> Column:
    """Day number of the working day with 0-based position ``index``."""
    n = len(cal.days)
    pattern = F.array(*[F.lit(w) for w in cal.days])
    return floor_div(index, n) * 7 + F.element_at(pattern, (F.pmod(index, F.lit(n)) + 1).cast("int"))


def in_working_hours(ts: str | Column, cal: BusinessCalendar = DEFAULT_CALENDAR) -> Column:
    """True when the instant falls on a working day with open <= local time < close."""
    c = col(ts)
    if not cal.enabled:
        return F.when(c.isNotNull(), F.lit(True))
    local = local_micros(c, cal)
    tod = F.pmod(local, F.lit(MICROS_PER_DAY))
    return (
        is_working_day(day_number(local), cal)
        & (tod >= cal.open_minute * MICROS_PER_MINUTE) & (tod < cal.close_minute * MICROS_PER_MINUTE)
    )


class _Steps:
    """Adds intermediate columns under unique names and drops them at the end."""

    def __init__(self, df: DataFrame) -> None:
        self.df = df
        self.prefix = f"_cal{uuid.uuid4().hex[:8]}_"
        self.names: list[str] = []

    def add(self, **exprs: Column) -> None:
        mapping = {}
        for name, expr in exprs.items():
            mapping[self.prefix + name] = expr
            self.names.append(self.prefix + name)
        self.df = self.df.withColumns(mapping)

    def __getitem__(self, name: str) -> Column:
        return F.col(self.prefix + name)

    def finish(self, out: str, expr: Column) -> DataFrame:
        return self.df.withColumn(out, expr).drop(*self.names)


def _add_clock_start(steps: _Steps, ts: Column, cal: BusinessCalendar) -> None:
    """Adds ``s`` (local micros of the clock start) and its day ``sd`` and time of day ``st``."""
    steps.add(l=local_micros(ts, cal))
    steps.add(d=day_number(steps["l"]), t=F.pmod(steps["l"], F.lit(MICROS_PER_DAY)))
    open_us = F.lit(cal.open_minute * MICROS_PER_MINUTE)
    close_us = F.lit(cal.close_minute * MICROS_PER_MINUTE)
    working = is_working_day(steps["d"], cal)
    steps.add(nd=nth(rank(steps["d"] + 1, cal), cal))
    steps.add(s=(
        F.when(working & (steps["t"] >= open_us) & (steps["t"] < close_us), steps["l"])
        .when(working & (steps["t"] < open_us), day_start(steps["d"]) + open_us)
        .otherwise(day_start(steps["nd"]) + open_us)
    ))
    steps.add(sd=day_number(steps["s"]), st=F.pmod(steps["s"], F.lit(MICROS_PER_DAY)))


def with_next_working_start(df: DataFrame, ts: str, out: str,
                            cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add ``out``: the instant itself inside office hours, else the next opening time."""
    if not cal.enabled:
        return df.withColumn(out, F.col(ts))
    steps = _Steps(df)
    _add_clock_start(steps, F.col(ts), cal)
    return steps.finish(out, F.when(F.col(ts).isNotNull(), from_local_micros(steps["s"], cal)))


def with_business_hours_added(df: DataFrame, ts: str, hours: str, out: str,
                              cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add ``out`` = ``ts`` plus ``hours`` whole business hours.

    The clock starts at the next working start. If the hours fit before closing on that day the
    result keeps its seconds; otherwise the remaining minutes are laid over the following
    working days from their opening, and the result may land exactly on closing time.
    ``hours <= 0`` gives ``ts`` unchanged. A disabled calendar adds wall-clock hours.
    """
    h = F.col(hours).cast("long")
    if not cal.enabled:
        return df.withColumn(out, F.timestamp_micros(F.unix_micros(F.col(ts)) + h * MICROS_PER_HOUR))
    steps = _Steps(df)
    _add_clock_start(steps, F.col(ts), cal)
    first_minutes = floor_div(F.lit(cal.close_minute * MICROS_PER_MINUTE) - steps["st"], MICROS_PER_MINUTE)
    steps.add(rest=h * 60 - first_minutes)
    steps.add(k=floor_div(steps["rest"] + (cal.day_minutes - 1), cal.day_minutes))
    steps.add(land=nth(rank(steps["sd"], cal) + steps["k"], cal))
    later = (
        day_start(steps["land"]) + cal.open_minute * MICROS_PER_MINUTE
        + (steps["rest"] - (steps["k"] - 1) * cal.day_minutes) * MICROS_PER_MINUTE
    )
    steps.add(r=F.when(steps["rest"] <= 0, steps["s"] + h * MICROS_PER_HOUR).otherwise(later))
    return steps.finish(out, F.when(h <= 0, F.col(ts)).otherwise(from_local_micros(steps["r"], cal)))


def with_business_hours_between(df: DataFrame, start: str, end: str, out: str,
                                cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add ``out``: whole business hours from ``start`` to ``end``.

    Each day's overlap with office hours is floored to minutes, the minutes are summed and the
    sum is floored to hours; 0 when ``end`` is not after ``start``. With the calendar disabled:
    signed wall-clock hours, truncated toward zero.
    """
    s_col, e_col = F.col(start), F.col(end)
    if not cal.enabled:
        diff = F.unix_micros(e_col) - F.unix_micros(s_col)
        hours = F.when(diff >= 0, floor_div(diff, MICROS_PER_HOUR)).otherwise(-floor_div(-diff, MICROS_PER_HOUR))
        return df.withColumn(out, hours)
    steps = _Steps(df)
    _add_clock_start(steps, s_col, cal)
    close_us = cal.close_minute * MICROS_PER_MINUTE
    open_us = cal.open_minute * MICROS_PER_MINUTE
    steps.add(e=local_micros(e_col, cal))
    steps.add(ed=day_number(steps["e"]), et=F.pmod(steps["e"], F.lit(MICROS_PER_DAY)))
    s_close = day_start(steps["sd"]) + close_us
    same_day = floor_div(F.least(steps["e"], s_close) - steps["s"], MICROS_PER_MINUTE)
    first = floor_div(F.lit(close_us) - steps["st"], MICROS_PER_MINUTE)
    between = (rank(steps["ed"], cal) - rank(steps["sd"], cal) - 1) * cal.day_minutes
    last_raw = floor_div(F.least(steps["et"], F.lit(close_us)) - open_us, MICROS_PER_MINUTE)
    last = F.when(is_working_day(steps["ed"], cal), F.greatest(last_raw, F.lit(0))).otherwise(0)
    steps.add(m=(
        F.when(steps["e"] <= steps["s"], F.lit(0).cast("long"))
        .when(steps["sd"] == steps["ed"], same_day)
        .otherwise(first + between + last)
    ))
    return steps.finish(out, F.when(e_col < s_col, F.lit(0).cast("long")).otherwise(floor_div(steps["m"], 60)))
