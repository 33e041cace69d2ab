"""Business-hours functions against literal cases and a day-by-day model."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from deskpulse.config import BusinessCalendar
from deskpulse.functions import calendar as cal_fns

UTC = timezone.utc
CAL = BusinessCalendar()


def utc(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


# --- a slow, obviously-right model: walk day by day ------------------------------------------

def _local(ts: datetime, cal: BusinessCalendar) -> datetime:
    return ts.astimezone(ZoneInfo(cal.zone))


def _at(d: date, t: time, cal: BusinessCalendar) -> datetime:
    return datetime.combine(d, t, tzinfo=ZoneInfo(cal.zone)).astimezone(UTC)


def model_in_hours(ts: datetime, cal: BusinessCalendar) -> bool:
    loc = _local(ts, cal)
    return loc.weekday() in cal.working_days and cal.open_time <= loc.time() < cal.close_time


def model_next_start(ts: datetime, cal: BusinessCalendar) -> datetime:
    if model_in_hours(ts, cal):
        return ts
    loc = _local(ts, cal)
    d = loc.date()
    if d.weekday() in cal.working_days and loc.time() < cal.open_time:
        return _at(d, cal.open_time, cal)
    d += timedelta(days=1)
    while d.weekday() not in cal.working_days:
        d += timedelta(days=1)
    return _at(d, cal.open_time, cal)


def _whole_minutes(a: datetime, b: datetime) -> int:
    return int((b - a).total_seconds() // 60)


def model_between(start: datetime, end: datetime, cal: BusinessCalendar) -> int:
    if end < start:
        return 0
    s = model_next_start(start, cal)
    total, d, last = 0, _local(s, cal).date(), _local(end, cal).date()
    while d <= last:
        if d.weekday() in cal.working_days:
            lo = max(s, _at(d, cal.open_time, cal))
            hi = min(end, _at(d, cal.close_time, cal))
            if lo < hi:
                total += _whole_minutes(lo, hi)
        d += timedelta(days=1)
    return total // 60


def model_add(start: datetime, hours: int, cal: BusinessCalendar) -> datetime:
    if hours <= 0:
        return start
    cur = model_next_start(start, cal)
    remaining = hours * 60
    while True:
        close = _at(_local(cur, cal).date(), cal.close_time, cal)
        room = _whole_minutes(cur, close)
        if remaining <= room:
            return cur + timedelta(minutes=remaining)
        remaining -= room
        d = _local(cur, cal).date() + timedelta(days=1)
        while d.weekday() not in cal.working_days:
            d += timedelta(days=1)
        cur = _at(d, cal.open_time, cal)


# --- literal cases ----------------------------------------------------------------------------

def _one(spark, build, *values):
    schema = ", ".join(f"c{i} timestamp" if isinstance(v, datetime) else f"c{i} int" for i, v in enumerate(values))
    df = spark.createDataFrame([values], schema)
    return build(df).collect()[0]["out"]


def test_working_hours_boundaries(spark):
    cases = {
        "2026-11-04 07:29:59": False, "2026-11-04 07:30:00": True, "2026-11-04 16:29:59": True,
        "2026-11-04 16:30:00": False, "2026-11-05 00:00:00": False, "2026-11-08 12:00:00": False,
    }
    df = spark.createDataFrame([(utc(k),) for k in cases], "ts timestamp")
    got = {r["ts"].replace(tzinfo=None): r["w"] for r in
           df.select("ts", cal_fns.in_working_hours("ts", CAL).alias("w")).collect()}
    for k, expected in cases.items():
        assert got[datetime.fromisoformat(k)] is expected, k


@pytest.mark.parametrize("start,expected", [
    ("2026-11-04 13:37:05", "2026-11-04 13:37:05"),
    ("2026-11-05 02:10:00", "2026-11-05 07:30:00"),
    ("2026-11-06 16:30:00", "2026-11-09 07:30:00"),
    ("2026-11-08 23:59:59", "2026-11-09 07:30:00"),
])
def test_next_working_start(spark, start, expected):
    out = _one(spark, lambda df: cal_fns.with_next_working_start(df, "c0", "out", CAL), utc(start))
    assert out == datetime.fromisoformat(expected)


@pytest.mark.parametrize("start,hours,expected", [
    ("2026-03-16 07:30:00", 9, "2026-03-16 16:30:00"),
    ("2026-03-20 15:30:00", 2, "2026-03-23 08:30:00"),
    ("2026-03-16 10:00:30", 1, "2026-03-16 11:00:30"),
    ("2026-03-16 16:00:30", 1, "2026-03-17 08:01:00"),
    ("2026-03-21 10:00:00", 0, "2026-03-21 10:00:00"),
    ("2026-03-20 15:30:00", 8, "2026-03-23 14:30:00"),
])
def test_add_business_hours(spark, start, hours, expected):
    out = _one(spark, lambda df: cal_fns.with_business_hours_added(df, "c0", "c1", "out", CAL), utc(start), hours)
    assert out == datetime.fromisoformat(expected)


def test_business_hours_between_example(spark):
    out = _one(spark, lambda df: cal_fns.with_business_hours_between(df, "c0", "c1", "out", CAL),
               utc("2026-03-16 10:00:00"), utc("2026-03-17 10:59:00"))
    assert out == 9


def test_disabled_calendar_is_wall_clock(spark):
    off = BusinessCalendar(enabled=False)
    df = spark.createDataFrame([(utc("2026-03-21 10:00:00"), utc("2026-03-21 07:00:00"), 5)],
                               "a timestamp, b timestamp, h int")
    out = cal_fns.with_business_hours_between(
        cal_fns.with_business_hours_added(df, "a", "h", "added", off), "a", "b", "between", off).collect()[0]
    assert out["added"] == datetime(2026, 3, 21, 15, 0)
    assert out["between"] == -3


# --- against the model ------------------------------------------------------------------------

def _random_instants(rng: random.Random, n: int) -> list[datetime]:
    base = datetime(2025, 1, 1, tzinfo=UTC)
    out = []
    for _ in range(n):
        t = base + timedelta(seconds=rng.randrange(0, 420 * 86400), microseconds=rng.randrange(0, 10**6))
        if rng.random() < 0.3:
            t = t.replace(second=0, microsecond=0)
        out.append(t)
    return out


@pytest.mark.parametrize("cal", [
    CAL,
    BusinessCalendar(zone="Asia/Kolkata"),
    BusinessCalendar(open_time=time(9, 0), close_time=time(17, 45), working_days=(0, 2, 3, 5)),
], ids=["default", "kolkata", "odd-week"])
def test_against_day_by_day_model(spark, cal):
    rng = random.Random(7)
    starts = _random_instants(rng, 400)
    rows = []
    for s in starts:
        end = s + timedelta(seconds=rng.randrange(-3600, 30 * 86400))
        rows.append((s, end, rng.choice([0, 1, 2, 4, 8, 9, 24, 48, 96, 168, -1])))
    df = spark.createDataFrame(rows, "s timestamp, e timestamp, h int")
    df = cal_fns.with_next_working_start(df, "s", "ns", cal)
    df = cal_fns.with_business_hours_added(df, "s", "h", "added", cal)
    df = cal_fns.with_business_hours_between(df, "s", "e", "between", cal)
    df = df.withColumn("inside", cal_fns.in_working_hours("s", cal))
    got = df.orderBy("s", "e", "h").collect()
    for r in got:
        h = r["h"]
        s = r["s"].replace(tzinfo=UTC)
        e = r["e"].replace(tzinfo=UTC)
        assert r["inside"] == model_in_hours(s, cal), (s,)
        assert r["ns"].replace(tzinfo=UTC) == model_next_start(s, cal), (s,)
        assert r["added"].replace(tzinfo=UTC) == model_add(s, h, cal), (s, h)
        assert r["between"] == model_between(s, e, cal), (s, e)


def test_null_instants_stay_null(spark):
    df = spark.createDataFrame([(None, None, 3)], "s timestamp, e timestamp, h int")
    df = cal_fns.with_business_hours_added(cal_fns.with_next_working_start(df, "s", "ns", CAL), "s", "h", "a", CAL)
    r = df.withColumn("w", cal_fns.in_working_hours("s", CAL)).collect()[0]
    assert r["ns"] is None and r["a"] is None and r["w"] is None
