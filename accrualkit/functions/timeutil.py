"""UTC hour, day and week arithmetic, as Spark columns and driver-side dates.

Window bounds are parameters, so they are computed once on the driver from
``as_of`` and enter plans as literals; per-row time maths stays in built-in
expressions inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)


def as_utc(moment: dt.datetime | dt.date | str | None) -> dt.datetime:
    """A naive UTC datetime from a datetime, date, ISO string or None (now)."""
    if moment is None:
        return dt.datetime.now(UTC).replace(tzinfo=None)
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if isinstance(moment, dt.datetime):
        if moment.tzinfo is not None:
            moment = moment.astimezone(UTC).replace(tzinfo=None)
        return moment
    return dt.datetime(moment.year, moment.month, moment.day)


def as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        return day.date()
    return day


def monday_of(day: dt.date) -> dt.date:
    """The Monday starting the ISO week of ``day``."""
    return day - dt.timedelta(days=day.weekday())


def floor_hour(moment: dt.datetime) -> dt.datetime:
    return moment.replace(minute=0, second=0, microsecond=0)


def ts_lit(moment: dt.datetime) -> Column:
    """A timestamp literal for a naive UTC datetime, independent of any zone."""
    return F.lit(moment.replace(tzinfo=UTC)).cast("timestamp")


def epoch_seconds(moment: dt.datetime) -> int:
    return int(moment.replace(tzinfo=UTC).timestamp())


def ceil_hour(ts: Column) -> Column:
    """The first hour start at or after ``ts``.

    A transfer at 10:00:00 is in the 10:00 sample, one at 10:00:01 first
    appears in the 11:00 sample; bucketing flows by this value keeps that
    rule while letting them be summed per hour before any ordering.
    """
    floored = F.date_trunc("hour", ts)
    return F.when(ts == floored, floored).otherwise(floored + F.expr("INTERVAL 1 HOUR"))


def week_start(col: Column) -> Column:
    """Monday of the UTC week of a date or timestamp, as a date."""
    return F.to_date(F.date_trunc("week", col))


def hour_spine(spark: SparkSession, start: dt.datetime, hours: int) -> DataFrame:
    """One row per hour start ``start, start+1h, ...`` (``hours`` rows), column ``hr``.

    Built from ``spark.range`` so that an empty window (``hours <= 0``) is
    an empty table rather than a sequence counting down.
    """
    base = epoch_seconds(start)
    return spark.range(max(int(hours), 0)).select(
        F.timestamp_seconds(F.lit(base) + F.col("id") * F.lit(3600)).alias("hr")
    )


def day_spine(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day ``first..last`` inclusive, column ``day``."""
    n = (last - first).days + 1
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )


def hours_between(start: dt.datetime, end: dt.datetime) -> int:
    return max(int((end - start) // HOUR), 0)
