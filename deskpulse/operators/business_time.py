"""Business calendars and working time of spans.

A calendar is one row per counted day.  Off-days (weekends, holidays) are
open shorter hours, not closed.  Days missing from the calendar count zero.

Working time of a span from local second S to local second E is

    sum over calendar days D, date(S) <= D <= date(E), of clamp_D(E) - clamp_D(S)

with clamp_D(t) = min(max(t, open_D), close_D) on D's absolute local seconds.
No calendar day in range means no result; E < S on one date is negative.

`business_seconds` evaluates that sum without expanding spans into days:
with C(t) = (working seconds of calendar days before date(t))
            + (clamp(t) - open) if date(t) is a calendar day,
the sum equals C(E) - C(S).  C is read from a dense day index (one row per
date between the calendar's first and last day), a small stored table that
Spark broadcasts by the size of its files, so spans are not shuffled for this step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.columns import (
    day_of_seconds, day_start_seconds, epoch_day, utc_date)
from deskpulse.session import stored
from deskpulse.settings import Settings


def observed_calendar(workorder: DataFrame) -> DataFrame:
    """Distinct UTC creation dates of all tickets: the days the desk was observed working."""
    return workorder.select(utc_date("createdtime").alias("day")).where(F.col("day").isNotNull()).distinct()


def all_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every date from first to last inclusive."""
    return spark.range(epoch_day(first), epoch_day(last) + 1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day"))


def classify_days(days: DataFrame, holidays: DataFrame, s: Settings) -> DataFrame:
    """Off-day flag and opening hours (seconds since local midnight) per day.

    A holiday listed twice still counts once.
    """
    hol = holidays.select(F.col("holidaydate").alias("day")).where(F.col("day").isNotNull()).distinct()
    hol = hol.withColumn("_hol", F.lit(True))
    out = days.join(hol, "day", "left")
    off = F.dayofweek("day").isin(1, 7) | F.col("_hol").isNotNull()
    return out.select(
        "day",
        off.alias("is_off"),
        F.when(off, s.offday_open).otherwise(s.workday_open).cast("int").alias("open_second"),
        F.when(off, s.offday_close).otherwise(s.workday_close).cast("int").alias("close_second"),
    ).withColumn("work_seconds", (F.col("close_second") - F.col("open_second")).cast("int"))


class DayIndex:
    """Dense per-date lookup of the running working-time total C.

    Columns: day, in_cal, open_abs, close_abs (absolute local seconds),
    before (working seconds of calendar days before `day`), days_before and
    days_upto (calendar days before / up to `day`).  The index spans
    [first, last + 1]; dates outside are clamped to its ends.
    """

    def __init__(self, spark: SparkSession, calendar: DataFrame,
                 bounds: tuple[dt.date, dt.date] | None = None) -> None:
        """`calendar`: day, open_second, close_second, work_seconds.  Without
        `bounds` the index spans the calendar's own first and last day,
        found in the same job that builds it."""
        cal = calendar.select("day", "open_second", "close_second", "work_seconds").withColumn(
            "_in", F.lit(True))
        if bounds is not None:
            dense = all_days(spark, bounds[0], bounds[1] + dt.timedelta(days=1))
        else:
            span = cal.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            dense = span.select(F.explode(F.sequence("lo", F.date_add("hi", 1))).alias("day"))
        joined = dense.join(cal, "day", "left")
        hours = F.coalesce(F.col("work_seconds").cast("long"), F.lit(0).cast("long"))
        flag = F.coalesce(F.col("_in"), F.lit(False))
        # One ordered pass over the days: one row per date the calendar spans.
        w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        index = joined.select(
            "day",
            flag.alias("in_cal"),
            (day_start_seconds("day") + F.col("open_second")).alias("open_abs"),
            (day_start_seconds("day") + F.col("close_second")).alias("close_abs"),
            F.coalesce(F.sum(hours).over(w), F.lit(0).cast("long")).alias("before"),
            F.coalesce(F.sum(flag.cast("long")).over(w), F.lit(0).cast("long")).alias("days_before"),
        ).withColumn("days_upto", F.col("days_before") + F.col("in_cal").cast("long"))
        self.df = stored(index)
        lo, hi = self.df.agg(F.min("day"), F.max("day")).first()
        if lo is None:
            self.first = self.last = dt.date(1970, 1, 1)
        else:
            self.first, self.last = lo, hi - dt.timedelta(days=1)
        self.bounds = None if lo is None else (self.first, self.last)

    def lookup(self, spans: DataFrame, sec_col: str, prefix: str) -> DataFrame:
        """Attach C(t) for the local second column `sec_col` as `<prefix>c`,
        plus `<prefix>days_before` and `<prefix>days_upto`."""
        day = day_of_seconds(sec_col)
        first, last1 = self.first, self.last + dt.timedelta(days=1)
        key = F.least(F.greatest(day, F.lit(first)), F.lit(last1))
        spans = spans.withColumn(f"{prefix}key", key).withColumn(f"{prefix}exact", day == key)
        idx = self.df.select(
            F.col("day").alias(f"{prefix}key"), F.col("in_cal").alias(f"{prefix}in"),
            F.col("open_abs").alias(f"{prefix}open"), F.col("close_abs").alias(f"{prefix}close"),
            F.col("before").alias(f"{prefix}before"),
            F.col("days_before").alias(f"{prefix}db"), F.col("days_upto").alias(f"{prefix}du"))
        out = spans.join(idx, f"{prefix}key", "left")
        t = F.col(sec_col)
        inside = F.col(f"{prefix}in") & F.col(f"{prefix}exact")
        clamp = F.least(F.greatest(t, F.col(f"{prefix}open")), F.col(f"{prefix}close"))
        c = F.col(f"{prefix}before") + F.when(inside, clamp - F.col(f"{prefix}open")).otherwise(F.lit(0))
        # The first row of the index has no days before it, the last has all.
        return out.select(
            *spans.columns,
            c.alias(f"{prefix}c"),
            F.col(f"{prefix}db").alias(f"{prefix}days_before"),
            F.when(inside, F.col(f"{prefix}du")).otherwise(F.col(f"{prefix}db")).alias(f"{prefix}days_upto"),
        ).drop(f"{prefix}key", f"{prefix}exact")


def business_seconds(spans: DataFrame, index: DayIndex, start_col: str = "start_second",
                     end_col: str = "end_second", out: str = "work_seconds") -> DataFrame:
    """Working seconds of each span; spans covering no calendar day drop.

    Only spans with both ends set are measured.
    """
    spans = spans.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull())
    a = index.lookup(spans, start_col, "_s_")
    b = index.lookup(a, end_col, "_e_")
    covered = (day_of_seconds(start_col) <= day_of_seconds(end_col)) & (
        F.col("_e_days_upto") - F.col("_s_days_before") > 0)
    return b.where(covered).withColumn(out, (F.col("_e_c") - F.col("_s_c")).cast("long")).drop(
        "_s_c", "_s_days_before", "_s_days_upto", "_e_c", "_e_days_before", "_e_days_upto")


def second_after(spans: DataFrame, index: DayIndex, start_col: str, seconds_col: str, out: str) -> DataFrame:
    """`spans` with the first local second by which more than `seconds_col` working seconds have passed since `start_col`.

    The inverse of `business_seconds`: the running total that must be reached lies within one
    calendar day.  Days and totals meet in steps as long as the shortest day.  Spans whose moment lies
    beyond the calendar drop.
    """
    days = index.df.where("in_cal").select("before", "open_abs", (F.col("close_abs") - F.col("open_abs")).alias("hours"))
    shortest = days.agg(F.min("hours")).first()[0] or 1
    step = lambda total: F.floor(total / shortest)
    days = days.withColumn("_step", F.explode(F.sequence(step(F.col("before") + 1), step(F.col("before") + F.col("hours")))))
    wanted = index.lookup(spans, start_col, "_s_").withColumn("_total", F.col("_s_c") + F.col(seconds_col) + 1)
    met = wanted.withColumn("_step", step(F.col("_total"))).join(days, "_step").where(
        (F.col("_total") > F.col("before")) & (F.col("_total") <= F.col("before") + F.col("hours")))
    return met.select(*spans.columns, (F.col("open_abs") + F.col("_total") - F.col("before")).alias(out))


def daily_work_slices(spans: DataFrame, calendar: DataFrame, start_col: str = "start_second",
                      end_col: str = "end_second", keys: tuple[str, ...] = ("workorderid",)) -> DataFrame:
    """One row per span and calendar day it covers, with that day's working seconds.

    This is the expanded form of `business_seconds`; its output grows with
    span length, so reports use `business_seconds` instead.
    """
    sd, ed = day_of_seconds(start_col), day_of_seconds(end_col)
    exploded = spans.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (sd <= ed)).select(
        *keys, start_col, end_col, F.explode(F.sequence(sd, ed)).alias("day"))
    cal = calendar.select("day", "open_second", "close_second")
    # Adaptive execution broadcasts the calendar once its (small) size is known.
    j = exploded.join(cal, "day")
    base = day_start_seconds("day")
    open_abs, close_abs = base + F.col("open_second"), base + F.col("close_second")

    def clamp(c: str):
        return F.least(F.greatest(F.col(c), open_abs), close_abs)

    return j.select(*keys, "day", (clamp(end_col) - clamp(start_col)).cast("long").alias("slice_seconds"))


def observed_day_index(spark: SparkSession, workorder: DataFrame, holidays: DataFrame,
                       s: Settings) -> DayIndex:
    """Day index of the observed calendar (days with new tickets)."""
    return DayIndex(spark, classify_days(observed_calendar(workorder), holidays, s))


def full_day_index(spark: SparkSession, first: dt.date, last: dt.date, holidays: DataFrame,
                   s: Settings) -> DayIndex:
    """Day index of a complete calendar where every date counts."""
    days = all_days(spark, first, last)
    return DayIndex(spark, classify_days(days, holidays, s), (first, last))


__all__ = ["DayIndex", "all_days", "business_seconds", "classify_days", "daily_work_slices",
           "full_day_index", "observed_calendar", "observed_day_index", "second_after"]
