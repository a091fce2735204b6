"""Working-time queries: calendars, per-ticket business time and the
breakdowns of the duration reports by agent, queue, category and priority."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.columns import (
    day_of_seconds, day_start_seconds, format_duration, is_closed, local_date, local_seconds,
    mean_seconds, month_label, default_period_end, default_period_start)
from deskpulse.operators import tickets as ops
from deskpulse.operators.business_time import (
    DayIndex, business_seconds, classify_days, daily_work_slices as slices_op, full_day_index,
    observed_calendar, observed_day_index)
from deskpulse.plans.reports import (
    duration_report, first_response_detail, resolution_detail, with_waiver)
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import Tables, load_tables

Std = STANDARD_SETTINGS


def _index(t: Tables, s: Settings) -> DayIndex:
    return observed_day_index(t.workorder.sparkSession, t.workorder, t.holidays, s)


def calendar_days(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """The observed business calendar with off-day flags and opening hours."""
    t = load_tables(spark, path)
    return classify_days(observed_calendar(t.workorder), t.holidays, s)


def calendar_gap_report(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Runs of dates missing between the first and last observed calendar day.

    The calendar has one row per day the data covers, so ordering it in one
    window is bounded by the date range, not by the ticket count.
    """
    days = observed_calendar(load_tables(spark, path).workorder)
    nxt = F.lead("day").over(Window.orderBy("day"))
    d = days.select("day", nxt.alias("next_day"))
    gap = F.datediff("next_day", "day") - 1
    return d.where(gap > 0).select(
        F.date_add("day", 1).alias("gap_start"), F.date_sub("next_day", 1).alias("gap_end"),
        gap.cast("int").alias("days"))


def daily_work_slices(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Working seconds of each resolution span on each calendar day it covers."""
    t = load_tables(spark, path)
    spans = ops.resolution_spans(t, s)
    cal = classify_days(observed_calendar(t.workorder), t.holidays, s)
    return slices_op(spans, cal)


def ticket_business_time(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Working seconds from clock start to resolution of every resolved ticket."""
    t = load_tables(spark, path)
    bt = business_seconds(ops.resolution_spans(t, s), _index(t, s))
    return bt.select("workorderid", "work_seconds", format_duration("work_seconds").alias("work_time"))


def clamp_operations_to_hours(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Team operations on calendar days with their local time moved into working hours."""
    t = load_tables(spark, path)
    cal = classify_days(observed_calendar(t.workorder), t.holidays, s)
    h = ops.team_operations(t.raw_history, s).dropDuplicates(["historyid"]).select("historyid", "operationtime")
    h = h.withColumn("local_second", local_seconds("operationtime", s)).withColumn(
        "day", day_of_seconds("local_second"))
    # The calendar is small; adaptive execution broadcasts it once its size is known.
    j = h.join(cal, "day")
    base = day_start_seconds("day")
    clamped = F.least(F.greatest(F.col("local_second"), base + F.col("open_second")),
                      base + F.col("close_second"))
    return j.select("historyid", "local_second", clamped.cast("long").alias("clamped_second"))


def default_reporting_period(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """The default 26th-to-25th period for each local date tickets were created on."""
    wo = load_tables(spark, path).workorder
    d = wo.select(local_date("createdtime", s).alias("as_of")).distinct()
    return d.select("as_of", default_period_start("as_of", s.period_end_day).alias("period_start"),
                    default_period_end("as_of", s.period_end_day).alias("period_end"))


def first_response_per_ticket(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Working time to the first team touch for every customer ticket, any date."""
    t = load_tables(spark, path)
    d = first_response_detail(t, s, _index(t, s), period=False)
    return d.select("workorderid", "agent_id", "start_second", "end_second", "work_seconds")


def response_and_resolution(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """First-response and resolution working time side by side per ticket."""
    t = load_tables(spark, path)
    idx = _index(t, s)
    r = first_response_detail(t, s, idx, period=False).select(
        "workorderid", F.col("agent_id").alias("responder_id"), F.col("work_seconds").alias("response_seconds"))
    z = business_seconds(ops.resolution_spans(t, s), idx).select(
        "workorderid", F.col("work_seconds").alias("resolution_seconds"))
    return r.join(z, "workorderid", "full").select(
        "workorderid", "responder_id", "response_seconds", "resolution_seconds")


def span_day_bounds(t: Tables, s: Settings) -> tuple[dt.date, dt.date]:
    """Local dates that every clock start and end lies within (two small aggregate jobs)."""
    w = t.workorder.agg(F.min("createdtime").alias("a"), F.max("createdtime").alias("b"),
                        F.max(F.when(is_closed("resolvedtime"), F.col("resolvedtime"))).alias("c")).first()
    h = t.raw_history.agg(F.min("operationtime").alias("a"), F.max("operationtime").alias("b")).first()
    lo = [v for v in (w["a"], h["a"]) if v is not None]
    hi = [v for v in (w["b"], w["c"], h["b"]) if v is not None]
    off = s.utc_offset_seconds

    def day(ms: int) -> dt.date:
        return dt.date(1970, 1, 1) + dt.timedelta(days=(ms // 1000 + off) // 86400)

    if not lo:
        return dt.date(1970, 1, 1), dt.date(1970, 1, 1)
    return day(min(lo)), day(max(hi))


def full_calendar_resolution_report(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """The resolution report with every date counted as a calendar day."""
    t = load_tables(spark, path)
    first, last = span_day_bounds(t, s)
    idx = full_day_index(spark, first, last, t.holidays, s)
    return duration_report(resolution_detail(t, s, idx), s)


def waived_detail(t: Tables, s: Settings) -> DataFrame:
    return with_waiver(resolution_detail(t, s, _index(t, s)), s)


def agent_ticket_counts(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per team agent: tickets in the resolution report and the waiver quota."""
    t = load_tables(spark, path)
    d = resolution_detail(t, s, _index(t, s))
    from deskpulse.functions.columns import quota
    return d.groupBy("agent_id").agg(F.count("*").alias("tickets")).withColumn(
        "quota", quota("tickets", s.waiver_pct))


def waived_resolution_times(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Rank of each resolution-report ticket within its agent and whether it is waived."""
    w = waived_detail(load_tables(spark, path), s)
    return w.select("workorderid", "agent_id", "work_seconds", "rank", "waived", "waived_seconds")


def waiver_sensitivity(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Department waived mean resolution time for waiver percentages 0..10.

    Tickets are ranked once; each percentage only changes the quota, so the
    eleven variants are one aggregation over (ticket x 11) rows.
    """
    t = load_tables(spark, path)
    ranked = waived_detail(t, s).select("agent_id", "work_seconds", "rank")
    sizes = ranked.groupBy("agent_id").agg(F.count("*").alias("n"))
    # One row per agent in the report, at most the team size.
    j = ranked.join(F.broadcast(sizes), "agent_id").withColumn(
        "pct", F.explode(F.sequence(F.lit(0), F.lit(10))))
    q = F.bround(F.col("n") * F.col("pct") / F.lit(100.0), 0)
    v = F.when(F.col("rank") <= q, F.lit(0)).otherwise(F.col("work_seconds"))
    g = j.groupBy("pct").agg(F.sum(v).alias("_s"), F.count("*").alias("_c"))
    pcts = spark.range(0, 11).select(F.col("id").cast("int").alias("pct"))
    return pcts.join(g, "pct", "left").select(
        F.col("pct").cast("int"), mean_seconds("_s", F.coalesce("_c", F.lit(0))).alias("waived_mean"))


def resolution_time_buckets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per agent, resolution-report tickets per whole-hour bucket (48 = 48 h or more)."""
    t = load_tables(spark, path)
    d = resolution_detail(t, s, _index(t, s))
    w = F.col("work_seconds")
    b = F.when(w < 0, F.lit(-1)).otherwise(F.least(F.floor(w / 3600), F.lit(48))).cast("int")
    return d.groupBy("agent_id", b.alias("bucket")).agg(F.count("*").alias("tickets"))


def queue_resolution_times(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Mean and max business resolution time per current team queue and month."""
    t = load_tables(spark, path)
    d = resolution_detail(t, s, _index(t, s)).join(t.queue.select("workorderid", "queueid"), "workorderid")
    g = d.groupBy("queueid", F.date_format(day_of_seconds("end_second"), "yyyy-MM").alias("month")).agg(
        F.count("*").alias("tickets"), F.sum("work_seconds").alias("_s"),
        F.max("work_seconds").alias("max_seconds"))
    return g.select("queueid", "month", "tickets", mean_seconds("_s", "tickets").alias("mean_seconds"),
                    "max_seconds")


def category_resolution_times(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Mean business resolution time and escalated tickets per category."""
    t = load_tables(spark, path)
    d = resolution_detail(t, s, _index(t, s)).join(
        t.states.select("workorderid", "categoryid", "statusid"), "workorderid")
    g = d.groupBy("categoryid").agg(
        F.count("*").alias("tickets"), F.sum("work_seconds").alias("_s"),
        F.sum(F.when(F.col("statusid") == s.escalated_status, 1).otherwise(0)).cast("long").alias("escalated"))
    g = g.join(t.categories.select("categoryid", "categoryname"), "categoryid", "left")
    return g.select("categoryid", "categoryname", "tickets",
                    mean_seconds("_s", "tickets").alias("mean_seconds"), "escalated")


def priority_first_response(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Mean first-response working time per priority and month of clock start."""
    t = load_tables(spark, path)
    d = first_response_detail(t, s, _index(t, s), period=False).join(
        t.states.select("workorderid", "priorityid"), "workorderid")
    g = d.groupBy("priorityid", month_label(day_of_seconds("start_second")).alias("month")).agg(
        F.count("*").alias("tickets"), F.sum("work_seconds").alias("_s"))
    return g.select("priorityid", "month", "tickets", mean_seconds("_s", "tickets").alias("mean_seconds"))


def requester_ticket_volume(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets per requester, how many are resolved and the mean first-response time."""
    t = load_tables(spark, path)
    resp = first_response_detail(t, s, _index(t, s), period=False).select("workorderid", "work_seconds")
    j = t.workorder.select("workorderid", "requesterid", "resolvedtime").join(resp, "workorderid", "left")
    g = j.groupBy("requesterid").agg(
        F.count("*").alias("tickets"),
        F.count(F.when(is_closed("resolvedtime"), 1)).alias("resolved"),
        F.sum("work_seconds").alias("_s"), F.count("work_seconds").alias("_c"))
    return g.select("requesterid", "tickets", "resolved", mean_seconds("_s", "_c").alias("mean_response_seconds"))


def agent_backlog_aging(spark: SparkSession, path: str, s: Settings = Std,
                        as_of_ms: int | None = None) -> DataFrame:
    """Open tickets owned by team agents, by working-time age in whole hours.

    Age is the business time from the ticket's clock start (its first team
    queue entry when that came before `as_of_ms`, else creation) to
    `as_of_ms`, by default the latest ticket creation in the data.  Buckets
    as in the resolution histogram: 48 means 48 hours or more, -1 negative.
    Shows who holds the oldest unfinished work.
    """
    t = load_tables(spark, path)
    if as_of_ms is None:
        as_of_ms = t.workorder.agg(F.max("createdtime")).first()[0]
    if as_of_ms is None:
        return spark.createDataFrame([], "agent_id long, agent_name string, bucket int, tickets long")
    members = F.broadcast(ops.team_members(t.users, s))
    open_t = t.workorder.where(~is_closed("resolvedtime") & (F.col("createdtime") <= F.lit(as_of_ms))).select(
        "workorderid", "createdtime")
    owned = open_t.join(t.states.where(F.col("ownerid").isin(*s.agents)).select(
        "workorderid", F.col("ownerid").alias("agent_id")), "workorderid").join(members, "agent_id")
    entries = ops.first_queue_entries(t.raw_history, t.raw_diff, s).select("workorderid", "first_entry_ms")
    spans = owned.join(entries, "workorderid", "left").withColumn("_asof", F.lit(as_of_ms).cast("long"))
    spans = spans.withColumn("start_second", ops.clock_start("createdtime", "first_entry_ms", "_asof", s)) \
                 .withColumn("end_second", local_seconds("_asof", s))
    aged = business_seconds(spans, _index(t, s))
    w = F.col("work_seconds")
    b = F.when(w < 0, F.lit(-1)).otherwise(F.least(F.floor(w / 3600), F.lit(48))).cast("int")
    return aged.groupBy("agent_id", "agent_name", b.alias("bucket")).agg(F.count("*").alias("tickets"))
