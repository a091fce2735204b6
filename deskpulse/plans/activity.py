"""History and intake queries: who did what and when, change-log derived
ticket states, requester volumes, backlog and data-quality counts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.columns import (
    day_of_seconds, display_name, is_closed, local_date, local_seconds, second_of_day,
    within_cutoff)
from deskpulse.operators import tickets as ops
from deskpulse.operators.business_time import all_days, classify_days, observed_calendar
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import load_tables

Std = STANDARD_SETTINGS


def agent_daily_touches(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per team agent and local day: distinct operations and tickets worked on."""
    h = ops.team_operations(load_tables(spark, path).raw_history, s).dropDuplicates(["historyid"])
    return h.groupBy(F.col("operationownerid").alias("agent_id"),
                     local_date("operationtime", s).alias("day")).agg(
        F.count("*").alias("operations"), F.countDistinct("workorderid").alias("tickets"))


def agent_cutoff_activity(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per team agent: operations that count and those after their cutoff (UTC date)."""
    h = ops.team_operations(load_tables(spark, path).raw_history, s).dropDuplicates(["historyid"])
    ok = within_cutoff("operationownerid", "operationtime", s)
    return h.groupBy(F.col("operationownerid").alias("agent_id")).agg(
        F.count(F.when(ok, 1)).alias("counted"), F.count(F.when(~ok, 1)).alias("cut"))


def off_hours_operations(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per team agent: operations on calendar days, those on off-days and those
    outside the day's working hours."""
    t = load_tables(spark, path)
    cal = classify_days(observed_calendar(t.workorder), t.holidays, s)
    h = ops.team_operations(t.raw_history, s).dropDuplicates(["historyid"]).select("operationownerid", "operationtime")
    h = h.withColumn("_ls", local_seconds("operationtime", s)).withColumn("day", day_of_seconds("_ls"))
    j = h.join(cal, "day")
    sod = second_of_day("_ls")
    after = (sod < F.col("open_second")) | (sod >= F.col("close_second"))
    return j.groupBy(F.col("operationownerid").alias("agent_id")).agg(
        F.count("*").alias("operations"), F.count(F.when(F.col("is_off"), 1)).alias("off_day"),
        F.count(F.when(after, 1)).alias("after_hours"))


def ticket_activity_summary(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per ticket: operations, distinct actors, team actors, first/last time and
    operations dated before its creation."""
    t = load_tables(spark, path)
    h = t.history.select("workorderid", "operationownerid", "operationtime", F.lit(1).alias("found"))
    # Tickets without history keep one row, whose columns from it are all null.
    j = t.workorder.select("workorderid", "createdtime").join(h, "workorderid", "left")
    per_actor = j.groupBy("workorderid", "operationownerid").agg(
        F.count("found").alias("n"), F.min("operationtime").alias("a"), F.max("operationtime").alias("b"),
        F.count_if(F.col("operationtime") < F.col("createdtime")).alias("early"))
    return per_actor.groupBy("workorderid").agg(
        F.sum("n").alias("operations"), F.count("operationownerid").alias("actors"),
        F.count_if(F.col("operationownerid").isin(*s.agents)).alias("team_actors"),
        F.min("a").alias("first_ms"), F.max("b").alias("last_ms"), F.sum("early").alias("early"))


def _changes(t, column: str) -> DataFrame:
    """Distinct change rows of one field joined to their operation."""
    d = t.diff.where(F.col("columnname") == column).select("historyid", "current_value")
    return d.join(t.history.select("historyid", "workorderid", "operationtime"), "historyid")


def ticket_queue_path(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per ticket: the queues it was moved into, in order, and its team-queue entries.

    Each ticket's moves are collected into one array: that array is the
    result itself, and its length is the ticket's number of queue changes.
    """
    t = load_tables(spark, path)
    c = _changes(t, "QUEUEID").where(F.col("current_value").isNotNull())
    g = c.groupBy("workorderid").agg(
        F.array_sort(F.collect_list(F.struct("operationtime", "historyid", "current_value"))).alias("_p"))
    p = F.transform("_p", lambda x: x["current_value"])
    out = g.select("workorderid", p.alias("path"))
    texts = F.array(*[F.lit(q) for q in s.queue_texts])
    return out.select("workorderid", "path", F.size("path").alias("moves"),
                      F.size(F.filter("path", lambda v: F.array_contains(texts, v))).alias("team_entries"))


def ticket_reassignments(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per ticket: owner changes, distinct owners and the latest owner value."""
    t = load_tables(spark, path)
    c = _changes(t, "OWNERID")
    per_op = c.groupBy("workorderid", "historyid", "operationtime").agg(
        F.max("current_value").alias("_v"))
    changes = per_op.groupBy("workorderid").agg(
        F.count("*").alias("changes"),
        F.max(F.struct("operationtime", "historyid", "_v")).alias("_last"))
    owners = c.where(F.col("current_value").isNotNull()).groupBy("workorderid").agg(
        F.countDistinct("current_value").alias("owners"))
    j = changes.join(owners, "workorderid", "left")
    return j.select("workorderid", "changes", F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
                    F.col("_last._v").alias("last_owner"))


def ticket_state_from_history(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Latest status, owner and queue from the change log next to the current
    state tables, and whether they agree."""
    t = load_tables(spark, path)
    names = {"STATUSID": "log_status", "OWNERID": "log_owner", "QUEUEID": "log_queue"}
    changes = t.diff.where(F.col("columnname").isin(*names)).join(
        t.history.select("historyid", "workorderid", "operationtime"), "historyid")
    change = F.struct("operationtime", "historyid", F.col("current_value").isNotNull(), "current_value")
    j = changes.groupBy("workorderid").agg(
        *[F.max(F.when(F.col("columnname") == c, change))["current_value"].alias(name) for c, name in names.items()])
    j = j.join(t.states.select("workorderid", F.col("statusid").cast("string").alias("state_status"),
                               F.col("ownerid").cast("string").alias("state_owner")), "workorderid", "left")
    j = j.join(t.queue.select("workorderid", F.col("queueid").cast("string").alias("state_queue")),
               "workorderid", "left")

    def agree(a: str, b: str):
        return F.col(a).isNull() | F.coalesce(F.col(a) == F.col(b), F.lit(False))

    m = agree("log_status", "state_status") & agree("log_owner", "state_owner") & agree("log_queue", "state_queue")
    return j.select("workorderid", "log_status", "log_owner", "log_queue", "state_status", "state_owner",
                    "state_queue", m.alias("matches"))


def status_intervals(t) -> DataFrame:
    """Each status change as a validity interval, numbered per ticket (within one operation, null comes first)."""
    c = _changes(t, "STATUSID")
    order = Window.partitionBy("workorderid").orderBy("operationtime", "historyid", F.asc_nulls_first("current_value"))
    out = c.select("workorderid", F.row_number().over(order).alias("seq"), "historyid",
                   F.col("current_value").alias("status"), F.col("operationtime").alias("valid_from_ms"),
                   F.lead("operationtime").over(order).alias("valid_to_ms"))
    return out.withColumn("is_current", F.col("valid_to_ms").isNull())


def top_requesters(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """The twenty requesters who opened the most tickets (ties: lower id)."""
    t = load_tables(spark, path)
    g = t.workorder.groupBy("requesterid").agg(F.count("*").alias("tickets"))
    top = g.orderBy(F.col("tickets").desc(), F.col("requesterid").asc()).limit(20)
    names = t.users.select(F.col("userid").alias("requesterid"), display_name().alias("requester_name"))
    r = top.join(names, "requesterid", "left")
    w = Window.orderBy(F.col("tickets").desc(), F.col("requesterid").asc())
    return r.select(F.row_number().over(w).cast("int").alias("rank"), "requesterid", "requester_name",
                    "tickets")


def open_backlog_daily(spark: SparkSession, path: str, s: Settings = Std,
                       first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Tickets open at the end of each local day from `first` to `last`; by default
    the settings' covered dates, or the days on which tickets were opened or resolved.

    Each ticket adds +1 on its creation day and -1 on the day it is resolved
    (its creation day if resolved before creation); the backlog is the
    running sum.  Tickets become daily deltas before any shuffle, so the
    ordered pass runs over one row per day.
    """
    wo = load_tables(spark, path).workorder
    c = local_date("createdtime", s)
    r = F.when(is_closed("resolvedtime"), F.greatest(local_date("resolvedtime", s), c))
    # A resolution on day d means closed by the end of d: it leaves the count that day.
    events = wo.select(c.alias("day"), F.lit(1).alias("d")).unionByName(
        wo.where(r.isNotNull()).select(r.alias("day"), F.lit(-1).alias("d")))
    if first is None or last is None:
        found = s.covered or events.agg(F.min("day"), F.max("day")).first()
        first, last = first or found[0], last or found[1]
        if first is None:
            return spark.createDataFrame([], "day date, open long")
    # Everything before the first reported day is carried in as its opening balance.
    events = events.where(F.col("day") <= F.lit(last)).withColumn("day", F.greatest("day", F.lit(first)))
    deltas = events.groupBy("day").agg(F.sum("d").alias("d"))
    days = all_days(spark, first, last).join(deltas, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", F.coalesce(F.sum("d").over(w), F.lit(0)).cast("long").alias("open"))


def weekly_ticket_intake(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets opened, resolved and escalated per local ISO week and opener kind."""
    t = load_tables(spark, path)
    j = t.workorder.join(t.states.select("workorderid", "statusid"), "workorderid", "left")
    c = local_date("createdtime", s)
    team = F.coalesce(F.col("createdbyid").isin(*s.agents), F.lit(False))
    return j.groupBy(F.date_trunc("week", c).cast("date").alias("week_start"),
                     team.alias("opened_by_team")).agg(
        F.count("*").alias("opened"), F.count(F.when(is_closed("resolvedtime"), 1)).alias("resolved"),
        F.count(F.when(F.col("statusid") == s.escalated_status, 1)).alias("escalated"))


def history_quality_check(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Counts of each known defect of the raw tables, always all nine rules."""
    t = load_tables(spark, path)
    known = F.lit(True)
    # Copies of a row collapse before anything else is looked up; a long text is compared by its hash.
    row = ["historyid", "workorderid", "operation", "operationownerid", "operationtime"]
    history = t.raw_history.groupBy(*row, F.sha2("description", 256)).agg(F.count("*").alias("copies")).join(
        t.workorder.select("workorderid", "createdtime", known.alias("ticket")), "workorderid", "left").agg(
        F.sum(F.col("copies") - 1).alias("repeated_history"),
        F.sum(F.when(F.col("ticket").isNull(), F.col("copies"))).alias("history_unknown_ticket"),
        F.count_if(F.col("operationtime") < F.col("createdtime")).alias("operation_before_creation"))
    changes = t.raw_diff.join(t.raw_history.select("historyid"), "historyid", "left_anti").agg(
        F.count("*").alias("diff_unknown_history"))
    tickets = t.workorder.join(t.states.select("workorderid", known.alias("state")), "workorderid", "left").agg(
        F.count_if(is_closed("resolvedtime") & (F.col("resolvedtime") < F.col("createdtime"))).alias("reversed_resolution"),
        F.count_if(F.col("state").isNull()).alias("ticket_without_state"))
    states = t.states.join(t.categories.select("categoryid", known.alias("category")), "categoryid", "left").join(
        t.workorder.select(F.col("workorderid").alias("linkedworkorderid"), known.alias("linked")),
        "linkedworkorderid", "left").agg(
        F.count_if(F.col("categoryid").isNotNull() & F.col("category").isNull()).alias("undefined_category"),
        F.count_if(F.col("linkedworkorderid").isNotNull() & F.col("linked").isNull()).alias("dangling_link"))
    holidays = t.holidays.agg((F.count("*") - F.countDistinct("holidaydate")).alias("repeated_holiday"))
    counts = [df.unpivot([], df.columns, "rule", "offending_rows") for df in (history, changes, tickets, states, holidays)]
    return reduce(DataFrame.unionByName, counts).select(
        "rule", F.coalesce("offending_rows", F.lit(0)).cast("long").alias("offending_rows"))


def agent_open_backlog(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per team agent (current owner with a person row): tickets still open
    (no resolution time, or 0), how many of them sit in a team queue, and
    the local creation date of the oldest one.  Shows who holds the oldest
    unfinished work."""
    t = load_tables(spark, path)
    members = F.broadcast(ops.team_members(t.users, s))
    open_t = t.workorder.where(~is_closed("resolvedtime")).select("workorderid", "createdtime")
    states = t.states.where(F.col("ownerid").isin(*s.agents)).select(
        "workorderid", F.col("ownerid").alias("agent_id"))
    j = open_t.join(states, "workorderid").join(members, "agent_id").join(
        t.queue.select("workorderid", "queueid"), "workorderid", "left")
    in_team = F.coalesce(F.col("queueid").isin(*s.queues), F.lit(False))
    return j.groupBy("agent_id", "agent_name").agg(
        F.count("*").alias("open_tickets"), F.count(F.when(in_team, 1)).alias("in_team_queues"),
        F.min(local_date("createdtime", s)).alias("oldest_created"))


# Status ids of finished work in the helpdesk: resolved and closed.
FINISHED_STATUSES = ("3", "4")


def reopened_tickets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets moved from a finished status (resolved or closed) back to an
    unfinished one in the change log: how often, when last, and the current owner."""
    t = load_tables(spark, path)
    following = F.lead("status").over(Window.partitionBy("workorderid").orderBy("seq"))
    # A status without a successor, or with a null one, is not reopened.
    reopen = status_intervals(t).withColumn("next_status", following).where(
        F.col("status").isin(*FINISHED_STATUSES) & ~F.col("next_status").isin(*FINISHED_STATUSES))
    g = reopen.groupBy("workorderid").agg(F.count("*").alias("reopens"), F.max("valid_to_ms").alias("last_reopen_ms"))
    return g.join(t.states.select("workorderid", "ownerid"), "workorderid", "left").select(
        "workorderid", "reopens", "last_reopen_ms", "ownerid")
