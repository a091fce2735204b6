"""Ticket, task and point queries: the selections and measures the reports
are built from, exposed on their own for analysts and for checking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.columns import (
    date_label, day_of_seconds, display_name, in_local_period, is_closed, item_label, local_date,
    local_seconds, month_label, second_of_day, share_pct, task_points as task_points_col,
    wall_clock)
from deskpulse.operators import tickets as ops
from deskpulse.operators.points import split_points, team_tasks, team_work_items
from deskpulse.session import stored
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import load_tables

Std = STANDARD_SETTINGS


def team_operations(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Each history operation performed by a team agent, once."""
    h = load_tables(spark, path).raw_history
    h = ops.team_operations(h, s).select(
        "historyid", "workorderid", "operation", "operationownerid", "operationtime")
    return h.dropDuplicates(["historyid"])


def team_queue_tickets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets whose current queue is a team queue."""
    return ops.team_queue_tickets(load_tables(spark, path).queue, s)


def allowed_category_tickets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets whose category is defined (deleted or not) and not excluded."""
    t = load_tables(spark, path)
    return ops.allowed_category_states(t.states, t.categories, s).select("workorderid", "categoryid")


def customer_opened_tickets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets opened by someone outside the team (a NULL creator excludes)."""
    wo = load_tables(spark, path).workorder
    return ops.customer_opened(wo, s).select("workorderid", "createdbyid", "createdtime")


def team_queue_entries(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Every operation that moved a ticket into a team queue (exact text match)."""
    t = load_tables(spark, path)
    return ops.team_queue_entries(t.raw_history, t.raw_diff, s).select(
        "historyid", "workorderid", "operationtime", "queue")


def first_queue_entry(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per ticket: earliest team-queue entry (NULL if none) and entry count."""
    t = load_tables(spark, path)
    e = ops.first_queue_entries(t.raw_history, t.raw_diff, s)
    return t.workorder.select("workorderid").join(e, "workorderid", "left").select(
        "workorderid", "first_entry_ms",
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"))


def agent_first_touch(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per ticket: the first counted operation by a team agent other than its creator."""
    t = load_tables(spark, path)
    members = ops.team_members(t.users, s)
    return ops.first_touches(t.workorder, ops.agent_touch_minima(t.raw_history, members, s))


def resolution_spans(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per resolved ticket: first team-queue entry and the resolution span's
    clock start and end in local seconds (reversed spans kept)."""
    t = load_tables(spark, path)
    return ops.resolution_spans(t, s).select("workorderid", "first_entry_ms", "start_second", "end_second")


def enriched_tickets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets with a state row, joined to queue, points field and owner name."""
    t = load_tables(spark, path)
    # People who own tickets are few beside those who open them: a small table, which keeps
    # the tickets of a busy owner from meeting in one task.
    owners = stored(t.users.select(F.col("userid").alias("ownerid"), display_name().alias("owner_name")).join(
        t.states.select("ownerid").distinct(), "ownerid", "left_semi"))
    j = t.workorder.join(t.states, "workorderid").join(
        t.queue.select("workorderid", "queueid"), "workorderid", "left").join(
        t.fields.select("workorderid", "udf_double3"), "workorderid", "left").join(
        owners, "ownerid", "left")
    return j.select("workorderid", "createdbyid", "createdtime", "resolvedtime", "ownerid", "owner_name",
                    "categoryid", "statusid", "queueid", "udf_double3")


def ticket_points(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Rounded story points of every ticket (missing counts 1, 0 stays 0)."""
    t = load_tables(spark, path)
    j = t.workorder.select("workorderid").join(
        t.fields.select("workorderid", "udf_double3"), "workorderid", "left")
    from deskpulse.functions.columns import ticket_points as pts
    return j.select("workorderid", pts("udf_double3").alias("points"))


def task_points(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Rounded story points of every task (missing or 0 counts 1)."""
    t = load_tables(spark, path)
    return t.tasks.select("taskid", task_points_col("addtional_cost").alias("points"))


def ticket_point_split(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per state row: points and the independent request, linked and escalated measures."""
    t = load_tables(spark, path)
    return split_points(t.states, t.fields, s).select(
        "workorderid", "points", "request_points", "linked_points", "escalated_points")


def local_ticket_times(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Creation and resolution as local wall-clock times, dates and seconds of day."""
    wo = load_tables(spark, path).workorder
    c = local_seconds("createdtime", s)
    r = F.when(is_closed("resolvedtime"), local_seconds("resolvedtime", s))
    return wo.select("workorderid", wall_clock(c).alias("created_local"),
                     day_of_seconds(c).alias("created_date"), second_of_day(c).alias("created_second"),
                     wall_clock(r).alias("resolved_local"))


def agent_display_names(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Display names of team agents as the reports print them."""
    return ops.team_members(load_tables(spark, path).users, s)


def closed_work_items(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """All closed tickets and tasks, any owner, as one list of work items."""
    t = load_tables(spark, path)
    tickets = t.workorder.where(is_closed("resolvedtime")).join(
        t.states.select("workorderid", "ownerid"), "workorderid", "left").select(
        item_label(s.request_prefix, "workorderid").alias("item_label"), "ownerid",
        F.col("resolvedtime").alias("closed_ms"))
    tasks = t.tasks.where(is_closed("actualendtime")).select(
        item_label(s.task_prefix, "taskid").alias("item_label"), "ownerid",
        F.col("actualendtime").alias("closed_ms"))
    return tickets.unionByName(tasks).withColumn("done_date", date_label(local_date("closed_ms", s)))


def period_resolved_tickets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets resolved on a local date inside the reporting period."""
    wo = load_tables(spark, path).workorder
    return wo.where(in_local_period("resolvedtime", s)).select(
        "workorderid", local_date("resolvedtime", s).alias("resolved_date"))


def work_items_union(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Team agents' closed tickets and tasks with point measures, any date."""
    items = team_work_items(load_tables(spark, path), s, period=False)
    return items.select("item_label", "agent_name", "done_date", "points", "request_points",
                        "linked_points", "escalated_points")


def agent_points_all_time(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Lifetime point sums and escalation share per agent display name."""
    items = team_work_items(load_tables(spark, path), s, period=False)
    g = items.groupBy("agent_name").agg(
        F.count("*").alias("items"), *[F.sum(c).cast("long").alias(c) for c in
                                       ("points", "request_points", "linked_points", "escalated_points")])
    return g.withColumn("escalated_pct", share_pct("escalated_points", "request_points"))


def escalation_share_monthly(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Team-wide escalated and request points and their share per local closing month."""
    items = team_work_items(load_tables(spark, path), s, period=False)
    g = items.groupBy(month_label(local_date("closed_ms", s)).alias("month")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("points", "request_points", "escalated_points")])
    return g.withColumn("escalated_pct", share_pct("escalated_points", "request_points"))


def agent_monthly_tasks(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Closed tasks and their points per team agent and local closing month."""
    tasks = team_tasks(load_tables(spark, path), s, period=False)
    return tasks.groupBy("agent_id", month_label(local_date("closed_ms", s)).alias("month")).agg(
        F.count("*").alias("tasks"), F.sum("points").cast("long").alias("points"))
