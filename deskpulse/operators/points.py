"""Story-point measures of closed tickets and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.columns import (
    date_label, in_local_period, is_closed, item_label, local_date, task_points, ticket_points,
    within_cutoff)
from deskpulse.operators.tickets import team_members
from deskpulse.settings import Settings
from deskpulse.sources.tables import Tables


def split_points(states: DataFrame, fields: DataFrame, s: Settings) -> DataFrame:
    """Per state row: points and the request, linked and escalated measures.

    Each measure is the ticket's points or 0.  Request: the category is not
    excluded (NULL and unknown categories count).  Linked: the link flag is
    set or a linked ticket is named.  Escalated: the status is escalated.
    """
    j = states.join(fields.select("workorderid", "udf_double3"), "workorderid", "left")
    pts = ticket_points("udf_double3")
    zero = F.lit(0).cast("long")
    excluded = F.coalesce(F.col("categoryid").isin(*s.excluded_categories), F.lit(False))
    linked = F.coalesce(F.col("haslinkedrequest"), F.lit(False)) | F.col("linkedworkorderid").isNotNull()
    return j.select(
        "workorderid", pts.alias("points"),
        F.when(excluded, zero).otherwise(pts).alias("request_points"),
        F.when(linked, pts).otherwise(zero).alias("linked_points"),
        F.when(F.col("statusid") == s.escalated_status, pts).otherwise(zero).alias("escalated_points"),
        *[c for c in states.columns if c != "workorderid"])


def team_tasks(t: Tables, s: Settings, period: bool = True) -> DataFrame:
    """Closed tasks owned by team agents, within their cutoffs; see `team_work_items`."""
    tasks = t.tasks.where(is_closed("actualendtime") & F.col("ownerid").isin(*s.agents))
    if period:
        tasks = tasks.where(in_local_period("actualendtime", s))
    zero = F.lit(0).cast("long")
    return tasks.join(F.broadcast(team_members(t.users, s)), F.col("ownerid") == F.col("agent_id")).where(
        within_cutoff("agent_id", "actualendtime", s)).select(
        item_label(s.task_prefix, "taskid").alias("item_label"), "agent_id", "agent_name",
        F.col("actualendtime").alias("closed_ms"), task_points("addtional_cost").alias("points"),
        zero.alias("request_points"), zero.alias("linked_points"), zero.alias("escalated_points"))


def team_work_items(t: Tables, s: Settings, period: bool = True) -> DataFrame:
    """Closed tickets and tasks owned by team agents, within their cutoffs.

    One row per item: item_label ('request <id>' or 'task <id>'), agent_id,
    agent_name, closed_ms, done_date, points, request_points, linked_points,
    escalated_points.  With `period`, only items whose local closing date is
    in the reporting period (filtered on the raw column, so it reaches the
    scan).
    """
    wo = t.workorder.where(is_closed("resolvedtime"))
    if period:
        wo = wo.where(in_local_period("resolvedtime", s))
    states = t.states.where(F.col("ownerid").isin(*s.agents))
    tk = wo.select("workorderid", "resolvedtime").join(
        split_points(states, t.fields, s).select(
            "workorderid", F.col("ownerid").alias("agent_id"), "points", "request_points",
            "linked_points", "escalated_points"), "workorderid")
    tk = tk.join(F.broadcast(team_members(t.users, s)), "agent_id").where(within_cutoff("agent_id", "resolvedtime", s))
    tickets = tk.select(
        item_label(s.request_prefix, "workorderid").alias("item_label"), "agent_id", "agent_name",
        F.col("resolvedtime").alias("closed_ms"), "points", "request_points", "linked_points",
        "escalated_points")
    items = tickets.unionByName(team_tasks(t, s, period))
    return items.withColumn("done_date", date_label(local_date("closed_ms", s)))
