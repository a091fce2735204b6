"""Ticket-level steps: team selections, queue entries, first touches, spans.

History is large and redelivered; every step here reduces it to at most one
row per (ticket, agent) or per ticket with partial (map-side) aggregation
before any join, so a ticket or agent holding a large share of the log does
not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.columns import (
    display_name, is_closed, local_seconds, within_cutoff)
from deskpulse.settings import Settings
from deskpulse.sources.tables import Tables


def team_members(users: DataFrame, s: Settings) -> DataFrame:
    """Team agents that have a person row: agent_id, agent_name.

    At most len(s.agents) rows (userid is the key), so it is safe to
    broadcast whatever the size of the person table.
    """
    return users.where(F.col("userid").isin(*s.agents)).select(
        F.col("userid").alias("agent_id"), display_name().alias("agent_name"))


def team_operations(history: DataFrame, s: Settings) -> DataFrame:
    """History rows whose actor is a team agent."""
    return history.where(F.col("operationownerid").isin(*s.agents))


def team_queue_tickets(queue: DataFrame, s: Settings) -> DataFrame:
    return queue.where(F.col("queueid").isin(*s.queues)).select("workorderid", "queueid")


def allowed_category_states(states: DataFrame, categories: DataFrame, s: Settings) -> DataFrame:
    """States whose category is defined and not excluded (NULL and unknown drop)."""
    cats = categories.where(~F.col("categoryid").isin(*s.excluded_categories)).select("categoryid")
    return states.where(~F.col("categoryid").isin(*s.excluded_categories)).join(
        cats, "categoryid", "left_semi")


def customer_opened(workorder: DataFrame, s: Settings) -> DataFrame:
    """Tickets opened by someone outside the team; a NULL creator drops."""
    return workorder.where(F.col("createdbyid").isNotNull() & ~F.col("createdbyid").isin(*s.agents))


def team_queue_entries(history: DataFrame, diff: DataFrame, s: Settings) -> DataFrame:
    """Operations that moved a ticket into a team queue.

    One row per historyid: historyid, workorderid, operationtime, queue (the
    smallest matching text if an operation matches twice).  Column name and
    queue text must match exactly.  `history` may hold redelivered copies:
    only the matching operations are deduplicated, after the join, on the
    join's own partitioning.
    """
    hits = diff.where((F.col("columnname") == "QUEUEID") & F.col("current_value").isin(*s.queue_texts))
    hits = hits.groupBy("historyid").agg(F.min("current_value").alias("queue"))
    j = history.select("historyid", "workorderid", "operationtime").join(hits, "historyid")
    return j.groupBy("historyid").agg(F.first("workorderid").alias("workorderid"),
                                      F.first("operationtime").alias("operationtime"),
                                      F.first("queue").alias("queue"))


def first_queue_entries(history: DataFrame, diff: DataFrame, s: Settings) -> DataFrame:
    """Per ticket that entered a team queue: first_entry_ms, entries."""
    return team_queue_entries(history, diff, s).groupBy("workorderid").agg(
        F.min("operationtime").alias("first_entry_ms"), F.count("*").alias("entries"))


def agent_touch_minima(history: DataFrame, members: DataFrame, s: Settings) -> DataFrame:
    """Earliest counted operation per (ticket, team agent with a person row).

    Operations after an agent's cutoff never count.  A minimum is the same
    with or without redelivered copies, so raw history is used as is.
    """
    ops = team_operations(history, s).where(within_cutoff("operationownerid", "operationtime", s))
    ops = ops.join(F.broadcast(members.select(F.col("agent_id").alias("operationownerid"))),
                   "operationownerid", "left_semi")
    return ops.groupBy("workorderid", "operationownerid").agg(F.min("operationtime").alias("touch_ms"))


def first_touches(tickets: DataFrame, minima: DataFrame) -> DataFrame:
    """First touch per ticket by an agent other than its creator.

    `tickets` needs workorderid and createdbyid; a NULL creator matches no
    agent, so such tickets get no touch.  Ties in one millisecond go to the
    lower agent id.
    """
    j = minima.join(tickets.select("workorderid", "createdbyid"), "workorderid").where(
        F.col("operationownerid") != F.col("createdbyid"))
    best = j.groupBy("workorderid").agg(F.min(F.struct("touch_ms", "operationownerid")).alias("_m"))
    return best.select("workorderid", F.col("_m.operationownerid").alias("agent_id"),
                       F.col("_m.touch_ms").alias("touch_ms"))


def clock_start(created_ms: str, entry_ms: str, end_ms: str, s: Settings):
    """Local start second: the first team-queue entry if it lies strictly
    before the end (whole seconds), else creation."""
    entry = local_seconds(entry_ms, s)
    return F.when(F.col(entry_ms).isNotNull() & (local_seconds(end_ms, s) > entry), entry).otherwise(
        local_seconds(created_ms, s))


def resolution_spans(t: Tables, s: Settings, tickets: DataFrame | None = None) -> DataFrame:
    """Clock start and end (local seconds) of resolved tickets.

    Columns: workorderid, first_entry_ms, start_second, end_second, plus any
    other columns of `tickets` (default: all resolved tickets).
    """
    if tickets is None:
        tickets = t.workorder.where(is_closed("resolvedtime"))
    entries = first_queue_entries(t.raw_history, t.raw_diff, s).select("workorderid", "first_entry_ms")
    j = tickets.join(entries, "workorderid", "left")
    return j.withColumn("start_second", clock_start("createdtime", "first_entry_ms", "resolvedtime", s)) \
            .withColumn("end_second", local_seconds("resolvedtime", s))


def first_response_tickets(t: Tables, s: Settings) -> DataFrame:
    """Customer tickets with a queue and an allowed category: workorderid, createdbyid, createdtime, resolvedtime."""
    states = allowed_category_states(t.states, t.categories, s).select("workorderid")
    tickets = customer_opened(t.workorder, s).select("workorderid", "createdbyid", "createdtime", "resolvedtime")
    return tickets.join(states, "workorderid", "left_semi").join(
        t.queue.select("workorderid"), "workorderid", "left_semi")


def first_response_candidates(t: Tables, s: Settings) -> DataFrame:
    """Customer tickets eligible for the first-response measure, with their
    first team touch and clock start.

    Columns: workorderid, agent_id, agent_name, createdtime, touch_ms,
    first_entry_ms, start_second, end_second.
    """
    tickets = first_response_tickets(t, s)
    members = team_members(t.users, s)
    touches = first_touches(tickets, agent_touch_minima(t.raw_history, members, s))
    entries = first_queue_entries(t.raw_history, t.raw_diff, s).select("workorderid", "first_entry_ms")
    j = tickets.join(touches, "workorderid").join(entries, "workorderid", "left").join(
        F.broadcast(members), "agent_id")
    return j.select(
        "workorderid", "agent_id", "agent_name", "createdtime", "touch_ms", "first_entry_ms",
        clock_start("createdtime", "first_entry_ms", "touch_ms", s).alias("start_second"),
        local_seconds("touch_ms", s).alias("end_second"))
