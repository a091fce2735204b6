"""The three department reports.

first_response_report  working time from clock start to the first team touch
resolution_report      working time from clock start to resolution
throughput_report      story points closed, with escalation share

Each returns a department total (level 0), one row per agent (level 1) and
one row per item (level 2).  Clock start is the ticket's first entry into a
team queue when that precedes the end, else its creation.  Working time
counts only the hours of observed calendar days (see
`deskpulse.operators.business_time`).  Each agent's slowest tickets (the
waiver percentage, 3 by default) count as zero in the waived mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.columns import day_of_seconds, in_local_period, is_closed
from deskpulse.operators.business_time import (
    DayIndex, business_seconds, observed_day_index)
from deskpulse.operators.levels import stack_duration_levels, stack_points_levels
from deskpulse.operators.points import team_work_items
from deskpulse.operators.tickets import (
    allowed_category_states, first_response_candidates, resolution_spans, team_members)
from deskpulse.operators.waiver import waive_slowest
from deskpulse.session import materialize
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import Tables, load_tables


def resolution_tickets(t: Tables, s: Settings, period: bool = True) -> DataFrame:
    """Team-owned tickets now in a team queue with an allowed category.

    With `period`, only those resolved on a local date in the period.
    Columns: workorderid, createdtime, resolvedtime, agent_id, agent_name.
    """
    wo = t.workorder.select("workorderid", "createdtime", "resolvedtime")
    wo = wo.where(in_local_period("resolvedtime", s)) if period else wo.where(is_closed("resolvedtime"))
    states = allowed_category_states(t.states.where(F.col("ownerid").isin(*s.agents)), t.categories, s)
    queue = t.queue.where(F.col("queueid").isin(*s.queues)).select("workorderid")
    members = F.broadcast(team_members(t.users, s))
    j = wo.join(states.select("workorderid", F.col("ownerid").alias("agent_id")), "workorderid")
    return j.join(queue, "workorderid", "left_semi").join(members, "agent_id")


def resolution_detail(t: Tables, s: Settings, index: DayIndex, period: bool = True) -> DataFrame:
    """Per resolution-report ticket: span and working seconds (before the waiver)."""
    spans = resolution_spans(t, s, resolution_tickets(t, s, period))
    return business_seconds(spans, index)


def first_response_detail(t: Tables, s: Settings, index: DayIndex, period: bool = True) -> DataFrame:
    """Per first-response ticket: span to the first touch and working seconds."""
    c = first_response_candidates(t, s)
    if period:
        c = c.where(day_of_seconds("start_second").between(F.lit(s.period_start), F.lit(s.period_end)))
    return business_seconds(c, index)


def with_waiver(detail: DataFrame, s: Settings, keys: tuple[str, ...] = ("agent_id",)) -> DataFrame:
    """Detail with rank, quota, waived and waived_seconds.

    The detail is written once before ranking, which samples and shuffles
    it and counts its groups; the ranking stores its own numbering, so the
    waived rows that every report level reads are a join of stored rows
    with two small tables.
    """
    detail = materialize(detail.select(
        "workorderid", *[k for k in keys if k != "agent_id"], "agent_id", "agent_name",
        "start_second", "end_second", "work_seconds"))
    return waive_slowest(detail, list(keys), "work_seconds", "workorderid", s.waiver_pct)


def duration_report(detail: DataFrame, s: Settings) -> DataFrame:
    """Waive and stack a duration detail into the three-level report."""
    return stack_duration_levels(with_waiver(detail, s), s.total_label)


def first_response_report(t: Tables, s: Settings, index: DayIndex | None = None) -> DataFrame:
    """Customer tickets whose clock start falls in the period, timed to the
    first touch by a team agent other than the creator (cutoffs apply); the
    touching agent is credited.  `index` may be shared between reports."""
    spark = t.workorder.sparkSession
    index = index or observed_day_index(spark, t.workorder, t.holidays, s)
    return duration_report(first_response_detail(t, s, index), s)


def resolution_report(t: Tables, s: Settings, index: DayIndex | None = None) -> DataFrame:
    """Team-owned tickets in a team queue resolved in the period, timed from
    clock start to resolution; the owner is credited, any creator, no
    cutoffs.  `index` may be shared between reports."""
    spark = t.workorder.sparkSession
    index = index or observed_day_index(spark, t.workorder, t.holidays, s)
    return duration_report(resolution_detail(t, s, index), s)


def throughput_report(t: Tables, s: Settings) -> DataFrame:
    """Closed tickets and tasks of team agents in the period with their points;
    agents are grouped by display name.  Ordered total, agents, items."""
    items = team_work_items(t, s, period=True)
    return stack_points_levels(items, s.total_label)


def first_response_report_job(spark: SparkSession, path: str,
                              settings: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Working time from clock start to the first team touch: per ticket, per agent, department."""
    return first_response_report(load_tables(spark, path), settings)


def resolution_report_job(spark: SparkSession, path: str,
                          settings: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Working time from clock start to resolution: per ticket, per owning agent, department."""
    return resolution_report(load_tables(spark, path), settings)


def throughput_report_job(spark: SparkSession, path: str,
                          settings: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Story points closed in the period with request, linked and escalated points and share."""
    return throughput_report(load_tables(spark, path), settings)
