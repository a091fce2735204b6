"""Stacking detail rows with per-agent and department summary rows.

Reports return three levels in one table: 0 the department total (always
exactly one row, NULL measures on empty input), 1 one row per agent, 2 one
row per item.  This is a hand-written rollup: Spark's `rollup` yields no
total row on empty input and cannot group level 1 by two keys while level 0
carries a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.columns import format_duration, mean_seconds, share_pct, wall_clock

DURATION_COLUMNS = ["level", "ticket_id", "agent_id", "agent_name", "started_at", "ended_at",
                    "work_seconds", "waived_seconds", "work_time", "waived_time"]

POINTS_COLUMNS = ["level", "agent_name", "item_label", "done_date", "points", "request_points",
                  "linked_points", "escalated_points", "escalated_pct"]


def _duration_means(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys) if keys else df
    return g.agg(F.sum("work_seconds").alias("_sw"), F.sum("waived_seconds").alias("_sv"),
                 F.count("work_seconds").alias("_c")).select(
        *keys, mean_seconds("_sw", "_c").alias("work_seconds"),
        mean_seconds("_sv", "_c").alias("waived_seconds"))


def stack_duration_levels(detail: DataFrame, total_label: str) -> DataFrame:
    """`detail`: workorderid, agent_id, agent_name, start_second, end_second,
    work_seconds, waived_seconds.  Means are sum / count truncated toward zero."""
    d = detail.select(
        F.lit(2).alias("level"), F.col("workorderid").alias("ticket_id"), "agent_id", "agent_name",
        wall_clock("start_second").alias("started_at"), wall_clock("end_second").alias("ended_at"),
        F.col("work_seconds").cast("long").alias("work_seconds"),
        F.col("waived_seconds").cast("long").alias("waived_seconds"))
    agents = _duration_means(detail, ["agent_id", "agent_name"]).withColumn("level", F.lit(1))
    total = _duration_means(detail, []).withColumn("level", F.lit(0)).withColumn(
        "agent_name", F.lit(total_label))
    out = total.unionByName(agents, allowMissingColumns=True).unionByName(d, allowMissingColumns=True)
    return out.select(
        F.col("level").cast("int"), F.col("ticket_id").cast("long"), F.col("agent_id").cast("long"),
        F.col("agent_name").cast("string"), F.col("started_at").cast("timestamp_ntz"),
        F.col("ended_at").cast("timestamp_ntz"), "work_seconds", "waived_seconds",
        format_duration("work_seconds").alias("work_time"),
        format_duration("waived_seconds").alias("waived_time"))


def _point_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys) if keys else df
    return g.agg(*[F.sum(c).cast("long").alias(c) for c in
                   ("points", "request_points", "linked_points", "escalated_points")]).withColumn(
        "escalated_pct", share_pct("escalated_points", "request_points"))


def stack_points_levels(items: DataFrame, total_label: str) -> DataFrame:
    """`items`: agent_name, item_label, done_date and the four point measures.

    Agents are grouped by name, so namesakes share a row and NULL names form
    one group.  Ordered: total, agents by name (NULL last), then items by
    done_date descending, agent_name, item_label.
    """
    total = _point_sums(items, []).withColumn("level", F.lit(0)).withColumn(
        "agent_name", F.lit(total_label))
    agents = _point_sums(items, ["agent_name"]).withColumn("level", F.lit(1))
    detail = items.withColumn("level", F.lit(2))
    out = total.unionByName(agents, allowMissingColumns=True).unionByName(
        detail, allowMissingColumns=True)
    out = out.select(
        F.col("level").cast("int"), F.col("agent_name").cast("string"),
        F.col("item_label").cast("string"), F.col("done_date").cast("string"),
        *[F.col(c).cast("long") for c in ("points", "request_points", "linked_points", "escalated_points")],
        F.col("escalated_pct").cast("double"))
    return out.orderBy(F.col("level").asc(), F.col("done_date").desc_nulls_last(),
                       F.col("agent_name").asc_nulls_last(), F.col("item_label").asc_nulls_last())
