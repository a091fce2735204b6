"""How long tickets stay unresolved, counting those that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.columns import is_closed, local_seconds
from deskpulse.operators.business_time import business_seconds, observed_day_index
from deskpulse.operators.tickets import clock_start, first_queue_entries
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import load_tables


def open_share(aged: DataFrame, group: str, age: str) -> DataFrame:
    """The product-limit estimate from one row per subject: `group`, `age` and whether it ended then (`ended`).

    Subjects that have not ended count as at risk up to and including their age.
    Returns a row for each group and age at which one ended: at_risk, ended, open_share.
    The windows order one row per group and age, however many subjects there are.
    """
    counts = aged.groupBy(group, age).agg(F.count("*").alias("n"), F.count_if("ended").alias("ended"))
    older = Window.partitionBy(group).orderBy(F.desc(age)).rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.withColumn("at_risk", F.sum("n").over(older)).where("ended > 0").drop("n")
    younger = Window.partitionBy(group).orderBy(age).rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("open_share", F.product(1 - F.col("ended") / F.col("at_risk")).over(younger))


def resolution_survival_by_queue(spark: SparkSession, path: str, s: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Per current queue and whole hour of working time: the share of tickets still unresolved after it.

    Open tickets are as old as at the latest ticket creation.  Leaving them out, as a mean
    of resolved tickets does, makes a queue look faster the more it leaves undone.
    """
    t = load_tables(spark, path)
    now = F.lit(t.workorder.agg(F.max("createdtime")).first()[0]).cast("long")
    tickets = t.workorder.join(t.queue.select("workorderid", "queueid"), "workorderid").select(
        "workorderid", "queueid", "createdtime", is_closed("resolvedtime").alias("ended"),
        F.when(is_closed("resolvedtime"), F.col("resolvedtime")).otherwise(now).alias("end_ms"))
    entries = first_queue_entries(t.raw_history, t.raw_diff, s).select("workorderid", "first_entry_ms")
    spans = tickets.join(entries, "workorderid", "left").select(
        "queueid", "ended", clock_start("createdtime", "first_entry_ms", "end_ms", s).alias("start_second"),
        local_seconds("end_ms", s).alias("end_second"))
    aged = business_seconds(spans, observed_day_index(spark, t.workorder, t.holidays, s)).where("work_seconds >= 0").select(
        "queueid", F.floor(F.col("work_seconds") / 3600).cast("long").alias("age_hours"), "ended")
    return open_share(aged, "queueid", "age_hours").select(
        "queueid", "age_hours", "at_risk", F.col("ended").alias("resolved"), "open_share")
