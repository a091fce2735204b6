"""Stored daily summaries of resolution times, from which any range of days is answered."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.columns import day_of_seconds
from deskpulse.operators.business_time import observed_day_index
from deskpulse.plans.periods import period_starts
from deskpulse.plans.reports import resolution_detail
from deskpulse.session import job_key, materialize, output_root, path_exists
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import load_tables

SUMMARY_SCHEMA = "day date, agent_id long, n long, sketch binary"
# Sketches keep this many values at the lowest level; ranks are then off by about 0.3 % at most.
SKETCH_SIZE = 1024
QUANTILES = {"p50": 0.5, "p90": 0.9, "p97": 0.97}


def daily_summaries(spark: SparkSession, out: str) -> DataFrame:
    """The summaries recorded in `out`: day, agent_id, n, sketch."""
    recorded = f"{out}/_recorded"
    found = [r[0] for r in spark.read.schema("location string").parquet(recorded).collect()] if path_exists(
        spark, recorded) else []
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*found) if found else spark.createDataFrame([], SUMMARY_SCHEMA)


def add_days(detail: DataFrame, out: str) -> None:
    """Add to the summaries in `out` the days of `detail` (day, agent_id, work_seconds) that it lacks.

    A summary is the number of tickets and a quantile sketch, for each day and agent.  What a run adds goes to
    a folder of its own, which counts once it is recorded: older summaries are not written again, and a
    stopped run leaves nothing behind that is read.
    """
    spark = detail.sparkSession
    new = detail.join(daily_summaries(spark, out).select("day").distinct(), "day", "left_anti")
    location = f"{out}/{uuid.uuid4().hex}"
    new.groupBy("day", "agent_id").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint("work_seconds", F.lit(SKETCH_SIZE)).alias("sketch")).write.parquet(
        location)
    spark.createDataFrame([(location,)], "location string").coalesce(1).write.mode("append").parquet(f"{out}/_recorded")


def quantiles(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each of `ranges` (range_start, range_end; both ends count), agent and all agents (null): n, p50, p90, p97.

    Days between two neighbouring ends of ranges are merged first, once for all ranges that hold
    them.  The ranges are a question of limited size; their ends pass through the driver.
    """
    ends = ranges.select(F.explode(F.array("range_start", F.date_add("range_end", 1)))).distinct().collect()
    bounds = F.array(*[F.lit(r[0]) for r in ends])
    merge = [F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch")]
    stretch = F.array_max(F.filter(bounds, lambda b: b <= F.col("day"))).alias("stretch")
    stretches = daily.groupBy(stretch, "agent_id").agg(*merge)
    inside = stretches.join(F.broadcast(ranges), F.col("stretch").between(F.col("range_start"), F.col("range_end")))
    by_agent = materialize(inside.groupBy("range_start", "range_end", "agent_id").agg(*merge))
    everyone = by_agent.groupBy("range_start", "range_end").agg(F.lit(None).cast("long").alias("agent_id"), *merge)
    return by_agent.unionByName(everyone).select("range_start", "range_end", "agent_id", "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def period_runs(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every run of one or more consecutive reporting periods, the first one starting at `first` and the last at `last`."""
    starts = period_starts(first, last)
    ends = [d - dt.timedelta(days=1) for d in period_starts(first, last + dt.timedelta(days=31))[1:len(starts) + 1]]
    return spark.createDataFrame([(a, b) for i, a in enumerate(starts) for b in ends[i:]], "range_start date, range_end date")


def resolution_quantiles_any_range(spark: SparkSession, path: str, s: Settings = STANDARD_SETTINGS,
                                   first: dt.date = dt.date(2022, 12, 26), last: dt.date = dt.date(2024, 12, 26)) -> DataFrame:
    """Median, 90th and 97th percentile of resolution time for every run of periods, per agent and for all (null)."""
    t = load_tables(spark, path)
    detail = resolution_detail(t, s, observed_day_index(spark, t.workorder, t.holidays, s), period=False).select(
        day_of_seconds("end_second").alias("day"), "agent_id", "work_seconds")
    out = output_root(spark, f"daily-resolution-{job_key(path, s)}")
    add_days(detail, out)
    return quantiles(daily_summaries(spark, out), period_runs(spark, first, last))
