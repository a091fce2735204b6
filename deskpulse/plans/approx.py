"""Approximate distributions and distinct counts.

Sketches (Greenwald-Khanna quantiles, DataSketches HLL) merge partial
results map-side, so an agent or day holding a large share of rows costs one
bounded sketch per task, not one sorted group.  The HLL sketch keeps exact
coupon lists while a group is small and switches to registers as it grows,
so small groups are counted essentially exactly and large ones within the
sketch's error (about 0.4 % at lgK 16).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.columns import local_date, month_label
from deskpulse.operators.business_time import observed_day_index
from deskpulse.plans.reports import first_response_detail, resolution_detail
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import load_tables

Std = STANDARD_SETTINGS

# Quantile sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 1000
# log2 of the HLL sketch's register count.
HLL_LG_K = 16


def approx_distinct(c: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("double")


def approx_resolution_percentiles(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Approximate median, 90th and 97th percentile of resolution time per agent."""
    t = load_tables(spark, path)
    d = resolution_detail(t, s, observed_day_index(spark, t.workorder, t.holidays, s))
    g = d.groupBy("agent_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("work_seconds", [0.5, 0.9, 0.97], ACCURACY).alias("_q"))
    return g.select("agent_id", "n", *[F.col("_q")[i].cast("long").alias(n)
                                       for i, n in enumerate(("p50", "p90", "p97"))])


def approx_distinct_requesters(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Approximate distinct requesters per team owner and local creation month."""
    t = load_tables(spark, path)
    j = t.workorder.select("workorderid", "requesterid", "createdtime").join(
        t.states.where(F.col("ownerid").isin(*s.agents)).select("workorderid", "ownerid"), "workorderid")
    return j.groupBy(F.col("ownerid").alias("agent_id"),
                     month_label(local_date("createdtime", s)).alias("month")).agg(
        F.count("*").alias("tickets"),
        approx_distinct("requesterid").alias("requesters"))


def approx_daily_touched_tickets(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per local day: exact distinct operations, approximate distinct tickets touched."""
    h = load_tables(spark, path).history
    return h.groupBy(local_date("operationtime", s).alias("day")).agg(
        F.count("*").alias("operations"),
        approx_distinct("workorderid").alias("tickets"))


def approx_first_response_quantiles_by_queue(spark: SparkSession, path: str,
                                             s: Settings = Std) -> DataFrame:
    """Approximate median and 90th percentile of first-response time per current queue."""
    t = load_tables(spark, path)
    d = first_response_detail(t, s, observed_day_index(spark, t.workorder, t.holidays, s), period=False)
    d = d.join(t.queue.select("workorderid", "queueid"), "workorderid")
    g = d.groupBy("queueid").agg(F.count("*").alias("n"),
                                 F.percentile_approx("work_seconds", [0.5, 0.9], ACCURACY).alias("_q"))
    return g.select("queueid", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"))
