"""All reporting periods at once: agent scorecards and a restartable backfill.

Running the three reports once per 26th-to-25th period would rescan the
tables for every period.  Instead every ticket and item is measured once
without a period limit, tagged with the period its deciding date falls in
(clock start for first response, resolution for resolution time, closing
for throughput), and the waiver and means are grouped by (period, agent).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.columns import col, day_of_seconds, local_date, mean_seconds, share_pct
from deskpulse.operators.business_time import observed_day_index
from deskpulse.operators.points import team_work_items
from deskpulse.plans.reports import first_response_detail, resolution_detail, with_waiver
from deskpulse.session import job_key, materialize, output_root, path_exists
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import Tables, input_state, load_tables

Std = STANDARD_SETTINGS

def period_of(day: Column | str, end_day: int = 25) -> Column:
    """Start of the (end_day+1)-to-end_day period containing `day`."""
    day = col(day)
    m = F.trunc(day, "MM")
    return F.when(F.dayofmonth(day) > end_day, F.date_add(m, end_day)).otherwise(
        F.date_add(F.add_months(m, -1), end_day))


def period_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, d.day)
    return out


def _periods_df(spark: SparkSession, starts: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in starts], "period_start date")


DURATION_REPORTS = ("first_response_report", "resolution_report")


def _duration_levels(detail: DataFrame, s: Settings, starts: list[dt.date]) -> DataFrame:
    """Level 0/1 means of both duration reports in one waiver pass.

    `detail` carries `report` and `period_start`; the waiver ranks within
    (report, period, agent), so one ranking and two materializations serve
    every period of both reports.
    """
    d = detail.where(F.col("period_start").isin(*starts))
    w = with_waiver(d, s, ("report", "period_start", "agent_id"))

    def means(keys):
        return w.groupBy(*keys).agg(F.sum("work_seconds").alias("_a"), F.sum("waived_seconds").alias("_b"),
                                    F.count("*").alias("_c")).select(
            *keys, mean_seconds("_a", "_c").alias("first_value"), mean_seconds("_b", "_c").alias("second_value"))

    agents = means(["report", "period_start", "agent_id", "agent_name"]).withColumn("level", F.lit(1))
    spark = detail.sparkSession
    grid = spark.createDataFrame([(p, r) for p in starts for r in DURATION_REPORTS],
                                 "period_start date, report string")
    total = grid.join(means(["report", "period_start"]), ["period_start", "report"], "left") \
        .withColumn("level", F.lit(0)).withColumn("agent_name", F.lit(s.total_label)) \
        .withColumn("agent_id", F.lit(None).cast("long"))
    return total.unionByName(agents)


def _points_levels(items: DataFrame, s: Settings, starts: list[dt.date]) -> DataFrame:
    it = items.where(F.col("period_start").isin(*starts))

    def sums(keys):
        return it.groupBy(*keys).agg(F.sum("points").cast("long").alias("first_value"),
                                     F.sum("escalated_points").cast("long").alias("second_value"),
                                     F.sum("request_points").cast("long").alias("request_points"))

    agents = sums(["period_start", "agent_name"]).withColumn("level", F.lit(1))
    total = _periods_df(items.sparkSession, starts).join(sums(["period_start"]), "period_start", "left") \
        .withColumn("level", F.lit(0)).withColumn("agent_name", F.lit(s.total_label))
    return total.unionByName(agents).withColumn("agent_id", F.lit(None).cast("long"))


def measured(t: Tables, s: Settings) -> tuple[DataFrame, DataFrame]:
    """The tickets of both duration reports with their working time, and all closed work items, each with its period."""
    idx = observed_day_index(t.workorder.sparkSession, t.workorder, t.holidays, s)
    cols = ["workorderid", "agent_id", "agent_name", "start_second", "end_second", "work_seconds"]
    fr = first_response_detail(t, s, idx, period=False).select(*cols).withColumn(
        "report", F.lit("first_response_report")).withColumn(
        "period_start", period_of(day_of_seconds("start_second"), s.period_end_day))
    rs = resolution_detail(t, s, idx, period=False).select(*cols).withColumn(
        "report", F.lit("resolution_report")).withColumn(
        "period_start", period_of(day_of_seconds("end_second"), s.period_end_day))
    items = team_work_items(t, s, period=False).withColumn(
        "period_start", period_of(local_date("closed_ms", s), s.period_end_day))
    return fr.unionByName(rs), items


def covered_periods(details: DataFrame, items: DataFrame, s: Settings, first: dt.date | None = None,
                    last: dt.date | None = None) -> list[dt.date]:
    """Starts of all periods from `first` to `last`; by default those of the settings' covered dates, or of the data."""
    if (first is None or last is None) and s.covered:
        day = lambda d: d.replace(day=s.period_end_day + 1) if d.day > s.period_end_day else (
            d.replace(day=1) - dt.timedelta(days=1)).replace(day=s.period_end_day + 1)
        first, last = first or day(s.covered[0]), last or day(s.covered[1])
    if first is None or last is None:
        found = details.select("period_start").union(items.select("period_start")).agg(
            F.min("period_start"), F.max("period_start")).first()
        first, last = first or found[0], last or found[1]
    return period_starts(first, last) if first and last else []


def period_levels(details: DataFrame, items: DataFrame, s: Settings, starts: list[dt.date]) -> DataFrame:
    """Level 0 and 1 rows of the three reports for every period in `starts`, from `measured` rows.

    Columns: period_start, report, level, agent_id, agent_name, first_value,
    second_value, request_points (throughput only).
    """
    ab = _duration_levels(details, s, starts)
    c = _points_levels(items, s, starts).withColumn("report", F.lit("throughput_report"))
    cols = ["period_start", "report", "level", "agent_id", "agent_name", "first_value", "second_value"]
    out = ab.unionByName(c, allowMissingColumns=True)
    return out.select(*[F.col(x) for x in cols], "request_points").withColumn(
        "level", F.col("level").cast("int"))


def agent_period_scorecard(spark: SparkSession, path: str, s: Settings = Std,
                           first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per period and team agent: response and resolution means and throughput.

    Throughput is matched on the agent's display name, so namesakes share it.
    """
    t = load_tables(spark, path)
    details, items = measured(t, s)
    starts = covered_periods(details, items, s, first, last)
    lv = materialize(period_levels(details, items, s, starts).where(F.col("level") == 1))
    members = t.users.where(F.col("userid").isin(*s.agents)).select(
        F.col("userid").alias("agent_id"), F.concat("lastname", F.lit(" "), "firstname").alias("agent_name"))
    members = F.broadcast(members)

    def dur(report: str, a: str, b: str) -> DataFrame:
        return lv.where(F.col("report") == report).select(
            "period_start", "agent_id", F.col("first_value").alias(a), F.col("second_value").alias(b))

    resp = dur("first_response_report", "response_mean", "response_waived_mean")
    reso = dur("resolution_report", "resolution_mean", "resolution_waived_mean")
    tp = lv.where(F.col("report") == "throughput_report").select(
        "period_start", "agent_name", F.col("first_value").alias("points"),
        share_pct("second_value", "request_points").alias("escalated_pct"))
    tp_agents = tp.join(members, members["agent_name"].eqNullSafe(tp["agent_name"])).select(
        "period_start", members["agent_id"], "points", "escalated_pct")
    keys = resp.select("period_start", "agent_id").unionByName(reso.select("period_start", "agent_id")) \
        .unionByName(tp_agents.select("period_start", "agent_id")).distinct() \
        .join(members.select("agent_id"), "agent_id", "left_semi")
    out = keys.join(resp, ["period_start", "agent_id"], "left").join(
        reso, ["period_start", "agent_id"], "left").join(tp_agents, ["period_start", "agent_id"], "left")
    return out.select("period_start", "agent_id", "response_mean", "response_waived_mean", "resolution_mean",
                      "resolution_waived_mean", "points", "escalated_pct")


BACKFILL_COLUMNS = ["period_start", "report", "level", "agent_id", "agent_name", "first_value", "second_value"]


def backfill_periods(spark: SparkSession, path: str, out: str, s: Settings = Std, first: dt.date | None = None,
                     last: dt.date | None = None, at_once: int = 5) -> DataFrame:
    """Write level 0/1 rows of all reports, one output partition per period.

    Tickets and items are measured once and kept under `<out>/measured`.  Then
    `at_once` periods at a time are computed, written and recorded in
    `<out>/_finished`.  A rerun goes on with those not recorded, so a
    stop loses the work on at most so many periods.
    """
    data, done = f"{out}/rows", f"{out}/_finished"
    details, items = _measured_once(spark, path, f"{out}/measured", s)
    starts = covered_periods(details, items, s, first, last)
    finished: set[dt.date] = set()
    if path_exists(spark, done):
        finished = {r["period_start"] for r in spark.read.schema("period_start date").parquet(done).collect()}
    todo = [d for d in starts if d not in finished]
    for at in range(0, len(todo), at_once):
        some = todo[at:at + at_once]
        rows = period_levels(details, items, s, some).select(*BACKFILL_COLUMNS)
        rows.repartition("period_start").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("period_start").parquet(data)
        _periods_df(spark, some).write.mode("append").parquet(done)
    if not starts:
        return period_levels(details, items, s, starts).select(*BACKFILL_COLUMNS)
    res = spark.read.parquet(data).where(F.col("period_start").isin(*starts))
    return res.select(*BACKFILL_COLUMNS)


def _measured_once(spark: SparkSession, path: str, out: str, s: Settings) -> tuple[DataFrame, DataFrame]:
    """`measured` rows, read back from `out`; written there, by period, unless an earlier run has finished that."""
    tables = measured(load_tables(spark, path), s)
    names, ready = ("details", "items"), f"{out}/ready"
    if not path_exists(spark, ready):
        for name, df in zip(names, tables):
            df.hint("rebalance", "period_start").write.mode("overwrite").partitionBy("period_start").parquet(f"{out}/{name}")
        spark.range(1).write.mode("overwrite").parquet(ready)
    details, items = (spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in zip(names, tables))
    return details, items


def reports_backfill_by_period(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Backfill of agent-level report rows for every period, written under the
    session's shared checkpoint folder and read back.

    A rerun goes on where a stopped one ended; if the tables' files have changed since, it starts afresh.
    """
    return backfill_periods(spark, path, output_root(spark, f"backfill-{job_key(path, input_state(spark, path), s)}"), s)
