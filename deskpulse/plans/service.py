"""Service quality: response targets, due dates, hold time, repeated requests,
work in each status, and first-response figures that changed after publication."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.columns import (
    day_of_seconds, is_closed, local_date, local_seconds, mean_seconds, month_label)
from deskpulse.operators import tickets as ops
from deskpulse.operators.business_time import business_seconds, observed_day_index
from deskpulse.plans.activity import status_intervals
from deskpulse.plans.periods import period_of
from deskpulse.plans.reports import first_response_detail, with_waiver
from deskpulse.session import job_key, materialize, output_root
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import load_tables, read_response_targets

Std = STANDARD_SETTINGS
WEEK_MS = 7 * 86_400_000
OPEN, ON_HOLD = "1", "2"


def sla_breaches(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Per first-responding agent and month of clock start: tickets whose priority
    has a response target, and those answered later than it in working time."""
    t = load_tables(spark, path)
    targets = read_response_targets(spark, path).where(F.col("responseseconds").isNotNull())
    detail = first_response_detail(t, s, observed_day_index(spark, t.workorder, t.holidays, s), period=False)
    measured = detail.join(t.states.select("workorderid", "priorityid"), "workorderid").join(targets, "priorityid")
    return measured.groupBy("agent_id", month_label(day_of_seconds("start_second")).alias("month")).agg(
        F.count("*").alias("tickets"), F.count_if(F.col("work_seconds") > F.col("responseseconds")).alias("breaches"))


def due_date_compliance(spark: SparkSession, path: str, s: Settings = Std, as_of_ms: int | None = None) -> DataFrame:
    """Per owning team agent and local month of the due time: tickets, those resolved
    in time, those resolved late, and unresolved ones overdue at `as_of_ms` (by
    default the latest ticket creation).  Times count around the clock."""
    t = load_tables(spark, path)
    if as_of_ms is None:
        as_of_ms = t.workorder.agg(F.max("createdtime")).first()[0]
    owned = t.states.where(F.col("ownerid").isin(*s.agents)).select("workorderid", F.col("ownerid").alias("agent_id"))
    due = t.workorder.where(F.col("duebytime").isNotNull()).select("workorderid", "duebytime", "resolvedtime")
    resolved, in_time = is_closed("resolvedtime"), F.col("resolvedtime") <= F.col("duebytime")
    return due.join(owned, "workorderid").groupBy(
        "agent_id", month_label(local_date("duebytime", s)).alias("month")).agg(
        F.count("*").alias("tickets"), F.count_if(resolved & in_time).alias("met"),
        F.count_if(resolved & ~in_time).alias("late"),
        F.count_if(~resolved & (F.col("duebytime") < F.lit(as_of_ms))).alias("overdue"))


def repeat_requests(spark: SparkSession, path: str, s: Settings = Std, within_ms: int = WEEK_MS) -> DataFrame:
    """Tickets opened for the same person and category at most `within_ms` after
    another one was resolved, with the one resolved last (ties: the higher id).

    Tickets meet in slices of time as long as `within_ms`: a resolution is sent to
    its own slice and the next.  One ordered pass over each slice remembers the last
    resolution, so a person with very many tickets is neither sorted in one task nor paired with itself.
    """
    t = load_tables(spark, path)
    known = t.workorder.where(F.col("requesterid").isNotNull()).select(
        "workorderid", "requesterid", "createdtime", "resolvedtime").join(
        t.states.where(F.col("categoryid").isNotNull()).select("workorderid", "categoryid", "ownerid"), "workorderid")
    slice_of = lambda ms: F.floor(F.col(ms) / F.lit(within_ms))
    fix = F.struct(F.col("resolvedtime").alias("at"), F.col("workorderid").alias("id"), F.col("ownerid").alias("owner"))
    keys = ["requesterid", "categoryid", "workorderid"]
    fixes = known.where(is_closed("resolvedtime")).select(
        *keys, F.col("resolvedtime").alias("at"), F.lit(False).alias("opens"), fix.alias("fix"),
        F.explode(F.array(slice_of("resolvedtime"), slice_of("resolvedtime") + 1)).alias("slice"))
    opened = known.select(*keys, F.col("createdtime").alias("at"), F.lit(True).alias("opens"),
                          F.lit(None).cast(fixes.schema["fix"].dataType).alias("fix"),
                          slice_of("createdtime").alias("slice"))
    order = Window.partitionBy("requesterid", "categoryid", "slice").orderBy("at", "opens", "workorderid")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # A ticket can be resolved before it was opened; then the fix before its own counts.
    both = F.when(F.col("fix").isNotNull(), F.struct("fix", F.col("before")))
    seen = fixes.unionByName(opened).withColumn("before", F.last("fix", ignorenulls=True).over(earlier)).withColumn(
        "last", F.last(both, ignorenulls=True).over(earlier)).where("opens")
    previous = F.when(F.col("last.fix.id") == F.col("workorderid"), F.col("last.before")).otherwise(F.col("last.fix"))
    found = seen.select("workorderid", previous.alias("previous"), (F.col("at") - previous["at"]).alias("gap_ms"))
    return found.where(F.col("gap_ms") <= within_ms).select(
        "workorderid", F.col("previous.id").alias("previous_id"), F.col("previous.owner").alias("previous_ownerid"),
        "gap_ms")


def ticket_hold_time(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Each resolved ticket's working time, and how much of it the ticket was on hold."""
    t = load_tables(spark, path)
    index = observed_day_index(spark, t.workorder, t.holidays, s)
    measured = materialize(business_seconds(ops.resolution_spans(t, s), index).select(
        "workorderid", "start_second", "end_second", "work_seconds"))
    held = status_intervals(t).where(F.col("status") == ON_HOLD).select(
        "workorderid", local_seconds("valid_from_ms", s).alias("from"), local_seconds("valid_to_ms", s).alias("to"))
    parts = measured.join(held, "workorderid").select(
        "workorderid", F.greatest("start_second", "from").alias("start_second"),
        F.least("end_second", "to").alias("end_second")).where("start_second < end_second")
    on_hold = business_seconds(parts, index, out="part").groupBy("workorderid").agg(F.sum("part").alias("hold_seconds"))
    hold = F.coalesce("hold_seconds", F.lit(0)).cast("long")
    return measured.join(on_hold, "workorderid", "left").select(
        "workorderid", "work_seconds", hold.alias("hold_seconds"), (F.col("work_seconds") - hold).alias("net_seconds"))


def cumulative_flow_daily(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Tickets in each status at the end of each local day, from the first creation or change to the last.

    A ticket is open from its creation until its first status change.  Each one
    is reduced to the days on which its status changed, and those to a count per
    day and status; only these counts are summed up in order.
    """
    t = load_tables(spark, path)
    changes = t.raw_diff.where(F.col("columnname") == "STATUSID").select("historyid", "current_value").join(
        t.raw_history.select("historyid", "workorderid", "operationtime"), "historyid").join(
        t.workorder.select("workorderid"), "workorderid", "left_semi")
    last = F.max(F.struct("operationtime", "historyid", F.col("current_value").isNotNull(), "current_value"))
    changed = changes.groupBy("workorderid", local_date("operationtime", s).alias("day")).agg(last.alias("last")).select(
        "workorderid", "day", F.lit(True).alias("change"), F.col("last.current_value").alias("status"))
    created = t.workorder.select("workorderid", local_date("createdtime", s).alias("day"), F.lit(False).alias("change"),
                                 F.lit(OPEN).alias("status"))
    of_ticket = Window.partitionBy("workorderid")
    first_change = F.min(F.when(F.col("change"), F.col("day"))).over(of_ticket)
    in_order = of_ticket.orderBy("day", "change")
    steps = changed.unionByName(created).withColumn("first_change", first_change).withColumn(
        # A creation after the first change, or on its day, changes nothing, but its day is reported.
        "idle", ~F.col("change") & F.coalesce(F.col("first_change") <= F.col("day"), F.lit(False)))
    entered = F.when(~F.col("idle"), F.struct("status"))
    steps = steps.withColumn("left", F.last(entered, ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)))
    move = lambda status, n: F.struct(status.alias("status"), n.cast("long").alias("n"))
    moves = F.array(move(F.col("status"), F.when(F.col("idle"), 0).otherwise(1)),
                    move(F.col("left.status"), F.when(F.col("idle") | F.col("left").isNull(), 0).otherwise(-1)))
    daily = steps.select("day", F.inline(moves)).groupBy("day", "status").agg(F.sum("n").alias("n"))
    # From here on, one row for each day and status.
    by_status = Window.partitionBy("status").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_status), 1), F.col("final"))
    return daily.withColumn("final", F.max("day").over(Window.partitionBy())).select(
        "status", F.sum("n").over(by_status).alias("tickets"), "day", until.alias("until")).where("tickets > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "status", "tickets")


RESTATED = ["tickets", "seconds", "waived_seconds"]


def restatements_to(spark: SparkSession, path: str, out: str, s: Settings = Std) -> DataFrame:
    """First-response figures of each period as published at its end and as a rerun
    gives them now; writes the published ones to `out`, in a partition for each period.

    A first touch stays the first whatever is logged later, and a clock start lies
    before its touch.  So what was published are the tickets touched by the period's end.
    """
    t = load_tables(spark, path)
    index = observed_day_index(spark, t.workorder, t.holidays, s)
    current = first_response_detail(t, s, index, period=False).withColumn(
        "period_start", period_of(day_of_seconds("start_second"), s.period_end_day))
    period_end = F.date_sub(F.add_months("period_start", 1), 1)
    in_time = day_of_seconds("end_second") <= period_end
    both = current.withColumn("published", F.explode(F.when(in_time, F.array(F.lit(True), F.lit(False))).otherwise(
        F.array(F.lit(False)))))
    waived = with_waiver(both, s, ("published", "period_start", "agent_id"))
    sums = waived.groupBy("published", "period_start", "agent_id").agg(
        F.count("*").alias("tickets"), F.sum("work_seconds").alias("seconds"),
        F.sum("waived_seconds").alias("waived_seconds"))
    total = sums.groupBy("published", "period_start").agg(*[F.sum(c).alias(c) for c in RESTATED])
    levels = materialize(sums.withColumn("level", F.lit(1)).unionByName(
        total.withColumn("level", F.lit(0)).withColumn("agent_id", F.lit(None).cast("long"))).select(
        "published", "period_start", "level", "agent_id", "tickets",
        *[mean_seconds(c, "tickets").alias(c) for c in RESTATED[1:]]))
    keys = ["period_start", "level", "agent_id"]
    levels.where("published").select(*keys, *RESTATED).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("period_start").parquet(out)
    written = spark.read.schema(levels.drop("published").schema).parquet(out).select(
        *[F.col(k).alias(f"of_{k}") for k in keys], *[F.col(c).alias(f"published_{c}") for c in RESTATED])
    now = levels.where("not published").select(*keys, *[F.col(c).alias(f"current_{c}") for c in RESTATED])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return now.join(written, same, "left").withColumn(
        "published_tickets", F.coalesce("published_tickets", F.lit(0)).cast("long")).select(
        *keys, *[f"{side}_{c}" for c in RESTATED for side in ("published", "current")])


def first_response_restatements(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """First-response figures as published and as of now, for every period in the data."""
    out = output_root(spark, f"published-{job_key(path, s)}-{uuid.uuid4().hex[:8]}")
    return restatements_to(spark, path, out, s)
