"""Streaming jobs over the history, ticket and task feeds.

Each job comes in three parts:

* `start_*(spark, feeds, out, ..., trigger=None)` starts the streaming query.
  It keeps what must be remembered across micro-batches in Spark's
  checkpointed state (deduplication keys, join buffers) and writes each
  micro-batch's mergeable partial results to a `KeyedTable` (or lands rows
  in a file sink).  Without a trigger it drains the data available now and
  returns when done; with one (``{"processingTime": "1 minute"}``) it keeps
  running and returns the running query.
* `read_*(spark, out)` reads the job's current result.
* `run_*` drains the feeds and returns the result.

Restarting with the same `out` folder resumes after the last committed
micro-batch: state and batch ids come from the checkpoint, and a replayed
batch overwrites its own partition.  The `(spark, path)` forms stream the
table files under `path` and keep their output under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions.columns import (
    date_label, floor_div, is_closed, item_label, local_date, local_seconds, task_points, wall_clock,
    within_cutoff)
from deskpulse.operators.business_time import business_seconds, observed_day_index, second_after
from deskpulse.operators.points import split_points
from deskpulse.operators.tickets import clock_start, first_response_tickets, team_members
from deskpulse.session import job_key, output_root, path_exists, stored
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import SCHEMAS, load_tables, read_response_targets
from deskpulse.streaming.sessions import sessionize
from deskpulse.streaming.tables import KeyedTable, start_stream, table_stream

Std = STANDARD_SETTINGS
L, S = T.LongType(), T.StringType()
# Bumped when a job's state layout changes, so old checkpoints are not resumed.
OUTPUT_VERSION = 5
Trigger = dict | None


@dataclass(frozen=True)
class Feeds:
    """Where each streamed table arrives (folder, file or glob), where the
    static tables live, and how many files to take per micro-batch."""

    static: str
    history: str
    diff: str
    workorder: str
    tasks: str
    max_files_per_trigger: int | None = None

    @staticmethod
    def from_folder(path: str) -> "Feeds":
        p = path.rstrip("/")
        return Feeds(static=p, history=f"{p}/workorderhistory.parquet",
                     diff=f"{p}/workorderhistorydiff.parquet", workorder=f"{p}/workorder.parquet",
                     tasks=f"{p}/taskdetails.parquet")


def _stream(spark: SparkSession, feeds: Feeds, name: str) -> DataFrame:
    loc = {"workorderhistory": feeds.history, "workorderhistorydiff": feeds.diff,
           "workorder": feeds.workorder, "taskdetails": feeds.tasks}[name]
    return table_stream(spark, loc, name, feeds.max_files_per_trigger)


def _history(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """History operations, each historyid once however often it is redelivered."""
    return _stream(spark, feeds, "workorderhistory").dropDuplicates(["historyid"])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _upsert_stream(df: DataFrame, table: KeyedTable, partial, checkpoint: str,
                   trigger: Trigger) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        table.upsert(partial(batch), batch_id)
    return start_stream(df.writeStream.foreachBatch(each), checkpoint, trigger)


def _landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------ first touch

_TOUCH = T.StructType([T.StructField("operationtime", L), T.StructField("operationownerid", L)])


def _first_touch_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/table", _schema(("workorderid", L), ("_m", _TOUCH)), ["workorderid"],
                      [F.min("_m").alias("_m")])


def start_first_touch(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std,
                      trigger: Trigger = None) -> StreamingQuery:
    """Maintain each ticket's first counted team-agent touch as operations
    stream in.  A late operation earlier than the current first touch
    replaces it: the table keeps the minimum of (time, agent) per ticket."""
    t = load_tables(spark, feeds.static)
    members = team_members(t.users, s).select(F.col("agent_id").alias("operationownerid"))
    # Redelivered operations do not change a minimum, so none have to be remembered.
    ops = _stream(spark, feeds, "workorderhistory").where(F.col("operationownerid").isin(*s.agents) &
                                                          within_cutoff("operationownerid", "operationtime", s))
    ops = ops.join(F.broadcast(members), "operationownerid").join(
        t.workorder.select("workorderid", "createdbyid"), "workorderid").where(
        F.col("operationownerid") != F.col("createdbyid"))
    m = F.struct("operationtime", "operationownerid")
    return _upsert_stream(ops, _first_touch_table(out), lambda b: b.groupBy("workorderid").agg(
        F.min(m).alias("_m")), f"{out}/_checkpoint", trigger)


def read_first_touch(spark: SparkSession, out: str) -> DataFrame:
    return _first_touch_table(out).read(spark).select(
        "workorderid", F.col("_m.operationownerid").alias("agent_id"), F.col("_m.operationtime").alias("touch_ms"))


def run_first_touch(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std) -> DataFrame:
    start_first_touch(spark, feeds, out, s)
    return read_first_touch(spark, out)


def stream_first_touch(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """First team-agent touch per ticket, maintained from the history stream."""
    return run_first_touch(spark, Feeds.from_folder(path), _out(spark, "first-touch", path, s), s)


# ------------------------------------------------------------ queue entries

def _queue_entry_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/table", _schema(("workorderid", L), ("first_entry_ms", L), ("entries", L)),
                      ["workorderid"], [F.min("first_entry_ms").alias("first_entry_ms"),
                                        F.sum("entries").cast("long").alias("entries")])


def start_first_queue_entry(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std,
                            trigger: Trigger = None) -> StreamingQuery:
    """Maintain each ticket's earliest team-queue entry from the operation
    and change streams; an operation becomes an entry once both its history
    row and a matching change row have arrived, in either order."""
    h = _history(spark, feeds).select("historyid", "workorderid", "operationtime")
    d = _stream(spark, feeds, "workorderhistorydiff")
    d = d.where((F.col("columnname") == "QUEUEID") & F.col("current_value").isin(*s.queue_texts)) \
         .select("historyid").dropDuplicates(["historyid"])
    entries = h.join(d, "historyid")
    return _upsert_stream(entries, _queue_entry_table(out), lambda b: b.groupBy("workorderid").agg(
        F.min("operationtime").alias("first_entry_ms"), F.count("*").alias("entries")),
        f"{out}/_checkpoint", trigger)


def read_first_queue_entry(spark: SparkSession, out: str) -> DataFrame:
    return _queue_entry_table(out).read(spark)


def run_first_queue_entry(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std) -> DataFrame:
    start_first_queue_entry(spark, feeds, out, s)
    return read_first_queue_entry(spark, out)


def stream_first_queue_entry(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Earliest team-queue entry per ticket, from the operation and change streams."""
    return run_first_queue_entry(spark, Feeds.from_folder(path), _out(spark, "queue-entry", path, s), s)


# ------------------------------------------------------------ history landing

HISTORY_COLUMNS = ["historyid", "workorderid", "operation", "operationownerid", "operationtime", "description"]


def start_history_dedup(spark: SparkSession, feeds: Feeds, out: str,
                        trigger: Trigger = None) -> StreamingQuery:
    """Land the history feed with each operation exactly once.

    Deduplication state remembers every historyid; the file sink commits
    each micro-batch atomically with its checkpoint, so neither redelivered
    rows nor restarts add a row twice.
    """
    h = _history(spark, feeds).select(*HISTORY_COLUMNS)
    return start_stream(h.writeStream.format("parquet").option("path", f"{out}/table").outputMode("append"),
                        f"{out}/_checkpoint", trigger)


def read_history_dedup(spark: SparkSession, out: str) -> DataFrame:
    return _landed(spark, f"{out}/table", SCHEMAS["workorderhistory"]).select(*HISTORY_COLUMNS)


def run_history_dedup(spark: SparkSession, feeds: Feeds, out: str) -> DataFrame:
    start_history_dedup(spark, feeds, out)
    return read_history_dedup(spark, out)


def stream_history_dedup(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """The history feed landed with each operation exactly once."""
    return run_history_dedup(spark, Feeds.from_folder(path), _out(spark, "history", path, s))


# ------------------------------------------------------------ hourly counts

def _hourly_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/table", _schema(("operationownerid", L), ("_hour", L), ("operations", L)),
                      ["operationownerid", "_hour"], [F.sum("operations").cast("long").alias("operations")])


def start_hourly_operations(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std,
                            trigger: Trigger = None) -> StreamingQuery:
    """Count operations per user per local clock hour; late rows still count."""
    ls = local_seconds("operationtime", s)
    h = _history(spark, feeds).select("operationownerid", (floor_div(ls, 3600) * 3600).alias("_hour"))
    return _upsert_stream(h, _hourly_table(out), lambda b: b.groupBy("operationownerid", "_hour").agg(
        F.count("*").alias("operations")), f"{out}/_checkpoint", trigger)


def read_hourly_operations(spark: SparkSession, out: str) -> DataFrame:
    return _hourly_table(out).read(spark).select(
        "operationownerid", wall_clock("_hour").alias("window_start"), "operations")


def run_hourly_operations(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std) -> DataFrame:
    start_hourly_operations(spark, feeds, out, s)
    return read_hourly_operations(spark, out)


def stream_hourly_operations(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Operations per user per local clock hour from the history stream."""
    return run_hourly_operations(spark, Feeds.from_folder(path), _out(spark, "hourly", path, s), s)


# ------------------------------------------------------------ sessions

SESSION_GAP_MS = 30 * 60 * 1000
_TEAM_OPS = _schema(("historyid", L), ("agent_id", L), ("operationtime", L))


def start_agent_sessions(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std,
                         trigger: Trigger = None) -> StreamingQuery:
    """Land team agents' operations exactly once; sessions are derived from
    all landed operations on read, so a late operation can join or merge
    sessions."""
    h = _stream(spark, feeds, "workorderhistory").where(F.col("operationownerid").isin(*s.agents)).select(
        "historyid", F.col("operationownerid").alias("agent_id"), "operationtime").dropDuplicates(["historyid"])
    return start_stream(h.writeStream.format("parquet").option("path", f"{out}/operations").outputMode("append"),
                        f"{out}/_checkpoint", trigger)


def read_agent_sessions(spark: SparkSession, out: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions split where an agent was inactive for more than `gap_ms`."""
    return sessionize(_landed(spark, f"{out}/operations", _TEAM_OPS), "agent_id", "operationtime", gap_ms)


def run_agent_sessions(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std,
                       gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    start_agent_sessions(spark, feeds, out, s)
    return read_agent_sessions(spark, out, gap_ms)


def stream_agent_sessions(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Team agents' work sessions (gaps over 30 minutes split them) from the history stream."""
    return run_agent_sessions(spark, Feeds.from_folder(path), _out(spark, "sessions", path, s), s)


# ------------------------------------------------------------ daily points

_POINT_COLUMNS = ("points", "request_points", "escalated_points")


def _daily_points_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/table", _schema(("done_date", S), ("agent_name", S), ("items", L),
                                              *[(c, L) for c in _POINT_COLUMNS]),
                      ["done_date", "agent_name"],
                      [F.sum("items").cast("long").alias("items")] +
                      [F.sum(c).cast("long").alias(c) for c in _POINT_COLUMNS])


def start_daily_points(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std,
                       trigger: Trigger = None) -> StreamingQuery:
    """Keep story points per local closing day and agent name as tickets and
    tasks close; states, fields and people are static."""
    t = load_tables(spark, feeds.static)
    members = F.broadcast(team_members(t.users, s))
    states = split_points(t.states.where(F.col("ownerid").isin(*s.agents)), t.fields, s).select(
        "workorderid", F.col("ownerid").alias("agent_id"), *_POINT_COLUMNS)
    wo = _stream(spark, feeds, "workorder").where(is_closed("resolvedtime")).select("workorderid", "resolvedtime")
    tickets = wo.join(states, "workorderid").join(members, "agent_id").where(
        within_cutoff("agent_id", "resolvedtime", s)).select(
        item_label(s.request_prefix, "workorderid").alias("item_label"), "agent_name",
        F.col("resolvedtime").alias("closed_ms"), *_POINT_COLUMNS)
    zero = F.lit(0).cast("long")
    tasks = _stream(spark, feeds, "taskdetails").where(is_closed("actualendtime") & F.col("ownerid").isin(*s.agents))
    tasks = tasks.join(members, F.col("ownerid") == F.col("agent_id")).where(
        within_cutoff("agent_id", "actualendtime", s)).select(
        item_label(s.task_prefix, "taskid").alias("item_label"), "agent_name",
        F.col("actualendtime").alias("closed_ms"), task_points("addtional_cost").alias("points"),
        zero.alias("request_points"), zero.alias("escalated_points"))
    items = tickets.unionByName(tasks).dropDuplicates(["item_label"]).withColumn(
        "done_date", date_label(local_date("closed_ms", s)))
    return _upsert_stream(items, _daily_points_table(out), lambda b: b.groupBy("done_date", "agent_name").agg(
        F.count("*").alias("items"), *[F.sum(c).alias(c) for c in _POINT_COLUMNS]), f"{out}/_checkpoint", trigger)


def read_daily_points(spark: SparkSession, out: str) -> DataFrame:
    return _daily_points_table(out).read(spark)


def run_daily_points(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std) -> DataFrame:
    start_daily_points(spark, feeds, out, s)
    return read_daily_points(spark, out)


def stream_daily_points(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Daily story points per closing date and agent name from the ticket and task streams."""
    return run_daily_points(spark, Feeds.from_folder(path), _out(spark, "daily-points", path, s), s)


# ------------------------------------------------------------ latest status

_STATUS = T.StructType([T.StructField("operationtime", L), T.StructField("historyid", L),
                        T.StructField("_nn", T.BooleanType()), T.StructField("current_value", S)])


def _latest_status_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/table", _schema(("workorderid", L), ("_m", _STATUS)), ["workorderid"],
                      [F.max("_m").alias("_m")])


def start_latest_status(spark: SparkSession, feeds: Feeds, out: str,
                        trigger: Trigger = None) -> StreamingQuery:
    """Keep each ticket's latest status change (by time, then historyid); a
    late older change never overrides a newer one because the table keeps
    the maximum per ticket."""
    h = _stream(spark, feeds, "workorderhistory").select("historyid", "workorderid", "operationtime")
    d = _stream(spark, feeds, "workorderhistorydiff").where(F.col("columnname") == "STATUSID").select(
        "historyid", "current_value").dropDuplicates(["historyid", "current_value"])
    m = F.struct("operationtime", "historyid", F.col("current_value").isNotNull().alias("_nn"), "current_value")
    return _upsert_stream(h.join(d, "historyid"), _latest_status_table(out),
                          lambda b: b.groupBy("workorderid").agg(F.max(m).alias("_m")), f"{out}/_checkpoint", trigger)


def read_latest_status(spark: SparkSession, out: str) -> DataFrame:
    return _latest_status_table(out).read(spark).select(
        "workorderid", F.col("_m.current_value").alias("status"), F.col("_m.operationtime").alias("changed_ms"))


def run_latest_status(spark: SparkSession, feeds: Feeds, out: str) -> DataFrame:
    start_latest_status(spark, feeds, out)
    return read_latest_status(spark, out)


def stream_latest_status(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Latest status per ticket from the operation and change streams."""
    return run_latest_status(spark, Feeds.from_folder(path), _out(spark, "latest-status", path, s))


# ------------------------------------------------------------ overdue responses

COMPACT_EVERY = 20
_OVERDUE = _schema(("batch", L), ("priorityid", L), ("agent_id", L), ("start_second", L), ("overdue_seconds", L))


def _ticket_facts_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/facts", _schema(("workorderid", L), ("touch", _TOUCH), ("first_entry_ms", L),
                                              ("latest_ms", L), ("batch", L)), ["workorderid"],
                      [F.min("touch").alias("touch"), F.min("first_entry_ms").alias("first_entry_ms"),
                       F.max("latest_ms").alias("latest_ms"), F.max("batch").alias("batch")])


def _overdue_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/table", _schema(("workorderid", L), ("_m", _OVERDUE)), ["workorderid"],
                      [F.max("_m").alias("_m")])


def start_overdue_responses(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std,
                            trigger: Trigger = None) -> StreamingQuery:
    """Keep a list of customer tickets answered later than their priority's
    target, or still waiting beyond it at the latest operation seen.

    Each micro-batch first adds what it tells about tickets (first touch,
    first queue entry, latest time), then measures again the tickets it
    touched and those that wait, and upserts their rows.  A ticket that turns out to be in
    time gets a row without overdue seconds, which withdraws the earlier one.
    """
    t = load_tables(spark, feeds.static)
    targets = read_response_targets(spark, feeds.static).where(F.col("responseseconds").isNotNull())
    measured = stored(first_response_tickets(t, s).join(t.states.select("workorderid", "priorityid"), "workorderid").join(
        targets, "priorityid").drop("createdbyid"))
    index = observed_day_index(spark, t.workorder, t.holidays, s)
    # At most as many as the settings name.  They open none of the measured tickets.
    team = [r["agent_id"] for r in team_members(t.users, s).collect()]

    h = _stream(spark, feeds, "workorderhistory").select("historyid", "workorderid", "operationownerid", "operationtime")
    d = _stream(spark, feeds, "workorderhistorydiff").where(
        (F.col("columnname") == "QUEUEID") & F.col("current_value").isin(*s.queue_texts)).select(
        "historyid").dropDuplicates(["historyid"])
    counts = F.col("operationownerid").isin(*team) & within_cutoff("operationownerid", "operationtime", s)
    touches = h.select("workorderid", F.when(counts, F.struct("operationtime", "operationownerid")).alias("touch"),
                       F.lit(None).cast("long").alias("first_entry_ms"), F.col("operationtime").alias("latest_ms"))
    entries = h.join(d, "historyid").select(
        "workorderid", F.lit(None).cast(_TOUCH).alias("touch"), F.col("operationtime").alias("first_entry_ms"),
        F.col("operationtime").alias("latest_ms"))
    facts, table = _ticket_facts_table(out), _overdue_table(out)

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPACT_EVERY == 0:
            # What earlier batches wrote is merged once, not again by every later batch.
            facts.compact(spark)
            table.compact(spark)
        facts.upsert(batch.groupBy("workorderid").agg(*facts.merge[:3]).withColumn(
            "batch", F.lit(batch_id).cast("long")), batch_id)
        known = facts.read(spark).persist()
        latest = F.lit(known.agg(F.max("latest_ms")).first()[0]).cast("long")
        end = F.coalesce("touch.operationtime", F.when(~is_closed("resolvedtime"), latest))
        changed = measured.join(known.drop("latest_ms"), "workorderid", "left").where(
            (F.col("batch") == batch_id) | F.col("touch").isNull()).withColumn("end_ms", end)
        spans = changed.select(
            "workorderid", "priorityid", "responseseconds", F.col("touch.operationownerid").alias("agent_id"),
            clock_start("createdtime", "first_entry_ms", "end_ms", s).alias("start_second"),
            local_seconds("end_ms", s).alias("end_second"))
        late = business_seconds(spans, index).withColumn(
            "overdue_seconds", F.col("work_seconds") - F.col("responseseconds")).where("overdue_seconds > 0")
        row = F.struct(F.lit(batch_id).cast("long").alias("batch"), *_OVERDUE.fieldNames()[1:])
        table.upsert(changed.select("workorderid").join(late, "workorderid", "left").select(
            "workorderid", row.alias("_m")), batch_id)
        known.unpersist()

    return start_stream(touches.unionByName(entries).writeStream.foreachBatch(each), f"{out}/_checkpoint", trigger)


def read_overdue_responses(spark: SparkSession, out: str) -> DataFrame:
    return _overdue_table(out).read(spark).where(F.col("_m.overdue_seconds").isNotNull()).select(
        "workorderid", *[F.col(f"_m.{c}").alias(c) for c in _OVERDUE.fieldNames()[1:]])


def run_overdue_responses(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std) -> DataFrame:
    start_overdue_responses(spark, feeds, out, s)
    return read_overdue_responses(spark, out)


def stream_overdue_responses(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Customer tickets whose first response is later than their priority's target, those still waiting included."""
    return run_overdue_responses(spark, Feeds.from_folder(path), _out(spark, "overdue", path, s), s)


# ------------------------------------------------------------ response alerts

def read_response_alerts(spark: SparkSession, feeds: Feeds, out: str, s: Settings = Std) -> DataFrame:
    """When each ticket on the list that `start_overdue_responses` keeps in `out` passed its target, and whom to alert.

    A waiting ticket is measured with every micro-batch, up to the latest operation on any
    ticket.  So its alert comes as time passes, without an operation of its own, and a late operation that shows it was
    in time withdraws the alert.  `alert_second` does not move while the ticket waits.
    """
    t = load_tables(spark, feeds.static)
    targets = read_response_targets(spark, feeds.static).where(F.col("responseseconds").isNotNull())
    late = read_overdue_responses(spark, out).select("workorderid", "priorityid", "start_second").join(targets, "priorityid")
    answered = _ticket_facts_table(out).read(spark).select(
        "workorderid", local_seconds("touch.operationtime", s).alias("answered_second"))
    alerts = second_after(late, observed_day_index(spark, t.workorder, t.holidays, s), "start_second", "responseseconds",
                          "alert_second")
    return alerts.join(answered, "workorderid", "left").join(t.states.select("workorderid", "ownerid"), "workorderid").select(
        "workorderid", "priorityid", "ownerid", "alert_second", "answered_second")


def stream_response_alerts(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """Customer tickets that passed their priority's response target unanswered: when, and who owns them."""
    feeds, out = Feeds.from_folder(path), _out(spark, "alerts", path, s)
    start_overdue_responses(spark, feeds, out, s)
    return read_response_alerts(spark, feeds, out, s)


# ------------------------------------------------------------ late rows

LATE_DELAY_MS = 60 * 60 * 1000


def _arrivals_table(out: str) -> KeyedTable:
    # Of an operation delivered more than once, the first delivery counts.
    first = [F.min_by(c, "arrival_batch").alias(c) for c in ("workorderid", "operationownerid", "operationtime", "watermark_ms")]
    cols = ["historyid", "workorderid", "operationownerid", "operationtime", "watermark_ms", "arrival_batch"]
    return KeyedTable(f"{out}/arrivals", _schema(*[(c, L) for c in cols]), ["historyid"],
                      [*first, F.min("arrival_batch").alias("arrival_batch")])


def start_late_history_rows(spark: SparkSession, feeds: Feeds, out: str, delay_ms: int = LATE_DELAY_MS,
                            trigger: Trigger = None) -> StreamingQuery:
    """Record when history rows arrive, to find those that the event-time watermark had passed.

    The watermark before a micro-batch is the latest operation time seen in
    earlier batches minus `delay_ms`, as in Structured Streaming.  Every row is
    stored with its batch and that watermark, so redelivered operations are told
    from new ones when the table is read; the stream remembers no ids.
    """
    h = _stream(spark, feeds, "workorderhistory").select("historyid", "workorderid", "operationownerid", "operationtime")
    arrivals = _arrivals_table(out)
    # Each batch stores the latest time up to and including itself, so the next one reads a single row.
    latest = lambda batch_id: f"{out}/latest/{batch_id}"

    def each(batch: DataFrame, batch_id: int) -> None:
        before = latest(batch_id - 1)
        seen = spark.read.parquet(before).first()["max_ms"] if path_exists(spark, before) else None
        watermark = F.lit(None if seen is None else seen - delay_ms).cast("long")
        arrivals.upsert(batch.withColumn("watermark_ms", watermark)
                        .withColumn("arrival_batch", F.lit(int(batch_id)).cast("long")), batch_id)
        batch.agg(F.greatest(F.max("operationtime"), F.lit(seen).cast("long")).alias("max_ms")).write.mode(
            "overwrite").parquet(latest(batch_id))

    return start_stream(h.writeStream.foreachBatch(each), f"{out}/_checkpoint", trigger)


def read_late_history_rows(spark: SparkSession, out: str) -> DataFrame:
    """Operations whose time was below the watermark when they first arrived, with their batch and that watermark."""
    return _arrivals_table(out).read(spark).where(F.col("operationtime") < F.col("watermark_ms")).select(
        "historyid", "workorderid", "operationownerid", "operationtime", "watermark_ms", "arrival_batch")


def run_late_history_rows(spark: SparkSession, feeds: Feeds, out: str,
                          delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    start_late_history_rows(spark, feeds, out, delay_ms)
    return read_late_history_rows(spark, out)


def stream_late_history_rows(spark: SparkSession, path: str, s: Settings = Std) -> DataFrame:
    """History rows that arrived behind the stream's event-time watermark."""
    return run_late_history_rows(spark, Feeds.from_folder(path), _out(spark, "late-rows", path, s))


def _out(spark: SparkSession, name: str, path: str, s: Settings) -> str:
    return output_root(spark, f"stream-{OUTPUT_VERSION}-{name}-{job_key(path, s)}")
