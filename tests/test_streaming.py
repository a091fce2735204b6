"""Streaming jobs end equal to their batch counterparts, whatever the arrival
order, and a restart neither loses nor duplicates rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from deskpulse.plans import tickets
from deskpulse.plans.sqltext import render_sql
from deskpulse.settings import STANDARD_SETTINGS
from deskpulse.sources.tables import SCHEMAS, load_tables, read_table
from deskpulse.streaming import jobs as J
from deskpulse.streaming.sessions import sessionize


def _key(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def chunked(spark, path, name, root, parts, reverse=False):
    """Write a table as `parts` files in shuffled order (late rows and
    redeliveries land in different micro-batches)."""
    base = read_table(spark, path, name)
    df = base.withColumn("_c", F.pmod(F.xxhash64(*base.columns), parts))
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    for i, c in enumerate(order):
        df.where(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(f"{root}/{name}/{i:03d}")
    return f"{root}/{name}/*/*.parquet"


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feeds-")
    return J.Feeds(static=sf0001,
                   history=chunked(spark, sf0001, "workorderhistory", root, 5),
                   diff=chunked(spark, sf0001, "workorderhistorydiff", root, 4, reverse=True),
                   workorder=chunked(spark, sf0001, "workorder", root, 3),
                   tasks=chunked(spark, sf0001, "taskdetails", root, 3),
                   max_files_per_trigger=1)


def out():
    return tempfile.mkdtemp(prefix="stream-out-")


def test_first_touch(spark, sf0001, feeds):
    got = J.run_first_touch(spark, feeds, out())
    assert rows(got, "workorderid", "agent_id", "touch_ms") == \
        rows(tickets.agent_first_touch(spark, sf0001), "workorderid", "agent_id", "touch_ms")


def test_first_queue_entry(spark, sf0001, feeds):
    got = J.run_first_queue_entry(spark, feeds, out())
    exp = tickets.first_queue_entry(spark, sf0001).where("entries > 0")
    assert rows(got, "workorderid", "first_entry_ms", "entries") == rows(exp, "workorderid", "first_entry_ms", "entries")


def test_history_dedup_and_restart(spark, sf0001, feeds):
    o = out()
    half = J.Feeds(feeds.static, feeds.history.replace("/*/*.parquet", "/00[0-1]/*.parquet"), feeds.diff,
                   feeds.workorder, feeds.tasks, 1)
    first = J.run_history_dedup(spark, half, o).count()
    got = J.run_history_dedup(spark, feeds, o)
    exp = load_tables(spark, sf0001).history.select(*J.HISTORY_COLUMNS)
    assert 0 < first < got.count()
    assert rows(got, *J.HISTORY_COLUMNS) == rows(exp, *J.HISTORY_COLUMNS)
    again = J.run_history_dedup(spark, feeds, o)
    assert again.count() == got.count()


def test_latest_status(spark, sf0001, feeds):
    got = J.run_latest_status(spark, feeds, out())
    t = load_tables(spark, sf0001)
    ch = t.diff.where(F.col("columnname") == "STATUSID").join(t.history, "historyid")
    w = Window.partitionBy("workorderid").orderBy(F.col("operationtime").desc(), F.col("historyid").desc(),
                                                  F.col("current_value").desc_nulls_last())
    exp = ch.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "workorderid", F.col("current_value").alias("status"), F.col("operationtime").alias("changed_ms"))
    assert rows(got, "workorderid", "status", "changed_ms") == rows(exp, "workorderid", "status", "changed_ms")


def test_hourly_operations(spark, sf0001, feeds):
    got = J.run_hourly_operations(spark, feeds, out())
    h = load_tables(spark, sf0001).history
    hour = F.floor((F.floor(F.col("operationtime") / 1000) + 10800) / 3600) * 3600
    exp = h.groupBy("operationownerid", hour.alias("h")).agg(F.count("*").alias("n"))
    got_rows = sorted((r["operationownerid"], int((r["window_start"] - dt.datetime(1970, 1, 1)).total_seconds()),
                       r["operations"]) for r in got.collect())
    assert got_rows == rows(exp, "operationownerid", "h", "n")


def test_daily_points(spark, sf0001, feeds):
    got = J.run_daily_points(spark, feeds, out())
    items = tickets.work_items_union(spark, sf0001)
    exp = items.groupBy("done_date", "agent_name").agg(
        F.count("*").alias("items"), F.sum("points").alias("points"), F.sum("request_points").alias("request_points"),
        F.sum("escalated_points").alias("escalated_points"))
    cols = ("done_date", "agent_name", "items", "points", "request_points", "escalated_points")
    assert rows(got, *cols) == rows(exp, *cols)


def brute_sessions(times, gap):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if last is not None and t - last > gap:
            out.append((start, last, n))
            start, n = None, 0
        if start is None:
            start = t
        last, n = t, n + 1
    if start is not None:
        out.append((start, last, n))
    return out


def test_agent_sessions(spark, sf0001, feeds):
    got = J.run_agent_sessions(spark, feeds, out())
    h = load_tables(spark, sf0001).history.where(F.col("operationownerid").isin(*J.Std.agents))
    per = {}
    for r in h.select("operationownerid", "operationtime").collect():
        per.setdefault(r[0], []).append(r[1])
    exp = sorted((a, s, e, n) for a, ts in per.items() for s, e, n in brute_sessions(ts, J.SESSION_GAP_MS))
    assert rows(got, "agent_id", "start_ms", "end_ms", "operations") == exp


def test_sessionize_gap_edges(spark):
    # Made-up events: exactly 30 minutes apart stays one session; one ms more splits.
    g = J.SESSION_GAP_MS
    ev = [(1, 0), (1, g), (1, 2 * g + 1), (1, 2 * g + 1), (2, 5), (1, 86_400_000 - 10), (1, 86_400_000 + 10)]
    df = spark.createDataFrame(ev, "k long, t long")
    got = rows(sessionize(df, "k", "t", g), "k", "start_ms", "end_ms", "operations")
    assert got == [(1, 0, g, 2), (1, 2 * g + 1, 2 * g + 1, 2), (1, 86_400_000 - 10, 86_400_000 + 10, 2), (2, 5, 5, 1)]


def test_late_rows_are_those_behind_the_watermark(spark, sf0001, feeds):
    delay = 3_600_000
    got = J.run_late_history_rows(spark, feeds, out(), delay)
    seen, latest, expected = set(), None, []
    for batch in range(5):
        rows_ = spark.read.parquet(feeds.history.replace("/*/*", f"/{batch:03d}/*")).collect()
        new = {r["historyid"]: r for r in rows_ if r["historyid"] not in seen}
        expected += [(i, r["workorderid"], r["operationownerid"], r["operationtime"], latest - delay, batch)
                     for i, r in new.items() if latest is not None and r["operationtime"] < latest - delay]
        seen |= set(new)
        latest = max([r["operationtime"] for r in new.values()] + [latest or 0])
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def test_late_rows_need_no_remembered_ids(spark, tmp_path):
    # Operations made up for the test. Operation 1 comes again after the watermark passed it; only 3 is late at first.
    for i, batch in enumerate([[(1, 10), (2, 5_000)], [(1, 10), (3, 20), (3, 20)], [(3, 20), (4, 6_000)]]):
        spark.createDataFrame([(h, 7, "UPDATE", 8, ms, None) for h, ms in batch], SCHEMAS["workorderhistory"]) \
            .coalesce(1).write.parquet(f"{tmp_path}/feed/{i}")
    feed = J.Feeds("", f"{tmp_path}/feed/*/*.parquet", "", "", "", max_files_per_trigger=1)
    got = J.run_late_history_rows(spark, feed, f"{tmp_path}/out", 1_000)
    assert [tuple(r) for r in got.collect()] == [(3, 7, 8, 20, 4_000, 1)]
    assert not (tmp_path / "out" / "_checkpoint" / "state").exists()


@pytest.mark.parametrize("run", [J.run_first_touch, J.run_first_queue_entry, J.run_hourly_operations,
                                 J.run_agent_sessions, J.run_latest_status, J.run_daily_points, J.run_overdue_responses])
def test_a_restart_neither_loses_nor_repeats(spark, feeds, run):
    o = out()
    early = [f.replace("/*/*.parquet", "/000/*.parquet") for f in (feeds.history, feeds.diff, feeds.workorder, feeds.tasks)]
    first = run(spark, J.Feeds(feeds.static, *early, 1), o).collect()
    whole = J.Feeds(feeds.static, feeds.history, feeds.diff, feeds.workorder, feeds.tasks)
    resumed = run(spark, whole, o).collect()
    assert first != resumed and sorted(map(str, resumed)) == sorted(map(str, run(spark, whole, out()).collect()))


def test_overdue_responses_in_any_order(spark, sf0001, feeds):
    assert_same_rows(J.run_overdue_responses(spark, feeds, out()), sf0001,
                     render_sql("stream_overdue_responses", STANDARD_SETTINGS))


def test_continuous_trigger_then_read(spark, sf0001, feeds):
    # A processing-time trigger keeps the query running; its table fills as batches commit.
    o = out()
    q = J.start_first_touch(spark, feeds, o, trigger={"processingTime": "200 milliseconds"})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert rows(J.read_first_touch(spark, o), "workorderid", "agent_id", "touch_ms") == \
        rows(tickets.agent_first_touch(spark, sf0001), "workorderid", "agent_id", "touch_ms")


def test_compaction_keeps_results(spark, sf0001, feeds):
    o = out()
    J.start_hourly_operations(spark, feeds, o)
    before = rows(J.read_hourly_operations(spark, o), "operationownerid", "window_start", "operations")
    table = J._hourly_table(o)
    upto = table.compact(spark)
    assert upto is not None and table.compact(spark) == upto
    after = rows(J.read_hourly_operations(spark, o), "operationownerid", "window_start", "operations")
    assert after == before


def test_sessionize_bucket_size_does_not_matter(spark):
    import random
    rng = random.Random(9)
    ev = [(rng.randrange(3), rng.randrange(0, 5 * 86_400_000, 60_000)) for _ in range(3000)]
    df = spark.createDataFrame(ev, "k long, t long")
    a = rows(sessionize(df, "k", "t", J.SESSION_GAP_MS, bucket_ms=3_600_000), "k", "start_ms", "end_ms", "operations")
    b = rows(sessionize(df, "k", "t", J.SESSION_GAP_MS, bucket_ms=86_400_000), "k", "start_ms", "end_ms", "operations")
    per = {}
    for k, t in ev:
        per.setdefault(k, []).append(t)
    exp = sorted((k, s, e, n) for k, ts in per.items() for s, e, n in brute_sessions(ts, J.SESSION_GAP_MS))
    assert a == b == exp
