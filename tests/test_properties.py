"""Laws the queries must satisfy, checked against brute-force versions."""

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from deskpulse.plans import approx, links, periods, reports, tickets, worktime
from deskpulse.settings import STANDARD_SETTINGS as S
from deskpulse.sources.tables import load_tables


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def _str_key(t):
    return tuple((x is None, str(x)) for x in t)


def _key(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def test_slices_add_up_to_business_time(spark, sf001):
    per_day = worktime.daily_work_slices(spark, sf001).groupBy("workorderid").agg(F.sum("slice_seconds").alias("s"))
    whole = worktime.ticket_business_time(spark, sf001)
    assert rows(per_day, "workorderid", "s") == rows(whole, "workorderid", "work_seconds")


def test_waiver_laws(spark, sf001):
    w = worktime.waived_resolution_times(spark, sf001)
    counts = {r["agent_id"]: (r["tickets"], r["quota"]) for r in worktime.agent_ticket_counts(spark, sf001).collect()}
    for agent, (n, q) in counts.items():
        mine = sorted((r["rank"], r["work_seconds"], r["workorderid"], r["waived"])
                      for r in w.where(F.col("agent_id") == agent).collect())
        assert [m[0] for m in mine] == list(range(1, n + 1))
        assert sum(m[3] for m in mine) == q
        order = sorted(mine, key=lambda m: (-m[1], m[2]))
        assert [m[0] for m in order] == list(range(1, n + 1))
    sens = {r["pct"]: r["waived_mean"] for r in worktime.waiver_sensitivity(spark, sf001).collect()}
    assert sorted(sens) == list(range(11))
    total = [r for r in reports.resolution_report_job(spark, sf001).collect() if r["level"] == 0][0]
    assert sens[3] == total["waived_seconds"] and sens[0] == total["work_seconds"]
    vals = [sens[p] for p in range(11)]
    assert all(a >= b for a, b in zip(vals, vals[1:]))


def test_agent_levels_sum_to_total(spark, sf001):
    rs = reports.throughput_report_job(spark, sf001).collect()
    total = rs[0]
    agents = [r for r in rs if r["level"] == 1]
    for c in ("points", "request_points", "linked_points", "escalated_points"):
        assert total[c] == sum(r[c] for r in agents)


def test_full_calendar_never_shorter(spark, sf001):
    a = {r["ticket_id"]: r["work_seconds"] for r in reports.resolution_report_job(spark, sf001).collect() if r["level"] == 2}
    b = {r["ticket_id"]: r["work_seconds"] for r in worktime.full_calendar_resolution_report(spark, sf001).collect()
         if r["level"] == 2}
    assert set(a) <= set(b)
    assert all(b[k] >= v for k, v in a.items() if v >= 0)


def test_backfill_period_equals_single_report(spark, sf001):
    start, end = dt.date(2024, 3, 26), dt.date(2024, 4, 25)
    out = tempfile.mkdtemp(prefix="backfill-")
    got = periods.backfill_periods(spark, sf001, out, S, start, start)
    again = periods.backfill_periods(spark, sf001, out, S, start, start)
    assert rows(got, "report", "level", "agent_id", "agent_name", "first_value") == \
        rows(again, "report", "level", "agent_id", "agent_name", "first_value")
    ps = S.with_period(start, end)
    for name, job in (("resolution_report", reports.resolution_report_job),
                      ("first_response_report", reports.first_response_report_job)):
        exp = sorted(((r["level"], r["agent_id"], r["work_seconds"], r["waived_seconds"])
                      for r in job(spark, sf001, ps).collect() if r["level"] < 2), key=_key)
        mine = sorted(((r["level"], r["agent_id"], r["first_value"], r["second_value"])
                       for r in got.where(F.col("report") == name).collect()), key=_key)
        assert mine == exp
    exp = sorted(((r["level"], r["agent_name"], r["points"], r["escalated_points"])
                  for r in reports.throughput_report_job(spark, sf001, ps).collect() if r["level"] < 2), key=_key)
    mine = sorted(((r["level"], r["agent_name"], r["first_value"], r["second_value"])
                   for r in got.where(F.col("report") == "throughput_report").collect()), key=_key)
    assert mine == exp


def test_linked_groups_match_union_find(spark, odd):
    t = load_tables(spark, odd)
    ids = {r[0] for r in t.workorder.select("workorderid").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in t.states.select("workorderid", "linkedworkorderid").collect():
        if b is not None and a != b and a in ids and b in ids:
            parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    exp = sorted((x, min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g)
    assert rows(links.linked_ticket_groups(spark, odd), "workorderid", "group_id", "group_size") == exp


def test_connected_components_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(i + 1, i) for i in range(n)], "a long, b long")
    labels = links.connected_components(edges)
    assert {r["label"] for r in labels.collect()} == {0}


def test_approx_within_bounds(spark, sf001):
    d = worktime.waived_resolution_times(spark, sf001).collect()
    per = {}
    for r in d:
        per.setdefault(r["agent_id"], []).append(r["work_seconds"])
    for r in approx.approx_resolution_percentiles(spark, sf001).collect():
        vals = sorted(per[r["agent_id"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.97, "p97")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (col, r[col])
    h = load_tables(spark, sf001).history
    day = F.date_from_unix_date(F.floor((F.floor(F.col("operationtime") / 1000) + 10800) / 86400).cast("int"))
    truth = {r[0]: r[1] for r in h.groupBy(day.alias("d")).agg(F.countDistinct("workorderid")).collect()}
    for r in approx.approx_daily_touched_tickets(spark, sf001).collect():
        assert abs(r["tickets"] - truth[r["day"]]) <= 0.05 * truth[r["day"]]


def test_plans_push_filters_and_avoid_python_and_nested_loops(spark, sf001):
    for job in (reports.throughput_report_job, tickets.period_resolved_tickets):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [IsNotNull(resolvedtime), GreaterThanOrEqual(resolvedtime" in plan or \
               "GreaterThanOrEqual(resolvedtime," in plan
    for job in (reports.resolution_report_job, reports.first_response_report_job, reports.throughput_report_job,
                worktime.ticket_business_time):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_agent_open_backlog_brute_force(spark, odd):
    from deskpulse.plans.activity import agent_open_backlog
    t = load_tables(spark, odd)
    wo = {r["workorderid"]: r for r in t.workorder.collect()}
    st = {r["workorderid"]: r["ownerid"] for r in t.states.collect()}
    q = {r["workorderid"]: r["queueid"] for r in t.queue.collect()}
    users = {r["userid"]: r for r in t.users.collect()}
    exp = {}
    for wid, w in wo.items():
        owner = st.get(wid)
        if w["resolvedtime"] not in (None, 0) or owner not in S.agents or owner not in users:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=(w["createdtime"] // 1000 + 10800) // 86400)
        n, inq, old = exp.get(owner, (0, 0, day))
        exp[owner] = (n + 1, inq + (q.get(wid) in S.queues), min(old, day))
    got = {r["agent_id"]: (r["open_tickets"], r["in_team_queues"], r["oldest_created"])
           for r in agent_open_backlog(spark, odd).collect()}
    assert got == exp


def test_report_scans_read_only_needed_columns(spark, sf001):
    import re
    for job in (reports.resolution_report_job, reports.first_response_report_job, worktime.ticket_business_time,
                tickets.agent_first_touch):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
            assert "description" not in schema and "title" not in schema, (job.__name__, schema)
    sel = reports.resolution_tickets(load_tables(spark, sf001), S)
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(resolvedtime," in plan and "LessThan(resolvedtime," in plan


def test_queue_quantiles_within_bounds(spark, sf001):
    per = {}
    fr = worktime.first_response_per_ticket(spark, sf001)
    q = load_tables(spark, sf001).queue
    for r in fr.join(q, "workorderid").select("queueid", "work_seconds").collect():
        per.setdefault(r[0], []).append(r[1])
    for r in approx.approx_first_response_quantiles_by_queue(spark, sf001).collect():
        vals = sorted(per[r["queueid"]])
        n = len(vals)
        assert r["n"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (col, r[col])


def test_reopened_tickets_brute_force(spark, odd):
    from deskpulse.plans.activity import reopened_tickets
    t = load_tables(spark, odd)
    ops = {r["historyid"]: (r["workorderid"], r["operationtime"]) for r in t.raw_history.collect()}
    ch = {}
    for r in t.raw_diff.where("columnname = 'STATUSID'").select("historyid", "current_value").distinct().collect():
        if r["historyid"] in ops:
            w, tm = ops[r["historyid"]]
            ch.setdefault(w, []).append((tm, r["historyid"], r["current_value"]))
    exp = {}
    for w, seq in ch.items():
        seq.sort(key=lambda x: (x[0], x[1], (x[2] is not None, x[2] or "")))
        n, last = 0, None
        for a, b in zip(seq, seq[1:]):
            if a[2] in ("3", "4") and b[2] is not None and b[2] not in ("3", "4"):
                n, last = n + 1, b[0]
        if n:
            exp[w] = (n, last)
    got = {r["workorderid"]: (r["reopens"], r["last_reopen_ms"]) for r in reopened_tickets(spark, odd).collect()}
    assert got == exp


def test_scorecard_is_deterministic(spark, sf001):
    first = sorted(map(tuple, periods.agent_period_scorecard(spark, sf001).collect()), key=_str_key)
    second = sorted(map(tuple, periods.agent_period_scorecard(spark, sf001).collect()), key=_str_key)
    assert first == second
