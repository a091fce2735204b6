"""Hand-worked expectations on the five-ticket helpdesk and single operators."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from deskpulse.functions import columns as C
from deskpulse.operators.business_time import (
    DayIndex, all_days, business_seconds, classify_days, daily_work_slices)
from deskpulse.plans import periods, reports
from deskpulse.settings import STANDARD_SETTINGS
from deskpulse.sources.tables import load_tables
from fixture_tables import SETTINGS, ms, tables, write_tables


@pytest.fixture(scope="module")
def five(spark):
    return write_tables(spark, tables())


def by_level(rows):
    return {(r["level"], r["ticket_id"] if "ticket_id" in r else r["item_label"],
             r["agent_id"] if "agent_id" in r else r["agent_name"]): r for r in rows}


def test_first_response_example(spark, five):
    rows = reports.first_response_report_job(spark, five, SETTINGS).collect()
    detail = {r["ticket_id"]: (r["agent_id"], r["work_seconds"]) for r in rows if r["level"] == 2}
    assert detail == {101: (1, 1800), 102: (1, 7200), 105: (1, 900)}
    agents = [(r["agent_id"], r["agent_name"], r["work_seconds"]) for r in rows if r["level"] == 1]
    assert agents == [(1, "Alpha Ann", 3300)]
    total = [r for r in rows if r["level"] == 0]
    assert len(total) == 1 and total[0]["work_seconds"] == 3300 and total[0]["work_time"] == "00 00:55:00"
    assert total[0]["agent_name"] == "Department total"


def test_resolution_example(spark, five):
    rows = reports.resolution_report_job(spark, five, SETTINGS).collect()
    detail = {r["ticket_id"]: r["work_seconds"] for r in rows if r["level"] == 2}
    assert detail == {101: 9000, 102: 39600, 103: 3600}
    agents = {r["agent_id"]: r["work_seconds"] for r in rows if r["level"] == 1}
    assert agents == {1: 6300, 2: 39600}
    total = [r for r in rows if r["level"] == 0][0]
    assert total["work_seconds"] == 17400 and total["work_time"] == "00 04:50:00"
    d101 = [r for r in rows if r["ticket_id"] == 101][0]
    assert d101["started_at"] == dt.datetime(2024, 1, 15, 9, 30)
    assert d101["ended_at"] == dt.datetime(2024, 1, 15, 12, 0)


def test_throughput_example_and_order(spark, five):
    rows = reports.throughput_report_job(spark, five, SETTINGS).collect()
    got = [(r["level"], r["item_label"], r["points"], r["request_points"], r["linked_points"],
            r["escalated_points"], r["escalated_pct"]) for r in rows]
    assert got == [
        (0, None, 8, 3, 2, 2, 66.67),
        (1, None, 8, 3, 2, 2, 66.67),
        (2, "request 104", 4, 0, 0, 0, None),
        (2, "request 103", 2, 2, 2, 2, None),
        (2, "task 201", 1, 0, 0, 0, None),
        (2, "request 101", 1, 1, 0, 0, None),
    ]
    assert rows[2]["done_date"] == "2024.01.18"


def test_cutoff_uses_utc_date_and_zero_request_share(spark):
    # Task 203 ends Tue 02:00 local, still Monday in UTC: within agent 2's cutoff.
    path = write_tables(spark, tables(extra_tasks=[(203, "t", 2, ms(15, 8), ms(16, 2), 3.0)]))
    rows = reports.throughput_report_job(spark, path, SETTINGS).collect()
    agent2 = [r for r in rows if r["level"] == 1 and r["agent_name"] == "Beta Bob"][0]
    assert (agent2["points"], agent2["request_points"], agent2["escalated_pct"]) == (3, 0, None)
    total = rows[0]
    assert (total["points"], total["request_points"], total["linked_points"], total["escalated_points"]) == (11, 3, 2, 2)


def test_empty_period_gives_one_total_row(spark, five):
    feb = SETTINGS.with_period(dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    for job in (reports.first_response_report_job, reports.resolution_report_job, reports.throughput_report_job):
        rows = job(spark, five, feb).collect()
        assert len(rows) == 1 and rows[0]["level"] == 0
        assert rows[0]["agent_name"] == "Department total"
        measure = rows[0]["work_seconds"] if "work_seconds" in rows[0] else rows[0]["points"]
        assert measure is None


def _calendar(spark, drop_saturday=False):
    days = all_days(spark, dt.date(2024, 1, 15), dt.date(2024, 1, 22))
    if drop_saturday:
        days = days.where(F.col("day") != F.lit(dt.date(2024, 1, 20)))
    hol = spark.createDataFrame([(dt.date(2024, 1, 17), "a"), (dt.date(2024, 1, 17), "b")],
                                "holidaydate date, description string")
    return classify_days(days, hol, STANDARD_SETTINGS)


def _local(day, hh, mm=0):
    return ms(day, hh, mm) // 1000 + 3 * 3600


GOLDEN = [
    ((15, 9), (15, 10, 30), 5400),
    ((15, 6), (15, 8, 15), 900),
    ((15, 21, 30), (15, 23), 0),
    ((15, 20), (16, 9), 7200),
    ((15, 22), (16, 7), 0),
    ((19, 20), (22, 9), 72000),
    ((16, 20), (18, 9), 39600),
    ((15, 8), (18, 21), 172800),
    ((15, 12), (15, 11), -3600),
    ((16, 12), (15, 12), None),
]


@pytest.mark.parametrize("drop_saturday", [False, True])
def test_business_time_golden_both_forms(spark, drop_saturday):
    cal = _calendar(spark, drop_saturday)
    rows = [(i, _local(*a), _local(*b)) for i, (a, b, _) in enumerate(GOLDEN)]
    spans = spark.createDataFrame(rows, "workorderid long, start_second long, end_second long")
    idx = DayIndex(spark, cal, (dt.date(2024, 1, 15), dt.date(2024, 1, 22)))
    fast = {r["workorderid"]: r["work_seconds"] for r in business_seconds(spans, idx).collect()}
    slow = daily_work_slices(spans, cal).groupBy("workorderid").agg(F.sum("slice_seconds").alias("s"))
    slow = {r["workorderid"]: r["s"] for r in slow.collect()}
    expected = {i: e for i, (_, _, e) in enumerate(GOLDEN) if e is not None}
    if drop_saturday:
        expected[5] = 39600
    assert fast == expected
    assert slow == expected


def test_scalar_formats(spark):
    df = spark.createDataFrame([(0,), (172800,), (442800,), (-3600,), (None,)], "s long")
    assert [r[0] for r in df.select(C.format_duration("s")).collect()] == [
        "00 00:00:00", "00 48:00:00", "00 123:00:00", "-00 01:00:00", None]
    pts = spark.createDataFrame([(None,), (0.0,), (0.5,), (2.5,), (2.7,), (3.5,)], "x double")
    assert [r[0] for r in pts.select(C.ticket_points("x")).collect()] == [1, 0, 0, 2, 3, 4]
    assert [r[0] for r in pts.select(C.task_points("x")).collect()] == [1, 1, 1, 2, 3, 4]
    q = spark.createDataFrame([(n,) for n in (16, 17, 49, 50, 150, 250, 350)], "n long")
    assert [r[0] for r in q.select(C.quota("n", 3)).collect()] == [0, 1, 1, 2, 4, 8, 10]
    sh = spark.createDataFrame([(2, 3), (1, 32), (4, 2), (5, 0)], "a long, b long")
    assert [r[0] for r in sh.select(C.share_pct("a", "b")).collect()] == [66.67, 3.13, 200.0, None]
    m = spark.createDataFrame([(7, 2), (-7, 2), (None, 0)], "s long, c long")
    assert [r[0] for r in m.select(C.mean_seconds("s", "c")).collect()] == [3, -3, None]


def test_default_period(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 25),), (dt.date(2024, 1, 26),), (dt.date(2024, 3, 1),)], "d date")
    got = [(r[0], r[1]) for r in df.select(C.default_period_start("d"), C.default_period_end("d")).collect()]
    assert got == [(dt.date(2023, 12, 26), dt.date(2024, 1, 25)), (dt.date(2023, 12, 26), dt.date(2024, 1, 25)),
                   (dt.date(2024, 2, 26), dt.date(2024, 3, 25))]


def test_tied_first_touch_goes_to_lower_agent(spark):
    rows = tables()
    rows["workorderhistory"] = rows["workorderhistory"] + [
        (20, 105, "NOTE_ADDED", 2, ms(19, 7), None), (21, 105, "NOTE_ADDED", 1, ms(19, 7), None)]
    settings = SETTINGS.__class__(**{**SETTINGS.__dict__, "cutoffs": ()})
    from deskpulse.plans.tickets import agent_first_touch
    path = write_tables(spark, rows)
    got = {r["workorderid"]: (r["agent_id"], r["touch_ms"]) for r in agent_first_touch(spark, path, settings).collect()}
    assert got[105] == (1, ms(19, 7))


def test_session_time_zone_does_not_change_results(spark, five):
    base = sorted(map(tuple, reports.resolution_report_job(spark, five, SETTINGS).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(tuple, reports.resolution_report_job(spark, five, SETTINGS).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_generated_code_is_short_enough_to_be_compiled(spark, five, capsys):
    """The JVM only interprets methods of over 8,000 bytes, which makes every row many times slower."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only generated while running
    try:
        for df in periods.measured(load_tables(spark, five), SETTINGS):
            df.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_floor_division_rounds_down_next_to_multiples(spark):
    day = 86_400_000
    values = [k * day + d for k in (-20_000, -1, 0, 1, 20_000, 2**52 // day) for d in (-1, 0, 1)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r["v"]: r["q"] for r in df.select("v", C.floor_div("v", day).alias("q")).collect()}
    assert got == {v: v // day for v in values}
