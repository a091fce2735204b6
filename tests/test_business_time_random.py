"""Randomized checks of business time against a plain day-by-day model."""

import datetime as dt
import random

from pyspark.sql import functions as F

from deskpulse.operators.business_time import DayIndex, business_seconds, classify_days
from deskpulse.settings import STANDARD_SETTINGS as S

FIRST = dt.date(2024, 1, 1)


def model(start: int, end: int, days: dict[int, tuple[int, int]]):
    """Sum over calendar days between the local dates of start and end of
    clamp(end) - clamp(start); None when no calendar day is in range."""
    ds, de = start // 86400, end // 86400
    hit = [d for d in days if ds <= d <= de]
    if not hit:
        return None
    total = 0
    for d in hit:
        o, c = days[d]
        lo, hi = d * 86400 + o, d * 86400 + c
        total += min(max(end, lo), hi) - min(max(start, lo), hi)
    return total


def test_random_spans_match_model(spark):
    rng = random.Random(7)
    n_days = 40
    base = (FIRST - dt.date(1970, 1, 1)).days
    present = sorted(rng.sample(range(n_days), 28))
    holidays = [FIRST + dt.timedelta(days=d) for d in rng.sample(range(n_days), 4)]
    cal_days = spark.createDataFrame([(FIRST + dt.timedelta(days=d),) for d in present], "day date")
    hol = spark.createDataFrame([(h, "h") for h in holidays] + [(holidays[0], "again")],
                                "holidaydate date, description string")
    cal = classify_days(cal_days, hol, S)
    hours = {(r["day"] - dt.date(1970, 1, 1)).days: (r["open_second"], r["close_second"]) for r in cal.collect()}
    spans = []
    for i in range(3000):
        a = (base - 3) * 86400 + rng.randrange((n_days + 6) * 86400)
        b = a + rng.randrange(-2 * 86400, 12 * 86400) if i % 5 else a + rng.randrange(-7200, 7200)
        spans.append((i, a, b))
    df = spark.createDataFrame(spans, "workorderid long, start_second long, end_second long")
    idx = DayIndex(spark, cal, (min(FIRST + dt.timedelta(days=d) for d in present),
                                max(FIRST + dt.timedelta(days=d) for d in present)))
    got = {r["workorderid"]: r["work_seconds"] for r in business_seconds(df, idx).collect()}
    exp = {i: model(a, b, hours) for i, a, b in spans}
    exp = {k: v for k, v in exp.items() if v is not None}
    assert got == exp


def test_split_point_additivity(spark):
    rng = random.Random(11)
    base = (FIRST - dt.date(1970, 1, 1)).days
    cal_days = spark.createDataFrame([(FIRST + dt.timedelta(days=d),) for d in range(30)], "day date")
    hol = spark.createDataFrame([], "holidaydate date, description string")
    idx = DayIndex(spark, classify_days(cal_days, hol, S), (FIRST, FIRST + dt.timedelta(days=29)))
    rows = []
    for i in range(1000):
        a = base * 86400 + rng.randrange(25 * 86400)
        b = a + rng.randrange(1, 4 * 86400)
        m = rng.randrange(a, b + 1)
        rows += [(3 * i, a, b), (3 * i + 1, a, m), (3 * i + 2, m, b)]
    df = spark.createDataFrame(rows, "workorderid long, start_second long, end_second long")
    got = {r["workorderid"]: r["work_seconds"] for r in business_seconds(df, idx).collect()}
    for i in range(1000):
        assert got[3 * i] == got[3 * i + 1] + got[3 * i + 2]


def test_partitioning_does_not_change_results(spark):
    from deskpulse.operators.waiver import rank_within_groups
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    order = [F.col("v").desc(), F.col("id").asc()]
    a = {r["id"]: r["rank"] for r in rank_within_groups(df, ["g"], order, partitions=3).collect()}
    b = {r["id"]: r["rank"] for r in rank_within_groups(df.repartition(7), ["g"], order, partitions=11).collect()}
    exp = {}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        exp.update({r[2]: k + 1 for k, r in enumerate(mine)})
    assert a == exp and b == exp
