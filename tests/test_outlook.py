"""Similar titles, stored summaries and repeated requests, against brute-force versions over rows made up for the tests."""

import datetime as dt
import random
import uuid

from deskpulse.plans import summaries
from deskpulse.plans.service import repeat_requests
from deskpulse.session import checkpoint_root
from deskpulse.sources.tables import SCHEMAS


def write_tables(spark, **rows):
    """A folder with the given tables, the others being empty; columns that are not named are null."""
    path = f"{checkpoint_root(spark)}/made-up-{uuid.uuid4().hex}"
    for name, schema in SCHEMAS.items():
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def most_similar(tickets):
    """For each ticket the most similar one resolved before, found by comparing all of them."""
    plain = lambda t: {w for w in (t["title"] or "").lower().replace(",", " ").split() if w != "--"}
    expected = {}
    for t in tickets:
        scored = [(len(plain(t) & plain(o)) / len(plain(t) | plain(o)), o["resolvedtime"], o["workorderid"]) for o in tickets
                  if o is not t and o["resolvedtime"] and o["resolvedtime"] <= t["createdtime"] and plain(t) and plain(o)]
        if scored and max(scored)[0] >= 0.6:
            expected[t["workorderid"]] = (max(scored)[2], max(scored)[0])
    return expected


def test_ranges_are_answered_from_daily_summaries(spark):
    rng = random.Random(9)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(day(min(rng.randrange(20), 12)), rng.choice([1, 1, 1, 2]), rng.choice([5, rng.randrange(-50, 9000)]))
            for _ in range(6000)]
    out = f"{checkpoint_root(spark)}/summaries-{uuid.uuid4().hex}"
    schema = "day date, agent_id long, work_seconds long"
    summaries.add_days(spark.createDataFrame([r for r in rows if r[0] < day(8)], schema), out)
    # Days that are there already are not counted twice.
    summaries.add_days(spark.createDataFrame(rows, schema), out)
    ranges = [(day(a), day(b)) for a, b in ((0, 0), (0, 12), (3, 9), (7, 8), (14, 15))]
    asked = spark.createDataFrame(ranges, "range_start date, range_end date")
    got = summaries.quantiles(summaries.daily_summaries(spark, out), asked).collect()
    assert len(got) == 4 * 3
    for r in got:
        values = sorted(v for d, a, v in rows if r.range_start <= d <= r.range_end and r.agent_id in (None, a))
        assert r.n == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.97, r.p97)):
            low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
            wanted = -(-q * len(values) // 1)
            assert low - 0.01 * len(values) <= wanted <= high + 0.01 * len(values)


def test_tickets_without_a_requester_are_not_one_persons(spark):
    tickets = [{"workorderid": i, "requesterid": person, "createdtime": i * 1000, "resolvedtime": i * 1000 + 500}
               for i, person in enumerate([None, None, 7, 7, None])]
    states = [{"workorderid": i, "categoryid": 1} for i in range(5)]
    found = repeat_requests(spark, write_tables(spark, workorder=tickets, workorderstates=states)).collect()
    assert [(r.workorderid, r.previous_id) for r in found] == [(3, 2)]
