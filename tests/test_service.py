"""First-response figures of a period, as they were at its end and as they are now."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from deskpulse.functions.columns import local_date
from deskpulse.plans.reports import first_response_report
from deskpulse.plans.service import first_response_restatements
from deskpulse.settings import STANDARD_SETTINGS
from deskpulse.sources.tables import load_tables


def test_restated_figures_equal_two_runs_of_the_report(spark, sf001):
    rows = first_response_restatements(spark, sf001).collect()
    assert all(r["published_tickets"] <= r["current_tickets"] for r in rows)
    changed = [r["period_start"] for r in rows if r["published_tickets"] < r["current_tickets"]]
    start = max(changed)
    end = (start + dt.timedelta(days=31)).replace(day=25)
    s, t = STANDARD_SETTINGS.with_period(start, end), load_tables(spark, sf001)
    then = dataclasses.replace(t, raw_history=t.raw_history.where(local_date("operationtime", s) <= F.lit(end)))
    for side, tables in (("published", then), ("current", t)):
        report = first_response_report(tables, s).collect()
        items = [r["agent_id"] for r in report if r["level"] == 2]
        expected = {(r["level"], r["agent_id"]): (
            len(items) if r["level"] == 0 else items.count(r["agent_id"]), r["work_seconds"], r["waived_seconds"])
            for r in report if r["level"] < 2}
        got = {(r["level"], r["agent_id"]): tuple(r[f"{side}_{c}"] for c in ("tickets", "seconds", "waived_seconds"))
               for r in rows if r["period_start"] == start and r[f"{side}_tickets"]}
        assert got == expected
