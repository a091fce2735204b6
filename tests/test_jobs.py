"""Jobs that write: what a stop, a missing column or a late extract does to them."""

import datetime as dt
import tempfile
import uuid
from dataclasses import replace

import pytest

from deskpulse.plans import activity, periods
from deskpulse.settings import STANDARD_SETTINGS as S
from fixture_tables import SETTINGS, tables, write_tables


def test_backfill_goes_on_where_it_stopped(spark, sf0001, monkeypatch):
    out, computed = tempfile.mkdtemp(prefix="backfill-"), []
    levels = periods.period_levels

    def stop_later(details, items, s, starts):
        if len(computed) == 4:
            raise KeyboardInterrupt
        computed.extend(starts)
        return levels(details, items, s, starts)

    span = dt.date(2023, 1, 26), dt.date(2023, 6, 26)
    monkeypatch.setattr(periods, "period_levels", stop_later)
    with pytest.raises(KeyboardInterrupt):
        periods.backfill_periods(spark, sf0001, out, S, *span, at_once=2)
    done, computed[:] = list(computed), []
    rows = periods.backfill_periods(spark, sf0001, out, S, *span, at_once=2).collect()
    assert done + computed == periods.period_starts(*span) and len(computed) == 2
    monkeypatch.undo()
    whole = periods.backfill_periods(spark, sf0001, tempfile.mkdtemp(prefix="backfill-"), S, *span).collect()
    assert sorted(map(str, rows)) == sorted(map(str, whole))


def test_without_covered_dates_the_data_decides(spark):
    path = write_tables(spark, tables())
    assert SETTINGS.covered is None
    days = [r["day"].day for r in activity.open_backlog_daily(spark, path, SETTINGS).orderBy("day").collect()]
    assert days == list(range(15, 23))
    starts = {r["period_start"] for r in periods.agent_period_scorecard(spark, path, SETTINGS).collect()}
    assert starts == {dt.date(2023, 12, 26)}


def test_other_settings_never_reuse_stored_rows(spark, sf0001):
    other = replace(S, agents=(4301, 4302), covered=(dt.date(2023, 3, 1), dt.date(2023, 4, 1)))
    periods.reports_backfill_by_period(spark, sf0001, replace(other, agents=S.agents)).count()
    agents = {r["agent_id"] for r in periods.reports_backfill_by_period(spark, sf0001, other).collect()}
    assert agents <= {4301, 4302, None}
