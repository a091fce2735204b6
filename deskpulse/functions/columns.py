"""Column -> Column helpers.

All time arithmetic is on integers: epoch milliseconds in, local epoch
seconds out, with a fixed UTC offset and no daylight saving.  Nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.settings import Settings

EPOCH = dt.date(1970, 1, 1)
DAY = 86400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding toward minus infinity, exact below 2**53.

    `c` stands only once in the result, so that nested divisions stay short.
    """
    return F.floor(col(c) / F.lit(n))


def epoch_day(d: dt.date) -> int:
    return (d - EPOCH).days


def local_seconds(ms: Column | str, s: Settings) -> Column:
    """Local wall-clock epoch seconds of a UTC millisecond time (fractions cut)."""
    return floor_div(ms, 1000) + F.lit(s.utc_offset_seconds)


def day_of_seconds(sec: Column | str) -> Column:
    """Calendar date of epoch seconds."""
    return F.date_from_unix_date(floor_div(sec, DAY).cast("int"))


def second_of_day(sec: Column | str) -> Column:
    return F.pmod(col(sec), F.lit(DAY)).cast("int")


def day_start_seconds(day: Column | str) -> Column:
    """Epoch seconds of a date's midnight."""
    return F.unix_date(col(day)).cast("long") * F.lit(DAY)


def local_date(ms: Column | str, s: Settings) -> Column:
    return day_of_seconds(local_seconds(ms, s))


def utc_date(ms: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(ms, DAY * 1000).cast("int"))


def wall_clock(sec: Column | str) -> Column:
    """Epoch seconds as a timestamp without time zone."""
    return F.timestamp_add("SECOND", col(sec), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_ms_bounds(start: dt.date, end: dt.date, s: Settings) -> tuple[int, int]:
    """[lo, hi) in UTC ms of the local dates start..end inclusive.

    Filtering the raw column on this range lets Parquet skip row groups,
    which a predicate on a derived local date cannot do.
    """
    lo = (epoch_day(start) * DAY - s.utc_offset_seconds) * 1000
    hi = ((epoch_day(end) + 1) * DAY - s.utc_offset_seconds) * 1000
    return lo, hi


def in_local_period(ms: Column | str, s: Settings,
                    start: dt.date | None = None, end: dt.date | None = None) -> Column:
    lo, hi = local_ms_bounds(start or s.period_start, end or s.period_end, s)
    ms = col(ms)
    return (ms >= F.lit(lo)) & (ms < F.lit(hi))


def is_closed(ms: Column | str) -> Column:
    """A closing time is set: neither NULL nor the open marker 0."""
    ms = col(ms)
    return ms.isNotNull() & (ms != 0)


def within_cutoff(agent: Column | str, ms: Column | str, s: Settings) -> Column:
    """True unless the agent left and `ms` falls on a later UTC date."""
    agent = col(agent)
    cond = F.lit(True)
    if not s.cutoffs:
        return cond
    expr = None
    for agent_id, last in s.cutoffs:
        ok = utc_date(ms) <= F.lit(last)
        expr = (F.when(agent == agent_id, ok) if expr is None
                else expr.when(agent == agent_id, ok))
    return expr.otherwise(cond)


def display_name(last: Column | str = "lastname", first: Column | str = "firstname") -> Column:
    """`last first`, byte for byte; NULL if either part is NULL."""
    return F.concat(col(last), F.lit(" "), col(first))


def item_label(prefix: str, id_col: Column | str) -> Column:
    return F.concat(F.lit(prefix), col(id_col).cast("string"))


def date_label(day: Column | str) -> Column:
    """yyyy.MM.dd"""
    return F.date_format(col(day), "yyyy.MM.dd")


def month_label(day: Column | str) -> Column:
    """yyyy-MM"""
    return F.date_format(col(day), "yyyy-MM")


def round_half_even(x: Column | str) -> Column:
    return F.bround(col(x), 0).cast("long")


def ticket_points(udf_double3: Column | str) -> Column:
    """Rounded story points of a ticket; missing counts 1, 0 stays 0."""
    return F.coalesce(round_half_even(udf_double3), F.lit(1).cast("long"))


def task_points(cost: Column | str) -> Column:
    """Rounded story points of a task; missing or rounding to 0 counts 1."""
    r = round_half_even(cost)
    return F.when(r.isNull() | (r == 0), F.lit(1).cast("long")).otherwise(r)


def format_duration(sec: Column | str) -> Column:
    """`[-]00 HH:MM:SS` from |sec|; hours are not carried into days."""
    sec = col(sec)
    a = F.abs(sec)
    return F.when(sec.isNotNull(), F.format_string(
        "%s00 %02d:%02d:%02d",
        F.when(sec < 0, F.lit("-")).otherwise(F.lit("")),
        floor_div(a, 3600), F.pmod(floor_div(a, 60), F.lit(60)), F.pmod(a, F.lit(60))))


def mean_seconds(total: Column | str, count: Column | str) -> Column:
    """sum / count truncated toward zero, exact on longs; NULL for no rows."""
    total, count = col(total), col(count)
    q = F.abs(total) - F.pmod(F.abs(total), count)
    return F.when(count > 0, (F.signum(total) * (q / count)).cast("long"))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half away from zero to 2 places; NULL if whole is 0.

    Computed on integers (basis points) so no binary rounding can move a tie.
    """
    part, whole = col(part).cast("long"), col(whole).cast("long")
    num = F.abs(part) * F.lit(20000) + F.abs(whole)
    den = F.abs(whole) * F.lit(2)
    bp = (num - F.pmod(num, den)) / den
    sign = F.signum(part) * F.signum(whole)
    return F.when(whole.isNotNull() & (whole != 0),
                  F.when(part == 0, F.lit(0.0)).otherwise(sign * bp / F.lit(100.0)))


def quota(n: Column | str, pct: int | Column) -> Column:
    """round half to even of n * pct / 100."""
    p = pct if isinstance(pct, Column) else F.lit(pct)
    return F.bround(col(n) * p / F.lit(100.0), 0).cast("long")


def default_period_start(as_of: Column | str, end_day: int = 25) -> Column:
    """The (end_day+1)th of the month before as_of's month."""
    m = F.trunc(col(as_of), "MM")
    return F.date_add(F.add_months(m, -1), end_day)


def default_period_end(as_of: Column | str, end_day: int = 25) -> Column:
    return F.date_add(F.trunc(col(as_of), "MM"), end_day - 1)
