"""Plain-SQL statements of what some jobs compute, for checking them.

Each `<name>.sql` file beside the plans states a job's result in standard
SQL (DuckDB dialect) over the raw tables, written independently of the
DataFrame code: business time there is a per-day range join, not the
running-total lookup.  Settings are substituted into `{placeholders}`.
"""

from __future__ import annotations

import os
import re

from deskpulse.settings import Settings

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
# Statements live beside the code of their queries.
SQL_DIRS = (SQL_DIR, os.path.join(os.path.dirname(os.path.dirname(__file__)), "streaming", "sql"))


def _ints(xs) -> str:
    return ", ".join(str(int(x)) for x in xs)


def _texts(xs) -> str:
    return ", ".join("'" + str(x).replace("'", "''") + "'" for x in xs)


def placeholders(s: Settings) -> dict[str, str]:
    return {
        "agents": _ints(s.agents),
        "queues": _ints(s.queues),
        "queue_texts": _texts(s.queue_texts),
        "excluded": _ints(s.excluded_categories),
        "escalated": str(s.escalated_status),
        "offset": str(s.utc_offset_seconds),
        "period_start": s.period_start.isoformat(),
        "period_end": s.period_end.isoformat(),
        "work_open": str(s.workday_open), "work_close": str(s.workday_close),
        "off_open": str(s.offday_open), "off_close": str(s.offday_close),
        "waiver_pct": str(s.waiver_pct),
        "total_label": s.total_label.replace("'", "''"),
        "request_prefix": s.request_prefix.replace("'", "''"),
        "task_prefix": s.task_prefix.replace("'", "''"),
    }


def cutoff_expr(s: Settings, agent: str, ms: str) -> str:
    if not s.cutoffs:
        return "true"
    body = " ".join(
        f"when {agent} = {a} then ({ms} // 86400000) <= {(d.toordinal() - 719163)}"
        for a, d in s.cutoffs)
    return f"(case {body} else true end)"


def _part(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sqlpart"), encoding="utf-8") as fh:
        return fh.read().strip()


def _statement(name: str, s: Settings, start: str | None, end: str | None) -> str:
    """Another statement as a subquery, optionally for another period."""
    import datetime as dt
    if start:
        s = s.with_period(dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    body = "\n".join(line for line in render_sql(name, s).splitlines() if not line.startswith("--"))
    return f"({body})"


def available() -> list[str]:
    return sorted(f[:-4] for d in SQL_DIRS for f in os.listdir(d) if f.endswith(".sql"))


def _statement_path(name: str) -> str:
    for d in SQL_DIRS:
        p = os.path.join(d, f"{name}.sql")
        if os.path.exists(p):
            return p
    raise KeyError(name)


def render_sql(name: str, s: Settings) -> str:
    """The SQL statement of job `name` with settings filled in."""
    with open(_statement_path(name), encoding="utf-8") as fh:
        text = fh.read()
    text = re.sub(r"\{statement:(\w+)(?::([\d-]+):([\d-]+))?\}",
                  lambda m: _statement(m.group(1), s, m.group(2), m.group(3)), text)
    text = re.sub(r"\{include:(\w+)\}", lambda m: _part(m.group(1)), text)
    vals = placeholders(s)

    def cut(m: re.Match) -> str:
        return cutoff_expr(s, m.group(1), m.group(2))

    text = re.sub(r"\{cutoff:([\w.]+),([\w.]+)\}", cut, text)
    for k, v in vals.items():
        text = text.replace("{" + k + "}", v)
    return text
