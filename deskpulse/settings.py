"""Team settings shared by every report and job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    """What a deployment reports on and how working time is counted.

    agents               user ids of the team's support agents
    queues               ids of the team's queues; history stores them as text
    excluded_categories  categories that do not count as requests
    cutoffs              (agent, last counted UTC date) for agents who left
    period_start/_end    reporting period, both ends inclusive, local dates
    covered              first and last date that outputs over many periods or days
                         cover; None: all dates in the data
    """

    agents: tuple[int, ...]
    queues: tuple[int, ...]
    excluded_categories: tuple[int, ...]
    cutoffs: tuple[tuple[int, dt.date], ...] = ()
    escalated_status: int = 2101
    utc_offset_seconds: int = 3 * 3600
    workday_open: int = 8 * 3600
    workday_close: int = 21 * 3600
    offday_open: int = 10 * 3600
    offday_close: int = 19 * 3600
    waiver_pct: int = 3
    period_start: dt.date = dt.date(2023, 1, 26)
    period_end: dt.date = dt.date(2024, 12, 25)
    total_label: str = "Department total"
    request_prefix: str = "request "
    task_prefix: str = "task "
    period_end_day: int = 25
    covered: tuple[dt.date, dt.date] | None = None

    @property
    def queue_texts(self) -> tuple[str, ...]:
        """Queue ids as the change log spells them."""
        return tuple(str(q) for q in self.queues)

    def with_period(self, start: dt.date, end: dt.date) -> "Settings":
        return replace(self, period_start=start, period_end=end)


# The support team this deployment reports on: its agents, queues, excluded
# request categories and the last counted day of two agents who left.
STANDARD_SETTINGS = Settings(
    agents=(4101, 4107, 4113, 4122, 4135, 4140, 4152, 4166, 4171, 4189, 4203, 4217, 4224, 4238, 4251),
    queues=(12, 14, 15, 31, 120, 121),
    excluded_categories=(304, 311, 319, 327),
    cutoffs=((4166, dt.date(2024, 3, 31)), (4203, dt.date(2024, 9, 15))),
    covered=(dt.date(2023, 1, 1), dt.date(2024, 12, 31)),
)
