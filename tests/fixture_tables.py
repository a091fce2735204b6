"""A hand-made helpdesk: five tickets, two agents, one holiday.

All rows are made up for the tests.  Times are local (UTC+3) in January
2024; Monday the 15th 09:00 local is 1705298400000 ms.  Wednesday the 17th
is a holiday.  Filler tickets without a state make the observed calendar
run from Monday the 15th to Monday the 22nd.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from deskpulse.settings import Settings
from deskpulse.sources.tables import SCHEMAS

MON = dt.date(2024, 1, 15)
OFFSET = 3 * 3600


def ms(day: int, hh: int, mm: int = 0) -> int:
    """UTC ms of local time on January `day`, 2024."""
    local = (dt.datetime(2024, 1, day, hh, mm) - dt.datetime(1970, 1, 1)).total_seconds()
    return int(local - OFFSET) * 1000


SETTINGS = Settings(agents=(1, 2), queues=(901,), excluded_categories=(902,),
                    cutoffs=((2, dt.date(2024, 1, 15)),),
                    period_start=dt.date(2024, 1, 15), period_end=dt.date(2024, 1, 19))


def tables(extra_tasks: list[tuple] | None = None) -> dict[str, list[tuple]]:
    wo = [
        # workorderid, requesterid, createdbyid, createdtime, duebytime, resolvedtime, title
        (101, 99, 99, ms(15, 9), None, ms(15, 12), "printer"),
        (102, 99, 99, ms(16, 20), None, ms(18, 9), "vpn"),
        (103, 1, 1, ms(17, 12), None, ms(17, 13), "account"),
        (104, 99, 99, ms(18, 10), None, ms(18, 11), "mail"),
        (105, 99, 99, ms(19, 6), None, 0, "laptop"),
        (901, 99, 99, ms(20, 12), None, 0, None),
        (902, 99, 99, ms(21, 12), None, 0, None),
        (903, 99, 99, ms(22, 12), None, 0, None),
    ]
    states = [
        # workorderid, ownerid, categoryid, statusid, priorityid, haslinkedrequest, linkedworkorderid
        (101, 1, 10, 1, 1, False, None),
        (102, 2, 10, 2101, 1, False, None),
        (103, 1, 10, 2101, 1, True, None),
        (104, 1, 902, 1, 1, False, None),
        (105, 1, 10, 1, 1, False, None),
    ]
    queue = [(101, 901), (102, 901), (103, 901), (104, 901), (105, 777)]
    fields = [(102, 2.5, None), (103, 2.5, None), (104, 3.5, None), (105, None, None)]
    history = [
        # historyid, workorderid, operation, operationownerid, operationtime, description
        (1, 101, "UPDATE", 99, ms(15, 9, 30), None),
        (2, 101, "NOTE_ADDED", 1, ms(15, 10), None),
        (3, 101, "NOTE_ADDED", 2, ms(15, 11), None),
        (4, 102, "NOTE_ADDED", 2, ms(16, 20, 30), None),
        (5, 102, "NOTE_ADDED", 1, ms(17, 11), None),
        (6, 103, "NOTE_ADDED", 1, ms(17, 12, 10), None),
        (7, 104, "NOTE_ADDED", 1, ms(18, 10, 5), None),
        (8, 105, "NOTE_ADDED", 1, ms(19, 8, 15), None),
        (9, 105, "UPDATE", 99, ms(19, 9), None),
        (2, 101, "NOTE_ADDED", 1, ms(15, 10), None),  # a redelivered copy
    ]
    diff = [(1, "QUEUEID", "5", "901"), (9, "QUEUEID", "777", "901"), (9, "QUEUEID", "777", "901")]
    tasks = [(201, "t", 1, ms(15, 8), ms(16, 15), 0.0), (202, "t", 1, ms(15, 8), 0, 2.0)]
    tasks += extra_tasks or []
    users = [(1, "Ann", "Alpha", None), (2, "Bob", "Beta", None), (99, "User", "Req", None)]
    cats = [(10, "general", False), (902, "internal", False)]
    hols = [(dt.date(2024, 1, 17), "holiday")]
    return {"workorder": wo, "workorderstates": states, "workorder_queue": queue,
            "workorder_fields": fields, "workorderhistory": history, "workorderhistorydiff": diff,
            "taskdetails": tasks, "sduser": users, "categorydefinition": cats, "holidaydefinition": hols}


def write_tables(spark, rows: dict[str, list[tuple]]) -> str:
    """Write the tables as Parquet into a new folder; returns its path."""
    root = tempfile.mkdtemp(prefix="deskpulse-fixture-")
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
