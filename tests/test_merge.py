"""The history store keeps change rows whenever they arrive; stored outputs belong to their settings."""

import dataclasses
import uuid
from deskpulse.plans.merge import HistoryStore
from deskpulse.session import output_root
from deskpulse.sources.tables import read_table


def test_change_rows_are_kept_before_and_after_their_operation(spark, sf0001):
    history, diff = (read_table(spark, sf0001, n) for n in ("workorderhistory", "workorderhistorydiff"))
    history = history.dropDuplicates(["historyid"])
    early, late = diff.where("historyid % 2 = 0"), diff.where("historyid % 2 = 1")
    store = HistoryStore(spark, output_root(spark, f"merge-{uuid.uuid4().hex}"))
    store.merge(history.limit(0), early)
    store.merge(history, diff.limit(0))
    for _ in range(2):
        store.merge(history.limit(0), late)
    assert sorted(map(str, store.history().drop("op_month").collect())) == sorted(map(str, history.collect()))
    assert sorted(map(str, store.diff().drop("id_block").collect())) == sorted(map(str, diff.distinct().collect()))
