"""The copy for outside analysts: nobody recognisable, and the reports unchanged."""

import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deskpulse.plans import pseudonyms, reports
from deskpulse.settings import STANDARD_SETTINGS
from deskpulse.sources.tables import TABLE_NAMES, read_table

KEY = "made up for the test"


@pytest.fixture(scope="module")
def copy(spark, odd):
    out = tempfile.mkdtemp(prefix="pseudonyms-")
    return out, {r["table_name"]: r for r in pseudonyms.export_pseudonymised(spark, odd, out, KEY).collect()}


def test_pseudonyms_are_a_permutation_that_depends_on_the_key(spark):
    ids = [*range(3000), (1 << 62) - 1, 1 << 62, (1 << 63) - 1, -1, -5]
    df = spark.createDataFrame([(i,) for i in [*ids, None]], "id long")
    a, b = ({r[0]: r[1] for r in df.select("id", pseudonyms.pseudonym(F.col("id"), k)).collect()} for k in ("a", "b"))
    assert a[None] is None and len({a[i] for i in ids}) == len(ids)
    assert sum(a[i] == b[i] for i in ids) == 0 and all(a[i] >= 0 for i in range(3000))


def test_names_are_shared_as_before(spark, odd, copy):
    def namesakes(path, translate):
        groups = defaultdict(set)
        users = read_table(spark, path, "sduser").withColumn("id", translate)
        for r in users.where("firstname is not null and lastname is not null").collect():
            groups[f"{r['lastname']} {r['firstname']}"].add(r["id"])
        return set(groups), sorted(map(sorted, groups.values()))

    names, before = namesakes(odd, pseudonyms.pseudonym(F.col("userid"), KEY))
    invented, after = namesakes(copy[0], F.col("userid"))
    assert before == after and not names & invented


def test_counts_and_kept_values(spark, odd, copy):
    out, counts = copy
    for name in TABLE_NAMES:
        assert counts[name]["rows_written"] == read_table(spark, odd, name).count()
    diff = read_table(spark, odd, "workorderhistorydiff").collect()
    number = {r["userid"]: r["p"] for r in read_table(spark, odd, "sduser").select(
        "userid", pseudonyms.pseudonym(F.col("userid"), KEY).alias("p")).collect()}
    got = read_table(spark, out, "workorderhistorydiff").collect()

    def expected(column, value):
        if column == "OWNERID" and value and value.isascii() and value.isdigit():
            return str(number[int(value)]) if int(value) in number else "unlisted"
        return value if column in pseudonyms.IMPERSONAL else None

    rows = [(r["historyid"], r["columnname"], *[expected(r["columnname"], r[c]) for c in pseudonyms.CHANGED_VALUES])
            for r in diff]
    listed = set(map(str, number.values()))
    seen = [(r["historyid"], r["columnname"], *[
        v if r["columnname"] != "OWNERID" or v is None or v in listed else "unlisted"
        for v in (r["prev_value"], r["current_value"])]) for r in got]
    assert Counter(rows) == Counter(seen)
    blanked = sum(r[c] is not None and expected(r["columnname"], r[c]) is None for r in diff for c in pseudonyms.CHANGED_VALUES)
    assert counts["workorderhistorydiff"]["texts_blanked"] == blanked
    assert counts["sduser"]["people"] == len(number) and counts["holidaydefinition"]["people"] == 0


@pytest.mark.parametrize("job", [reports.resolution_report_job, reports.throughput_report_job])
def test_reports_give_the_same_figures(spark, odd, copy, job):
    there = job(spark, copy[0], pseudonyms.settings_of_copy(spark, copy[0]))
    here = job(spark, odd, STANDARD_SETTINGS)
    hidden = ("agent_id", "agent_name")
    figures = lambda df: Counter(tuple(v for c, v in r.asDict().items() if c not in hidden) for r in df.collect())
    assert figures(here) == figures(there)
