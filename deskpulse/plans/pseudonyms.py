"""A copy of the helpdesk tables in which nobody can be recognised.

Person ids become pseudonyms, names become invented ones and free text is left
out, but ids still join, so the reports give the same figures on the copy.
"""

from __future__ import annotations

import secrets
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.columns import display_name
from deskpulse.session import job_key, output_root, path_exists
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import TABLE_NAMES, read_table

PERSON_IDS = {
    "workorder": ("requesterid", "createdbyid"),
    "workorderstates": ("ownerid",),
    "workorderhistory": ("operationownerid",),
    "taskdetails": ("ownerid",),
    "sduser": ("userid",),
}
FREE_TEXTS = {
    "workorder": ("title",),
    "workorderhistory": ("description",),
    "taskdetails": ("title",),
    "sduser": ("jobtitle",),
}
CHANGED_VALUES = ("prev_value", "current_value")
# Changes of these columns name no person.
IMPERSONAL = ("QUEUEID", "STATUSID", "PRIORITYID", "CATEGORYID", "DUEBYTIME")
HALF_BITS, ROUNDS = 31, 4


def pseudonym(id_: Column, key: str) -> Column:
    """Another id for each id, which cannot be told without `key`.

    A Feistel network permutes the lower 62 bits, so two ids never share a
    pseudonym and no table of them has to be kept.  Null stays null.
    """
    half = (1 << HALF_BITS) - 1
    left, right = F.shiftright(id_, HALF_BITS).bitwiseAND(half), id_.bitwiseAND(half)
    for turn in range(ROUNDS):
        digest = F.sha2(F.concat(F.lit(f"{key}/{turn}/"), right.cast("string")), 256)
        mixed = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(half)
        left, right = right, left.bitwiseXOR(mixed)
    return id_.bitwiseAND(-1 << 2 * HALF_BITS).bitwiseOR(F.shiftleft(left, HALF_BITS)).bitwiseOR(right)


def invented_name(part: str, key: str) -> Column:
    """An invented `firstname` or `lastname`; people share both exactly if they shared their display name."""
    known = F.coalesce(display_name(), F.col(part))
    digits = F.sha2(F.concat(F.lit(f"{key}/{part}/"), known), 256)
    return F.when(F.col(part).isNotNull(), F.concat(F.lit("N"), F.substring(digits, 1, 24)))


def pseudonymised(table: DataFrame, name: str, key: str) -> DataFrame:
    """Every row of one helpdesk table without what tells who somebody is."""
    new = {c: pseudonym(F.col(c), key) for c in PERSON_IDS.get(name, ())}
    new |= {c: F.lit(None).cast("string") for c in FREE_TEXTS.get(name, ())}
    if name == "sduser":
        new |= {c: invented_name(c, key) for c in ("firstname", "lastname")}
    if name == "workorderhistorydiff":
        owner = lambda c: F.when(F.col(c).rlike(r"\A[0-9]+\z"), pseudonym(F.col(c).try_cast("long"), key).cast("string"))
        new |= {c: F.when(F.col("columnname").isin(*IMPERSONAL), F.col(c)).when(
            F.col("columnname") == "OWNERID", owner(c)) for c in CHANGED_VALUES}
    return table.select(*[new.get(c, F.col(c)).alias(c) for c in table.columns])


def _people(table: DataFrame, name: str) -> DataFrame:
    """One row with the number of different people in a table of the copy."""
    ids = [F.col(c) for c in PERSON_IDS.get(name, ())]
    if name == "workorderhistorydiff":
        ids = [F.when(F.col("columnname") == "OWNERID", F.col(c)).cast("long") for c in CHANGED_VALUES]
    ids = F.array(*ids).cast("array<long>")
    return table.select(F.explode(ids).alias("person")).agg(F.countDistinct("person").alias("people"))


def export_pseudonymised(spark: SparkSession, path: str, out: str, key: str, s: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Write the copy of the tables under `path` to `out`, and the team as the copy names it to `out`/team.

    Whoever has `key` can tell the ids again.  It is part of the query plans, so
    keep this job's event log as safe as the tables.  Returns table_name, rows_written, people, texts_blanked.
    """
    result = []
    for name in TABLE_NAMES:
        table = read_table(spark, path, name)
        pseudonymised(table, name, key).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        copy = read_table(spark, out, name)
        texts = FREE_TEXTS.get(name, CHANGED_VALUES if name == "workorderhistorydiff" else ())
        filled = sum((F.count(c) for c in texts), F.lit(0))
        before = table.agg(filled.alias("texts")).first()["texts"]
        rows, after = copy.agg(F.count("*"), filled).first()
        result.append((name, rows, _people(copy, name).first()["people"], before - after))
    last = dict(s.cutoffs)
    team = spark.createDataFrame([(a, last.get(a)) for a in s.agents], "agent_id long, last_counted date")
    team.withColumn("agent_id", pseudonym(F.col("agent_id"), key)).coalesce(1).write.mode("overwrite").parquet(f"{out}/team")
    return spark.createDataFrame(result, "table_name string, rows_written long, people long, texts_blanked long")


def settings_of_copy(spark: SparkSession, out: str, s: Settings = STANDARD_SETTINGS) -> Settings:
    """`s` with the team as the copy in `out` names it, to run the reports there."""
    team = spark.read.parquet(f"{out}/team").orderBy("agent_id").collect()
    return replace(s, agents=tuple(r["agent_id"] for r in team),
                   cutoffs=tuple((r["agent_id"], r["last_counted"]) for r in team if r["last_counted"]))


def own_key(spark: SparkSession) -> str:
    """A random key, made once and kept under the shared folder, apart from the copies."""
    place = output_root(spark, "pseudonym-key")
    if not path_exists(spark, place):
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.parquet(place)
    return spark.read.parquet(place).first()["key"]


def pseudonymised_export(spark: SparkSession, path: str, s: Settings = STANDARD_SETTINGS) -> DataFrame:
    """A copy of the tables for outside analysts, in which nobody can be recognised, under the shared folder."""
    return export_pseudonymised(spark, path, output_root(spark, f"pseudonymised-{job_key(path, s)}"), own_key(spark), s)
