"""Declared schemas of the ten helpdesk tables and a typed loader.

Every `*time` column is UTC epoch milliseconds; a closing time of 0 marks an
item that is not finished.  Reading with a declared schema means a file whose
types drift fails the job instead of silently changing results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, B = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "workorder": _schema(
        ("workorderid", L), ("requesterid", L), ("createdbyid", L), ("createdtime", L),
        ("duebytime", L), ("resolvedtime", L), ("title", S)),
    "workorderstates": _schema(
        ("workorderid", L), ("ownerid", L), ("categoryid", L), ("statusid", L),
        ("priorityid", L), ("haslinkedrequest", B), ("linkedworkorderid", L)),
    "workorder_queue": _schema(("workorderid", L), ("queueid", L)),
    "workorder_fields": _schema(("workorderid", L), ("udf_double3", D), ("udf_char1", S)),
    "workorderhistory": _schema(
        ("historyid", L), ("workorderid", L), ("operation", S), ("operationownerid", L),
        ("operationtime", L), ("description", S)),
    "workorderhistorydiff": _schema(
        ("historyid", L), ("columnname", S), ("prev_value", S), ("current_value", S)),
    "taskdetails": _schema(
        ("taskid", L), ("title", S), ("ownerid", L), ("createdtime", L),
        ("actualendtime", L), ("addtional_cost", D)),
    "sduser": _schema(("userid", L), ("firstname", S), ("lastname", S), ("jobtitle", S)),
    "categorydefinition": _schema(("categoryid", L), ("categoryname", S), ("isdeleted", B)),
    "holidaydefinition": _schema(("holidaydate", T.DateType()), ("description", S)),
}

# Columns that must never be NULL, and the key of each table (None: no key).
REQUIRED: dict[str, tuple[str, ...]] = {
    "workorder": ("workorderid", "requesterid", "createdtime"),
    "workorderstates": ("workorderid", "statusid", "priorityid"),
    "workorder_queue": ("workorderid", "queueid"),
    "workorder_fields": ("workorderid",),
    "workorderhistory": ("historyid", "workorderid", "operation", "operationownerid", "operationtime"),
    "workorderhistorydiff": ("historyid", "columnname"),
    "taskdetails": ("taskid", "createdtime"),
    "sduser": ("userid", "lastname"),
    "categorydefinition": ("categoryid", "categoryname", "isdeleted"),
    "holidaydefinition": ("holidaydate",),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One helpdesk table from `<path>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def input_state(spark: SparkSession, path: str) -> str:
    """A checksum of the helpdesk tables' file names, sizes and times of change; the files' contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{path.rstrip('/')}/{name}.parquet" for name in TABLE_NAMES])
    mark = F.xxhash64("path", "length", "modificationTime")
    return str(tuple(files.agg(F.count("*"), F.bit_xor(mark)).first()))


def read_response_targets(spark: SparkSession, path: str) -> DataFrame:
    """Working seconds allowed until the first response, for each priority; null: no target."""
    return spark.read.schema("priorityid long, responseseconds long").parquet(f"{path.rstrip('/')}/sladefinition.parquet")


@dataclass(frozen=True)
class Tables:
    """The helpdesk tables as lazy DataFrames.

    `history` holds each operation once: the feed redelivers operations, and
    a redelivered row is an identical copy with the same `historyid`.
    `diff` holds each distinct change row once for the same reason.
    """

    workorder: DataFrame
    states: DataFrame
    queue: DataFrame
    fields: DataFrame
    raw_history: DataFrame
    raw_diff: DataFrame
    tasks: DataFrame
    users: DataFrame
    categories: DataFrame
    holidays: DataFrame

    @property
    def history(self) -> DataFrame:
        return self.raw_history.dropDuplicates(["historyid"])

    @property
    def diff(self) -> DataFrame:
        return self.raw_diff.select("historyid", "columnname", "current_value").distinct()


def tables_from(read: Callable[[str], DataFrame]) -> Tables:
    """The ten tables, each as `read` returns it for its name."""
    return Tables(
        workorder=read("workorder"), states=read("workorderstates"), queue=read("workorder_queue"),
        fields=read("workorder_fields"), raw_history=read("workorderhistory"),
        raw_diff=read("workorderhistorydiff"), tasks=read("taskdetails"), users=read("sduser"),
        categories=read("categorydefinition"), holidays=read("holidaydefinition"))


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Lazily read the ten helpdesk tables under `path`."""
    return tables_from(lambda name: read_table(spark, path, name))


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail if a table's files lack a declared column, which would otherwise read as null."""
    found = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet").columns
    missing = [f.name for f in SCHEMAS[name].fields if f.name.lower() not in {c.lower() for c in found}]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}")
