"""Incremental merge of extracted history batches into deduplicated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.sources.tables import SCHEMAS
from deskpulse.session import path_exists

HISTORY_COLUMNS = [f.name for f in SCHEMAS["workorderhistory"].fields]
DIFF_COLUMNS = [f.name for f in SCHEMAS["workorderhistorydiff"].fields]


def op_month(ms: str = "operationtime"):
    """UTC month of an operation as yyyyMM; NULL times go to month 0."""
    d = F.date_from_unix_date(((F.col(ms) - F.pmod(F.col(ms), F.lit(86_400_000))) / 86_400_000).cast("int"))
    return F.coalesce((F.year(d) * 100 + F.month(d)), F.lit(0)).cast("int")


# Change rows are stored in blocks of so many history ids.
ID_BLOCK = 1_000_000


class HistoryStore:
    """Merged history and change tables under `root`.

    `merge` adds a batch's operations whose historyid is not stored yet, and
    its change rows that are not stored yet (compared null-safely on every
    column).  Operations lie in partitions by UTC month (`op_month`): a redelivered operation is an
    identical copy, so it always falls in the same month.  Change rows lie in partitions by blocks of
    their historyid, so they are kept whether their operation comes before,
    with or after them.  Each check reads only the stored partitions the
    batch touches, not the whole store.  Both checks are anti-joins against
    what is stored, so merging a batch again, or after a stop between the
    two writes, adds nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.history_path, self.diff_path = f"{self.root}/history", f"{self.root}/diff"

    def _read(self, path: str, name: str, partition: T.StructField) -> DataFrame:
        schema = T.StructType(SCHEMAS[name].fields + [partition])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def history(self) -> DataFrame:
        return self._read(self.history_path, "workorderhistory", T.StructField("op_month", T.IntegerType()))

    def diff(self) -> DataFrame:
        return self._read(self.diff_path, "workorderhistorydiff", T.StructField("id_block", T.LongType()))

    def merge(self, history: DataFrame, diff: DataFrame, months: list[int] | None = None) -> None:
        """Merge one extract.  `months` (yyyyMM of its operations), when the
        caller knows them, saves the small job that lists them."""
        new_d = diff.select(*DIFF_COLUMNS).distinct().withColumn("id_block", F.floor(F.col("historyid") / ID_BLOCK))
        # The batch's partitions (a handful): stored ones are pruned to them.
        blocks = [r[0] for r in new_d.select("id_block").distinct().collect()]
        if blocks:
            old_d = self.diff().where(F.col("id_block").isin(*blocks))
            same = reduce(lambda a, b: a & b, [new_d[c].eqNullSafe(old_d[c]) for c in new_d.columns])
            new_d.join(old_d, same, "left_anti").write.mode("append").partitionBy("id_block").parquet(self.diff_path)
        new_h = history.select(*HISTORY_COLUMNS).dropDuplicates(["historyid"]).withColumn("op_month", op_month())
        if months is None:
            months = [r[0] for r in new_h.select("op_month").distinct().collect()]
        if months:
            old_h = self.history().where(F.col("op_month").isin(*months)).select("historyid", "op_month")
            new_h.join(old_h, ["historyid", "op_month"], "left_anti").write.mode("append").partitionBy(
                "op_month").parquet(self.history_path)

    def summary(self) -> DataFrame:
        """One row per stored operation with its number of distinct change rows."""
        n = self.diff().groupBy("historyid").agg(F.count("*").alias("n_diffs"))
        h = self.history().select("historyid", "workorderid", "operation", "operationownerid", "operationtime")
        return h.join(n, "historyid", "left").select(
            "historyid", "workorderid", "operation", "operationownerid", "operationtime",
            F.coalesce("n_diffs", F.lit(0)).cast("long").alias("n_diffs"))
