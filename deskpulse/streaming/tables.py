"""Stream sources and the keyed tables streaming jobs maintain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.session import path_exists
from deskpulse.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A helpdesk table read as an unbounded stream of files at `location`
    (a folder, a file or a glob), with the table's declared schema."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, location):
        # A plain file path would be taken as the partition base folder and
        # rejected; a glob that matches exactly that file is read as files.
        location = f"{location[:-1]}[{location[-1]}]"
    return r.parquet(location)


def _is_file(spark: SparkSession, path: str) -> bool:
    if any(ch in path for ch in "*?[{"):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


class KeyedTable:
    """A table keyed by `keys`, upserted once per micro-batch.

    Each batch's rows are mergeable partial values (a min, a max, a count)
    written to the partition `batch_id=<id>`.  Writing a partition replaces
    it, so a batch replayed after a restart cannot add its rows twice.  The
    current table merges partials per key with `merge` aggregates; only the
    batch's own rows are written per trigger, never the whole table.

    `compact` writes the merged table up to the latest batch as a new base
    version and records it; reads then merge that base with later partials
    only.  The merges are associative (min, max, sum), so the result is the
    same, and nothing already written is removed.
    """

    def __init__(self, root: str, schema: T.StructType, keys: list[str], merge: list[Column]):
        self.root, self.schema, self.keys, self.merge = root, schema, keys, merge

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*[f.name for f in self.schema.fields]).withColumn(
            "batch_id", F.lit(int(batch_id))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.root)

    def partials(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.root)

    @property
    def _bases(self) -> str:
        return f"{self.root}_bases"

    def _base(self, spark: SparkSession) -> tuple[int, DataFrame] | None:
        """The latest recorded base: (last batch it covers, its rows)."""
        marks = f"{self._bases}/_recorded"
        if not path_exists(spark, marks):
            return None
        row = spark.read.schema("upto long, location string").parquet(marks).orderBy(
            F.col("upto").desc()).first()
        if row is None:
            return None
        schema = T.StructType(self.schema.fields)
        return row["upto"], spark.read.schema(schema).parquet(row["location"])

    def read(self, spark: SparkSession) -> DataFrame:
        base = self._base(spark)
        parts = self.partials(spark)
        if base is None:
            rows = parts.drop("batch_id")
        else:
            upto, base_rows = base
            rows = base_rows.unionByName(parts.where(F.col("batch_id") > upto).drop("batch_id"))
        return rows.groupBy(*self.keys).agg(*self.merge)

    def compact(self, spark: SparkSession) -> int | None:
        """Write the merged table up to the latest written batch as a base.

        Returns the last batch the base covers (None if nothing is written).
        Safe to run while the stream runs: batches after that point stay
        partials and are merged on read.
        """
        upto = self.partials(spark).agg(F.max("batch_id")).first()[0]
        if upto is None:
            return None
        base = self._base(spark)
        if base is not None and base[0] >= upto:
            return base[0]
        merged = self._merged_upto(spark, upto, base)
        location = f"{self._bases}/upto={upto}"
        merged.write.mode("overwrite").parquet(location)
        spark.createDataFrame([(int(upto), location)], "upto long, location string").coalesce(1).write.mode(
            "append").parquet(f"{self._bases}/_recorded")
        return upto

    def _merged_upto(self, spark: SparkSession, upto: int, base) -> DataFrame:
        parts = self.partials(spark).where(F.col("batch_id") <= upto)
        if base is not None:
            parts = parts.where(F.col("batch_id") > base[0]).drop("batch_id").unionByName(base[1])
        else:
            parts = parts.drop("batch_id")
        cols = [f.name for f in self.schema.fields]
        return parts.groupBy(*self.keys).agg(*self.merge).select(*cols)


def start_stream(query_builder, checkpoint: str, trigger: dict | None = None):
    """Start a streaming query with its progress kept in `checkpoint`.

    With no trigger it drains the data available now and returns once done
    (`availableNow`); otherwise it keeps running with the given trigger, for
    example ``{"processingTime": "1 minute"}``, and the running query is
    returned.  Restarting with the same checkpoint resumes after the last
    committed micro-batch.
    """
    if trigger is None:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
        return q
    return query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()
