"""Sessionization by inactivity gap without ordering a whole key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.columns import floor_div

HOUR_MS = 3_600_000


def sessionize(ops: DataFrame, key: str, time: str, gap_ms: int, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessions per key: a new one starts when the gap to the previous event
    exceeds `gap_ms` (a gap of exactly `gap_ms` stays in the session).

    Events are first collapsed per (key, time), then sessionized inside
    (key, hour) buckets, giving segments; segments are then chained across
    bucket edges by the same gap rule, so any bucket size gives the same
    sessions.  A busy key's hour is the most one task orders; the only
    per-key ordered pass runs over segments, whose number is at most
    sessions plus hours, not events.

    Returns key, start_ms, end_ms, operations.
    """
    per_t = ops.groupBy(key, time).agg(F.count("*").alias("_n"))
    per_t = per_t.withColumn("_b", floor_div(time, bucket_ms))
    w = Window.partitionBy(key, "_b").orderBy(time)
    prev = F.lag(time).over(w)
    per_t = per_t.withColumn("_new", F.when(prev.isNull() | (F.col(time) - prev > gap_ms), 1).otherwise(0))
    per_t = per_t.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = per_t.groupBy(key, "_b", "_seg").agg(
        F.min(time).alias("_s"), F.max(time).alias("_e"), F.sum("_n").alias("_n"))
    w2 = Window.partitionBy(key).orderBy("_s")
    prev_end = F.lag("_e").over(w2)
    segs = segs.withColumn("_new", F.when(prev_end.isNull() | (F.col("_s") - prev_end > gap_ms), 1).otherwise(0))
    segs = segs.withColumn("_sess", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return segs.groupBy(key, "_sess").agg(
        F.min("_s").alias("start_ms"), F.max("_e").alias("end_ms"),
        F.sum("_n").cast("long").alias("operations")).drop("_sess")
