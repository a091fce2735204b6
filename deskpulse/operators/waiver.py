"""Ranking within groups and the slowest-tickets waiver.

`rank_within_groups` numbers rows 1..n inside each group by a total order
without sending a whole group to one task: rows are range-partitioned on
(group, order), each range numbers its rows locally, and a small table of
per-(range, group) counts turns local numbers into group ranks.  A group
holding a third of all rows is spread over many ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.columns import quota
from deskpulse.session import materialize, stored


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column], out: str = "rank",
                       partitions: int | None = None, size: str | None = None) -> DataFrame:
    """Add `out` = 1-based position of each row within `group` by `order`.

    `order` must be a total order within a group (end it with a unique key).
    Rows are range-partitioned on (group, order) and numbered inside each
    range; that numbering is written once (`materialize`), so the per-range
    counts and the numbers they offset come from the same stored rows even
    if a stage is recomputed.  The offsets (at most ranges + groups rows) are
    a stored table, too.  `size` names a column for the number of rows in the group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group]
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id())
    local = materialize(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order))))
    renamed = {g: f"_o{i}" for i, g in enumerate(group)}
    counts = local.groupBy("_pid", *group).agg(F.count("*").alias("_n"))
    prior = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.select(F.col("_pid").alias("_opid"), *[F.col(g).alias(r) for g, r in renamed.items()],
                            F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"),
                                   F.sum("_n").over(Window.partitionBy(*group)).alias("_size")))
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()],
                  F.col("_pid") == F.col("_opid"))
    joined = local.join(offsets, cond)
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("_off") + F.col("_local")).cast("int").alias(out),
                         *([F.col("_size").alias(size)] if size else []))


def waive_slowest(df: DataFrame, key: str | list[str], value: str, tiebreak: str, pct: int,
                  out: str = "waived_seconds") -> DataFrame:
    """Zero out each group's pct% longest values, keeping them in the count.

    Adds rank (1 = longest; ties by lower `tiebreak`), quota (round half to
    even of n * pct / 100), waived and `out`.  This is neither a trimmed mean
    nor a percentile: waived rows still count in the mean's denominator.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = rank_within_groups(df, keys, [F.col(value).desc(), F.col(tiebreak).asc()], size="_size")
    j = ranked.withColumn("quota", quota("_size", pct)).drop("_size")
    waived = F.col("rank") <= F.col("quota")
    return j.withColumn("waived", waived).withColumn(
        out, F.when(waived, F.lit(0).cast("long")).otherwise(F.col(value).cast("long")))
