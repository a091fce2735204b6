"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight, but is repeated a limited
number of times at most.  Shares above that limit are clamped, and the excess
goes to the other sources in proportion to their weights until none is above.
A source's documents are then taken whole as often as the target allows, and a
seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import materialize, packed, stored, unpacked

# A source's documents are spread over 2^10 buckets by their draw, to find where its partial repetition ends.
BUCKET_BITS = 10


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add `target` to a table of source, source_size, weight.

    The targets add up to the size of all sources, in proportion to the
    weights, except that none exceeds max_epochs times its source's size.  Each
    round clamps the sources that are above and raises the level for the rest; only
    sums come back from a round.  Null or negative weights count 0.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level = total / weights if weights else 0.0
    while True:
        clamped = limit <= weight * level
        taken, left = sources.agg(F.sum(F.when(clamped, limit).otherwise(0.0)),
                                  F.sum(F.when(~clamped, weight).otherwise(0.0))).first()
        if not left or (total - taken) / left <= level * (1 + 1e-12):
            break
        level = (total - taken) / left
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)))


def mix(docs: DataFrame, weights: DataFrame, size: Column, source: str = "source", id_: str = "doc_id",
        text: str = "text", max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """All rows of `docs` with their source's size and target, and how many times the mix takes them.

    `weights` has a row (source, weight) for each source, null included if it
    occurs; a source without one gets none.  `repeats` is 0 up to max_epochs:
    the whole number of times the target holds the source, and one more for
    documents whose draw, a hash of seed, id and text, is below the source's
    threshold.  The threshold lies where the sizes add up closest to the target, so a source misses
    it by half a document at most, or by rows that repeat id and text and so share a draw.
    The same seed and rows give the same mix.  Null sizes count 0; an empty table gives no rows.  Input
    columns named source_size, target or repeats are replaced.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_), F.col(text)), 1)
    keyed = packed(docs, source=F.col(source), size=F.coalesce(size, F.lit(0)).cast("long"), draw=draw)
    narrow = materialize(keyed.select("source", "size", "draw"))
    bucket = F.shiftright("draw", 63 - BUCKET_BITS)
    buckets = stored(narrow.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")))
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("named"), "weight")
    weighted = stored(sizes.join(known, F.col("source").eqNullSafe(F.col("named")), "left").drop("named"))
    targets = fill_targets(weighted, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")).drop("weight")

    # The bucket in which a source's partial repetition ends, and what is still missing there.
    so_far = Window.partitionBy("source").orderBy("bucket")
    same = F.col("source").eqNullSafe(F.col("of"))
    ends = buckets.withColumn("through", F.sum("size").over(so_far)).join(
        targets.select(F.col("source").alias("of"), "rest"), same).where(
        (F.col("through") - F.col("size") <= F.col("rest")) & (F.col("rest") < F.col("through"))).select(
        "of", F.col("bucket").alias("last"), (F.col("rest") - F.col("through") + F.col("size")).alias("missing"))
    inside = narrow.join(ends, same & (bucket == F.col("last")))
    through = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    taken = inside.withColumn("through", through).groupBy("of").agg(
        F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("missing"), F.col("draw"))).alias("highest"),
        F.first("last").alias("last"))
    thresholds = taken.select("of", F.coalesce("highest", F.shiftleft("last", 63 - BUCKET_BITS) - 1).alias("highest"))
    plan = stored(targets.join(thresholds, same, "left").select(
        F.col("source").alias("planned"), "source_size", "target", "whole", "highest"))
    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("planned")), "left")
    once_more = F.coalesce(F.col("draw") <= F.col("highest"), F.lit(False)).cast("int")
    return unpacked(joined, docs.columns, source_size=F.col("source_size"), target=F.col("target"),
                    repeats=(F.col("whole") + once_more).cast("int"))


def cyclic_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """A weight for each source of `docs`: sources in code point order, null last, take `weights` in turn.

    One row for each source is ordered in one task.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    return docs.select(F.col(source).alias("source")).distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))
