"""Shards of nearly equal bytes, by a histogram sort.

Rows are ordered by a key of hexadecimal digits.  Where the order is to be
cut is found without sorting: each round counts the exact bytes and rows below
candidate boundaries (one more digit of the key inside every range that still
holds a cut), until each cut lies within a tolerance of its place.  Only then
do rows move, once, each straight to its part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import hex_digits, materialize, packed, unpacked

# Digits of a key that a round adds to a range which still holds a cut: 256 candidate boundaries a range.
DIGITS = 2


@dataclass(frozen=True)
class Cut:
    """Part `part` starts at the first key that is not below `key`; None: it is empty and lies at the end."""

    part: int
    key: str | None


def content_key(text: Column, id_: Column) -> Column:
    """Order by content, then id, both hashed: a fair shuffle in which equal texts lie side by side."""
    return F.concat(hex_digits(F.xxhash64(text)), hex_digits(F.xxhash64(id_)))


def find_cuts(df: DataFrame, key: str, size: str, parts: int, tolerance: float = 0.001) -> list[Cut]:
    """The keys at which the rows of `df`, in key order, are cut into `parts` parts of equal `size`.

    A cut misses its place by at most `tolerance` of a part, or else by the
    rows of one single key.  Each round reads `key` and `size` once and
    returns at most 256 counts for each range with an open cut, so `df`
    should be stored and narrow.  Rounds end when no range holds more than
    one key; there is no limit on them.  Null sizes count 0.
    """
    sums = [F.sum(F.coalesce(F.col(size), F.lit(0))).alias("size"), F.min(key).alias("low"), F.max(key).alias("high")]
    whole = df.agg(*sums).first()
    if not whole["size"]:
        return [Cut(part, None) for part in range(1, parts)]
    share = whole["size"] / parts
    cuts: dict[int, str | None] = {}
    # A range of keys that still holds cuts: their common first digits, the bytes before it, the parts to cut off.
    ranges = [(_common(whole["low"], whole["high"]), 0, list(range(1, parts)))]
    while ranges:
        prefix = F.lit(None).cast("string")
        for n in sorted({len(p) for p, _, _ in ranges}):
            here = [p for p, _, _ in ranges if len(p) == n]
            prefix = F.when(F.substring(key, 1, n).isin(here), F.substring(key, 1, n + DIGITS)).otherwise(prefix)
        found = df.groupBy(prefix.alias("prefix")).agg(*sums).where("prefix is not null").collect()
        inside: dict[str, list] = {start: [] for start, _, _ in ranges}
        lengths = {len(start) for start in inside}
        for r in sorted(found, key=lambda r: r["low"]):
            inside[next(r["low"][:n] for n in lengths if r["low"][:n] in inside)].append(r)
        following = []
        for start, before, open_parts in ranges:
            left = list(open_parts)
            for r in inside[start]:
                after = before + r["size"]
                within = [p for p in left if p * share < after]
                left = left[len(within):]
                deeper = []
                for p in within:
                    below, above = p * share - before, after - p * share
                    if r["low"] == r["high"] or min(below, above) <= tolerance * share:
                        # The bucket's first key cuts before it; a key just above its last one cuts behind it.
                        cuts[p] = r["low"] if below <= above else r["high"] + "0"
                    else:
                        deeper.append(p)
                if deeper:
                    following.append((_common(r["low"], r["high"]), before, deeper))
                before = after
            for p in left:
                cuts[p] = None
        ranges = following
    return [Cut(p, cuts[p]) for p in sorted(cuts)]


def _common(a: str, b: str) -> str:
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[:n]


def part_of(df: DataFrame, key: str, cuts: list[Cut], out: str = "part") -> DataFrame:
    """Add the part of each row: the number of cuts at or below its key.

    The cuts are looked up by the key's first digits, in a table of 256 rows,
    so a row is compared only with the cuts that share them.
    """
    known = sorted(c.key for c in cuts if c.key is not None)
    digits = [f"{i:02X}" for i in range(256)]
    table = df.sparkSession.createDataFrame(
        [(d, sum(k[:2] < d for k in known), [k for k in known if k[:2] == d]) for d in digits],
        "digits string, before int, inside array<string>")
    return df.join(F.broadcast(table), F.substring(key, 1, 2) == F.col("digits"), "left").withColumn(
        out, F.col("before") + F.size(F.filter("inside", lambda k: k <= F.col(key)))).drop("digits", "before", "inside")


def into_shards(df: DataFrame, key: Column, size: Column, shards: int, blocks: int = 16,
                tolerance: float = 0.01) -> DataFrame:
    """All rows of `df` with their shard (0 to shards-1) and slot there (gapless from 0).

    Each shard is made of `blocks` blocks of equal size, and a task numbers the
    rows of a block, so neither a large shard nor a third of all rows with one
    text ends up in one task.  Shards begin within `tolerance` of a block from
    their place, unless a single row, or rows with one key, are larger than that.

    `key` must be hexadecimal digits, as `content_key` makes them.  Rows with
    equal keys (repeats of a row) stay in one block in no fixed order; null ids
    and texts are hashed like values.  An empty table gives no rows.  Input
    columns named shard or slot are replaced.
    """
    keyed = packed(df, key=key, size=size)
    narrow = materialize(keyed.select("key", "size"))
    cuts = find_cuts(narrow, "key", "size", shards * blocks, tolerance)
    counts = part_of(narrow, "key", cuts).groupBy("part").agg(F.count("*").alias("n"))
    shard = F.floor(F.col("part") / blocks).cast("int")
    earlier = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("part").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_it"))
    numbered = part_of(keyed, "key", cuts).withColumn(
        "n", F.row_number().over(Window.partitionBy("part").orderBy("key")))
    # One row for each block, so the table's size is fixed by the two arguments.
    placed = numbered.join(F.broadcast(before), F.col("part") == F.col("of"))
    return unpacked(placed, df.columns, shard=shard, slot=F.col("before_it") + F.col("n") - 1)


def shard_documents(docs: DataFrame, shards: int, text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Whole documents with shard and slot; a document weighs its UTF-8 bytes plus 8."""
    return into_shards(docs, content_key(F.col(text), F.col(id_)), text_bytes(F.col(text)), shards)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus 8 for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
