"""Document fingerprints by Order MinHash.

A plain MinHash sees a document as a set of word sequences.  Here every
sequence carries the number of its occurrence, the smallest hashes select a few of
them at a time, and each selection is hashed in text order.  So fingerprints agree less
if passages were moved or repeated, as an edit distance does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import bound, hex_digits, materialize, packed
from deskpulse.llm.sharding import find_cuts, part_of

# Units of a text: up to 16 characters without white space, or one character of a script written without spaces.
UNITS = r"[^\s⺀-퟿豈-﫿]{1,16}|[⺀-퟿豈-﫿]"
# A selected sequence is one long: 39 bits of hash above 24 bits of position.
POSITION_BITS = 24
HASH_BITS = 39
PART_BITS = 6


def signature(text: Column, words: int = 3, tuple_size: int = 2) -> Column:
    """The Order MinHash of a text: an array with up to 64 longs.

    One hash function deals the text's sequences of `words` units into 64 parts; in
    each part, the `tuple_size` smallest are selected and hashed in text
    order.  An entry holds the part's number above 24 bits of that hash.
    Parts that got no sequence have no entry, so a text without units has an
    empty signature.  Null counts as empty.
    """
    hash_of = lambda *columns: F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)
    with_position = lambda hashed, at: F.shiftleft(hashed, POSITION_BITS).bitwiseOR(at)
    high = lambda entry: F.shiftright(entry, POSITION_BITS)
    position = lambda entry: entry.bitwiseAND((1 << POSITION_BITS) - 1)
    part = lambda entry: F.shiftright(entry, POSITION_BITS + HASH_BITS - PART_BITS)

    def sequences(units: Column) -> Column:
        return F.sort_array(F.transform(units, lambda unit, i: with_position(
            hash_of(unit, *[F.get(units, i + k) for k in range(1, words)]), i.cast("long"))))

    def numbered(found: Column) -> Column:
        """Equal sequences lie side by side now: hash each with its number among them."""
        places = F.sequence(F.lit(0), F.size(found) - 1)
        starts = F.filter(places, lambda i: (i == 0) | (high(F.get(found, i)) != high(F.get(found, i - 1))))
        run = lambda starts: F.flatten(F.transform(starts, lambda start, k: F.transform(
            F.slice(found, start + 1, F.coalesce(F.get(starts, k + 1), F.size(found)) - start),
            lambda entry, number: with_position(hash_of(high(entry), number), position(entry)))))
        return F.sort_array(bound(starts, run))

    def smallest(entries: Column) -> Column:
        return F.filter(entries, lambda entry, i: (i < tuple_size) | (part(entry) != part(F.get(entries, i - tuple_size))))

    def hashed(selected: Column) -> Column:
        in_text_order = lambda entries: F.transform(F.sort_array(F.transform(
            entries, lambda e: F.shiftleft(position(e), HASH_BITS).bitwiseOR(high(e)))),
            lambda e: e.bitwiseAND((1 << HASH_BITS) - 1))
        firsts = F.transform(selected, lambda entry, i: F.when(
            (i == 0) | (part(entry) != part(F.get(selected, i - 1))),
            F.shiftleft(part(entry), 24).bitwiseOR(F.shiftrightunsigned(F.xxhash64(in_text_order(
                F.filter(F.slice(selected, i + 1, tuple_size), lambda e: part(e) == part(entry)))), 40))))
        return F.filter(firsts, lambda entry: entry.isNotNull())

    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNITS), F.lit(0))
    whole = lambda units: bound(bound(bound(sequences(units), numbered), smallest), hashed)
    return bound(units, lambda u: F.when(F.size(u) > 0, whole(u)).otherwise(F.array().cast("array<bigint>")))


def likeness(a: Column, b: Column) -> Column:
    """Equal entries of two signatures as a share of the parts that either has; 1 for two empty ones."""
    parts = lambda s: F.transform(s, lambda entry: F.shiftright(entry, 24))
    either = F.size(F.array_union(parts(a), parts(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal digits, eight for each entry."""
    return F.lower(F.array_join(F.transform(signature, lambda entry: F.lpad(F.hex(entry), 8, "0")), ""))


def with_next(docs: DataFrame, id_: str, text: str, size: Column, carried: dict[str, Column], parts: int) -> DataFrame:
    """All rows with `next`, the `carried` columns of the row after them by descending id; the first follows the last.

    Rows are dealt into `parts` ranges of ids with equal `size`; the first row
    of a range also goes to the end of the one before it.  So no task orders all rows.
    Null ids come last; equal ids are ordered by a hash of their text.
    """
    lowest = -(1 << 63)
    falling = hex_digits(F.bitwise_not(F.col(id_).cast("long")).bitwiseXOR(F.lit(lowest)))
    key = F.concat(F.coalesce(falling, F.lit("F" * 16)), hex_digits(F.xxhash64(F.col(text))))
    keyed = packed(docs, key=key, size=size, carried=F.struct(*[c.alias(n) for n, c in carried.items()]))
    narrow = materialize(keyed.select("key", "size"))
    cuts = find_cuts(narrow, "key", "size", parts, tolerance=0.1)
    heads = sorted(part_of(narrow, "key", cuts).groupBy("part").agg(F.min("key")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    own = F.struct(F.col("part"), F.lit(False).alias("visits"))
    visit = F.struct(F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("key")
                                  ).alias("part"), F.lit(True).alias("visits")) if before else own
    placed = part_of(keyed, "key", cuts).withColumn(
        "at", F.explode(F.when(F.col("key").isin(list(before)), F.array(own, visit)).otherwise(F.array(own))))
    order = Window.partitionBy("at.part").orderBy("at.visits", "key")
    return placed.withColumn("next", F.lead("carried").over(order)).where(~F.col("at.visits"))
