"""Removing lines that many sites share, and long passages that occur in several documents.

How far a line spreads is the number of distinct sites that have it.  A
HyperLogLog sketch of sites for each line merges across tasks, however often the
line occurs.  Only lines whose estimate is near the threshold are counted
exactly.  A long passage does not recur by chance, so two documents that have it are enough, whatever their sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import materialize, packed, stored, unpacked

# Characters without white space for which a line counts as a word, if it has longer runs than words have: some scripts
# are written without spaces.
RUN, CHARACTERS_PER_WORD = 20, 2


def line_words(line: Column) -> Column:
    """The number of words in a line; one written without spaces has a word for every two characters."""
    words = F.regexp_count(line, F.lit("\\S+"))
    return F.when(F.length(line) > RUN * F.greatest(words, F.lit(1)),
                  F.floor(F.length(F.trim(line)) / CHARACTERS_PER_WORD)).otherwise(words)


def widespread_lines(lines: DataFrame, min_sites: int, log_registers: int = 12, margin: float = 0.1) -> DataFrame:
    """The hashes of the lines that at least `min_sites` sites have, from a table of line, site.

    Estimates more than `margin` (a share of the threshold, several times the
    sketch's error) away from the threshold decide; the others are replaced by exact counts.
    A null site is no site.
    """
    spread = stored(lines.groupBy("line").agg(F.hll_sketch_agg("site", log_registers).alias("sites")).select(
        "line", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") >= min_sites * (1 - margin)))
    near = spread.where(F.col("sites") <= min_sites * (1 + margin)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one")).groupBy(
        "line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(F.col("sites") > min_sites * (1 + margin)).select("line").union(exact.select("line"))


def copied_passages(lines: DataFrame) -> DataFrame:
    """The hashes of the lines that more than one document has, from a table of line, id, key."""
    document = F.xxhash64("id", "key")
    return lines.groupBy("line").agg(F.min(document).alias("least"), F.max(document).alias("most")).where(
        "least != most").select("line")


def drop_boilerplate(docs: DataFrame, min_sites: int = 3, text: str = "text", site: str = "source",
                     id_: str = "doc_id", min_words: int = 3, passage_words: int = 50) -> DataFrame:
    """All rows of `docs`, with widespread lines and copied passages left only where they occur first.

    The first place is the smallest id (null first), and there the first line,
    so nothing is lost even if whole documents are copied.  Lines of over `passage_words` words
    are passages, which do not recur by chance: they are copied if two documents have them, also within one site.  Shorter
    lines repeated within fewer than `min_sites` sites stay, and so do lines of under `min_words`
    words, which recur by chance.  Lines without spaces have a word for every two characters.

    Adds `lines_dropped`; a document may end up empty.  Null texts
    stay null; rows that repeat id and text are treated alike, all as the first place if one
    is.  An empty table gives no rows.  An input column named lines_dropped is replaced.
    """
    key = F.xxhash64(F.col(text))
    lines = docs.select(F.col(id_).alias("id"), key.alias("key"), F.col(site).alias("site"),
                        F.posexplode(F.split(F.col(text), "\n", -1)).alias("at", "content"))
    words = line_words(F.col("content"))
    lines = materialize(lines.where(words >= min_words).select(
        "id", "key", "site", "at", F.xxhash64(F.trim("content")).alias("line"), (words > passage_words).alias("passage")))
    shared = stored(widespread_lines(lines.where("not passage").select("line", "site"), min_sites).union(
        copied_passages(lines.where("passage"))))
    copies = lines.join(shared, "line")
    first = copies.groupBy("line").agg(F.min(F.struct("id", "key", "at")).alias("first"))
    first = stored(first.select(F.col("line").alias("of"), "first"))
    extra = copies.join(first, F.col("line") == F.col("of")).where(
        ~F.struct("id", "key", "at").eqNullSafe(F.col("first")))
    # At most one entry for each line of a document.
    drops = stored(extra.groupBy(F.col("id").alias("of_id"), F.col("key").alias("of_key")).agg(
        F.collect_set("at").alias("drops")))
    joined = packed(docs, id=F.col(id_), key=key, text=F.col(text)).join(
        drops, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), "left")
    content = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(content) - 1), F.col("drops"))
    cleaned = F.array_join(F.transform(kept, lambda i: F.get(content, i)), "\n")
    return unpacked(joined, docs.columns, **{
        text: F.when(F.col("drops").isNull(), F.col("text")).otherwise(cleaned),
        "lines_dropped": F.coalesce(F.size("drops"), F.lit(0))})
