"""How differently the sources of a language use its words, and which words set a source apart.

Each task folds whole documents into stripes: for every term, its occurrences and documents in each source.  Stripes
are handed on block by block, and merged by term.  With every source's total known, a merged stripe
tells what its term adds to the distance of any two sources, so terms are dealt into groups and
each group's sums are added up.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import lower_case_terms, stored, term_counts, text_blocks

# Terms are runs of ASCII letters and of all characters beyond ASCII.
LOWERED = lower_case_terms(string.ascii_letters)
SCALE_STEPS, STEP = 3, 1000


def fold_stripes(block_bytes: int) -> Callable:
    """For mapInArrow over lang, source, text: rows lang, term, source, occurrences, documents.

    Documents are folded in blocks of about `block_bytes`, so a term has a row for each of its sources in each block.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes):
            terms, term, doc, times = term_counts(block["text"], LOWERED)
            lang, source = (block[c].dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            groups = len(lang.dictionary) * len(source.dictionary)
            stripe, place, documents = np.unique(term * groups + group[doc], return_inverse=True, return_counts=True)
            occurrences = np.bincount(place, times, len(stripe)).astype(np.int64)
            term, group = np.divmod(stripe, groups)
            lang_of, source_of = np.divmod(group, len(source.dictionary))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(lang_of)), terms.take(pa.array(term)),
                 source.dictionary.take(pa.array(source_of)), pa.array(occurrences), pa.array(documents)],
                ["lang", "term", "source", "occurrences", "documents"])

    return of


def smoothed_share(occurrences: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (occurrences + 2) / (total + 2 terms)), by long division so that no step overflows."""
    rest, whole = occurrences + 2, np.zeros_like(occurrences)
    divisor = total + 2 * terms
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * STEP, divisor)
        whole = whole * STEP + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def diverge(top: int) -> Callable:
    """For a cogroup of some of a language's stripes with its sources (source, total, terms): rows source, part, item, value.

    Gives each pair of sources' distance over these terms, and each source's `top` terms that it uses more than its language.
    """

    def of(stripes: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        if stripes.empty:
            return pd.DataFrame({"lang": [], "source": [], "part": [], "item": [], "value": []})
        sources = sources.sort_values("source", ignore_index=True)
        names, totals, kept = sources["source"].to_numpy(), sources["total"].to_numpy(), int(sources["terms"][0])
        term, terms = pd.factorize(stripes["term"])
        counts = np.zeros((len(names), len(terms)), np.int64)
        counts[pd.Index(names).get_indexer(stripes["source"]), term] = stripes["occurrences"]
        share = smoothed_share(counts, totals[:, None], kept)
        in_lang = smoothed_share(counts.sum(axis=0), int(sources["lang_total"][0]), kept)
        found = []
        for i, name in enumerate(names):
            sums = distance(share[i], share).sum(axis=1)
            found.append(pd.DataFrame({"source": name, "part": "pair", "item": names, "value": sums})[names != name])
            own = np.flatnonzero((counts[i] > 0) & (share[i] > in_lang))
            telling = pd.DataFrame({"source": name, "part": "term", "item": terms[own],
                                    "value": distance(share[i, own], in_lang[own])})
            # Ties go by the terms' UTF-8 bytes, whose order is that of code points, like Python's.
            found.append(telling.sort_values(["value", "item"], ascending=[False, True])[:top])
        return pd.concat(found).assign(lang=stripes["lang"][0]).astype({"item": object})

    return of


def audit(docs: DataFrame, top: int = 10, min_documents: int = 10, block_bytes: int = 1 << 24,
          cells: int = 2_000_000) -> DataFrame:
    """How the sources of each language differ, from lang, source, text: lang, source, part, item, value, rank.

    A language keeps the terms that at least `min_documents` of its documents have.  A source's share of a term is smoothed,
    and the distance of shares p and q is (p - q)^2 / (p + q), in whole numbers.  Part `pair` has the summed distance to
    each other source of the language; part `term` the `top` terms that a source uses more than its whole language.
    Both are ranked within the source, the largest first, equal values by the item's UTF-8 bytes.

    Nulls count as empty.  Sources without any term are compared, too.  A language with one source has no pairs, and one
    without kept terms has distances of 0.  An empty table gives no rows.  A task holds about `block_bytes` of
    texts, and later a table of `cells` counts, whatever the size of `docs`.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    folded = stored(docs.select(*named, text).mapInArrow(
        fold_stripes(block_bytes), "lang string, term string, source string, occurrences long, documents long"))
    frequent = folded.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= min_documents).select("lang", "term")
    stripes = stored(folded.join(frequent, ["lang", "term"], "left_semi").groupBy("lang", "term", "source").agg(
        F.sum("occurrences").alias("occurrences")))

    # Each source's occurrences of kept terms, and for its language the same, the number of terms and of groups to deal them to.
    used = stripes.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    kept = stripes.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    sources = docs.select(*named).distinct().join(used, ["lang", "source"], "left").fillna(0, ["total"])
    langs = sources.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("total").alias("lang_total")).join(
        kept, "lang", "left").fillna(0, ["terms"])
    langs = langs.withColumn("shares", F.ceil(F.col("terms") * F.col("sources") / cells).cast("int"))
    sources = stored(sources.join(langs, "lang"))
    share = F.pmod(F.xxhash64("term"), F.col("shares")).alias("share")
    dealt = stripes.join(sources.select("lang", "shares").distinct(), "lang").select("lang", "term", "source", "occurrences", share)
    everywhere = sources.where("shares > 0").select("*", F.explode(F.expr("sequence(0L, shares - 1L)")).alias("share"))
    parts = dealt.groupBy("lang", "share").cogroup(everywhere.groupBy("lang", "share")).applyInPandas(
        diverge(top), "lang string, source string, part string, item string, value long")

    # Pairs of languages without kept terms have no stripe to name them.
    wordless = sources.where("shares = 0").select("lang", "source")
    apart = wordless.join(wordless.select("lang", F.col("source").alias("item")), "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = parts.union(apart).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
