"""Ranked lexical search: the documents that share the rarest terms with a query, weighted by how often and how densely.

Documents are indexed in blocks of bounded size, and every query is answered in
every block, one term after another, the rarest first.  A document gets an
accumulator when a term first finds it, but only while the terms still to come could
lift a new one to the k-th best partial score.  After that, only the documents already held are updated,
so their scores are exact, and frequent terms cost little.  The best of all blocks are merged.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import lower_case_terms, stored, term_counts, text_blocks

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWERED = lower_case_terms(string.ascii_letters + string.digits)
# How much a document's length lowers its scores, in percent, and how soon a repeated term stops adding.
LENGTH_PERCENT, SATURATION = 90, 8
INDEX_SCHEMA = "block string, term string, docs array<long>, times array<long>"


def terms(text: Column) -> Column:
    """The distinct terms of a text, with A to Z in lower case; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.coalesce(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)), F.array()))


def index_blocks(block_bytes: int) -> Callable:
    """For mapInArrow over id, text: an inverted index for each block of documents with about `block_bytes` of text.

    A row holds a term's documents, by their place in the block, and its occurrences there.  The
    row of the empty term holds the documents' ids and lengths instead.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, block in enumerate(text_blocks(batches, block_bytes)):
            terms, term, doc, times = term_counts(block["text"], LOWERED)
            lengths = np.bincount(doc, times, len(block)).astype(np.int64)
            used = np.flatnonzero(np.bincount(term, minlength=len(terms)))
            ends = np.r_[0, len(block) + np.r_[np.searchsorted(term, used), len(term)]].astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), values) for values in (
                pa.concat_arrays([block["id"], pa.array(doc)]), pa.array(np.r_[lengths, times]))]
            # The same rows make the same blocks if a task runs again.
            name = pa.repeat(f"{TaskContext.get().partitionId()}-{n}", len(used) + 1)
            names = pa.concat_arrays([pa.array([""]), terms.take(pa.array(used))])
            yield pa.RecordBatch.from_arrays([name, names, *lists], ["block", "term", "docs", "times"])

    return of


def accumulate(postings: list[tuple[np.ndarray, np.ndarray, int]], documents: int, k: int) -> np.ndarray:
    """Scores of a block's documents for one query: exact for the k best, and 0 or too low for others.

    `postings` has each term's documents, what it adds to them and the most it adds to any, rarest first.
    """
    scores = np.zeros(documents, np.int64)
    held = np.zeros(documents, bool)
    to_come = sum(most for _, _, most in postings)
    growing = True
    for docs, gains, most in postings:
        if growing and np.count_nonzero(held) >= k:
            partial = scores[held]
            # A new document that can only tie may still have the smaller id.
            growing = to_come >= np.partition(partial, len(partial) - k)[len(partial) - k]
        if growing:
            held[docs] = True
            scores[docs] += gains
        else:
            known = held[docs]
            scores[docs[known]] += gains[known]
        to_come -= most
    return scores


def best_of_blocks(k: int, documents: int, all_terms: int) -> Callable:
    """For a cogroup of some blocks' index and queries (id, terms, weights): up to k rows item, doc, score a block and query."""

    def answer(index: pa.Table, queries: list[tuple[int, list[str], list[int]]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        docs, times = (index[c].combine_chunks() for c in ("docs", "times"))
        ends, docs, times = docs.offsets.to_numpy(), docs.values, times.values.to_numpy()
        place = {term: slice(ends[i], ends[i + 1]) for i, term in enumerate(index["term"].to_pylist())}
        block = place.pop("")
        ids, lengths = docs[block.start:block.stop], times[block]
        named = ids.is_valid().to_numpy(zero_copy_only=False)
        ids, docs = ids.fill_null(0).to_numpy(), docs.fill_null(0).to_numpy()
        density = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(all_terms, 1)
        postings: dict[str, tuple[np.ndarray, np.ndarray, int]] = {}

        def posting(term: str, weight: int) -> tuple[np.ndarray, np.ndarray, int]:
            if term not in postings:
                at, often = docs[place[term]], times[place[term]]
                gains = weight * (1_000_000_000 * often // (1000 * often + SATURATION * density[at]))
                postings[term] = at[named[at]], gains[named[at]], int(gains.max())
            return postings[term]

        for item, of_item, weights in queries:
            rarest_first = sorted((-w, t) for t, w in zip(of_item, weights) if t in place)
            scores = accumulate([posting(t, -w) for w, t in rarest_first], len(ids), k)
            found = np.flatnonzero(scores)
            best = found[np.lexsort((ids[found], -scores[found]))[:k]]
            yield item, ids[best], scores[best]

    def of(index: pa.Table, queries: pa.Table) -> pa.Table:
        asked = list(zip(*(queries[c].to_pylist() for c in ("id", "terms", "weights"))))
        items, docs, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for block in index["block"].unique():
            for item, found, score in answer(index.filter(pc.equal(index["block"], block)), asked):
                items += [item] * len(found)
                docs.append(found)
                scores.append(score)
        return pa.table({"item": pa.array(items, pa.int64()), "doc": np.concatenate(docs), "score": np.concatenate(scores)})

    return of


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 1 << 23,
           item_rows: int = 8192) -> DataFrame:
    """For each of `items` the k highest-scoring of `docs`: item, rank, doc, score; both tables have id long and text.

    With N documents that have a term, a term in df of them weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))).  Scores are sums of w times a share that rises with
    its occurrences and falls with the document's length, in whole numbers.  Only scores above 0
    count, and equal ones go to the smaller id.  Null and empty texts have no terms and are never found.  Documents without
    an id count in N and df, but are not found; rows that repeat an id are found each.  Rows of `items` that
    repeat an id, null included, are one item with the terms of all.  An empty table on either side gives no rows.
    Every item meets every block, so memory does not depend on the tables' sizes.
    """
    asked = items.select("id", F.explode(terms(F.col("text"))).alias("term")).distinct()
    indexed = docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        index_blocks(block_bytes), INDEX_SCHEMA)
    wanted = asked.select("term").union(docs.sparkSession.createDataFrame([("",)], "term string")).distinct()
    index = stored(indexed.join(wanted, "term", "left_semi"))
    of_block = F.col("term") == ""
    totals = index.where(of_block).agg(
        F.count("*").alias("blocks"), F.sum(F.size(F.filter("times", lambda n: n > 0))).alias("documents"),
        F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, n: a + n)).alias("terms")).first()
    documents, all_terms = totals["documents"] or 0, totals["terms"] or 0
    found = index.where(~of_block).groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = stored(asked.join(found.select("term", weight.alias("weight")), "term").groupBy("id").agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")))
    # Blocks and items are dealt by hash; every share of the blocks meets every share of the items.
    shares = [max(1, totals["blocks"]), max(1, -(-weighted.count() // item_rows))]
    share = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = index.select("*", share("block", shares[0]).alias("b"), every(shares[1]).alias("i"))
    asked = weighted.select("*", share("id", shares[1]).alias("i"), every(shares[0]).alias("b"))
    best = searched.groupBy("b", "i").cogroup(asked.groupBy("b", "i")).applyInArrow(
        best_of_blocks(k, documents, all_terms), "item long, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "doc", "score")
