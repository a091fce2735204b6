"""Exact top-k search by inner product.

Components are terms and vectors are their postings.  For each query, the
postings of its non-zero terms are added, one term after another, into an array with a score for
every candidate of a block; the best of each block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The components times `scale`, rounded down; null if the vector is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def postings(vectors: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the vectors that have it and its weights; if most have it, a weight for every vector."""
    lengths = np.array([len(v) for v in vectors])
    row, weight = np.repeat(np.arange(len(vectors)), lengths), np.concatenate([*vectors, np.empty(0, np.int64)])
    term = np.arange(len(weight)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = []
    for t in range(lengths.max(initial=0)):
        has = (term == t) & (weight != 0)
        if has.sum() * 2 > len(vectors):
            every = np.zeros(len(vectors), np.int64)
            every[row[has]] = weight[has]
            found.append((slice(None), every))
        else:
            found.append((row[has], weight[has]))
    return found


def best_of_block(k: int):
    """For a cogroup of queries and candidates: up to k rows query, query_id, vec_id, score for each query."""

    def of(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id", kind="stable")
        ids = candidates["id"].to_numpy()
        terms = postings(list(candidates["weights"]))
        found = []
        for number, query, weights in zip(queries["query"], queries["id"], queries["weights"]):
            scores = np.zeros(len(ids), np.int64)
            for t in np.flatnonzero(weights[:len(terms)]):
                rows, values = terms[t]
                scores[rows] += weights[t] * values
            others = ids != query
            left, scores = ids[others], scores[others]
            if len(left) > k:
                least = np.partition(scores, len(left) - k)[len(left) - k]
                above = np.flatnonzero(scores > least)
                # Ids rise, so the first of those with the last place's score have the smallest.
                chosen = np.r_[above, np.flatnonzero(scores == least)[:k - len(above)]]
                left, scores = left[chosen], scores[chosen]
            found.append(pd.DataFrame({"query": number, "query_id": query, "vec_id": left, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return of


def top_k(queries: DataFrame, candidates: DataFrame, k: int, query_rows: int = 16_384,
          candidate_rows: int = 8192) -> DataFrame:
    """For each query its k candidates with the highest inner products: query_id, rank, vec_id, score.

    Both tables have id long and weights array<long>; missing components count
    0.  A candidate with the query's own id is left out, and equal scores go to
    the smaller id.  Rows with a null id or null weights take no part.  Queries that repeat an
    id are searched for each, but once if their weights are equal, too; candidates are found as often as they occur.  Every query
    meets every candidate, in blocks of the given numbers of rows, so memory does not depend on the tables' sizes.
    """
    queries, candidates = (df.select("id", "weights").where("id is not null and weights is not null")
                           for df in (queries, candidates))
    blocks = [max(1, -(-df.count() // rows)) for df, rows in ((queries, query_rows), (candidates, candidate_rows))]
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.distinct().select(F.xxhash64("id", "weights").alias("query"), "id", "weights")
    asked = queries.select("*", block(blocks[0]).alias("q"), every(blocks[1]).alias("c"))
    searched = candidates.select("*", block(blocks[1]).alias("c"), every(blocks[0]).alias("q"))
    best = asked.groupBy("q", "c").cogroup(searched.groupBy("q", "c")).applyInPandas(
        lambda a, b: best_of_block(k)(a, b), "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
