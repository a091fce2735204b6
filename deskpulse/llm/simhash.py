"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Fingerprints that differ in few bits are found through an index on their bytes:
four differing bits touch at most four of the eight bytes, so linked
fingerprints share at least four bytes in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import materialize, packed, stored, unpacked
from deskpulse.plans.links import connected_components

BYTES = 8
SEED = 42
# Groups of byte positions.  Of any four positions, two lie in one group, and a third lies there or can be chosen to follow.
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def posting_positions() -> list[tuple[int, ...]]:
    """20 triples of byte positions, such that any four positions contain one of them."""
    after = {k: (k + 1) % len(GROUPS) for k in range(len(GROUPS))}
    inside = {p: k for k, group in enumerate(GROUPS) for p in group}

    def chosen(triple: tuple[int, ...]) -> bool:
        groups = [inside[p] for p in triple]
        pair = next((g for g in groups if groups.count(g) == 2), None)
        return len(set(groups)) == 1 or pair is not None and after[pair] in groups

    return [t for t in combinations(range(BYTES), 3) if chosen(t)]


def fingerprint(text: bytes | None, words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 if it has no words."""
    found = text.lower().split() if text else []
    if not found:
        return 0
    shingles = zip(*[found[k:] for k in range(words)]) if len(found) > words else [found]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(words: int):
    """A column function for `fingerprint`, to be given the text as binary."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of


def near(differences: np.ndarray, max_bits: int) -> np.ndarray:
    """Which XORed pairs are linked: count the shared bytes, then the differing bits of pairs with enough of them.

    Bits are counted unsigned: of a negative number, numpy would count those of its absolute value.
    """
    shared = (np.ascontiguousarray(differences).view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    kept = shared >= BYTES - max_bits
    kept[kept] = np.bitwise_count(differences[kept].view(np.uint64)) <= max_bits
    return kept


def links_in(members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one posting list which links connect: one less than it has members, at most."""
    found, rest = [], members
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            hits = near(rest ^ one, max_bits)
            if hits.any():
                found.append((np.full(int(hits.sum()), one), rest[hits]))
                frontier.extend(rest[hits])
                rest = rest[~hits]
    return found


def posting_links(max_bits: int, small: int = 32):
    """For mapInPandas over rows (posting, fingerprint) sorted by posting: links (a, b) inside each posting list."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_key, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([held_key, batch["posting"].to_numpy()])
            values = np.concatenate([held, batch["fingerprint"].to_numpy()])
            # The last list may go on in the next batch.
            end = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            held_key, held = keys[end:], values[end:]
            yield links(keys[:end], values[:end])
        yield links(held_key, held)

    def links(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        found = []
        for start, size in zip(starts[sizes > small], sizes[sizes > small]):
            found += links_in(values[start:start + size], max_bits)
        # Short lists are compared all at once: each member with the one 1, 2, 3... places on.
        places_left = np.repeat(starts + sizes, sizes) - np.arange(len(keys)) - 1
        places_left[np.repeat(sizes > small, sizes)] = 0
        at = np.flatnonzero(places_left)
        step = 1
        while len(at):
            hits = at[near(values[at] ^ values[at + step], max_bits)]
            found.append((values[hits], values[hits + step]))
            step += 1
            at = at[places_left[at] >= step]
        a, b = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    return of


def linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the distinct values of `fingerprint` that differ in at most `max_bits` bits.

    They connect whatever such links connect, without listing all pairs of a dense group.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte index guarantees a match for 0 to 4 differing bits")
    mask = lambda positions: sum(0xFF << 8 * p for p in positions)
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    postings = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(mask(positions)))))
                         for k, positions in enumerate(posting_positions())])
    index = distinct.select(F.explode(postings).alias("posting"), "fingerprint")
    index = index.repartition(F.col("posting")).sortWithinPartitions("posting")
    return index.mapInPandas(posting_links(max_bits), "a long, b long")


def _components(docs: DataFrame, words: int, max_bits: int, text: str, id_: str) -> DataFrame:
    """id, content, fingerprint, root, component for each row of `docs`; root is the component's smallest fingerprint."""
    marked = materialize(docs.select(F.col(id_).alias("id"), F.xxhash64(F.col(text)).alias("content"),
                                     fingerprints(words)(F.col(text).cast("binary")).alias("fingerprint")))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    pairs = materialize(linked(distinct.select("fingerprint"), max_bits))
    labels = connected_components(pairs.union(pairs.select("b", "a")).distinct())
    # Fingerprints without a link are components by themselves.
    labelled = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        F.coalesce("label", "fingerprint").alias("label"), F.col("fingerprint").alias("of"), "smallest")
    smallest = labelled.groupBy(F.col("label").alias("root")).agg(F.min("smallest").alias("component"))
    named = stored(labelled.join(smallest, F.col("label") == F.col("root")).select("of", "root", "component"))
    return marked.join(named, F.col("fingerprint") == F.col("of")).drop("of")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, text: str = "text",
                    id_: str = "doc_id") -> DataFrame:
    """All ids with their fingerprint and component, the smallest id reachable through links: id, fingerprint, component.

    Words are lower-cased (A to Z) runs without ASCII white space.  A text
    with fewer than `words` is one shingle; one without any has fingerprint 0
    and is linked like others.  Null texts count as empty.  Documents with null ids link others,
    but their component is null only if none of it has an id.  An empty table gives no rows.
    """
    return _components(docs, words, max_bits, text, id_).select("id", "fingerprint", "component")


def one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4, text: str = "text",
                id_: str = "doc_id") -> DataFrame:
    """The rows of `docs` without near-duplicates: of each component, the one row with the smallest id.

    Rows without an id come last; rows that repeat id and text count as copies, too.
    """
    found = _components(docs, words, max_bits, text, id_)
    rows = found.groupBy("root", "id", "content").agg(F.count("*").alias("rows"))
    first = F.min_by(F.struct("id", "content", "rows"), F.struct(F.col("id").isNull(), "id", "content"))
    kept = stored(rows.groupBy("root").agg(first.alias("first")).select(
        F.col("first.id").alias("of_id"), F.col("first.content").alias("of_content"), F.col("first.rows").alias("rows")))
    chosen = packed(docs, id=F.col(id_), content=F.xxhash64(F.col(text))).join(
        kept, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("content") == F.col("of_content")))
    repeated = chosen.where("rows > 1").dropDuplicates(["id", "content"])
    return unpacked(chosen.where("rows = 1").union(repeated), docs.columns)
