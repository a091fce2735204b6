"""Packing token pieces into sequences of fixed length, as a cutting-stock problem.

Pieces are counted by length class.  A linear program over patterns (so many
pieces of these classes fill a sequence) is solved by column generation: its
prices turn the search for a better pattern into a knapsack problem.  The
program works on the histogram alone, so it costs the same for any number of
documents.  Pieces are then ranked within their class, and the rank
says which sequence takes them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import packed, stored, unpacked

Pattern = tuple[dict[int, int], int]


def cut_pieces(docs: DataFrame, ids: Column, capacity: int) -> DataFrame:
    """A row for each piece of up to `capacity` ids: the columns of `docs`, start, length, doc_tokens, piece_ids.

    Pieces are cut from the start, so all but a document's last are full.
    `ids` are binary, four bytes each; a document without ids gives no piece.  Input columns
    with the names of new ones are replaced.
    """
    rows = packed(docs, ids=ids).withColumn("tokens", F.floor(F.octet_length("ids") / 4))
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(capacity).cast("long"))
    rows = rows.withColumn("start", F.explode(F.when(F.col("tokens") > 0, starts)))
    length = F.least(F.lit(capacity), F.col("tokens") - F.col("start"))
    return unpacked(rows, docs.columns, start=F.col("start"), length=length, doc_tokens=F.col("tokens"),
                    piece_ids=F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (length * 4).cast("int")))


def best_pattern(prices: np.ndarray, units: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable choice of pieces that fits: an unbounded knapsack, by dynamic programming over the room used."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(units, room, side="right")
        value[room] = value[room - 1]
        if fits:
            gains = prices[:fits] + value[room - units[:fits]]
            k = int(gains.argmax())
            if gains[k] > value[room] + 1e-12:
                value[room], last[room] = gains[k], k
    counts, room = np.zeros(len(units)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= units[last[room]]
    return value[capacity], counts


def solve_patterns(demand: dict[int, int], capacity: int, gap: float = 1e-4) -> list[Pattern]:
    """Patterns (pieces by class) and how many sequences use each, for `demand` pieces of each class.

    A piece of class u takes u units of a sequence's `capacity`.  Column
    generation stops when the program is proven to be within `gap` of its
    optimum.  Its solution is rounded down; what is left, about one sequence for each class at most, is
    packed largest first.
    """
    left = {u: int(n) for u, n in demand.items() if n}
    if not left:
        return []
    units = np.array(sorted(left))
    need = np.array([left[u] for u in units], dtype=float)
    # Tiny distinct offsets keep ties in the ratio test from making it cycle.
    need_apart = need + np.linspace(1e-7, 1e-6, len(units))
    columns = np.diag((capacity // units).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    while True:
        used = inverse @ need_apart
        prices = np.maximum(inverse.sum(axis=0), 0)
        value, entering = best_pattern(prices, units, capacity)
        if value <= 1 + gap:
            break
        direction = inverse @ entering
        ratios = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        columns[:, out] = entering
        pivot = inverse[out] / direction[out]
        inverse -= np.outer(direction, pivot)
        inverse[out] = pivot
    plan: list[Pattern] = []
    for k in np.argsort(-used, kind="stable"):
        pattern = {int(u): int(c) for u, c in zip(units, columns[:, k]) if c}
        times = min([int(used[k] + 1e-6), *(left[u] // c for u, c in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for u, c in pattern.items():
                left[u] -= c * times
    while any(left.values()):
        room, pattern = capacity, {}
        for u in sorted((u for u, n in left.items() if n), reverse=True):
            if c := min(left[u], room // u):
                pattern[u] = c
                room -= c * u
        times = min(left[u] // c for u, c in pattern.items())
        plan.append((pattern, times))
        for u, c in pattern.items():
            left[u] -= c * times
    return plan


def pack(pieces: DataFrame, length: str, order: list[str], capacity: int = 2048, unit: int = 8) -> DataFrame:
    """All rows of `pieces` with sequence_id and offset, so that each sequence holds at most `capacity`.

    Lengths are planned in steps of `unit`, which leaves half a unit a piece unused on
    average.  `order` must tell rows apart, or leave only rows that are equal in all
    columns.  `pieces` is read several times, so it should be
    stored.  Lengths must lie between 1 and `capacity`; an empty table gives no rows.
    Input columns named sequence_id or offset are replaced.
    """
    keyed = packed(pieces, length=F.col(length), units=F.ceil(F.col(length) / unit).cast("int"),
                   order=F.struct(*order), share=F.pmod(F.xxhash64(*order), F.lit(4096)))
    # A class is numbered in 4,096 shares, as any one length may be that of a third of all pieces.
    counts = stored(keyed.groupBy("units", "share").agg(F.count("*").alias("n")))
    before = Window.partitionBy("units").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("units").alias("of_units"), F.col("share").alias("of_share"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    demand = {r["units"]: r["n"] for r in counts.groupBy("units").agg(F.sum("n").alias("n")).collect()}
    slots, first, taken = [], 0, dict.fromkeys(demand, 0)
    for pattern, times in solve_patterns(demand, capacity // unit):
        for u, c in pattern.items():
            slots.append((u, taken[u], taken[u] + c * times, c, first))
            taken[u] += c * times
        first += times
    # A few slots for each pattern: their number depends on the classes, not on the documents.
    table = F.broadcast(pieces.sparkSession.createDataFrame(
        slots, "slot_units int, low long, high long, each long, first long"))
    rank = F.row_number().over(Window.partitionBy("units", "share").orderBy("order")) - 1
    ranked = keyed.withColumn("rank", rank).join(
        offsets, (F.col("units") == F.col("of_units")) & (F.col("share") == F.col("of_share"))).withColumn(
        "rank", F.col("rank") + F.col("earlier"))
    placed = ranked.join(table, (F.col("units") == F.col("slot_units")) & (F.col("rank") >= F.col("low")) &
                         (F.col("rank") < F.col("high"))).withColumn(
        "sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return unpacked(placed.withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0))),
                    pieces.columns, sequence_id=F.col("sequence_id"), offset=F.col("offset").cast("long"))


def sequences(placed: DataFrame) -> DataFrame:
    """The ids of each packed sequence, as arrays of up to the capacity, from pieces that kept their piece_ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "piece_ids")))
    digits = placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.array_join(F.transform("parts", lambda p: F.hex(p["piece_ids"])), "").alias("digits"))
    number = lambda i: F.conv(F.concat(*[F.substring("digits", i * 8 + 7 - 2 * k, F.lit(2)) for k in range(4)]), 16, 10)
    places = F.sequence(F.lit(0), (F.length("digits") / 8 - 1).cast("int"))
    return digits.select("sequence_id", F.transform(places, lambda i: number(i).cast("int")).alias("ids"))
