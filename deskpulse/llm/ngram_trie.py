"""Log-probabilities of texts under a three-word model held in compact tries.

    P(w | v u) = (count(u v w) + NEAR * P(w | v)) / (count(u v) + NEAR)
    P(w | v)   = (count(v w) + FAR * P(w)) / (count(v) + FAR)

Words that make up less than a millionth of all are one class in this model, and
their own counts say how the class's probability is divided among them.  That bounds the vocabulary, so
every task can hold it, and three words fit into one number.

The model grows with the corpus and is split into shards by pairs (v w).  Texts are
numbered in blocks; a block sends each shard the word triples it has there, once each, with their training counts.
The shard builds its trie from all blocks' counts and returns one value for each triple.  So what is sent grows with
the triples, not with texts times shards.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import stored

# The closing token; no word holds white space.  Two of them stand before a text's first word.
CLOSING = b"\n"
# Numbers of the closing token and of the class of all words outside the vocabulary.
END, RARE = 0, 1
# A word triple is one number: three times these bits.
BITS = 20
MASK = (1 << BITS) - 1
# The least part of all training tokens that a word of the vocabulary has; so there are at most a million.
SHARE = 1e-6
DISCOUNT = 0.8
NEAR, FAR = 5.0, 20.0
# Any odd number with bits throughout: deals word pairs into shards.
MIX = 0x9E3779B97F4A7C15


def squeeze(values: np.ndarray) -> bytes:
    """An array's bytes, compressed plane by plane: bytes of the same weight lie together, as they are most alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    """The array that `squeeze` got."""
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


class EliasFano:
    """A rising sequence of numbers in flat arrays: the low bits as they are, the high ones in unary.

    It takes about two bits a number more than the low bits, and finds the
    i-th number by the position of the i-th set bit.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, ones_before: np.ndarray, low_bits: np.ndarray):
        self.low, self.high, self.ones_before, self.low_bits = low, high, ones_before, low_bits[0]

    @staticmethod
    def levels(values: np.ndarray) -> list[np.ndarray]:
        """The arrays that hold `values`."""
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) + 1
        low_bits = np.uint64(max(0, (top // n).bit_length() - 1))
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= int(low_bits))
        low = (values & ((np.uint64(1) << low_bits) - np.uint64(1))).astype(width)
        places = (values >> low_bits) + np.arange(n, dtype=np.uint64)
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64, np.uint8)
        bits[places.astype(np.int64)] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones_before = np.r_[0, np.cumsum(np.bitwise_count(high), dtype=np.int64)].astype(np.uint32)
        return [low, high, ones_before, np.array([low_bits])]

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the positions `i`."""
        at = np.searchsorted(self.ones_before, i.astype(np.uint32), side="right") - 1
        left = (i - self.ones_before[at]).astype(np.uint64)
        bits, place = self.high[at], np.zeros(len(i), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.uint64)
            beyond = left >= below
            left -= below * beyond
            step = beyond * np.uint64(half)
            bits, place = bits >> step, place + step
        high = at.astype(np.uint64) * np.uint64(64) + place - i.astype(np.uint64)
        return ((high << self.low_bits) | self.low[i].astype(np.uint64)).astype(np.int64)


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to 256 values, and which of them is nearest to each entry.

    Half are values that occur, as many entries near each, so that common ones are exact; half are evenly spaced.
    """
    if not len(values):
        return np.zeros(1), np.empty(0, np.uint8)
    common = np.quantile(values, np.linspace(0, 1, 128), method="nearest")
    codebook = np.union1d(common, np.linspace(values.min(), values.max(), 128))
    return codebook, np.searchsorted((codebook[1:] + codebook[:-1]) / 2, values).astype(np.uint8)


@dataclass
class Vocabulary:
    """What every task knows of the corpus: the more frequent words, and some totals."""

    words: np.ndarray  # hashes, by falling use
    uses: np.ndarray  # training uses of the closing token, of the rare class, and of each word
    trained: int  # all training tokens
    distinct: int  # different training tokens
    rare: int  # different rare words in training
    order: np.ndarray = field(init=False)

    def __post_init__(self):
        self.order = np.argsort(self.words)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, given by its hash."""
        if not len(self.words):
            return np.full(len(hashes), RARE, np.int32)
        found = self.order[np.minimum(np.searchsorted(self.words, hashes, sorter=self.order), len(self.words) - 1)]
        return np.where(self.words[found] == hashes, found + 2, RARE).astype(np.int32)

    def alone(self, word: np.ndarray) -> np.ndarray:
        """P(w); the closing token and the rare class are never impossible."""
        return (self.uses[word] + (word < 2)) / (self.trained + 2)

    def unseen(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """P(w | v) of pairs that never occur in training."""
        return FAR * self.alone(word) / (self.uses[before] + FAR)


class Trie:
    """Three levels: words, the words found before each, and those found before these pairs.

    All levels are flat arrays in one buffer, which may be a memory-mapped file: nothing is decoded on opening.
    Elias-Fano pointers say where the children of an entry start; they rise, so a
    word is looked up by searching its parent's range for the first entry not below it.
    Values are one byte each: P(w | v) and count(v w) + NEAR at the second level, count(u v w) + NEAR * P(w | v) at
    the third, all as log10.
    """

    def __init__(self, buffer):
        header = int(np.frombuffer(buffer, "<i8", 1)[0])
        self.arrays = [np.frombuffer(buffer, kind, count, start)
                       for kind, count, start in json.loads(bytes(memoryview(buffer)[8:8 + header]))]
        self.pairs_of, self.triples_of = EliasFano(*self.arrays[:4]), EliasFano(*self.arrays[4:8])
        (self.before, self.earlier, self.chances, self.chance, self.contexts, self.context, self.triples,
         self.triple) = self.arrays[8:]

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> bytes:
        """The buffer for the word triples `keys`, which rise, and their `counts`."""
        pair, first = np.unique(keys >> BITS, return_index=True)
        word, before = pair >> BITS, pair & MASK
        uses = np.add.reduceat(counts, first) if len(first) else np.empty(0)
        chance = vocabulary.unseen(word, before) + uses / (vocabulary.uses[before] + FAR)
        triple = np.log10(counts + NEAR * np.repeat(chance, np.diff(np.r_[first, len(keys)])))
        arrays = [*EliasFano.levels(np.searchsorted(word, np.arange(len(vocabulary.uses) + 1))),
                  *EliasFano.levels(np.r_[first, len(keys)]), before.astype(np.uint32), (keys & MASK).astype(np.uint32),
                  *quantised(np.log10(chance)), *quantised(np.log10(uses + NEAR)), *quantised(triple)]
        # Each array starts at a multiple of eight after the header, whose own length stands first.
        sizes = [-(-a.nbytes // 8) * 8 for a in arrays]
        room = 64 * len(arrays)
        starts = 8 + room + np.cumsum([0, *sizes])
        header = json.dumps([(a.dtype.str, len(a), int(s)) for a, s in zip(arrays, starts)]).encode().ljust(room)
        return b"".join([room.to_bytes(8, "little"), header, *(a.tobytes().ljust(s, b"\0") for a, s in zip(arrays, sizes))])

    @staticmethod
    def search(level: np.ndarray, low: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each `wanted` entry is within its range of `level`, and whether it is there."""
        high, last = end.copy(), len(level) - 1
        if last < 0:
            return low, np.zeros(len(low), bool)
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            below = open_ & (level[np.minimum(middle, last)] < wanted)
            low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
        at = np.minimum(low, last)
        return at, (low < end) & (level[at] == wanted)

    def look_up(self, keys: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """What each word triple adds to a text's log10 probability.

        That is its own numerator, and the denominator of the next word, whose context is this pair.
        """
        # Triples with the same pair lie together, so each pair is looked up once.
        pair, which = np.unique(keys >> BITS, return_inverse=True)
        word, before = pair >> BITS, pair & MASK
        at, found = self.search(self.before, self.pairs_of[word], self.pairs_of[word + 1], before)
        chance, context = np.log10(vocabulary.unseen(word, before)), np.full(len(pair), np.log10(NEAR))
        chance[found], context[found] = self.chances[self.chance[at[found]]], self.contexts[self.context[at[found]]]
        values = np.log10(NEAR) + chance[which]
        inside = found[which]
        parent = at[which[inside]]
        place, there = self.search(self.earlier, self.triples_of[parent], self.triples_of[parent + 1], keys[inside] & MASK)
        values[np.flatnonzero(inside)[there]] = self.triples[self.triple[place[there]]]
        return values - np.where(word == END, 0, context)[which]


def words_of(text: bytes | None) -> list[bytes]:
    """A text's tokens: lower-cased words and the closing one."""
    return [*(text.lower().split() if text else []), CLOSING]


def hashes_of(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_words(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """For mapInArrow over text: word (its hash) and uses; a word may come in several rows.

    Counts are handed on whenever `most` different words are held.
    """
    uses: Counter = Counter()
    rows = lambda: pa.RecordBatch.from_pydict({"word": hashes_of(uses), "uses": np.fromiter(uses.values(), np.int64, len(uses))})
    for batch in batches:
        for text in batch["text"]:
            uses.update(words_of(text.as_py()))
            if len(uses) > most:
                yield rows()
                uses = Counter()
    yield rows()


def learn_vocabulary(docs: DataFrame) -> Vocabulary:
    """The vocabulary of all texts of `docs` with train = true; words used only once are rare as well."""
    end = int(hashes_of([CLOSING])[0])
    uses = docs.where("train").select("text").mapInArrow(count_words, "word long, uses long").groupBy("word").agg(
        F.sum("uses").alias("uses"))
    # One row for all words used once, which are most.
    counts = stored(uses.groupBy(F.when((F.col("uses") > 1) | (F.col("word") == end), F.col("word")).alias("word")).agg(
        F.sum("uses").alias("uses"), F.count("*").alias("words")))
    trained, distinct = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("uses", "words")]).first()
    # At most a million rows, as each has a millionth of the total.
    known = counts.where((F.col("uses") >= SHARE * trained) & (F.col("word") != end)).toArrow()
    closings = counts.where(F.col("word") == end).first()
    words, uses = (known[c].to_numpy() for c in ("word", "uses"))
    order = np.lexsort((words, -uses))
    closings = closings["uses"] if closings else 0
    return Vocabulary(words[order], np.r_[closings, trained - closings - uses.sum(), uses[order]].astype(np.int64), trained,
                      distinct, distinct - len(words) - (closings > 0))


def triples(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each token with the two before it; every text ends with the closing token, which also stands before the next."""
    tokens = tokens.astype(np.int64)
    earlier = np.roll(tokens, 2)
    earlier[np.cumsum(lengths) - lengths] = END
    return tokens << 2 * BITS | np.roll(tokens, 1) << BITS | earlier


def dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of `keys` by shard, and where each shard starts in it.  The word pair decides on the shard."""
    shard = (((keys >> BITS).view(np.uint64) * np.uint64(MIX)) >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))


BLOCKS = "block string, ids array<long>, train array<boolean>, lengths binary, tokens binary, rare binary"


def number_words(vocabulary: Vocabulary, block_tokens: int):
    """For mapInArrow over id, train, text: blocks of texts as word numbers.

    `rare` has the hashes of a block's different rare words, rising; their numbers there follow those of the vocabulary.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids, train, size, blocks, places = [], [], [], 0, 0, {}

        def block() -> pa.RecordBatch:
            hashes = hashes_of(places)
            numbers = vocabulary.numbers(hashes)
            numbers[places[CLOSING]] = END
            rare = np.flatnonzero(numbers == RARE)
            rare = rare[np.argsort(hashes[rare].view(np.uint64))]
            numbers[rare] = len(vocabulary.uses) + np.arange(len(rare))
            # The same rows make the same blocks if a task runs again.
            return pa.RecordBatch.from_pydict({
                "block": [f"{TaskContext.get().partitionId()}-{blocks}"], "ids": pa.array([ids], pa.list_(pa.int64())),
                "train": [train], "lengths": [squeeze(np.array([len(t) for t in texts]))],
                "tokens": [squeeze(numbers[np.concatenate(texts)])], "rare": [squeeze(hashes[rare].view(np.uint64))]})

        for batch in batches:
            for id_, learn, text in zip(batch["id"], batch["train"], batch["text"]):
                words = words_of(text.as_py())
                for w in words:
                    if w not in places:
                        places[w] = len(places)
                texts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                ids.append(id_.as_py())
                train.append(learn.as_py())
                size += len(words)
                if size >= block_tokens:
                    yield block()
                    texts, ids, train, size, blocks, places = [], [], [], 0, blocks + 1, {}
        if texts:
            yield block()

    return of


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, so that only one is decoded."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def without_rare(tokens: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Word numbers with all rare words as their class."""
    return np.where(tokens >= vocabulary_size, RARE, tokens)


SENT = "shard int, block string, keys binary, counts binary, rare binary, uses binary"


def send_counts(vocabulary_size: int, shards: int):
    """For mapInArrow over blocks: for each shard concerned, the block's different word triples and rare words.

    Both rise, and come with their counts in training texts.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            lengths, tokens = unsqueeze(row["lengths"], np.int64), unsqueeze(row["tokens"], np.int32)
            learn = np.repeat(np.array(row["train"], bool), lengths)
            keys, place = np.unique(triples(without_rare(tokens, vocabulary_size), lengths), return_inverse=True)
            order, ends = dealt(keys, shards)
            keys, counts = keys[order], np.bincount(place[learn], minlength=len(keys))[order].astype(np.int32)
            rare = unsqueeze(row["rare"], np.uint64)
            learnt = tokens[learn & (tokens >= vocabulary_size)] - vocabulary_size
            uses = np.bincount(learnt, minlength=len(rare)).astype(np.int32)
            # Rare words are dealt by ranges of their hashes, so the shards' answers in turn are in the words' order.
            rare_ends = np.searchsorted((rare >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32),
                                        np.arange(shards + 1, dtype=np.uint64))
            sent = np.flatnonzero(np.diff(ends) + np.diff(rare_ends))
            part = lambda values, ends: pa.array([squeeze(values[ends[s]:ends[s + 1]]) for s in sent], pa.binary())
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(sent, pa.int32()), "block": [row["block"]] * len(sent), "keys": part(keys, ends),
                "counts": part(counts, ends), "rare": part(rare, rare_ends), "uses": part(uses, rare_ends)})

    return of


class Totals:
    """Counts by key, added up whenever `most` more entries have come, so that memory grows with different keys only."""

    def __init__(self, kind: type, most: int = 2_000_000):
        self.parts, self.waiting, self.most = [(np.empty(0, kind), np.empty(0, np.int64))], 0, most

    def add(self, keys: np.ndarray, counts: np.ndarray):
        self.parts.append((keys[counts > 0], counts[counts > 0]))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > self.most:
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """All different keys, rising, and their counts."""
        keys, place = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in self.parts]), len(keys)).astype(np.int64)
        self.parts, self.waiting = [(keys, counts)], 0
        return keys, counts


def answer(vocabulary: Vocabulary):
    """For mapInArrow over what blocks sent, ordered by shard: a value for each word triple, the uses of each rare word.

    A shard keeps what it was sent in compressed form, about three bytes a triple, until its trie is complete.
    """

    def answers(shard: int, rows: list[dict], found: Totals, words: Totals) -> Iterator[pa.RecordBatch]:
        trie = Trie(Trie.build(*found.sums(), vocabulary))
        known, uses = words.sums()
        for row in rows:
            values = trie.look_up(unsqueeze(row["keys"], np.int64), vocabulary)
            rare = unsqueeze(row["rare"], np.uint64)
            of_rare = np.zeros(len(rare), np.int32)
            held = np.isin(rare, known, assume_unique=True)
            of_rare[held] = uses[np.searchsorted(known, rare[held])]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": [row["block"]],
                "values": [squeeze(values.astype(np.float16))], "uses": [squeeze(of_rare)]})

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []
        for row in block_rows(batches):
            if row["shard"] != shard:
                if rows:
                    yield from answers(shard, rows, found, words)
                shard, rows, found, words = row["shard"], [], Totals(np.int64), Totals(np.uint64)
            found.add(unsqueeze(row["keys"], np.int64), unsqueeze(row.pop("counts"), np.int32))
            words.add(unsqueeze(row["rare"], np.uint64), unsqueeze(row.pop("uses"), np.int32))
            rows.append(row)
        if rows:
            yield from answers(shard, rows, found, words)

    return of


SCORES = """id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"""


def add_up(vocabulary: Vocabulary, shards: int):
    """For mapInArrow over blocks with all answers: a row for each text."""
    v = vocabulary
    all_tokens, start = np.log10(v.trained + 0.1 * (v.distinct + 1)), np.log10(v.uses[END] + NEAR)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            lengths, tokens = unsqueeze(row["lengths"], np.int64), unsqueeze(row["tokens"], np.int32)
            word = without_rare(tokens, len(v.uses))
            keys, place = np.unique(triples(word, lengths), return_inverse=True)
            answers = sorted(row["answers"], key=lambda a: a["shard"])
            values = np.empty(len(keys))
            values[dealt(keys, shards)[0]] = np.concatenate([unsqueeze(a["values"], np.float16) for a in answers])
            score, uses = values[place], v.uses[word].astype(float)
            rare = word != tokens
            counts = np.concatenate([unsqueeze(a["uses"], np.int32) for a in answers])[tokens[rare] - len(v.uses)]
            uses[rare] = counts
            if v.rare:
                # A rare word's part of its class; all unknown words are one.
                score[rare] += np.log10(np.where(counts > 0, counts - DISCOUNT, DISCOUNT * v.rare) / v.uses[RARE])
            text = np.repeat(np.arange(len(lengths)), lengths)
            total = lambda x: np.bincount(text, x, len(lengths))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(row["ids"], pa.int64()), "train": row["train"], "n_tokens": lengths,
                "n_known": total(uses > 0).astype(np.int64), "train_tokens": np.full(len(lengths), v.trained),
                "base_score": total(np.log10(uses + 0.1)) - lengths * all_tokens, "score": total(score) - start})

    return of


def score_texts(docs: DataFrame, shard_tokens: int = 2_500_000, block_tokens: int = 1_000_000) -> DataFrame:
    """Score every text of `docs` (id, text, train) by a model of those with train = true.

    Returns id, train, n_tokens, n_known, train_tokens, base_score, score.
    Tokens are lower-cased words (A to Z; split at ASCII white space) and a closing one; null texts have just
    that.  `base_score` is that of single words with 0.1 added to all counts.  `score` treats all unknown words as one, as the
    base does, and is normalised over known words and that one.  Null ids are kept, rows that repeat an id are scored each,
    and an empty table gives no rows.

    Each shard gets about `shard_tokens` words, whatever the size of `docs`.  A word triple is sent once for each block of
    about `block_tokens` words, so frequent ones burden no shard.
    """
    docs = docs.select("id", F.coalesce("train", F.lit(False)).alias("train"), F.col("text").cast("binary").alias("text"))
    vocabulary = learn_vocabulary(docs)
    shards = max(1, round(vocabulary.trained / shard_tokens))
    blocks = stored(docs.mapInArrow(number_words(vocabulary, block_tokens), BLOCKS))
    sent = blocks.mapInArrow(send_counts(len(vocabulary.uses), shards), SENT)
    answers = sent.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard").mapInArrow(
        answer(vocabulary), "shard int, block string, values binary, uses binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "values", "uses")).alias("answers"))
    return blocks.drop("rare").join(answers, "block").mapInArrow(add_up(vocabulary, shards), SCORES)
