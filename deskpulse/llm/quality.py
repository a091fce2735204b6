"""Text quality, learnt from labelled documents by a factorisation machine.

A document's inputs are its hashed words, statistics of its structure, each sorted into a few bins, and metadata.
Besides a weight, every input has a short vector, and each pair of inputs adds the product of
their vectors, so the model knows that capitals mean something else in a table than in prose.  The pairs
need not be listed: their sum is half the square of the sum, less the sum of squares.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import lower_case_terms, term_counts, text_blocks

WORDS, OTHERS = 1 << 12, 1 << 10
LOWERED = lower_case_terms(string.ascii_letters)
# Kinds of bytes whose share in a text tells how it is made; each has one bit.
KINDS = [string.ascii_uppercase, string.digits, " ", "\n", "\t|", ".", ",;:", "!?", "'\"()-", "#$%&*+/<=>@[\\]^_`{}~"]
KIND_OF = np.full(256, len(KINDS), np.int64)
for _number, _kind in enumerate(KINDS):
    KIND_OF[list(_kind.encode())] = _number
# Upper ends of the bins of shares.
SHARES = np.array([0, 0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8])


def _statistics(texts: pa.Array, distinct: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A row of bin numbers for each text: its length, words, word length, distinct words, and the kinds of bytes."""
    _, offsets, content = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    sizes = np.diff(ends)
    at = np.repeat(np.arange(len(texts)) * (len(KINDS) + 1), sizes)
    at += KIND_OF[np.frombuffer(content or b"", np.uint8)[ends[0]:ends[-1]]]
    kinds = np.bincount(at, minlength=len(texts) * (len(KINDS) + 1)).reshape(len(texts), -1)[:, :-1]
    share = lambda part, whole: np.searchsorted(SHARES, part / np.maximum(whole, 1))
    size = lambda n: np.log2(n + 1).astype(np.int64)
    return np.column_stack([size(sizes), size(words), size(8 * sizes // np.maximum(words, 1)), share(distinct, words),
                            *(share(kind, sizes) for kind in kinds.T)])


def inputs(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries text, input, value of some texts (binary) and of their metadata (strings), in no order."""
    texts = pc.fill_null(texts, b"")
    terms, term, text, times = term_counts(texts, LOWERED)
    hashed = np.fromiter((crc32(t) % WORDS for t in terms.cast(pa.binary()).to_pylist()), np.int64, len(terms))
    distinct, words = (np.bincount(text, weights, len(texts)) for weights in (None, times))
    bins = _statistics(texts, distinct, words)
    found = [(text, hashed[term], 1 / np.sqrt(distinct)[text])]
    every, one = np.arange(len(texts)), np.full(len(texts), 1 / np.sqrt(bins.shape[1] + len(metadata)))
    for number, column in enumerate(bins.T):
        found.append((every, WORDS + (64 * number + column) % OTHERS, one))
    for number, column in enumerate(metadata):
        values = pc.fill_null(column, "").dictionary_encode()
        hashed = np.array([crc32(f"{number}={v}".encode()) % OTHERS for v in values.dictionary.to_pylist()], np.int64)
        found.append((every, WORDS + hashed[values.indices.to_numpy()], one))
    return tuple(np.concatenate(part) for part in zip(*found))


@dataclass(frozen=True)
class Model:
    """The bias, and for each input its weight and its vector, as the columns of `weights`."""

    bias: float
    weights: np.ndarray

    def logits(self, text: np.ndarray, input_: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
        weighted = self.weights[:, input_] * value
        linear, *factors = (np.bincount(text, row, texts) for row in weighted)
        squares = np.bincount(text, (weighted[1:] ** 2).sum(axis=0), texts)
        return self.bias + linear + (sum(f ** 2 for f in factors) - squares) / 2


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 4, steps: int = 1500,
        batch: int = 64, rate: float = 0.2, decay: float = 1e-5) -> Model:
    """Learn from documents' (inputs, values) and labels 0 and 1, in `steps` small batches.  The same rows give the same model."""
    if not rows:
        return Model(0.0, np.zeros((1 + factors, WORDS + OTHERS)))
    labels = np.asarray(labels, dtype=float)
    rng = np.random.default_rng(0)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights = np.vstack([np.zeros(WORDS + OTHERS), rng.normal(0, 0.1, (factors, WORDS + OTHERS))])
    bias, seen, seen_bias = float(np.log(mean / (1 - mean))), np.full_like(weights, 1e-2), 1e-2
    for _ in range(-(-steps // -(-len(rows) // batch))):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            input_, value = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
            text = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            weighted = weights[:, input_] * value
            sums = np.stack([np.bincount(text, row, len(chosen)) for row in weighted])
            squares = np.bincount(text, (weighted[1:] ** 2).sum(axis=0), len(chosen))
            score = bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - squares) / 2
            slope = (1 / (1 + np.exp(-score)) - labels[chosen]) / len(chosen)
            # An input's vector meets the sum of all others' in its text.
            sums[0] = 1
            weighted[0] = 0
            by_entry = slope[text] * value * (sums[:, text] - weighted)
            slopes = np.stack([np.bincount(input_, row, WORDS + OTHERS) for row in by_entry]) + decay * weights
            seen += slopes ** 2
            weights -= rate * slopes / np.sqrt(seen)
            seen_bias += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(seen_bias)
    return Model(float(bias), weights)


def train(docs: DataFrame, labels: DataFrame, label: str, metadata: dict[str, Column] | None = None, sample: int = 6000,
          text: str = "text", id_: str = "doc_id") -> Model:
    """Learn from the documents that `labels` marks 1 or 0; other labels are ignored.

    The model is fitted on the driver to the inputs of `sample` labelled documents at most, those with the smallest hashes
    of their ids.  A document has at most one entry for each of some 5,000 inputs, however long its text.
    Of rows that repeat an id, the one whose text has the smallest hash counts.  Without labels, every score is 0.5.
    """
    known = labels.select(F.col(id_).alias("id"), F.col(label).alias("label")).where("label in (0, 1) and id is not null")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    extra = [c.cast("string") for c in (metadata or {}).values()]
    columns = [f"m{k}" for k in range(len(extra))]

    @F.arrow_udf("struct<inputs: array<int>, values: array<float>>")
    def vector(texts: pa.Array, *more: pa.Array) -> pa.Array:
        doc, input_, value = inputs(texts, list(more))
        # Words that share a hash add up.
        entries, place = np.unique(doc * (WORDS + OTHERS) + input_, return_inverse=True)
        doc, input_ = np.divmod(entries, WORDS + OTHERS)
        ends = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(input_.astype(np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(np.bincount(place, value).astype(np.float32)))], ["inputs", "values"])

    rows = docs.select(F.col(id_).alias("of"), F.col(text).cast("binary").alias("text"), *map(Column.alias, extra, columns))
    rows = rows.join(F.broadcast(chosen), F.col("of") == F.col("id")).groupBy("id").agg(
        F.min_by(F.struct("label", "text", *columns), F.xxhash64("text")).alias("row")).select("id", "row.*")
    rows = rows.select("id", "label", vector("text", *columns).alias("v")).select("id", "label", "v.*").toPandas()
    rows = rows.sort_values("id")
    return fit(list(zip(rows["inputs"], rows["values"])), rows["label"].to_numpy())


def scores(model: Model, block_bytes: int = 1 << 22) -> Callable:
    """A column function of a text (binary) and the training's metadata (strings): its probability of label 1.

    Null and empty texts are scored by their statistics, like any other.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array, *more: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, *more], ["text", *map(str, range(len(more)))])
        found = [model.logits(*inputs(block["text"], block.columns[1:]), len(block))
                 for block in text_blocks([rows], block_bytes)]
        return pa.array(1 / (1 + np.exp(-np.concatenate(found)))) if found else pa.array([], pa.float64())

    return score
