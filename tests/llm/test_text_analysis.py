"""Lexical search, quality and source divergence against brute-force versions and held-out labels, odd rows included."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import divergence, lexical, quality
from deskpulse.llm.common import lower_case_terms, term_counts, text_blocks

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = ["Alpha", "beta", "gamma9", "the", "the", "the", "the", "été", "漢字", "x-1", "don't", "of", "of", "ÉTÉ"]


def made_up(n=300, seed=4):
    """Invented texts with ties, copies, nulls, empty and long ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([1, 5, 30, 80]))) for _ in range(n)]
    texts[:6] = [None, "", " -- ", "Alpha", "  the Alpha\n", "long beta " * 20_000]
    texts[50:90] = [texts[49]] * 40
    return texts


def test_term_counts_match_regular_expressions():
    texts = made_up() + ["\x7f\x00a\x80b", "A1é" * 3]
    table = lower_case_terms(string.ascii_letters + string.digits)
    batch = pa.RecordBatch.from_arrays([pa.array([t and t.encode() for t in texts], pa.binary())], ["text"])
    got, rows = [], 0
    for block in text_blocks([batch, batch.slice(0, 0)], 5000):
        terms, term, text, times = term_counts(block["text"], table)
        got += [(rows + t, terms[int(w)].as_py(), int(n)) for w, t, n in zip(term, text, times)]
        rows += len(block)
    expected = [(i, w, n) for i, t in enumerate(texts)
                for w, n in Counter(re.findall(lexical.TERM, (t or "").translate(LOWER))).items()]
    assert rows == len(texts) and sorted(got) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [3000, 1 << 23])
def test_search_matches_exhaustive_scoring(spark, block_bytes):
    texts = made_up()
    ids = [i // 2 if i > 290 else i for i in range(len(texts))]
    queries = [(1, "Alpha, the 漢字!"), (1, "x"), (2, None), (3, "--"), (4, "unknown"), (5, "the of the"), (None, "été")]
    docs = spark.createDataFrame([*zip(ids, texts), (None, "Alpha beta")], "id long, text string")
    items = spark.createDataFrame(queries, "id long, text string")
    got = lexical.search(docs, items, 10, block_bytes, item_rows=2).collect()

    found = lambda text: re.findall(lexical.TERM, (text or "").translate(LOWER))
    counts = [(i, Counter(found(t))) for i, t in [*zip(ids, texts), (None, "Alpha beta")]]
    n, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for w, d in df.items()}
    terms = defaultdict(set)
    for i, text in queries:
        terms[i].update(found(text))
    for item, wanted in terms.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in wanted if w in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        assert sorted((r["rank"], r.doc, r.score) for r in got if r.item == item) == [
            (k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:10])]
    assert lexical.search(docs.limit(0), items).count() == lexical.search(docs, items.limit(0)).count() == 0


def test_accumulators_stop_growing_without_losing_the_best():
    rng = np.random.default_rng(1)
    for _ in range(200):
        postings = []
        for most in sorted(rng.integers(1, 1000, 6), reverse=True):
            docs = np.sort(rng.choice(60, rng.integers(1, 60), replace=False))
            gains = rng.integers(1, most + 1, len(docs))
            postings.append((docs, gains, int(gains.max())))
        exact = sum(np.bincount(d, g, 60) for d, g, _ in postings).astype(int)
        best = lambda scores: sorted((-s, i) for i, s in enumerate(scores.tolist()) if s)[:5]
        assert best(lexical.accumulate(postings, 60, 5)) == best(exact)


def test_quality_learns_structure_and_pairs(spark):
    # Made up for the test: good prose is either all capitals or has digits, but not both.
    rng = random.Random(3)

    def text(capitals, digits):
        words = ["".join(rng.choices("abcdefgh", k=5)) + ("7" if digits else "") for _ in range(rng.randint(20, 60))]
        return " ".join(words).upper() if capitals else " ".join(words)

    kinds = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1500)]
    rows = [(i, text(*kind), int(kind[0] != kind[1])) for i, kind in enumerate(kinds)]
    odd = [(9000, None, 1), (9001, "", 0), (9002, "x" * 300_000, None), (9002, "again", 1), (None, "no id", 1)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, good int")
    extra = {"kind": F.when(F.col("doc_id") > 0, "k")}
    model = quality.train(df, df.where("doc_id % 3 > 0").select("doc_id", "good"), "good", extra)
    score = quality.scores(model, block_bytes=10_000)(F.col("text").cast("binary"), extra["kind"])
    got = df.select("doc_id", "good", score.alias("score")).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == r.good for r in got if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id < 9000]) > 0.95
    unlearnt = quality.train(df, df.limit(0), "good")
    assert [r[0] for r in df.select(quality.scores(unlearnt)(F.col("text").cast("binary"))).distinct().collect()] == [0.5]
    assert df.limit(0).select(quality.scores(model)(F.col("text").cast("binary"), F.lit("k"))).count() == 0


def test_pair_products_equal_the_listed_sum():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(5, 20))
    input_, value = np.array([3, 7, 11, 19]), np.array([0.5, 1, 2, -1])
    listed = 0.25 + weights[0, input_] @ value + sum(
        weights[1:, input_[i]] @ weights[1:, input_[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert quality.Model(0.25, weights).logits(np.zeros(4, int), input_, value, 1)[0] == pytest.approx(listed)


@pytest.mark.parametrize("sizes", [(3000, 60), (1 << 24, 2_000_000)])
def test_divergence_matches_exact_fractions(spark, sizes):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "é", None, "z"]), t) for t in made_up(400)]
    rows += [("fr", "a", "rare words"), ("fr", "b", None), ("it", "a", "alone " * 3)]
    got = divergence.audit(spark.createDataFrame(rows, "lang string, source string, text string"), 3, 10, *sizes)
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(found.keys())
    expected = set()
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, of_lang in documents.items():
        kept = [t for t, n in of_lang.items() if n >= 10]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {s: shares(c) for (l, s), c in counts.items() if l == lang}
        whole = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        for s, p in sources.items():
            pairs = [(-sum(distance(p[t], q[t]) for t in kept), o.encode()) for o, q in sources.items() if o != s]
            terms = [(-distance(p[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:3])):
                expected |= {(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(values)}
    assert {(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in got.collect()} == expected
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 5, 4 * 10**12]), 9 * 10**12
    assert divergence.smoothed_share(counts, total, 7).tolist() == [
        1 + 10**9 * (c + 2) // (total + 14) for c in counts.tolist()]
