"""Each operator against a brute-force version, an exact round trip or held-out labels, odd rows included."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deskpulse.llm import (boilerplate, mixing, ngram_trie, order_minhash, packing, sharding, simhash, token_counts,
                           tokens, topk, toxicity)
from deskpulse.llm.common import materialize

DOCS = "doc_id long, text string, source string, row string, size long, part int, shard string, target string"


def made_up(n=120, seed=3):
    """Invented texts: copies, near copies, nulls, empty and long ones, and columns named like the operators' own."""
    rng = random.Random(seed)
    words = ["alpha", "beta", "gamma", "delta", "eps", "Zeta", "été", "漢字", "x1", "don't"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 30, 80]))) for _ in range(n)]
    texts[:6] = [None, "", "  ", "one two", texts[10] + " tail", "long " * 30_000]
    texts[20:50] = [texts[10]] * 30
    return [(i, t, rng.choice(["a", "b", "é", None]), "r", 1, 2, "s", "t") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + [(None, "no id", "a", "r", 1, 2, "s", "t")] * 2, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_hold_equal_bytes_and_number_their_rows(spark, docs, empty):
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.repeat(F.lit("z"), (F.col("id") % 50).cast("int"))).alias("text"))
    got = sharding.shard_documents(even, 8).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += len(r.text) + 8
        slots[r.shard].append(r.slot)
    assert len(got) == 4000 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = sharding.shard_documents(docs, 3)
    assert odd.count() == docs.count() and odd.columns.count("shard") == 1 and "part" in odd.columns
    assert sharding.shard_documents(empty, 3).count() == 0


def components(prints, radius):
    label = dict(enumerate(range(len(prints))))

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(prints))]


def test_fingerprints_and_components_match_brute_force(docs, rows, empty):
    def plain(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r.id: r for r in simhash.near_duplicates(docs).where("id is not null").collect()}
    prints = [plain(r[1]) for r in rows]
    assert [got[r[0]].fingerprint % (1 << 64) for r in rows] == prints
    assert [got[r[0]].component for r in rows] == components([*prints, plain("no id")], 4)[:len(rows)]
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(components([*prints, plain("no id")], 4)))
    assert simhash.near_duplicates(empty).count() == 0


def test_links_count_bits_unsigned(spark):
    top = 1 << 63
    prints = [0, top | 3, top | 0xFF00, top | 0xFFFF0000FFFF0000, top | 0xFF01, 0x7FFFFFFFFFFFFFFF, 0x7FFFFFFFFFFFFFF8]
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    found = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in simhash.linked(df, 4).collect()}
    assert found == {frozenset((0, top | 3)), frozenset((top | 0xFF00, top | 0xFF01)), frozenset(prints[5:])}


def test_any_four_bytes_hold_an_indexed_triple_and_dense_lists_stay_connected():
    from itertools import combinations
    triples = simhash.posting_positions()
    assert len(triples) == 20 and all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))
    rng = random.Random(1)
    near = np.array(sorted({sum(1 << b for b in rng.sample(range(40), 4)) for _ in range(300)}), dtype=np.int64)
    found = simhash.links_in(near, 4)
    a, b = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    assert len(a) < len(near) and all((int(x) ^ int(y)).bit_count() <= 4 for x, y in zip(a, b))
    assert len(near) - len(a) == len(set(components([int(x) for x in near], 4)))


def test_toxicity_generalises_and_points_at_the_sentence():
    # Made up for the test: "grob..." words stand for insults.
    rng = random.Random(5)
    clean = [f"word{i}" for i in range(200)]

    def text(toxic):
        sentences = [" ".join(rng.choices(clean, k=8)) + "." for _ in range(rng.randint(1, 12))]
        if toxic:
            sentences[rng.randrange(len(sentences))] = f"you grobian{rng.randint(0, 30)} word1."
        return " ".join(sentences)

    labels = np.array([i % 5 == 0 for i in range(600)])
    texts = [text(t) for t in labels]
    model = toxicity.fit(texts[:400], labels[:400], np.ones(400))
    score = model.scorer()
    assert np.mean([(score(t)[0] >= 0.5) == y for t, y in zip(texts[400:], labels[400:])]) > 0.97
    sample = "Word1 word2. You grobian99 there! Word3."
    assert [sample[a:b].strip() for a, b, _ in score(sample)[1]] == ["You grobian99 there!"]
    assert score(None)[0] == score("")[0] == 0
    assert toxicity.fit(["a"], np.array([0]), np.ones(1)).scorer()("a")[0] < 0.01
    long = "Word1 word2 word3. " * 50_000
    assert score(long)[0] == score("Word1.")[0] < 0.1 and score(long + sample)[0] >= 0.5


def test_toxicity_learns_from_one_row_of_each_id(spark, monkeypatch):
    docs = spark.range(300).selectExpr("id % 3 as doc_id", "concat('text ', id) as text")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic, importance: (len(texts), sum(toxic)))
    assert toxicity.train(docs, labels) == (3, 1)


def test_order_minhash_sees_order_and_edits(spark, docs, empty):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[200:] + words[:200]), " ".join(words[:300] + ["q"] * 100),
             " ".join(f"v{i}" for i in range(400)), "", None, "one"]
    signed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "i", order_minhash.signature(F.col("text")).alias("s"))
    pairs = signed.alias("a").join(signed.alias("b"), F.col("a.i") <= F.col("b.i"))
    like = {(r[0], r[1]): r[2] for r in pairs.select(
        F.col("a.i"), F.col("b.i"), order_minhash.likeness(F.col("a.s"), F.col("b.s"))).collect()}
    assert like[0, 1] == like[5, 6] == like[7, 7] == 1 and like[0, 4] == like[0, 5] == 0
    assert like[0, 2] < 0.9 and 0.3 < like[0, 3] < 0.9
    following = order_minhash.with_next(docs.where("doc_id is not null"), "doc_id", "text", F.length("text"),
                                        {"id": F.col("doc_id")}, 7)
    ids = sorted((r[0] for r in docs.where("doc_id is not null").select("doc_id").collect()), reverse=True)
    assert {(r[0], r[1]) for r in following.select("row.doc_id", "next.id").collect()} == set(zip(ids, ids[1:] + ids[:1]))
    assert order_minhash.with_next(empty, "doc_id", "text", F.lit(1), {"id": F.col("doc_id")}, 7).count() == 0


def test_packing_places_each_id_once_with_little_padding(docs, rows, empty):
    ids = tokens.token_ids(end=1)(F.col("text"))
    pieces = materialize(packing.cut_pieces(docs.select("doc_id", "text"), ids, 256).drop("text"))
    placed = packing.pack(pieces, "length", ["doc_id", "start"], 256)
    full = {r.sequence_id: r.ids for r in packing.sequences(placed).collect()}
    encode, seen = tokens.loaded(None).ids, defaultdict(dict)
    for r in placed.collect():
        part = full[r.sequence_id][r.offset:r.offset + r.length]
        assert np.array(part, "<u4").tobytes() == bytes(r.piece_ids)
        if r.doc_id is not None:
            seen[r.doc_id][r.start] = part
    for r in rows:
        assert [x for _, p in sorted(seen[r[0]].items()) for x in p] == encode(r[1] or "") + [1]
    total = sum(map(len, full.values()))
    assert max(map(len, full.values())) <= 256 and total == placed.agg(F.sum("length")).first()[0]
    assert len(full) <= 1.05 * total / 256 + 2
    assert packing.pack(pieces.limit(0), "length", ["doc_id", "start"], 256).count() == 0


def test_tokens_equal_those_of_the_published_tokenizer(rows):
    import os
    from tokenizers import Tokenizer
    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    published.encode_special_tokens = True
    texts = [r[1] or "" for r in rows] + ["a  b", "a \n b", " x ", "\t\t", "<|endoftext|>", "a  b"]
    assert [tokens.loaded(None).ids(t) for t in texts] == [
        e.ids for e in published.encode_batch(texts, add_special_tokens=False)]


def text_log_probabilities(texts: dict, learn: set) -> dict:
    """For each text, its tokens, known tokens, base score and score, by the definition of the three-word model."""
    texts = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in texts.items()}
    one = Counter(w for i in learn for w in texts[i])
    n, v = sum(one.values()), len(one)
    kept = {w for w in one if one[w] > 1 or w == b"\n"}
    rare, rare_uses = v - len(kept), sum(one[w] for w in one if w not in kept)
    group = lambda t: [w if w in kept or w == b"\n" else None for w in t]
    uses, two, contexts, three = Counter(), Counter(), Counter(), Counter()
    for i in learn:
        t = [b"\n", b"\n", *group(texts[i])]
        uses.update(t[2:])
        two.update(zip(t[1:], t[2:]))
        contexts.update(zip(t, t[1:-1]))
        three.update(zip(t, t[1:], t[2:]))
    near, far = ngram_trie.NEAR, ngram_trie.FAR

    def chance(u, v_, w):
        alone = (uses[w] + (w in (None, b"\n"))) / (n + 2)
        after = (two[v_, w] + far * alone) / (uses[v_] + far)
        return (three[u, v_, w] + near * after) / (contexts[u, v_] + near)

    def within(w):
        if w in kept or w == b"\n" or not rare:
            return 1
        return (one[w] - ngram_trie.DISCOUNT if one[w] else ngram_trie.DISCOUNT * rare) / rare_uses

    found = {}
    for i, t in texts.items():
        g = [b"\n", b"\n", *group(t)]
        base = sum(math.log10((one[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        found[i] = (len(t), sum(one[w] > 0 for w in t), base,
                    sum(math.log10(chance(*k) * within(w)) for k, w in zip(zip(g, g[1:], g[2:]), t)))
    return found


@pytest.mark.parametrize("learned", [4, 1])
def test_text_probabilities_match_brute_force(docs, rows, empty, learned):
    # With 1, no text is learnt from.
    learn = F.coalesce(F.col("doc_id") % learned != 0, F.lit(False))
    got = ngram_trie.score_texts(docs.select(F.col("doc_id").alias("id"), "text", learn.alias("train")),
                                 shard_tokens=9000, block_tokens=5000).collect()
    assert len(got) == docs.count()
    exact = text_log_probabilities({r[0]: r[1] for r in rows if r[0] is not None},
                                   {r[0] for r in rows if r[0] is not None and r[0] % learned})
    for r in (r for r in got if r.id is not None):
        tokens, known, base, score = exact[r.id]
        assert (r.n_tokens, r.n_known) == (tokens, known)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(score, abs=0.02 * tokens)
    none = empty.select(F.col("doc_id").alias("id"), "text", F.lit(True).alias("train"))
    assert ngram_trie.score_texts(none).count() == 0


def test_text_probabilities_do_not_depend_on_shards_or_blocks(spark):
    # One word pair makes up most of all tokens: repeated within a text, and once in each of many texts.
    texts = ["to be " * 3000] + ["to be"] * 4000 + [f"w{i} to w{i + 1} be" for i in range(500)]
    df = spark.createDataFrame([(i, t, i % 4 > 0) for i, t in enumerate(texts)], "id long, text string, train boolean")
    exact = text_log_probabilities(dict(enumerate(texts)), {i for i in range(len(texts)) if i % 4})
    for shard_tokens, block_tokens in ((1000, 3000), (10**6, 10**6)):
        got = {r.id: r.score for r in ngram_trie.score_texts(df, shard_tokens, block_tokens).collect()}
        assert len(got) == len(texts)
        assert all(got[i] == pytest.approx(exact[i][3], abs=0.02 * exact[i][0]) for i in got)


def test_a_trie_is_read_in_place_from_a_mapped_file(tmp_path):
    random = np.random.default_rng(1)
    tokens, lengths = random.integers(1, 40, 5000), np.full(50, 100)
    tokens[99::100] = ngram_trie.END
    keys, counts = np.unique(ngram_trie.triples(tokens, lengths), return_counts=True)
    uses = np.bincount(tokens, minlength=40)
    vocabulary = ngram_trie.Vocabulary(np.arange(38), uses, 5000, 40, 1)
    (tmp_path / "trie").write_bytes(ngram_trie.Trie.build(keys, counts, vocabulary))
    mapped = np.memmap(tmp_path / "trie", np.uint8, "r")
    trie = ngram_trie.Trie(mapped)
    assert all(np.shares_memory(a, mapped) for a in trie.arrays if len(a))
    pairs = Counter(dict.fromkeys(keys >> ngram_trie.BITS, 0))
    for k, c in zip(keys, counts):
        pairs[k >> ngram_trie.BITS] += c
    absent = np.setdiff1d(random.integers(0, 40, (1000, 3)) @ [1 << 40, 1 << 20, 1], keys)
    asked = np.union1d(keys, absent)
    held = dict(zip(keys, counts))
    for key, value in zip(asked, trie.look_up(asked, vocabulary)):
        word, before, pair = key >> 40, key >> 20 & ngram_trie.MASK, pairs[key >> 20]
        after = (pair + ngram_trie.FAR * vocabulary.alone(word)) / (uses[before] + ngram_trie.FAR)
        exact = math.log10(held.get(key, 0) + ngram_trie.NEAR * after) - (
            math.log10(pair + ngram_trie.NEAR) if word != ngram_trie.END else 0)
        assert value == pytest.approx(exact, abs=0.03)


def test_context_limits_match_sums(spark, empty):
    lengths = [0, 0, 3, 5, 5, 1023, 1024, 5000, 5000, 70_000]
    df = spark.createDataFrame([(n,) for n in lengths], "n long")
    for r in token_counts.context_limits(token_counts.length_histogram(df, F.col("n"))).collect():
        assert r.documents == lengths.count(r.tokens) and r.longer == sum(n > r.tokens for n in lengths)
        assert r.tokens_whole == sum(n for n in lengths if n <= r.tokens)
        assert r.tokens_kept == sum(min(n, r.tokens) for n in lengths) and r.tokens_total == sum(lengths)
    assert token_counts.context_limits(token_counts.length_histogram(empty, F.length("text"))).count() == 0


def test_shared_lines_stay_where_they_occur_first(spark, docs, empty):
    shared, local = "all rights reserved here", "seen on one site only"
    rows = [(i, f"own words number {i}\n{shared}\n{local if i < 5 else ''}\nok ok", "s1" if i < 5 else f"s{i}")
            for i in range(10)] + [(10, None, "s1"), (11, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in boilerplate.drop_boilerplate(df, 3).collect()}
    assert got[0].text == rows[0][1] and got[10].text is None and got[11].text == ""
    assert all(got[i].text == rows[i][1].replace(shared + "\n", "") and got[i].lines_dropped == 1 for i in range(1, 10))
    assert boilerplate.drop_boilerplate(df, 8).where("lines_dropped > 0").count() == 0
    passage = " ".join(f"p{i}" for i in range(60))
    for sites in (["s1", "s2"], ["s1", "s1"]):
        copied = spark.createDataFrame([(i, f"{passage}\nown {i}", s) for i, s in enumerate(sites)],
                                       "doc_id long, text string, source string")
        assert {r.doc_id: r.text for r in boilerplate.drop_boilerplate(copied).collect()} == {
            0: f"{passage}\nown 0", 1: "own 1"}
    # Chinese is written without spaces; this sentence is made up for the test.
    chinese = "这是一个没有空格的长句子而且它在几份文件里都出现过" * 8
    copied = spark.createDataFrame([(i, f"{chinese}\n尾{i}", "s") for i in range(3)],
                                   "doc_id long, text string, source string")
    assert [r.text for r in boilerplate.drop_boilerplate(copied).orderBy("doc_id").collect()] == [
        f"{chinese}\n尾0", "尾1", "尾2"]
    assert boilerplate.drop_boilerplate(copied, passage_words=500).where("lines_dropped > 0").count() == 0
    assert boilerplate.drop_boilerplate(docs).count() == docs.count()
    assert boilerplate.drop_boilerplate(empty).count() == 0


def test_mix_meets_capped_targets(spark, docs, empty):
    sizes = {"a": 5000, "b": 400, "c": 3000, None: 1600}
    rows = [(1000 * k + i, f"t{i}", s, 10) for k, (s, n) in enumerate(sizes.items()) for i in range(n // 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, words long")
    weights = mixing.cyclic_weights(df, [5, 2, 1])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    got = mixing.mix(df, weights, F.col("words")).collect()
    target = {r.source: r.target for r in got}
    # b stops at 3 times its size; the others share the rest as 5 to 1 to 5.
    level = (10_000 - 1200) / 11
    assert target == pytest.approx({"a": 5 * level, "b": 1200, "c": level, None: 5 * level})
    assert sum(target.values()) == pytest.approx(10_000)
    taken = Counter()
    for r in got:
        taken[r.source] += 10 * r.repeats
    assert all(abs(taken[s] - t) <= 10 for s, t in target.items()) and max(r.repeats for r in got) <= 3
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(df, weights, F.col("words")).collect()))
    assert mixing.mix(docs, mixing.cyclic_weights(docs, [1]), F.length("text")).count() == docs.count()
    assert mixing.mix(empty, mixing.cyclic_weights(empty, [1]), F.length("text")).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = random.Random(2)
    vectors = [[rng.choice([0.0, 0.1, -0.2, 0.5]) for _ in range(rng.choice([6, 8]))] for _ in range(300)]
    vectors[100:200] = [vectors[100]] * 100
    vectors[3], vectors[4], vectors[5] = None, [0.1, None], [float("nan"), float("inf")]
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<float>").select(
        "id", topk.whole_numbers(F.col("v")).alias("weights"))
    whole = {r.id: r.weights for r in df.collect()}
    assert [i for i, w in whole.items() if w is None] == [3, 4, 5]
    got = defaultdict(list)
    for r in topk.top_k(df.where("id % 50 = 0"), df, 5, query_rows=3, candidate_rows=70).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        scored = [(i, sum(a * b for a, b in zip(whole[q], w))) for i, w in whole.items() if w is not None and i != q]
        assert got[q] == sorted(scored, key=lambda x: (-x[1], x[0]))[:5]
    assert topk.top_k(df.limit(0), df, 5).count() == 0
    # Two queries with one id are ranked each; an exact repeat is one query.
    twice = spark.createDataFrame([(0, [1, 0]), (0, [0, 1]), (0, [0, 1]), (1, [5, 1]), (2, [1, 5]), (3, [2, 2])],
                                  "id long, weights array<long>")
    found = topk.top_k(twice.where("id = 0"), twice, 2).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 5), (1, 2, 5), (2, 3, 2), (2, 3, 2)]


def test_pipeline_stages_keep_columns(spark, sf0001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns and after.count() > 0, name
