"""The operators over the tables of a folder, with production settings.

Each function takes a session and the folder, and returns one row for each
document, piece, query or length, as its docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import (boilerplate, divergence, lexical, mixing, ngram_trie, order_minhash, packing, quality, sharding,
                           simhash, token_counts, tokens, topk, toxicity)
from deskpulse.llm.common import materialize, word_count


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def balanced_shards(spark: SparkSession, path: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, for shards with equal bytes: doc_id, size, text_crc32, law, shard, slot."""
    text = F.col("text")
    crc = F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long")
    thin = materialize(_table(spark, path, "documents").select(
        "doc_id", sharding.text_bytes(text).alias("size"), crc.alias("text_crc32"),
        sharding.content_key(text, F.col("doc_id")).alias("key")))
    placed = sharding.into_shards(thin, F.col("key"), F.col("size"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def order_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited version, whose last third is the next document's start."""
    docs = _table(spark, path, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The signature is worked out once for each text, before rows meet the next one.
    signed = docs.withColumn("signature", order_minhash.signature(F.col("text")))
    paired = order_minhash.with_next(signed, "doc_id", "text", sharding.text_bytes(F.col("text")),
                                     {"text": F.col("text"), "signature": F.col("signature")}, parts)
    n = F.length("carried.text")
    third = F.floor(n / 3).cast("int")
    edited = paired.select(
        F.col("row.doc_id").alias("doc_id"), n.cast("long").alias("n_chars"),
        F.concat(F.left("carried.text", n - third), F.left("next.text", third)).alias("edited"),
        F.col("carried.signature").alias("signature"), F.col("next.signature").alias("next_signature"))
    edited = edited.withColumn("edited_signature", order_minhash.signature(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("signature")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        order_minhash.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every document's text without shared lines and copied passages: doc_id, text, lines_dropped."""
    docs = _table(spark, path, "documents").select("doc_id", "text", "source")
    return boilerplate.drop_boilerplate(docs).select("doc_id", "text", "lines_dropped")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document a mix by source weights takes: doc_id, size, source_size, target, taken, in words."""
    docs = materialize(_table(spark, path, "documents").select(
        "doc_id", "source", F.xxhash64("text").alias("text"), word_count(F.col("text")).alias("size")))
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, [5, 2, 1]), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id it is linked to: doc_id, fingerprint, component_id."""
    found = simhash.near_duplicates(_table(spark, path, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_pieces(docs: DataFrame, capacity: int = 2048, end: int = 1) -> DataFrame:
    """Where each piece of each document goes: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    ids = tokens.token_ids(end=end)(F.col("text"))
    pieces = packing.cut_pieces(docs.select("doc_id", "text"), ids, capacity)
    thin = materialize(pieces.select("doc_id", "start", F.col("length").cast("long").alias("length"),
                                     F.crc32("piece_ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack(thin, "length", ["doc_id", "start", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents' tokens, each document closed by id 1, packed into sequences of 2,048."""
    return packed_pieces(_table(spark, path, "documents"))


def context_limit_totals(spark: SparkSession, path: str) -> DataFrame:
    """What each context limit keeps of the documents' tokens; see `token_counts.context_limits`."""
    docs = _table(spark, path, "documents")
    return token_counts.context_limits(token_counts.length_histogram(docs, tokens.token_count()(F.col("text"))))


def toxicity_model(spark: SparkSession, docs: DataFrame, path: str) -> toxicity.Model:
    """A model that learns from the labels of four fifths of the documents, by a checksum of their ids."""
    labels = _table(spark, path, "labels").select("doc_id", "toxic")
    return toxicity.train(docs, labels.where(~held_out(5)))


def held_out(folds: int, id_: str = "doc_id"):
    """Whether a document is kept out of training: one in `folds`, by a checksum of its id."""
    return F.crc32(F.col(id_).cast("string").cast("binary")) % folds == 0


def toxic_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    score = toxicity.scores(toxicity_model(spark, docs, path))(F.col("text"))
    return docs.select("doc_id", held_out(5).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """The k other vectors with the highest inner product, for every 50th id: query_id, rank, vec_id, score."""
    vectors = _table(spark, path, "embeddings").select(
        F.col("vec_id").alias("id"), topk.whole_numbers(F.col("embedding")).alias("weights"))
    return topk.top_k(vectors.where("id % 50 = 0"), vectors, k)


def text_probabilities(spark: SparkSession, path: str) -> DataFrame:
    """Every document's log10 probability by a model of nine tenths of them.

    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    docs = _table(spark, path, "documents").select(F.col("doc_id").alias("id"), "text", (~held_out(10)).alias("train"))
    return ngram_trie.score_texts(docs).select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def benchmark_matches(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The k documents most like each benchmark item, by the terms they share: item_id, rank, doc_id, score."""
    docs = _table(spark, path, "documents").select(F.col("doc_id").alias("id"), "text")
    items = _table(spark, path, "benchmark").select(F.col("item_id").cast("long").alias("id"), "text")
    return lexical.search(docs, items, k).select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How the sources of each language differ in their words, and by which: lang, source, part, item, value, rank."""
    return divergence.audit(_table(spark, path, "documents").select("lang", "source", "text"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Every document's probability to be of good quality: doc_id, held_out, score, predicted."""
    docs = _table(spark, path, "documents")
    length = {"length": F.floor(F.log2(F.col("n_chars") + 1))}
    labels = _table(spark, path, "labels").select("doc_id", "quality")
    model = quality.train(docs, labels.where(~held_out(5)), "quality", length)
    score = quality.scores(model)(F.col("text").cast("binary"), *[c.cast("string") for c in length.values()])
    return docs.select("doc_id", held_out(5).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
