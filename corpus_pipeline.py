"""From raw documents to packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

reads TABLES/documents.parquet and TABLES/labels.parquet, and writes where each
piece of each remaining document goes to OUTPUT.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import boilerplate, mixing, queries, simhash, toxicity
from deskpulse.llm.common import packed, stored, unpacked, word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability to be toxic, learnt from the labels in `sf_dir`, is below one half."""
    score = toxicity.scores(queries.toxicity_model(spark, docs, sf_dir))
    scored = packed(docs, score=score(F.col("text")))
    return unpacked(scored.where("score < 0.5"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with lines that three or more sources share, and copied passages, left only where they occur first."""
    cleaned = boilerplate.drop_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by four or fewer differing bits."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as a mix by source weights takes it, up to three times."""
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, [5, 2, 1]), word_count(F.col("text")))
    repeated = packed(mixed, repeats=F.col("repeats")).where("repeats > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return unpacked(repeated, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; each reads what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
