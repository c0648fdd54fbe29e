"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it to
the session's shared folder and reads it back as the next stage's documents. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import language_id, minhash_dedup, packing, repeated_text, source_mix
from plantpulse.llm.queries import RANKS_FILE
from plantpulse.llm.tables import read, row_key, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents teach."""
    return language_id.identify_language(docs).where("not rejected").select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares four fifths of its five-word shingles."""
    kept = minhash_dedup.near_duplicates(docs).where("kept").select("row").distinct()
    return (docs.withColumn("row", row_key("doc_id", "text")).join(kept, "row", "left_semi")
            .dropDuplicates(["row"]).select(docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of over 50 words, or of 400 bytes, that occur elsewhere; a document that loses all its text goes."""
    left = repeated_text.remove_repeats(docs, words=50).where("n_removed < n_bytes or n_removed = 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop whole documents so that the words of each source come near its target.

    A source whose target is below half of each of its documents keeps the one that the mix takes most of.
    """
    docs = docs.withColumn("row", row_key("doc_id", "text"))
    taken = source_mix.mix_sources(docs, key="row")[0].where("size > 0")
    copies = taken.groupBy("source", "row").agg(F.avg(F.col("taken") / F.col("size")).alias("share"))
    copies = written(copies.withColumn("copies", F.round("share").cast("int")), "corpus_mixed_copies")
    lone = (copies.groupBy("source").agg(F.max("copies").alias("most"), F.max_by("row", F.struct("share", "row")).alias("row"))
            .where("most = 0").select("row", F.lit(1).alias("copies")))
    copies = copies.where("copies > 0").select("row", "copies").unionByName(lone)
    return (docs.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select([c for c in docs.columns if c != "row"]))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and place them in sequences of 2,048 ids."""
    return packing.pack_documents(docs, packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_to_weights),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table under ``sf_dir``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
