"""Jobs over the collection tables: each takes (spark, folder) and returns one row per document, page, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import (byte_pairs, embedding_dedup, fingerprints, language_id, minhash_dedup, packing, page_text,
                            repeated_text, source_audit, source_mix, url_rules, warc)
from plantpulse.llm.tables import read

# Host, path and verdict of the url rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once, and how much of it is in repeated passages of over 50 words."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(docs, keep_text=False, words=50, cut_passages=False)


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    return fingerprints.fingerprint_edits(read(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash_dedup.near_duplicates(read(spark, sf_dir, "documents"), words=2).drop("row")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return source_mix.mix_sources(read(spark, sf_dir, "documents"))[0]


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each page's record."""
    folder = warc.archive_folder(spark)
    index = warc.write_bundles(warc.with_revisits(read(spark, sf_dir, "pages")), folder)
    return warc.read_bundles(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_dedup.near_vectors(read(spark, sf_dir, "embeddings"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048 ids."""
    ranks = packing.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return packing.pack_documents(read(spark, sf_dir, "documents"), ranks)


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    return (url_rules.match_rules(pages, url_rules.rule_table(spark, URL_RULES))
            .select("page_id", "host", "path", "rule", "verdict"))


def main_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of each page."""
    return page_text.main_texts(read(spark, sf_dir, "pages"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1
    found = language_id.identify_language(read(spark, sf_dir, "documents").select("doc_id", "text", "lang"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def tokenised_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        encode, decode = byte_pairs.tokenizer(spark, f.read())
    ids = read(spark, sf_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def audited_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_audit.audit_sources(read(spark, sf_dir, "documents"))
