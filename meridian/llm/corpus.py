"""Corpus jobs over a data folder: each reads whole tables and returns one row per document, vector or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import byte_bpe, html_text, language_model, lines, packing, passages, quality, simhash, token_counts, vectors, warc
from meridian.llm.frames import run_folder
from meridian.sources.tables import read_table

MAX_TOKENS = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the given folder, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when lines that three or more documents share are kept once."""
    return lines.drop_repeated_lines(_documents(spark, data_dir)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                     cache_path: str | None = None) -> DataFrame:
    """Place of every document, with an end token each, in training sequences of 512 to 8192 tokens."""
    counted = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                                        cache_path or run_folder(spark, "token-counts"))
    return packing.pack_documents(counted.select("row.doc_id", (F.col("n_tokens") + 1).alias("n_tokens")))


def token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    Without a cache path, counts go to a new cache in the shared folder; pass the path of
    a lasting one to encode only texts that earlier runs have not seen.
    """
    counted = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                                        cache_path or run_folder(spark, "token-counts"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document its near copies lead to."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    coded = byte_bpe.encode_texts(_documents(spark, data_dir), ranks)
    return coded.select("row.doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of 0.98 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document under fixed rules and rules learned from the quality labels."""
    judged = quality.judge(_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when passages of 50 or more words are kept in the smallest doc_id only."""
    return passages.drop_repeated_passages(_documents(spark, data_dir)).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without menus, notices, adverts and reader comments."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "row.page_id", "row.url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Log probability of every document under a backoff model trained on about six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_documents(spark, data_dir), model_path or run_folder(spark, "language-model"), held_out)


def archived_pages(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Write all web pages to archives, and list what these hold as read back and checked.

    Without an archive path, archives go to a new folder in the shared folder.  A damaged
    record fails the job.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    stored = warc.read_archives(spark, warc.write_archives(pages, archive_path or run_folder(spark, "archives")), payloads=False)

    def page(record_id: str) -> Column:
        return F.nullif(F.regexp_extract(record_id, r"^<urn:record:(-?\d+)>$", 1), F.lit("")).cast("long")

    sound = stored.withColumn("record_type", F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(
        F.raise_error(F.concat_ws(" ", "archive", "position", "problem"))))
    return sound.where("record_type != 'warcinfo'").select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                          page("refers_to").alias("refers_to"))
