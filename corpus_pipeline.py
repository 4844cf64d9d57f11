"""From raw documents to packed training sequences, one corpus operator per stage.

Each stage takes the documents that the stage before it kept and returns documents
with the same columns; the last one returns the place of every document in a training
sequence.  ``run`` applies them in order and writes each result to the shared folder.

Documents that share an id, or have none, are judged and cleaned one by one.  An empty
table gives an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import lines, packing, passages, quality, simhash, token_counts
from meridian.llm.corpus import tokenizer_file
from meridian.llm.frames import rows_with, run_folder
from meridian.sources.tables import read_table


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids`` (a column ``kept_id``; null is an id like any other)."""
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def _with_text(docs: DataFrame, result: DataFrame, text: Column) -> DataFrame:
    """The documents with a new text and its length; null texts stay null."""
    text = F.when(F.col("row.text").isNotNull(), text)
    return rows_with(docs, result, text=text, n_chars=F.char_length(text).cast("long"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the rules learned from quality labels."""
    judged = quality.judge(docs, read_table(spark, data_dir, "labels"))
    good = judged.where("kept").select(F.col("doc_id").alias("kept_id"), "text_key")
    return docs.join(good, docs["doc_id"].eqNullSafe(good["kept_id"]) & (F.xxhash64(docs["text"]) == good["text_key"]), "left_semi")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that three or more of them share, which stay in the last one."""
    return _with_text(docs, lines.drop_repeated_lines(docs), F.col("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first, of each group of near copies; documents without an id all stay."""
    groups = simhash.near_duplicates(docs)
    return _with_ids(docs, groups.where("doc_id IS NULL OR doc_id = component_id").select(F.col("doc_id").alias("kept_id")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 or more words that an earlier one has; others keep their text as it is."""
    result = passages.drop_repeated_passages(docs)
    return _with_text(docs, result, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of each document, with an end token, in training sequences; documents left empty get none."""
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"),
                                        run_folder(spark, "token-counts"))
    return packing.pack_documents(counted.select(
        "row.doc_id", F.when(F.col("n_tokens") > 0, F.col("n_tokens") + 1).otherwise(0).alias("n_tokens")))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; every stage's result stays in the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-').lower()}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
