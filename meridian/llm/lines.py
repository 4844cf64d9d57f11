"""Removal of lines that many documents repeat, such as notices and navigation."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import BLANKS, carried, settled, two_hashes

MIN_CHARS = 20
MIN_DOCS = 3


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are.

    In a text of ASCII alone ``lower`` does the same, much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines whose key stands in at least ``min_docs`` documents, but keep them in the largest id.

    The key of a line is the line without white space at its ends, A-Z in lower case.
    Lines are exploded and hashed by their key, documents are counted per hash, and
    only the positions of the lines to drop travel back to the documents.  A line
    that a third of all documents share costs one pre-aggregated row per task.

    Returns ``row`` (the input row), ``kept`` (the remaining lines joined by line
    feeds), ``n_lines`` and ``n_dropped``.  A null or empty text is one empty line.
    Keys shorter than ``min_chars`` code points never count.  Rows with a null id
    count for no document, and lose every line that enough others repeat.  Rows that
    repeat an id count as one document.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    rows = carried(docs, id=F.col(f"`{id_col}`"), text_key=F.xxhash64(F.col(f"`{text_col}`")))
    key_1, key_2 = two_hashes(lower_ascii(F.col("line")))
    # Counting and dropping both need the keys, which take far longer to compute than to read back.
    lines = settled(rows.select("id", "text_key", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
                    .withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
                    .select("id", "text_key", "pos", key_1.alias("key_1"), key_2.alias("key_2")))
    # Settled first, so that the join below has an exchange of its own, in which Spark can split the lines of a hot key.
    repeated = settled(lines.groupBy("key_1", "key_2").agg(F.countDistinct("id").alias("n_docs"), F.max("id").alias("keeper"))
                       .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    drops = (lines.join(repeated, ["key_1", "key_2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("id").alias("drop_id"), F.col("text_key").alias("drop_key"))
             .agg(F.collect_set("pos").alias("drop_at")))

    def remaining(parts: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("drop_at"))
        return F.array_join(F.transform(places, lambda place: F.get(parts, place)), "\n")

    # The one-element array binds the split text to a name, so that it is split once and not for every line.
    kept = F.transform(F.array(F.split(text, "\n")), remaining)[0]
    joined = rows.join(drops, F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("text_key") == F.col("drop_key")), "left")
    return joined.select(
        "row",
        F.when(F.col("drop_at").isNull(), text).otherwise(kept).alias("kept"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.when(F.col("drop_at").isNull(), 0).otherwise(F.size("drop_at")).cast("long").alias("n_dropped"))
