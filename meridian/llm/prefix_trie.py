"""The trie of shared beginnings of conversations, built from fingerprints that compose.

The fingerprint of a run of turns is a polynomial over their digests.  Fingerprints of
two runs give the one of both runs in a row, so a conversation that begins with the head
of another one needs no text of its own to find its place in the trie.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.frames import BLANKS, settled, two_hashes

PRIME = (1 << 31) - 1
PARTS = range(4)  # numbers below PRIME that make up a fingerprint
# Powers are looked up by digits of this many bits, enough of them for any number of turns below 2 ** 30.
DIGIT_BITS, DIGITS = 6, 5
# Rows of one conversation, and members of one node, that a task takes together.
CHUNK = 4096

NODE = ["depth", "high", "low"]


class Fingerprints:
    """Products of turns: a run ``t0 t1 ...`` has the fingerprint ``t0 + t1 * base + t2 * base ** 2 ...`` in each part."""

    def __init__(self, seed: int, prime: int = PRIME):
        self.prime = prime
        self.bases = [random.Random(f"{seed} {part}").randrange(prime // 2, prime - 1) for part in PARTS]

    def power(self, part: int, exponent: Column, inverse: bool = False) -> Column:
        base = pow(self.bases[part], -1, self.prime) if inverse else self.bases[part]
        digits = []
        for digit in range(DIGITS):
            known = ",".join(f"{pow(base, i << digit * DIGIT_BITS, self.prime)}L" for i in range(1 << DIGIT_BITS))
            place = F.shiftright(exponent, digit * DIGIT_BITS).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
            digits.append(F.get(F.expr(f"array({known})"), place))
        return reduce(lambda product, factor: product * factor % self.prime, digits)

    def turn(self, part: int) -> Column:
        """One turn, from 31 bits of its digests."""
        return F.shiftright(F.col(("key_1", "key_2")[part // 2]), 33 * (part % 2)).bitwiseAND(PRIME) % self.prime

    def after(self, part: int, head: Column, head_turns: Column, run: Column) -> Column:
        """The product of a head of so many turns and the run that follows it."""
        return (head + self.power(part, head_turns) * run) % self.prime


def turn_products(turns: DataFrame, prints: Fingerprints) -> DataFrame:
    """Place of each turn in its conversation and the fingerprint of all turns up to it.

    Turns are dealt by ranges of (conversation, turn).  Each task multiplies the turns it
    has, and conversations that go on from one task to the next get the product of the
    earlier ones in front, so that no conversation is too long.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "key_1", "key_2"]
    dealt = settled(turns.repartitionByRange(*order).withColumn("task", F.spark_partition_id()))
    here = Window.partitionBy("conv_id", "task").orderBy(*order[1:])
    local = dealt.withColumn("place", F.row_number().over(here).cast("long") - 1)
    local = local.withColumns({f"t{i}": prints.turn(i) * prints.power(i, F.col("place")) % prints.prime for i in PARTS})
    local = local.withColumns({f"f{i}": F.sum(f"t{i}").over(here.rowsBetween(Window.unboundedPreceding, 0)) % prints.prime for i in PARTS})

    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (local.groupBy("conv_id", "task").agg(F.count("*").alias("turns"), *[(F.sum(f"t{i}") % prints.prime).alias(f"run{i}") for i in PARTS])
            .withColumn("offset", F.coalesce(F.sum("turns").over(earlier), F.lit(0))))
    runs = runs.select("conv_id", "task", "offset", *[
        F.sum(prints.power(i, F.col("offset")) * F.col(f"run{i}") % prints.prime).over(earlier).alias(f"head{i}") for i in PARTS])
    offset = F.coalesce("offset", F.lit(0))
    return local.join(runs.where("offset > 0"), ["conv_id", "task"], "left").select(
        "conv_id", (offset + F.col("place") + 1).alias("depth"), "words", F.struct("conv_id", "turn", "key_1", "key_2").alias("source"),
        *[prints.after(i, F.coalesce(f"head{i}", F.lit(0)), offset, F.col(f"f{i}")).alias(f"f{i}") for i in PARTS],
        *[prints.after(i, F.coalesce(f"head{i}", F.lit(0)), offset, F.pmod(F.col(f"f{i}") - F.col(f"t{i}"), prints.prime)).alias(f"p{i}") for i in PARTS])


def packed(prefix: str, high: str, low: str) -> list[Column]:
    """A fingerprint's parts as two numbers."""
    parts = [F.col(f"{prefix}{i}") for i in PARTS]
    return [(F.shiftleft(parts[0], 31) + parts[1]).alias(high), (F.shiftleft(parts[2], 31) + parts[3]).alias(low)]


def trie_members(turns: DataFrame, heads: DataFrame, prints: Fingerprints) -> DataFrame:
    """One row for each conversation and each depth it reaches, with the node's and its parent's fingerprint."""
    own = settled(turn_products(turns, prints))
    columns = ["conv_id", "depth", "words", "source", *[f"{kind}{i}" for kind in "fp" for i in PARTS]]
    heads = heads.where("conv_id IS NOT NULL AND base_id IS NOT NULL AND head_turns > 0")
    borrowed = heads.join(own.withColumnRenamed("conv_id", "base_id"), "base_id").where("depth <= head_turns").select(*columns)
    # What stands before a conversation's own turns, and the product of the turns that this replaces.
    before = borrowed.groupBy("conv_id").agg(F.max("depth").alias("head_depth"), F.max_by(F.struct(*[f"f{i}" for i in PARTS]), "depth").alias("head"))
    replaced = heads.join(own, "conv_id").where("depth = head_turns").select("conv_id", F.struct(*[f"f{i}" for i in PARTS]).alias("cut"))
    late = (own.join(heads.select("conv_id", "head_turns"), "conv_id", "left").where("head_turns IS NULL OR depth > head_turns")
            .join(before, "conv_id", "left").join(replaced, "conv_id", "left"))
    left_out, head_depth = F.coalesce("head_turns", F.lit(0)), F.coalesce("head_depth", F.lit(0))

    def moved(kind: str, part: int) -> Column:
        run = F.pmod(F.col(f"{kind}{part}") - F.coalesce(f"cut.f{part}", F.lit(0)), prints.prime) * prints.power(part, left_out, inverse=True) % prints.prime
        return prints.after(part, F.coalesce(f"head.f{part}", F.lit(0)), head_depth, run).alias(f"{kind}{part}")

    late = late.select("conv_id", (F.col("depth") - left_out + head_depth).alias("depth"), "words", "source",
                       *[moved(kind, part) for kind in "fp" for part in PARTS])
    members = borrowed.unionByName(late).select("conv_id", "depth", *packed("f", "high", "low"), *packed("p", "parent_high", "parent_low"),
                                                "words", "source")
    nothing = F.lit(None)
    roots = own.select("conv_id").distinct().select(
        "conv_id", *[F.lit(0).cast("long").alias(name) for name in NODE], nothing.cast("long").alias("parent_high"),
        nothing.cast("long").alias("parent_low"), F.lit(0).cast("long").alias("words"),
        nothing.cast(members.schema["source"].dataType).alias("source"))
    return settled(members.unionByName(roots))


def all_equal(nodes: DataFrame, members: DataFrame, texts: DataFrame) -> bool:
    """Whether the members of every node really begin with the same turns.

    They do if they have one parent and equal last turns.  Members that refer to the same
    stored turn need no look at it; the texts of all other turns are compared.
    """
    if not nodes.where("parents > 1").isEmpty():
        return False
    unsure = nodes.where("first_source != last_source").select(*NODE)
    sources = members.join(unsure, NODE).select(*NODE, "source").distinct()
    said = texts.select(F.struct("conv_id", "turn", "key_1", "key_2").alias("stored"), F.struct("role", "text").alias("said"))
    pairs = sources.join(said, sources["source"].eqNullSafe(said["stored"]))
    return pairs.groupBy(*NODE).agg(F.min("said").alias("first"), F.max("said").alias("last")).where("first != last").isEmpty()


def sums_to_the_end(rows: DataFrame, *values: str) -> DataFrame:
    """Each value added up over a conversation's rows from this depth on, in chunks so that no conversation is too long."""
    rows = rows.withColumn("chunk", F.floor(F.col("depth") / CHUNK))
    here = Window.partitionBy("conv_id", "chunk").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("conv_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    rest = rows.groupBy("conv_id", "chunk").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "chunk", *[F.sum(v).over(later).alias(f"later_{v}") for v in values]).where(F.col(f"later_{values[0]}").isNotNull())
    return (rows.withColumns({v: F.sum(v).over(here) for v in values}).join(rest, ["conv_id", "chunk"], "left")
            .withColumns({v: F.col(v) + F.coalesce(f"later_{v}", F.lit(0)) for v in values}).drop("chunk", *[f"later_{v}" for v in values]))


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids in ascending order, joined by commas.

    Ids are joined in ranges first.  Nodes with a single range are hashed in place; for the
    others one task at a time reads the ranges in order and keeps no more than one of them.
    """
    ranges = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / CHUNK).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    counted = settled(ranges.withColumn("ranges", F.count("*").over(Window.partitionBy(*NODE))))

    def hashed(batches):
        import hashlib

        import pandas as pd
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False):
                if key != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    short = counted.where("ranges = 1").select(*NODE, F.sha2("ids", 256).alias("ends_sha256"))
    long = counted.where("ranges > 1")
    if long.isEmpty():
        return short
    return short.unionByName(long.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInPandas(
        hashed, "depth long, high long, low long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, heads: DataFrame | None = None, prime: int = PRIME) -> DataFrame:
    """The trie of all beginnings that conversations share, from the empty one on.

    ``turns`` has conv_id, turn, role and text; turns follow their number (null first, then
    equal numbers by their content), and null roles and texts are empty.  ``heads`` may
    give conversations (conv_id, at most one row each) the first ``head_turns`` turns of
    another one, ``base_id``, in place of as many of their own; all of them if it has
    fewer, none if it is absent.  No text is copied for that.  Should members of a node turn out
    to differ, the trie is built again with other fingerprints.

    Returns one row per node: ``conv_id`` (the smallest conversation that begins so),
    ``depth`` in turns, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens``
    (words that its subtree would repeat if every conversation were stored whole) and
    ``ends_sha256`` (of the ids of the conversations that end here).  Rows without a
    conv_id take no part, repeated rows are turns of their own, and an empty table gives an
    empty result.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    texts = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                                      role.alias("role"), text.alias("text"))
    key_1, key_2 = two_hashes(F.struct("role", "text"))
    texts = texts.withColumns({"key_1": key_1, "key_2": key_2})
    trimmed = F.btrim("text", F.lit(BLANKS))
    words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))).cast("long")
    narrow = texts.select("conv_id", "turn", "key_1", "key_2", words.alias("words"))
    if heads is None:
        heads = narrow.sparkSession.createDataFrame([], "conv_id long, base_id long, head_turns long")
    heads = heads.select(*[F.col(name).cast("long").alias(name) for name in ("conv_id", "base_id", "head_turns")])

    seed = 0
    while True:
        members = trie_members(narrow, heads, Fingerprints(seed, prime))
        parent = F.struct("parent_high", "parent_low")
        nodes = settled(members.groupBy(*NODE).agg(
            F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.min(parent).alias("parent"),
            F.when(F.min(parent) != F.max(parent), 2).otherwise(1).alias("parents"),
            F.min("source").alias("first_source"), F.max("source").alias("last_source")))
        if all_equal(nodes, members, texts):
            break
        seed, prime = seed + 1, PRIME

    above = [(F.col("depth") - 1).alias("depth"), F.col("parent.parent_high").alias("high"), F.col("parent.parent_low").alias("low")]
    children = nodes.where("depth > 0").select(*above).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    counted = nodes.select(*NODE, "first", "n_convs", "parent").join(children, NODE, "left").fillna(0, ["n_children"])
    first = F.col("conv_id") == F.col("first")
    sums = sums_to_the_end(members.select("conv_id", *NODE, "words").join(counted.select(*NODE, "first", "n_children"), NODE).select(
        "conv_id", *NODE, F.lit(1).alias("rows"), F.when(first, 0).otherwise(F.col("words")).alias("saved"),
        (first & (F.col("n_children") == 0)).cast("long").alias("leaves")), "rows", "saved", "leaves")
    sums = settled(sums)
    below = sums.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.struct(F.col("high").alias("parent_high"), F.col("low").alias("parent_low")).alias("parent"),
                           F.col("first").alias("parent_conv_id"))
    return (counted.join(below, NODE).join(digests_of_ids(sums.where("rows = 1").select("conv_id", *NODE)), NODE, "left")
            .join(parents, ["depth", "parent"], "left")
            .select(F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
