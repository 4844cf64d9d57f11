"""Quality rules for documents: counts over whole texts, and an ordered list of rules learned from labels.

Everything here is built from Spark's own functions; texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import BLANKS, carried, settled

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# What rules may ask about: one count divided by another, so that it means the same for short and long texts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "calls_per_word": ("n_calls", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "same_as_before": ("n_same_words", "n_words"),
}
THRESHOLDS = 32
MAX_RULES = 12
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
MIN_COVERED = 10


def feature(name: str) -> Column:
    """A feature's value, 0 where its divisor is 0."""
    return F.coalesce(F.try_divide(*FEATURES[name]), F.lit(0.0))


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) == 0, F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t\n\x0B\f\r]+"))


def repeated_words(words: Column, length: int = WINDOW_WORDS) -> Column:
    """Words that lie in a run of ``length`` words found twice or more in the text."""
    def covered(starts: Column) -> Column:
        new_words = F.transform(starts, lambda at, i: F.least(F.lit(length), F.coalesce(F.get(starts, i + 1) - at, F.lit(length))))
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    def repeated_starts(runs: Column) -> Column:
        def twin(run: Column, i: Column) -> Column:
            return F.coalesce(F.get(runs, i - 1)["hash"] == run["hash"], F.lit(False)) | F.coalesce(
                F.get(runs, i + 1)["hash"] == run["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(runs, twin), lambda run: run["at"]))

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bound(bound(runs, repeated_starts), covered))

    def run_hashes(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - length + 1), lambda i: F.xxhash64(F.slice(hashes, i, length)))

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= length, 0).otherwise(bound(bound(word_hashes, run_hashes), count))


def same_words(words: Column) -> Column:
    """Words that are the same as the word before them, which short runs of one word have many of."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts over every whole text: words, their characters, symbols, capitals, calls, repeated lines, runs and words.

    Returns ``row`` (the input row) and the counts as longs.  Null and empty texts have
    no words, and all their counts are 0.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    # The words of a text are split once and bound to a name for all counts that need them.
    by_word = bound(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.char_length(F.array_join(words, "")).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"), same_words(words).alias("n_same_words")))
    by_line = bound(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))
    counted = carried(docs, by_word=by_word, n_symbols=F.regexp_count(text, F.lit("[#*$%&|<>]")), n_dup_lines=by_line,
                      n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")), n_calls=F.regexp_count(text, F.lit("[!?]")))
    return counted.select("row", *[F.col(name).cast("long").alias(name.split(".")[-1]) for name in (
        "by_word.n_words", "by_word.word_chars", "n_symbols", "n_dup_lines", "by_word.n_repeat_words", "by_word.n_same_words", "n_capitals", "n_calls")])


def too_short_or_repetitive() -> Column:
    """The fixed rule that comes before all learned ones."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A feature above or at most a threshold; ``bin`` is the threshold's place among the feature's thresholds."""

    feature: str
    above: bool
    bin: int
    threshold: float

    def on_bins(self) -> Column:
        place = F.col("bins")[list(FEATURES).index(self.feature)]
        return place > self.bin if self.above else place <= self.bin

    def on_features(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def every(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information gained about bad documents by narrowing a rule, weighted by the bad ones that it keeps."""
    from math import log2

    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def best_condition(cells: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The threshold condition with the most gain, from one table of counts per feature and bin."""
    counts: dict[int, dict[int, tuple[int, int]]] = {}
    for feature, place, bad, good in cells.select(F.posexplode("bins").alias("feature", "bin"), "bad", "good").groupBy(
            "feature", "bin").agg(F.sum("bad"), F.sum("good")).collect():
        counts.setdefault(feature, {})[place] = (bad, good)
    best, most = None, 0.0
    for feature, name in enumerate(FEATURES):
        bins = counts.get(feature, {})
        all_bad, all_good = (sum(n[i] for n in bins.values()) for i in (0, 1))
        bad = good = 0
        for place, threshold in enumerate(thresholds[name]):
            bad, good = bad + bins.get(place, (0, 0))[0], good + bins.get(place, (0, 0))[1]
            for above, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                if b >= MIN_COVERED and (value := gain(b, g, all_bad, all_good)) > most + 1e-9:
                    best, most = Condition(name, above, place, threshold), value
    return best


def learn_rules(measured: DataFrame, labels: DataFrame, min_precision: float = MIN_PRECISION) -> list[list[Condition]]:
    """Learn an ordered list of rules for low quality by sequential covering.

    ``measured`` has ``id`` and the counts, ``labels`` has ``id`` and ``low`` (boolean).  All
    labelled documents are reduced to counts per combination of feature bins, two thirds
    of them to grow rules and a third to prune them.  A rule grows by the condition with
    the most gain, loses the last conditions that do not help on the pruning part, and
    is kept if at least ``min_precision`` of what it meets there is of low quality.  Documents
    it meets are set aside before the next rule.  Without labels of both kinds there are
    no rules.  Only counts per bin come to the driver, never documents.
    """
    labelled = settled(measured.join(labels.where("id IS NOT NULL AND low IS NOT NULL"), "id").where(~too_short_or_repetitive())
                       .select("id", "low", *[feature(name).alias(name) for name in FEATURES]))
    # With the greatest values too, so that a rule can begin where good documents end.
    quantiles = [i / THRESHOLDS for i in range(THRESHOLDS + 1)]
    found = labelled.groupBy("low").agg(*[F.percentile_approx(name, quantiles, 10_000).alias(name) for name in FEATURES]).collect()
    if len(found) < 2:
        return []
    thresholds = {name: sorted({value for row in found for value in row[name]}) for name in FEATURES}

    def bin_of(name: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, thresholds[name])), lambda threshold: F.col(name) > threshold))

    bins = F.array(*map(bin_of, FEATURES))
    cells = settled(labelled.select(bins.alias("bins"), (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("held"), "low")
                    .groupBy("bins", "held").agg(F.count_if("low").alias("bad"), F.count_if(~F.col("low")).alias("good")))
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS and (more := best_condition(
                cells.where(~F.col("held") & every([c.on_bins() for c in rule])), thresholds)):
            rule.append(more)
        if not rule:
            break
        lengths = range(1, len(rule) + 1)
        held = cells.where("held").agg(*[F.sum(F.when(every([c.on_bins() for c in rule[:n]]), F.col(kind))).alias(f"{kind}_{n}")
                                         for n in lengths for kind in ("bad", "good")]).first()
        worth = {n: ((held[f"bad_{n}"] or 0) - (held[f"good_{n}"] or 0)) / max(1, (held[f"bad_{n}"] or 0) + (held[f"good_{n}"] or 0))
                 for n in lengths}
        best = max(lengths, key=lambda n: (worth[n], -n))
        if worth[best] < 2 * min_precision - 1:
            break
        rules.append(rule[:best])
        cells = cells.where(~every([c.on_bins() for c in rule[:best]]))
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """The number (1, 2, ...) of the first rule that a document meets, null if it meets none."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(every([condition.on_features() for condition in rule]), n).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_id: str = "doc_id",
          quality_col: str = "quality", min_precision: float = MIN_PRECISION) -> DataFrame:
    """Judge every document by fixed rules and by rules learned from quality labels (0: low, other: good).

    Returns the id, ``text_key`` (XXH64 of the text, which tells rows with one id or none
    apart), the counts, ``base_failed`` (fixed rules), ``rule`` (first learned rule
    met, or null) and ``kept``.  Documents without words fail the fixed rules.  Null
    labels and ids teach nothing.  An empty table gives an empty result.
    """
    measured = settled(measure(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")))
                       .select("row.id", F.xxhash64("row.text").alias("text_key"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_same_words", "n_capitals",
                               "n_calls"))
    known = labels.select(F.col(f"`{label_id}`").alias("id"), (F.col(f"`{quality_col}`") == 0).alias("low"))
    rules = learn_rules(measured, known, min_precision)
    return (measured.withColumn("base_failed", too_short_or_repetitive()).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).withColumnRenamed("id", id_col))
