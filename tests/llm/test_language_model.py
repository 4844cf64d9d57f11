"""Scores of the backoff model against a plain one that keeps all n-grams in dictionaries."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meridian.llm.frames import run_folder
from meridian.llm.language_model import DISCOUNTED, good_turing, score_texts


class PlainModel:
    """Katz backoff as the textbook has it, one n-gram at a time."""

    def __init__(self, texts, order):
        self.order, self.counts, self.followed = order, [Counter() for _ in range(order + 1)], Counter()
        for text in texts:
            for gram in self.grams(text):
                for size in range(1, order + 1):
                    self.counts[size][gram[-size:]] += 1
                    self.followed[gram[-size:-1]] += 1
        self.shares = [None, *[good_turing(Counter(c.values())) for c in self.counts[1:]]]
        self.tokens, self.after = self.followed[()], {}
        for counts in self.counts[1:]:
            for gram in counts:
                self.after.setdefault(gram[:-1], []).append(gram[-1])

    def grams(self, text):
        words = ["<s>"] * (self.order - 1) + (text or "").lower().split() + ["</s>"]
        return [tuple(words[i - self.order + 1:i + 1]) for i in range(self.order - 1, len(words))]

    def kept(self, gram):
        n = self.counts[len(gram)][gram]
        return n * self.shares[len(gram)][n] if n <= DISCOUNTED else n - 0.5

    def left(self, before):
        return 1 - sum(self.kept((*before, w)) for w in self.after[before]) / self.followed[before]

    def chance(self, gram):
        before = gram[:-1]
        if self.counts[len(gram)][gram]:
            return self.kept(gram) / self.followed[before]
        if not before:
            return self.left(()) if self.tokens else 1.0
        if not self.followed[before]:
            return self.chance(gram[1:])
        return self.left(before) / (1 - sum(self.chance((*before[1:], w)) for w in self.after[before])) * self.chance(gram[1:])


def _texts():
    dice = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["\u00dcber", "THE", "the"]
    made = [" ".join(dice.choices(words, [1 / (i + 1) for i in range(len(words))], k=dice.randrange(60))) for _ in range(60)]
    return [*made, None, "", " \n\t ", "never seen before", "same " * 500, *made[:5]]


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("sizes", [{}, {"block_words": 50, "part_grams": 100}])
def test_scores_equal_those_of_a_plain_model(spark, order, sizes):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, row int").repartition(3)
    held_out = {i for i in range(len(texts)) if i % 4 == 3}
    got = {r["doc_id"]: r for r in score_texts(docs, run_folder(spark, "model"), F.col("doc_id") % 4 == 3, order=order, **sizes).collect()}
    model = PlainModel([t for i, t in enumerate(texts) if i not in held_out], order)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        grams, r = model.grams(text), got[i]
        n = [model.counts[1][g[-1:]] for g in grams]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i in held_out, len(grams), sum(c > 0 for c in n), model.tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((c + 1) / (model.tokens + len(model.counts[1]) + 1)) for c in n))
        assert r["score"] == pytest.approx(sum(math.log10(model.chance(g)) for g in grams))
    for before in model.after:
        words = [w for (w,) in model.counts[1]]
        assert sum(model.chance((*before, w)) for w in words) + model.chance((*before, "unknown")) == pytest.approx(1)


def test_every_document_has_its_own_score(spark):
    texts = [(1, "a b a c"), (1, "a b"), (None, "a b"), (None, "c"), (None, "c"), (None, None), (None, ""), (2, "a b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = score_texts(docs, run_folder(spark, "model"), F.lit(False)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == [(0, 1), (0, 1), (0, 2), (0, 2), (0, 3), (1, 3), (1, 5), (2, 3)]
    assert len({round(r["score"], 9) for r in got if r["n_tokens"] == 3}) == 1
    untrained = score_texts(docs, run_folder(spark, "model"), F.lit(True)).collect()
    assert len(untrained) == len(texts) and {(r["n_known"], r["train_tokens"], r["score"]) for r in untrained} == {(0, 0, 0.0)}
    assert score_texts(docs.where("false"), run_folder(spark, "model"), F.lit(False)).count() == 0
