"""Mined negatives against all comparisons."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import hard_negatives
from meridian.llm.hard_negatives import MultiIndex, cells_by_bound, mine_hard_negatives


def all_compared(rows, scale=256):
    """The same negatives from the scores of all pairs."""
    values = np.floor(scale * np.array([v for _, v, _ in rows]))
    scores, out = values @ values.T, []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % 10:
            continue
        def ranked(fit):
            return sorted([(-int(scores[a, i]), other) for i, (other, _, own) in enumerate(rows) if fit(i, own) and other != anchor])
        for positive, positive_id in ranked(lambda i, own: own == label)[:5]:
            fitting = ranked(lambda i, own: own != label and -30 * positive <= 100 * scores[a, i] <= -90 * positive)
            out += [(anchor, positive_id, rank, other, -positive, -score) for rank, (score, other) in enumerate(fitting[:10], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 6))
    values = centres[draw.integers(0, 12, 900)] + 0.2 * draw.standard_normal((900, 6))
    values[500:800] = values[7]  # a third are copies
    values[20] *= -1000
    return [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(values)]


@pytest.mark.parametrize("block_rows", [2048, 20])
def test_negatives_equal_all_comparisons(spark, vectors, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 40)
    odd = [(None, [1.0] * 6, 1), (1000, None, 1), (1010, [], 1), (1020, [float("nan")] * 6, 1), (1030, [1.0, None], 1), (1040, [1.0] * 6, None)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in vectors + odd], "vec_id long, embedding array<double>, label int, id string, rank int")
    got = sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect())
    assert got == all_compared(vectors) and len(got) > 1000
    if block_rows == 2048:
        assert mine_hard_negatives(frame, F.lit(False)).count() == mine_hard_negatives(frame.where("false"), F.lit(True)).count() == 0


def test_repeated_ids_and_short_vectors(spark):
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (2, [0.25, 0.25], 2)]
    got = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label long"), F.col("vec_id") == 0, scale=100)
    assert sorted(tuple(r) for r in got.collect()) == sorted([(0, 1, 1, 2, 10000, 5000), (0, 1, 2, 2, 10000, 5000)] * 2)


def test_cells_are_visited_by_their_bounds_and_certified():
    left, right = np.array([3.0, 9.0, 1.0]), np.array([0.0, 5.0])
    visited = list(cells_by_bound(left, right))
    assert [bound for bound, _, _ in visited] == sorted((a + b for a in left for b in right), reverse=True)
    assert {(i, j) for _, i, j in visited} == {(i, j) for i in range(3) for j in range(2)}
    centres = np.array([[10.0], [0.0]])
    index = MultiIndex(None, (centres, centres), (np.ones(2), np.ones(2)), {0: 5, 1: 5, 3: 5})
    assert list(index.cells_to_visit(np.array([1.0, 1.0]), [(15, 99)], None)) == [0]
    assert list(index.cells_to_visit(np.array([1.0, 1.0]), [(5, 15)], None)) == [1]
    assert list(index.cells_to_visit(np.array([1.0, 1.0]), [(-99, 99)], 6)) == [0, 1]
