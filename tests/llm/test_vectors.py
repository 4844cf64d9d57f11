"""Links between vectors against all comparisons."""

import numpy as np

from meridian.llm.vectors import collisions_needed, near_vectors


def test_links_equal_all_comparisons_within_a_label(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((120, 16))
    near = base[:80] + draw.standard_normal((80, 16)) * 0.17
    values = np.concatenate([base, near, base[:10], np.repeat(base[:1], 30, axis=0)])
    labels = [i % 3 for i in range(120)] + [i % 3 for i in range(80)] + [i % 3 for i in range(10)] + [0] * 30
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(values, labels))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [1.0, None], 0), (904, base[0].tolist(), None),
           (None, base[0].tolist(), 0), (905, [], 0), (906, [float("inf")] * 16, 0), (907, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None])
    np.fill_diagonal(linked, False)
    low = np.arange(len(values))
    for _ in range(20):
        low = np.minimum(low, np.where(linked, low[None], len(values)).min(axis=1))
    assert linked.any() and not linked.all()
    for block_rows in (2048, 30):
        got = {r["vec_id"]: r for r in near_vectors(frame, block_rows=block_rows).collect()}
        assert [got[i]["n_links"] for i in range(len(values))] == linked.sum(axis=1).tolist()
        assert [got[i]["component_id"] for i in range(len(values))] == low.tolist()
        assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(900, 908))
        assert got[None]["component_id"] is None and not got[None]["kept"]
    assert near_vectors(frame.where("false")).count() == 0


def test_needed_collisions_keep_recall():
    assert 0 < collisions_needed(32, 1.5, 1e-7) < collisions_needed(32, 1.5, 1e-3) < 32
