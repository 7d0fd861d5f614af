"""Linked embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ratecast.llm.vector_links import linked_vectors, passes_needed

SCHEMA = "vec_id long, embedding array<float>, label int, node string, kept string"


def brute_force(rows, least):
    """vec_id to (links, component) for rows of (vec_id, vector, label) with usable vectors."""
    n = len(rows)
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= least) & (labels[:, None] == labels[None, :])
    ids = np.array([r[0] for r in rows])
    component = ids.copy()
    for _ in range(n):
        now = np.where(linked, component[None, :], ids.max() + 1).min(axis=1)
        if (now == component).all():
            break
        component = now
    return {int(i): (int(k) - 1, int(c)) for i, k, c in zip(ids, linked.sum(axis=1), component)}


def made_up_rows(groups, each, spread, seed=3, dims=24):
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(groups):
        centre = rng.standard_normal(dims)
        for _ in range(each(group)):
            rows.append((centre + spread * rng.standard_normal(dims), group % 3))
    order = rng.permutation(len(rows))
    return [(int(n), [float(v) for v in rows[k][0]], rows[k][1]) for n, k in enumerate(order)]


@pytest.mark.parametrize("spread", [0.02, 0.11])
def test_links_equal_a_comparison_of_all_pairs(spark, spread):
    """Small groups, one far larger than a part, and many vectors alone."""
    rows = made_up_rows(900, lambda g: 1300 if g == 0 else g % 4 + 1, spread)
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(frame).collect()}
    expected = brute_force(rows, 0.98)
    assert len(found) == len(expected)
    assert all(found[k][0] <= expected[k][0] for k in found)
    wanted = sum(links for links, _ in expected.values())
    assert sum(links for links, _ in found.values()) >= 0.99 * wanted > 0
    assert sum(found[k] == expected[k] for k in found) >= 0.99 * len(found)


def test_odd_vectors(spark):
    one, turned = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, one, 1), (2, [2.0, 0.0, 0.0], 1), (2, one, 1), (3, one, 2), (4, turned, 1), (5, one, None), (6, one, None),
        (7, None, 1), (8, [0.0, 0.0, 0.0], 1), (9, [0.0, 0.0, 0.0], 1), (10, [1.0, nan, 0.0], 1), (11, [1.0, None, 0.0], 1),
        (12, [inf, 0.0, 0.0], 1), (13, [], 1), (14, [1.0, 0.0], 1), (None, one, 2), (None, turned, 3), (15, [3e38, 0.0, 0.0], 1),
    ]
    found = linked_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()
    got = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in found)
    alone = [(n, 0, n, True) for n in (4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14)]
    assert got == sorted([
        (0, 0, 0, False), (0, 1, 3, False), (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (3, 1, 3, True), (15, 3, 1, False), *alone
    ])
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_vectors_need_more_passes():
    assert passes_needed(0, 0.98, 0.99) == passes_needed(200, 0.98, 0.99) == 1
    assert 3 < passes_needed(50_000, 0.98, 0.99) < passes_needed(100_000_000, 0.98, 0.99) < 30
