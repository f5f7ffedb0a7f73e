"""Links and groups of embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pricewell.llm import near_vectors
from pricewell.llm.near_vectors import near_vector_groups
from pricewell.llm.vector_graph import VectorGraph

SCHEMA = "vec_id long, embedding array<double>, node string, row int"


def brute(ids: np.ndarray, vectors: np.ndarray, least: float) -> dict[int, tuple[int, int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= least
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group
        group = np.where(linked, group, ids.max()).min(axis=1)
    return {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}


@pytest.mark.parametrize("least", [0.95, 0.8])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, least):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 150)
    random = np.random.default_rng(5)
    alone, centres = random.normal(size=(400, 16)), random.normal(size=(6, 16))
    # groups of copies of different spread: some link throughout, some only in part or in chains
    near = [c * random.uniform(0.1, 9) + np.linalg.norm(c) * s * random.normal(size=(n, 16)) / 4
            for c, s, n in zip(centres, (0, 0.01, 0.15, 0.25, 0.35, 0.5), (40, 300, 300, 120, 120, 60))]
    vectors = np.vstack([alone, *near, 1e100 * alone[:20]])
    ids = random.permutation(len(vectors)) * 3
    rows = [(int(i), v.tolist(), "x", 0) for i, v in zip(ids, vectors)]
    bad = [None, [], [0.0] * 16, [1.0], [None] + [1.0] * 15, [float("inf")] * 16, [float("nan")] * 16]
    rows += [(10_000 + i, v, "y", 1) for i, v in enumerate(bad)] + [(None, vectors[0].tolist(), "z", 2)]
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), least).collect()
    assert len(found) == len(rows)
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in found)
    true = brute(ids, vectors, least) | {10_000 + i: (0, 10_000 + i) for i in range(len(bad))} | {None: (0, None)}
    wrong = [r for r in found if (r.n_links, r.component_id) != true[r.vec_id]]
    assert all(r.n_links <= true[r.vec_id][0] for r in found)
    assert len(wrong) <= len(rows) // 100


def test_repeated_rows_link_with_each_other(spark):
    rows = [(5, [1.0, 2.0], "", 0), (5, [1.0, 2.0], "", 0), (3, [2.0, 4.0], "", 0), (1, [-1.0, 2.0], "", 0)]
    found = sorted(tuple(r) for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 0, 1, True), (3, 2, 3, True), (5, 2, 3, False), (5, 2, 3, False)]


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_beam_finds_the_nearest_nodes():
    random = np.random.default_rng(6)
    vectors = random.normal(size=(3000, 12)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph = VectorGraph(3000, 12)
    for at in range(0, 3000, 500):
        graph.add(vectors[at:at + 500])
    true = np.argsort(-(vectors[:300] @ vectors.T), axis=1)[:, :10]
    found, cosines = graph.search(vectors[:300], 64)
    assert (np.diff(cosines, axis=1) <= 0).all()
    assert np.mean([len(set(a) & set(b[:10])) for a, b in zip(true, found)]) > 9.5
