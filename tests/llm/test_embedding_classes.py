"""Classes of near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from chronicle.llm import embedding_classes
from chronicle.llm.embedding_classes import CapFilters


def all_pairs(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id of each vector."""
    ids, matrix, labels = [r[0] for r in rows], np.array([r[1] for r in rows], dtype=np.float64), np.array([r[2] for r in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = (matrix @ matrix.T >= least) & (labels[:, None] == labels)
    lowest = np.array(ids)
    for _ in rows:
        lowest = np.where(linked, lowest, max(ids)).min(axis=1)
    return {i: (int(n) - 1, int(low)) for i, n, low in zip(ids, linked.sum(axis=1), lowest)}


@pytest.mark.parametrize("tile_rows", [2048, 7])
def test_classes_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_classes, "TILE_ROWS", tile_rows)
    gen = np.random.default_rng(tile_rows)
    centres = gen.normal(size=(25, 24))
    # One family of near copies holds a third of all vectors; noise puts its pairs on both sides of the bound.
    family = np.append(gen.integers(0, 25, 200), np.zeros(100, dtype=int))
    matrix = (centres[family] + gen.normal(size=(300, 24)) * gen.choice([0.02, 0.1, 0.14], (300, 1))) * gen.choice([1, 50], (300, 1))
    matrix[40:60] = matrix[0]  # exact copies
    rows = [(i, [float(x) for x in v], int(gen.integers(0, 2))) for i, v in enumerate(matrix, 5)]
    nothing = [(900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [float("nan")] * 24, 1), (904, [None] * 24, 1), (905, rows[0][1], None), (906, [1.0, 2.0], 1)]
    repeated = [rows[3], (None, rows[0][1], 1)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows + nothing + repeated], "vec_id long, embedding array<double>, label int, node int, key int")
    found = embedding_classes.embedding_classes(df.repartition(3)).collect()
    assert len(found) == len(rows) + len(nothing) + len(repeated)
    want = all_pairs(rows, 0.98) | {r[0]: (0, r[0]) for r in nothing}
    wrong = [r for r in found if r.vec_id is not None and (r.n_links, r.component_id) != want[r.vec_id]]
    assert len(wrong) <= 2  # a link at the very bound may be missed once in a thousand times
    assert all(r.kept == (r.vec_id in (None, r.component_id)) for r in found)
    assert embedding_classes.embedding_classes(df.limit(0)).count() == 0


@pytest.mark.parametrize("dimension", [1, 3, 8, 64, 300])
def test_similar_vectors_share_a_filter(dimension):
    gen = np.random.default_rng(dimension)
    one = gen.normal(size=(500, dimension))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = gen.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * aside / length if dimension > 1 else one
    filters = CapFilters(dimension, 128)
    passed = [set(zip(*(part.tolist() for part in filters.of(vectors)))) for vectors in (one, other)]
    assert len({owner for owner, _ in passed[0] & passed[1]}) >= 0.98 * len(one)
