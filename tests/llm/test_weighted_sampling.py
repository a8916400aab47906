"""Weighted sampling of shingles agrees as often as the weighted similarity says, for short and for long texts."""

from __future__ import annotations

import numpy as np
import pytest

from chronicle.llm.near_duplicates import draws


@pytest.mark.parametrize("shingles", [200, 200_000])
def test_draws_agree_as_often_as_texts_are_similar(shingles):
    gen = np.random.default_rng(shingles)
    agreed, similarity = [], []
    for _ in range(20 if shingles < 1000 else 4):
        one = gen.integers(0, 2**44, shingles, dtype=np.uint64)
        other = np.where(gen.random(shingles) < 0.1, gen.integers(0, 2**44, shingles, dtype=np.uint64), one)
        weights, other_weights = 2.0 ** gen.integers(0, 4, shingles), 2.0 ** gen.integers(0, 4, shingles)
        low = np.minimum(weights, other_weights)[one == other].sum()
        similarity.append(low / (weights.sum() + other_weights.sum() - low))
        start = np.zeros(1, dtype=np.int64)
        for (i, t), (j, u) in zip(draws(one, np.log(weights), start, 150), draws(other, np.log(other_weights), start, 150)):
            agreed.append(one[i[0]] == other[j[0]] and t[0] == u[0])
    assert abs(np.mean(agreed) - np.mean(similarity)) < 4 * np.sqrt(0.25 / len(agreed))
