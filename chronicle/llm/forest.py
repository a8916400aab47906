"""A small random forest for two classes, fitted in memory on a bounded set of examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class _Tree:
    """Nodes in arrays: feature -1 marks a leaf, whose value is the share of positive examples."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray  # the left one; the right one follows it
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        while (inner := self.feature[node] >= 0).any():
            rows = np.flatnonzero(inner)
            at = node[rows]
            node[rows] = self.child[at] + (x[rows, self.feature[at]] > self.threshold[at])
        return self.value[node]


def _best_split(x: np.ndarray, y: np.ndarray, features: np.ndarray, least: int) -> tuple[float, int, float]:
    """Impurity after the best split, its feature and threshold; feature -1 if no split leaves enough on both sides."""
    best = (np.inf, -1, 0.0)
    n = len(y)
    for f in features:
        order = np.argsort(x[:, f], kind="stable")
        values, positive = x[order, f], np.cumsum(y[order])
        left = np.arange(1, n)
        cuts = np.flatnonzero((values[1:] > values[:-1]) & (left >= least) & (n - left >= least))
        if not len(cuts):
            continue
        size, hits = left[cuts], positive[cuts]
        rest, others = n - size, positive[-1] - hits
        impurity = hits * (size - hits) / size + others * (rest - others) / rest
        k = int(impurity.argmin())
        if impurity[k] < best[0]:
            best = (float(impurity[k]), int(f), float((values[cuts[k]] + values[cuts[k] + 1]) / 2))
    return best


class RandomForest:
    """Trees on bootstrap samples, each split choosing among a random part of the features."""

    def __init__(self, trees: int = 40, depth: int = 9, least: int = 3, seed: int = 7) -> None:
        self._settings, self._trees = (trees, depth, least, seed), []

    def fit(self, x: np.ndarray, y: np.ndarray) -> RandomForest:
        trees, depth, least, seed = self._settings
        rng = np.random.default_rng(seed)
        tried = max(1, int(np.ceil(np.sqrt(x.shape[1]))))
        for _ in range(trees):
            rows = rng.integers(0, len(y), len(y))
            nodes, todo = [[-1, 0.0, 0, 0.0]], [(0, rows, 0)]
            while todo:
                node, own, level = todo.pop()
                nodes[node][3] = float(y[own].mean())
                if level == depth or nodes[node][3] in (0.0, 1.0):
                    continue
                _, feature, threshold = _best_split(x[own], y[own], rng.permutation(x.shape[1])[:tried], least)
                if feature < 0:
                    continue
                nodes[node][:3] = feature, threshold, len(nodes)
                right = x[own, feature] > threshold
                todo += [(len(nodes), own[~right], level + 1), (len(nodes) + 1, own[right], level + 1)]
                nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
            feature, threshold, child, value = zip(*nodes)
            self._trees.append(_Tree(np.array(feature), np.array(threshold), np.array(child), np.array(value)))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean share of positive examples in the leaves that each row reaches."""
        return np.mean([tree.predict(x) for tree in self._trees], axis=0) if len(x) else np.zeros(0)
