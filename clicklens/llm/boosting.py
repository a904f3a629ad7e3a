"""Gradient-boosted regression trees for yes/no questions over few features."""

from __future__ import annotations

import numpy as np

#: (feature, bound, value or subtree at or below it, value or subtree above).
Tree = tuple | float


def grow(x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, depth: int) -> Tree:
    """The tree of at most `depth` questions that lowers the log loss most."""
    leaf = float(-gradient.sum() / (curvature.sum() + 1.0))
    if depth == 0 or len(x) < 4:
        return leaf
    best, whole = (1e-6, 0, 0.0), gradient.sum() ** 2 / (curvature.sum() + 1.0)
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        values, g, h = x[order, feature], np.cumsum(gradient[order]), np.cumsum(curvature[order])
        gain = g**2 / (h + 1.0) + (g[-1] - g) ** 2 / (h[-1] - h + 1.0) - whole
        gain[:-1][values[1:] == values[:-1]] = 0
        gain[-1] = 0
        if gain.max() > best[0]:
            at = int(gain.argmax())
            best = float(gain[at]), feature, float(values[at] + values[at + 1]) / 2
    if best[0] <= 1e-6:
        return leaf
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], *(grow(x[s], gradient[s], curvature[s], depth - 1) for s in (low, ~low))


def answer(tree: Tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    return np.where(x[:, tree[0]] <= tree[1], answer(tree[2], x), answer(tree[3], x))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> list[Tree]:
    total, trees = np.zeros(len(y)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        trees.append(grow(x, chance - y, chance * (1 - chance), depth))
        total += rate * answer(trees[-1], x)
    return trees


def probability(trees: list[Tree], x: np.ndarray, rate: float = 0.3) -> np.ndarray:
    return 1 / (1 + np.exp(-rate * sum((answer(t, x) for t in trees), np.zeros(len(x)))))
