"""Gradient-boosted trees for a yes/no label, kept as flat numpy node arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """All nodes of all trees. A leaf is its own child, so every walk may take the same steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float


def _bins(x: np.ndarray, n: int) -> tuple[list[np.ndarray], np.ndarray]:
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]
    return cuts, np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])


def fit(
    x: np.ndarray,
    y: np.ndarray,
    directions: dict[int, int] | None = None,
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    n_bins: int = 64,
    least_weight: float = 3.0,
    penalty: float = 1.0,
) -> Trees:
    """Fit trees to the log-odds that y is 1.

    ``directions`` maps a feature to 1 or -1 where the score may only rise or
    only fall with it: splits against that are refused, and the middle between
    two children bounds everything below them. With one class only, or no rows,
    the model is a constant.
    """
    n = len(y)
    share = (y.sum() + 1) / (n + 2)
    bias = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    if n == 0 or y.min() == y.max():
        empty = np.empty(0)
        return Trees(empty.astype(int), empty, empty.astype(int), empty.astype(int), empty, empty.astype(int), 0, bias)
    cuts, binned = _bins(x, n_bins)
    sign = np.zeros(x.shape[1], int)
    for k, v in (directions or {}).items():
        sign[k] = v
    logit = np.full(n, bias)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-logit))
        grad, curve = p - y, p * (1 - p)
        root = len(nodes)
        roots.append(root)
        low, high = [-np.inf], [np.inf]
        nodes.append([0, np.inf, root, root, -grad.sum() / (curve.sum() + penalty)])
        level, at = [root], np.zeros(n, int)  # at: the place of each row's node in level, or -1
        for _ in range(depth):
            live = np.flatnonzero(at >= 0)
            best = [(1e-6, None)] * len(level)
            for f, edge in enumerate(cuts):
                if not len(edge):
                    continue
                cell, shape = at[live] * n_bins + binned[live, f], (len(level), n_bins)
                g = np.bincount(cell, grad[live], shape[0] * n_bins).reshape(shape)
                h = np.bincount(cell, curve[live], shape[0] * n_bins).reshape(shape)
                gl, hl = g.cumsum(1)[:, : len(edge)], h.cumsum(1)[:, : len(edge)]
                gt, ht = g.sum(1)[:, None], h.sum(1)[:, None]
                gr, hr = gt - gl, ht - hl
                lo, hi = np.array(low)[:, None], np.array(high)[:, None]
                wl = np.clip(-gl / (hl + penalty), lo, hi)
                wr = np.clip(-gr / (hr + penalty), lo, hi)
                gain = gl**2 / (hl + penalty) + gr**2 / (hr + penalty) - gt**2 / (ht + penalty)
                gain[(hl < least_weight) | (hr < least_weight) | (sign[f] * (wr - wl) < 0)] = 0
                for k, c in enumerate(gain.argmax(1)):
                    if gain[k, c] > best[k][0]:
                        best[k] = (gain[k, c], (f, c, wl[k, c], wr[k, c]))
            below, lows, highs, to = [], [], [], np.full(n, -1)
            for k, (_, split) in enumerate(best):
                if split is None:
                    continue
                f, c, wl, wr = split
                left, mid = len(nodes), (wl + wr) / 2
                nodes[level[k]][:4] = [f, cuts[f][c], left, left + 1]
                nodes.append([0, np.inf, left, left, wl])
                nodes.append([0, np.inf, left + 1, left + 1, wr])
                rows = live[at[live] == k]
                to[rows] = len(below) + (binned[rows, f] > c)
                below += [left, left + 1]
                lows += [low[k] if sign[f] >= 0 else mid, mid if sign[f] > 0 else low[k]]
                highs += [mid if sign[f] > 0 else high[k], high[k] if sign[f] >= 0 else mid]
            if not below:
                break
            level, low, high, at = below, lows, highs, to
        for node in nodes[root:]:
            node[4] *= rate
        logit += _walk(np.array(nodes), np.array([root]), depth, x)
    table = np.array(nodes)
    index = table[:, [0, 2, 3]].astype(int)
    return Trees(
        index[:, 0], table[:, 1], index[:, 1], index[:, 2], table[:, 4], np.array(roots), depth, bias
    )


def _walk(table: np.ndarray, roots: np.ndarray, depth: int, x: np.ndarray) -> np.ndarray:
    index = table[:, [0, 2, 3]].astype(int)
    return score(
        Trees(index[:, 0], table[:, 1], index[:, 1], index[:, 2], table[:, 4], roots, depth, 0.0), x
    )


def score(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Log-odds of each row: all rows step down all trees at once."""
    at = np.tile(trees.roots, (len(x), 1))
    rows = np.arange(len(x))[:, None]
    for _ in range(trees.depth if len(trees.roots) else 0):
        low = x[rows, trees.feature[at]] <= trees.threshold[at]
        at = np.where(low, trees.left[at], trees.right[at])
    return trees.bias + (trees.value[at].sum(1) if len(trees.roots) else 0)
