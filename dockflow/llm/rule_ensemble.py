"""Quality classifier: a sparse ensemble of rules that runs as Spark expressions.

Every path into a boosted tree is a conjunction of limits on document
statistics. A logistic regression with an absolute-value penalty keeps the few
rules that matter, and these become one column expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm import boosting, frames, statistics


class Rule(NamedTuple):
    """Statistics in (low, high] for each (name, low, high); weight in log-odds."""

    limits: tuple[tuple[str, float, float], ...]
    weight: float


class Ensemble(NamedTuple):
    rules: list[Rule]
    bias: float


def paths(trees: boosting.Trees) -> list[dict[int, tuple[float, float]]]:
    """The distinct conjunctions that lead to the nodes below the roots."""
    found: dict[tuple, dict[int, tuple[float, float]]] = {}
    todo: list[tuple[int, dict[int, tuple[float, float]]]] = [(int(r), {}) for r in trees.roots]
    while todo:
        node, limits = todo.pop()
        if limits:
            found.setdefault(tuple(sorted(limits.items())), limits)
        if trees.left[node] == node:
            continue
        f, t = int(trees.feature[node]), float(trees.threshold[node])
        low, high = limits.get(f, (-np.inf, np.inf))
        todo.append((int(trees.left[node]), limits | {f: (low, min(high, t))}))
        todo.append((int(trees.right[node]), limits | {f: (max(low, t), high)}))
    return list(found.values())


def _holds(limits: dict[int, tuple[float, float]], x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, f] > low) & (x[:, f] <= high) for f, (low, high) in limits.items()], 0)


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic weights and bias under an absolute-value penalty, by accelerated proximal steps."""
    n, k = x.shape
    weights, ahead, momentum = np.zeros(k + 1, np.float32), np.zeros(k + 1, np.float32), 1.0
    full = np.column_stack([x, np.ones(n)]).astype(np.float32)
    vector, y = np.ones(k + 1, np.float32), y.astype(np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        vector = full.T @ (full @ vector)
        size = np.linalg.norm(vector)
        vector /= size
    rate = np.float32(4 * n / (1.1 * size))
    for _ in range(steps):
        slope = full.T @ (1 / (1 + np.exp(-full @ ahead)) - y) / n
        new = ahead - rate * slope
        new[:k] = np.sign(new[:k]) * np.maximum(np.abs(new[:k]) - rate * np.float32(penalty), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + np.float32((momentum - 1) / following) * (new - weights)
        weights, momentum = new, following
    return weights[:k], float(weights[k])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
    penalty: float = 0.0005,
) -> Ensemble:
    """Learn rules for label 1 from at most ``max_rows`` labelled documents.

    Labels of one class only, or none, give an ensemble without rules.
    """
    x, y = statistics.labelled_sample(docs, labels, id_col, text_col, label_col, max_rows)
    trees = boosting.fit(x, y, n_trees=30, depth=3)
    found = paths(trees)
    if not found:
        return Ensemble([], trees.bias)
    weights, bias = lasso(np.column_stack([_holds(c, x) for c in found]).astype(float), y, penalty)
    rules = [
        Rule(tuple((statistics.SHARES[f], *span) for f, span in sorted(limits.items())), float(w))
        for limits, w in zip(found, weights)
        if w
    ]
    return Ensemble(rules, bias)


def score_column(ensemble: Ensemble) -> Column:
    """The probability of label 1 as an expression over the statistics' columns."""
    total = F.lit(ensemble.bias)
    for rule in ensemble.rules:
        holds = F.lit(True)
        for name, low, high in rule.limits:
            if low > -np.inf:
                holds = holds & (F.col(name) > low)
            if high < np.inf:
                holds = holds & (F.col(name) <= high)
        total = total + F.when(holds, rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def classify(
    docs: DataFrame, ensemble: Ensemble, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, probability of label 1 and the class it implies; null texts count as empty."""
    known = frames.describe(docs, id_col, text_col, statistics.measure, statistics.SCHEMA)
    return known.select(id_col, score_column(ensemble).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
