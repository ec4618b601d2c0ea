"""Quality rules: fixed limits on length and repetition, then boosted trees.

The trees score document statistics and are monotone where the direction is
known: more symbols, repeated lines, repeated phrases or capitals never make a
document look better.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from dockflow.llm import boosting, frames, statistics, text

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WORSE_WITH = ("symbol_share", "dup_line_share", "repeat_share", "upper_share")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> boosting.Trees:
    """Learn the log-odds of label 1 from at most ``max_rows`` labelled documents."""
    x, y = statistics.labelled_sample(docs, labels, id_col, text_col, label_col, max_rows)
    return boosting.fit(x, y, {statistics.SHARES.index(c): -1 for c in WORSE_WITH})


def _judge(block: text.Block, trees: boosting.Trees, least: float) -> dict[str, np.ndarray]:
    found = statistics.measure(block)
    words = found["n_words"]
    failed = (words < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * words)
    score = 1 / (1 + np.exp(-boosting.score(trees, statistics.features(found))))
    return {c: found[c] for c in statistics.COUNTS} | {
        "base_failed": failed,
        "kept": ~failed & (score >= least),
        "score": score,
    }


def judge(
    docs: DataFrame,
    trees: boosting.Trees,
    id_col: str = "doc_id",
    text_col: str = "text",
    least: float = 0.5,
) -> DataFrame:
    """Statistics and verdict of every document, null and empty texts included (these fail)."""
    return frames.describe(
        docs,
        id_col,
        text_col,
        lambda block: _judge(block, trees, least),
        ", ".join(f"{c} long" for c in statistics.COUNTS)
        + ", base_failed boolean, kept boolean, score double",
    )


def keep_good(
    docs: DataFrame, trees: boosting.Trees, text_col: str = "text", least: float = 0.5
) -> DataFrame:
    """The rows of documents that pass, with all their columns."""
    return frames.keep_rows(docs, text_col, lambda block: _judge(block, trees, least)["kept"])
