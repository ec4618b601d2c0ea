"""Counts and shares that describe a document's text, whatever its language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames, text

_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))
_UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
_LOWER = (_BYTE >= 0x61) & (_BYTE <= 0x7A)
_DIGIT = (_BYTE >= 0x30) & (_BYTE <= 0x39)
_PUNCTUATION = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~(_UPPER | _LOWER | _DIGIT)
_CHARACTER = ((_BYTE & 0xC0) != 0x80) & ~text.WHITE_SPACE  # bytes that begin a code point of a word
_CLASSES = np.column_stack([_CHARACTER, _SYMBOL, _UPPER, _LOWER, _DIGIT, _PUNCTUATION]).astype(int)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [
    "log_words",
    "mean_word_chars",
    "symbol_share",
    "dup_line_share",
    "repeat_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "words_per_line",
    "distinct_share",
]
SCHEMA = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their text, and all but one of each such group."""
    own = text.mix(keys + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[:-1]] = same
    return twice | later, later


def measure(block: text.Block) -> dict[str, np.ndarray]:
    """COUNTS and SHARES of every text in a block.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text, ``n_repeat_words`` the words inside three-word windows that the text
    holds twice or more. An empty text has zeros throughout.
    """
    word_owner = block.owner(block.first)
    windows, at = text.shingles(block.hash, block.first, 3)
    twice, _ = _repeated(windows, word_owner[at])
    covered = np.zeros(len(block.hash) + 2, bool)
    for k in range(3):
        covered[at[twice] + k] = True
    start, end, first = block.lines()
    filled = np.searchsorted(block.start, end) > np.searchsorted(block.start, start)
    _, later = _repeated(block.spans(start, end), block.owner(first))
    _, seen = _repeated(block.hash, word_owner)

    cell = np.repeat(np.arange(len(block)) * 256, np.diff(block.bounds)) + block.data
    bytes_found = np.bincount(cell, minlength=256 * len(block)).reshape(-1, 256)
    chars, symbols, upper, lower, digits, punctuation = (bytes_found @ _CLASSES).T

    words = np.diff(block.first)
    dup_lines = block.count(later & filled, first)
    repeated = block.count(covered[: len(block.hash)], block.first)
    lines = block.count(filled, first)
    per_word, per_char, per_line = (np.maximum(x, 1) for x in (words, chars, lines))
    return {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "log_words": np.log1p(words),
        "mean_word_chars": chars / per_word,
        "symbol_share": symbols / per_char,
        "dup_line_share": dup_lines / per_line,
        "repeat_share": repeated / per_word,
        "upper_share": upper / np.maximum(upper + lower, 1),
        "digit_share": digits / per_char,
        "punctuation_share": punctuation / per_char,
        "words_per_line": words / per_line,
        "distinct_share": 1 - block.count(seen, block.first) / per_word,
    }


def features(measured: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([measured[c] for c in SHARES]).astype(float)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` labelled documents, to fit a model on.

    The rows are those with the smallest hashed ids, so the sample is the same
    in every run and doesn't follow the order of the table. Rows without an id
    or a label are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
        .dropDuplicates(["_id"])
    )
    # At most max_rows pairs of numbers are broadcast.
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), "_id"
    )
    known = known.select(F.struct("_id", "_label").alias("_key"), "_text")
    rows = (
        frames.describe(known, "_key", "_text", measure, SCHEMA)
        .dropDuplicates(["_key"])
        .select("_key._id", "_key._label", *SHARES)
        .toPandas()
        .sort_values("_id")
    )
    return rows[SHARES].to_numpy(float), rows["_label"].to_numpy(float)
