"""Piece encoding, periodic runs and whitening against plain versions; all texts are made up."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from dockflow.llm import periodic_runs, pieces, whitening


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    signs = ["a", "e", "th", "in", " ", "  ", "\n", "\t", "é", "ß", "日", "本", "\U0001f600", "▁", "0", "<s>", ".", "\0", "Ω"]
    made = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    odd = [None, "", " ", " " * 100, "a", "a" * 5000, "</s> <unk> <0x0A>", "é ​﻿", "�"]
    return odd + made + ["the inner thing " * 2000] + made[:3]


def test_pieces_equal_the_library(spark, texts, model):
    rows = [(k // 2, t, "x", b"y") for k, t in enumerate(texts)]  # every id twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, id binary")
    found = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    library = SentencePieceProcessor(model_file=model)
    expected = []
    for (key, *_), text in zip(rows, texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((key, np.array(ids, "<u4").tobytes(), library.decode(ids)))
    assert sorted((r.doc_id, bytes(r.ids), r.text) for r in found) == sorted(expected)


def test_no_texts_to_encode(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    found = pieces.decode_ids(pieces.encode_texts(empty, model), model)
    assert found.columns == ["doc_id", "ids", "text"] and found.count() == 0


def runs_by_trying(words):
    """Every maximal stretch for every period, unless a smaller period fits it."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        end = period
        while end < len(words):
            start = end - period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            part = words[start:end]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if len(part) >= max(6, 4 * period) and not smaller:
                runs.append((start, len(part), period))
            end += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeating_texts():
    rng = random.Random(9)
    for _ in range(400):
        words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            first, period = rng.randint(0, len(words)), rng.randint(1, 15)
            for k in range(first + period, min(len(words), first + 60)):
                words[k] = words[k - period]
        yield words


def test_runs_equal_a_plain_search(spark):
    texts = list(repeating_texts())
    joined = [" \n".join(words) for words in texts] + [None, "", " \t "]
    docs = spark.createDataFrame([(7, t, "x") for t in joined], "doc_id long, text string, runs string")
    expected = []
    for words in [*texts, [], [], []]:
        runs = runs_by_trying(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = periodic_runs.collapse_runs(docs).collect()
    assert sorted(([tuple(run) for run in r.runs], r.text) for r in found) == sorted(expected)
    assert sum(len(runs) for runs, _ in expected) > 150


def test_runs_of_very_long_texts():
    runs, text = periodic_runs.collapse("word " * 300_000 + "a b c " * 100_000)
    assert runs == [(0, 300_000, 1), (300_000, 300_000, 3)] and text == "word a b c"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 64).astype(int) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 200, 0), x[5:9]])  # copies count once in the fit
    rows = [(k % 400, v.tolist(), 1) for k, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1, None, 2, 3, 4], 1), (902, [], 1), (903, [1, 2], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, index int")
    found = whitening.whiten(vectors, components=4).toPandas()
    assert len(found) == 4 * len(x)

    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    variance, directions = np.linalg.eigh(np.cov((fit - mean).T, bias=True))
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for component, part in found.groupby("component"):
        expected = (x - mean) @ directions[:, -component] / np.sqrt(variance[-component])
        np.testing.assert_allclose(sorted(part["whitened"].abs()), sorted(np.abs(expected)), atol=1e-7)
        np.testing.assert_allclose(part["explained"], variance[-component] / variance.sum(), rtol=1e-9)
    exact = ((n * x - fit.sum(0)) ** 2).sum(1)
    assert sorted(found.loc[found["component"] == 1, "deviation"]) == sorted(exact)


@pytest.mark.parametrize("values", [[], [None], [[3, 4]] * 5])
def test_whitening_without_variance(spark, values):
    rows = spark.createDataFrame([(1, v) for v in values], "vec_id long, embedding array<long>")
    assert whitening.whiten(rows).collect() == []
