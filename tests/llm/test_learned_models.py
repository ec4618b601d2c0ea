"""Learned models against plain versions of what they compute. All texts are made up."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockflow.llm import frames, language_id, rule_ensemble, statistics
from dockflow.llm.rule_ensemble import Ensemble, Rule


def _words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Plain texts with label 1, texts full of signs or repeats with label 0, and odd ones."""
    rng, rows = random.Random(5), []
    for k in range(240):
        text = _words(rng, "aeilnorst", rng.randint(20, 120))
        if k % 3 == 1:
            text = text.replace("a", "$").replace("e", "|")
        elif k % 3 == 2:
            text = "\n".join([text[:60]] * 9)
        rows.append((k, text, int(k % 3 == 0)))
    rows += [(240, None, 0), (241, "", 0), (242, " \n ", 0), (243, "é" * 5000, 0), (0, rows[0][1], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def _plain_score(ensemble, row):
    total = ensemble.bias
    for limits, weight in ensemble.rules:
        if all(low < row[name] <= high for name, low, high in limits):
            total += weight
    return 1 / (1 + math.exp(-total))


def test_rule_expression_scores_each_document_by_the_rules_it_meets(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality").distinct()
    learned = rule_ensemble.fit(docs, labels)
    assert learned.rules
    name = learned.rules[0].limits[0][0]
    edge = frames.describe(docs, "doc_id", "text", statistics.measure, statistics.SCHEMA)
    value = edge.agg(F.percentile_approx(name, 0.5)).first()[0]
    # A value on a limit belongs below it.
    at_limit = Ensemble([Rule(((name, -math.inf, value),), 1.0), Rule(((name, value, math.inf),), -2.0)], 0.5)
    for ensemble in (learned, at_limit, Ensemble([], -0.25)):
        want = sorted((r.doc_id, _plain_score(ensemble, r)) for r in edge.collect())
        got = sorted((r.doc_id, r.score) for r in rule_ensemble.classify(docs, ensemble).collect())
        assert [k for k, _ in got] == [k for k, _ in want]
        assert [s for _, s in got] == pytest.approx([s for _, s in want], abs=1e-9)


def _grams(text):
    data = bytes(
        b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
        for b in "".join(c.lower() if c.isascii() else c for c in text).encode()
    )
    found = (data[k : k + 4] for k in range(len(data) - 3))
    return [g for g in found if g[1] != 0x20 and g[2] != 0x20]


def test_language_filter_decides_like_exact_sets_of_ngrams(spark):
    rng = random.Random(11)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnéü", "dd": "абвгд"}
    train = [(_words(rng, chars, 150), name) for name, chars in letters.items() for _ in range(8)]
    known = language_id.fit(spark.createDataFrame(train, "text string, lang string"))
    sets = defaultdict(set)
    for text, name in train:
        sets[name].update(_grams(text))

    asked = [_words(rng, chars, n) for chars in letters.values() for n in (3, 10, 40) for _ in range(15)]
    asked += [f"{a} {b}" for a, b in zip(asked, reversed(asked))]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r.language for r in language_id.identify(docs, known).collect()}
    assert len(found) == len(asked)
    clear = 0
    for k, text in enumerate(asked):
        grams = _grams(text)
        shares = sorted(((sum(g in own for g in grams) / max(1, len(grams)), x) for x, own in sets.items()))
        if shares[-1][0] - shares[-2][0] > 0.02:  # the filter may err by its rate of false positives
            clear += 1
            assert found[k] == shares[-1][1]
    assert clear > len(asked) / 2
