"""Document operators against plain Python on small rows; all texts are made up."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers
from pyspark.sql import functions as F

from dockflow.llm import (
    decontamination,
    frames,
    language_id,
    line_chunks,
    near_duplicates,
    packing,
    quality_rules,
    rule_ensemble,
    sharding,
    token_sequences,
)

SCHEMA = "doc_id long, text string, removed string, matched_id long, score double"


def rows_of(texts):
    return [(k, t, "x", k, 0.5) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(900)]

    def some(n):
        return " ".join(rng.choice(words) for _ in range(n))

    out = [some(rng.randint(60, 150)) for _ in range(40)]
    out += [out[0], out[0], out[1].upper()]
    for k in range(2, 12):  # near copies with one or a few words changed
        parts = out[k].split()
        for _ in range(k // 2):
            parts[rng.randrange(len(parts))] = some(1)
        out.append(" ".join(parts))
    junk = [" ".join(f"{some(1)}$$$" for _ in range(80)) for _ in range(30)]
    return out + junk + [None, "", " \n\t ", "a", "a b", "A  b\n", some(20_000), "née\nnée\n\nnée"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Single letters and signs as tokens, lower case."""
    signs = "abcdefghijklmnopqrstuvwxyzé$"
    made = Tokenizer(models.BPE({c: k + 2 for k, c in enumerate(signs)}, []))
    made.normalizer = normalizers.Lowercase()
    made.pre_tokenizer = pre_tokenizers.Whitespace()
    made.add_special_tokens(["<|end|>"])
    path = str(tmp_path_factory.mktemp("tokenizer") / "letters.json")
    made.save(path)
    return path


@pytest.fixture(scope="module")
def labels(spark, texts):
    rows = [(k, int("$" not in t)) for k, t in enumerate(texts) if t and len(t) > 200]
    return spark.createDataFrame(rows + [(None, 1), (3, None)], "doc_id long, quality int")


def test_quality_rules(docs, labels, texts):
    trees = quality_rules.fit(docs, labels)
    found = {r.doc_id: r for r in quality_rules.judge(docs, trees).collect()}
    assert len(found) == len(texts)
    for k, content in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", content or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {
            i + j
            for i, w in enumerate(zip(words, words[1:], words[2:]))
            if windows[w] > 1
            for j in range(3)
        }
        lines = Counter(x for x in (content or "").split("\n") if x.strip())
        row = found[k]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum((content or "").count(c) for c in "#*$%&|<>")
        assert row.n_repeat_words == len(inside)
        assert row.n_dup_lines == sum(n - 1 for n in lines.values())
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert row.kept == (not row.base_failed and "$" not in content)
    kept = quality_rules.keep_good(docs, trees)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if r.kept}


def test_rule_ensemble(docs, labels, texts):
    found = rule_ensemble.classify(docs, rule_ensemble.fit(docs, labels)).collect()
    assert len(found) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    long = [r for r in found if len(texts[r.doc_id] or "") > 200]
    assert all(r.predicted == ("$" not in texts[r.doc_id]) for r in long)


@pytest.mark.parametrize("block", [1_000_000, 30])
def test_decontamination(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    cut = [" ".join(texts[k].split()[5 : 5 + n]) for k, n in ((0, 13), (3, 30), (4, 12), (20, 50))]
    items = [*cut, "A b!", "a", None, "", "?!", cut[0]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.summarise(decontamination.find_passages(docs, bench)).collect()

    def words(content):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").lower())

    windows = defaultdict(set)
    for k, item in enumerate(map(words, items)):
        size = min(13, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            windows[tuple(item[i : i + size])].add(str(k))
    assert len(found) == len(texts)
    for row in found:
        own, hit, held = words(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if at := windows.get(tuple(own[i : i + size])):
                    held |= at
                    hit |= set(range(i, i + size))
        assert (row.n_words, row.n_hit, row.items) == (len(own), len(hit), sorted(held))
        assert row.contaminated == bool(hit and 20 * len(hit) >= len(own))


@pytest.mark.parametrize("block", [4_000_000, 100])
def test_near_duplicates(docs, texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = []
    for content in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), content or "").split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, b in combinations(range(len(sets)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group):
            break
    found = near_duplicates.find_groups(docs, shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        k: (len(s), group[k]) for k, s in enumerate(sets)
    }


def test_shared_passages(spark, texts):
    passage = " ".join(texts[30].split()[:58])
    around = [(texts[k], texts[k + 10]) for k in range(12, 17)]
    made = [f"{a}\n{passage}\n{b}" for a, b in around]
    rows = rows_of([*made, texts[5], texts[5], None, ""]) + [(None, passage, "x", 1, 0.1)]
    found = line_chunks.remove_shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    new = {r.doc_id: r.text for r in found}
    assert len(found) == len(rows)
    assert new[0] == made[0]
    assert all(passage not in new[k] for k in range(1, 5))
    assert all(new[k].split() == f"{a} {b}".split() for k, (a, b) in enumerate(around) if k)
    assert (new[5], new[6], new[7], new[8], new[None]) == (texts[5], texts[5], None, "", passage)


def test_copies_lose_a_foreign_passage_alike(spark, texts):
    passage = " ".join(texts[30].split()[:58])
    page = f"{texts[12][:200]}\n{passage}\n{texts[13][:200]}"
    rows = rows_of([f"{texts[14]}\n{passage}", page, page, page])
    found = line_chunks.remove_shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    new = {r.doc_id: r.text for r in found}
    assert new[0] == rows[0][1]
    assert new[1] == new[2] == new[3]
    assert new[1].split() == f"{texts[12][:200]} {texts[13][:200]}".split()


def without_passages(spark, made):
    found = line_chunks.remove_shared_passages(spark.createDataFrame(rows_of(made), SCHEMA))
    return [r.text for r in found.orderBy("doc_id").collect()]


def test_pages_made_of_shared_passages(spark, texts):
    one, two = (" ".join(texts[k].split()[:55]) for k in (30, 31))
    long = [f"{texts[k]}\n{x}\n{texts[k + 1]}" for k, x in ((12, one), (14, two))]
    own = " ".join(texts[16].split()[:25])
    new = without_passages(spark, [*long, f"{one}\n{own}", f"{one}\n{two}"])
    assert new[:2] == long
    assert [x.split() for x in new[2:]] == [own.split(), []]


def test_every_passage_of_fifty_words(spark):
    rng = random.Random(5)

    def some(n):
        return " ".join(f"{rng.randrange(10**6):x}" for _ in range(n))

    passages = [some(50) for _ in range(150)]
    around = [(some(60), some(60)) for _ in range(300)]
    made = [f"{a} {passages[k % 150]} {b}" for k, (a, b) in enumerate(around)]
    new = without_passages(spark, made)
    assert new[:150] == made[:150]
    assert [x.split() for x in new[150:]] == [f"{a} {b}".split() for a, b in around[150:]]


def test_passage_with_parts_in_an_earlier_text(spark, texts):
    words, other = texts[30].split()[:58], texts[31].split()
    parts = [" ".join(words[i : i + 14] + other[i : i + 14]) for i in range(0, 58, 7)]
    passage = " ".join(words)
    made = ["\n".join(parts), *(f"{texts[k]}\n{passage}\n{texts[k + 1]}" for k in (12, 14))]
    new = without_passages(spark, made)
    assert new[:2] == made[:2]
    assert new[2].split() == f"{texts[14]} {texts[15]}".split()


def test_passages_of_long_words(spark):
    rng = random.Random(6)

    def some(n):
        return " ".join("".join(rng.choices("абвгдежзик", k=14)) for _ in range(n))

    passages = [some(55) for _ in range(40)]
    around = [(some(60), some(60)) for _ in range(80)]
    made = [f"{a} {passages[k % 40]} {b}" for k, (a, b) in enumerate(around)]
    new = without_passages(spark, made)
    assert [x.split() for x in new[40:]] == [f"{a} {b}".split() for a, b in around[40:]]


def test_neighbouring_windows_are_compared_together(spark, texts, monkeypatch):
    counts, spread = [], frames.spread

    def counted(*args, **how):
        rows = spread(*args, **how)
        counts.append(rows.count())
        return rows

    monkeypatch.setattr(frames, "spread", counted)
    passage = " ".join(" ".join(texts[k] for k in range(30, 40)).split()[:400])
    made = [f"{texts[k]}\n{passage}\n{texts[k + 1]}" for k in (12, 14, 16)]
    found = line_chunks.find_shared(spark.createDataFrame(rows_of(made), SCHEMA)).collect()
    begin = [len(texts[k].split()) for k in (12, 14, 16)]
    assert {(r._id, r.source, r["from"], r.to, r.ahead) for r in found} == {
        (k, 0, begin[k], begin[k] + 400, begin[0] - begin[k]) for k in (1, 2)
    }
    assert counts[-1] < 3 * 351 / 4  # a passage of 400 words has 351 windows


def test_language(spark, texts):
    german = "der die und das nicht ein auch von mit sich den werden einer über".split()
    english = "the and that with from have this which would there their about".split()
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(w, k=40)), n) for n, w in (("de", german), ("en", english)) for _ in range(30)]
    known = language_id.fit(spark.createDataFrame([*rows, (None, "de"), ("x", None)], "text string, lang string"))
    asked = ["Und das nicht werden", "which would HAVE there", None, "", "12 + 34 €", "é"]
    found = language_id.identify(spark.createDataFrame(rows_of(asked), SCHEMA), known).collect()
    by_id = {r.doc_id: r for r in found}
    assert [by_id[k].language for k in range(5)] == ["de", "en", "und", "und", "und"]
    assert by_id[5].language in ("de", "en")
    assert all(0 <= r.score <= 1 for r in found)


def test_packing_plan_places_every_piece():
    rng = np.random.default_rng(2)
    lengths = np.sort(np.r_[rng.integers(1, 257, 3000), np.full(900, 170), 256])
    plan = packing.make_plan(np.bincount(lengths, minlength=257), 256)
    rank = np.arange(len(lengths))
    run = np.searchsorted(plan.rank, rank, "right") - 1
    sequence = plan.sequence[run] + rank - plan.rank[run]
    places = sorted(zip(sequence.tolist(), plan.offset[run].tolist(), lengths.tolist()))
    end = {}
    for number, offset, length in places:
        assert end.get(number, 0) == offset
        end[number] = offset + length
    assert max(end.values()) <= 256 and sorted(end) == list(range(len(end)))


def test_token_pieces_and_windows(docs, texts, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    want = [plain.encode(t or "").ids + [1] for t in texts]
    placed = packing.pack_documents(docs, tokenizer, window=512).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in placed) == Counter(
        (k, i, len(ids[i : i + 512]), zlib.crc32(np.array(ids[i : i + 512], "<u4").tobytes()))
        for k, ids in enumerate(want)
        for i in range(0, len(ids), 512)
    )
    back = defaultdict(dict)
    for row in token_sequences.pack_sequences(docs, tokenizer, window=512).collect():
        ids = np.frombuffer(row.input_ids, "<u4").tolist()
        assert len(ids) == 512 and row.position_resets == row.cu_seqlens[:-1]
        for a, b, doc, start in zip(row.cu_seqlens, row.cu_seqlens[1:], row.documents, row.starts):
            back[doc][start] = ids[a:b]
    assert [[i for _, part in sorted(back[k].items()) for i in part] for k in range(len(texts))] == want


def test_special_tokens_of_a_text(spark, tokenizer):
    texts = ["a b", "a <|end|> b", "a<|end|><|end|>b", "A<|END|>b", None, "<|end|>", "c"]
    plain = Tokenizer.from_file(tokenizer)
    want = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    placed = packing.pack_documents(docs, tokenizer).collect()
    assert {r.doc_id: r.ids_crc32 for r in placed} == {
        k: zlib.crc32(np.array(ids, "<u4").tobytes()) for k, ids in enumerate(want)
    }


@pytest.mark.parametrize("block", [1_000_000, 3])
def test_benchmark_passages_in_repeated_rows(spark, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "d"), (None, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c"), (2, "b"), (3, "d")], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.items) for r in found) == [
        (0, 1, ["2"]), (1, 1, ["3"]), (1, 2, ["2"]), (1, 2, ["2"])
    ]


def test_best_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(4).integers(1, 65, 300)
    free, want = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [f for f in free if f >= lengths[piece]]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 64) - lengths[piece])
    found = token_sequences.best_fit_decreasing(lengths, 64)
    assert sorted(64 - sum(lengths[k] for k in w) for w in found) == sorted(free)
    assert sorted(k for w in found for k in w) == list(range(300))


def test_sharding(docs, texts):
    found = sharding.assign_shards(docs, 4).collect()
    assert len(found) == len(texts)
    slots, where = defaultdict(list), defaultdict(set)
    for r in found:
        content = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(content) + 1, zlib.crc32(content))
        slots[r.shard].append(r.slot)
        where[content].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())


def test_shards_beside_a_large_group_of_copies(spark):
    made = [f"{k:0100d}" for k in range(1200)] + ["x" * 100] * 600
    found = sharding.assign_shards(spark.createDataFrame(rows_of(made), SCHEMA)).collect()
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 16 and len({r.shard for r in found if r.doc_id >= 1200}) == 1
    assert sorted(sizes.values())[-2] <= 90 and min(sizes.values()) >= 40


def test_smallest_capacity():
    rng = random.Random(8)
    for _ in range(30):
        sizes = [rng.choice([0, 1, 2, 5, 40]) for _ in range(9)]
        ends = sharding.cut_points(sizes, 3)
        sums = [sum(sizes[a:b]) for a, b in zip([0, *ends], ends)]
        best = min(
            max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for b in range(10) for a in range(b + 1)
        )
        assert len(ends) == 3 and ends[-1] == 9 and max(sums) == best


def test_empty_tables(spark, empty, tokenizer):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    languages = language_id.fit(empty.withColumn("lang", F.lit("en")))
    for found in (
        quality_rules.judge(empty, quality_rules.fit(empty, labels)),
        rule_ensemble.classify(empty, rule_ensemble.fit(empty, labels)),
        decontamination.find_passages(empty, items),
        near_duplicates.keep_one(empty),
        line_chunks.remove_shared_passages(empty),
        language_id.identify(empty, languages),
        packing.pack_documents(empty, tokenizer),
        token_sequences.pack_sequences(empty, tokenizer),
        sharding.assign_shards(empty),
    ):
        assert found.collect() == []


def test_long_texts_come_in_small_batches(spark):
    """A task's memory must not grow with the length of the texts."""
    docs = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("word "), 4000).alias("text"))
    kept = frames.keep_rows(docs, "text", lambda block: np.diff(block.first) == 4000)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    found = kept.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r.size for r in found) <= 2 * frames.BATCH_BYTES
