"""Word search, neighbour graphs and spelling groups against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lendwise.llm import lexical, neighbours, spelling

ODD = [None, "", " .,;", "a", "Ünïcödé ☃ 日本語 naïve", "x" * 3000, "word " * 4000, "Mixed CASE mixed_case 42nd"]
LOWER = {i: i + 32 for i in range(65, 91)}


def prose(n, seed=1, words=40, size=200):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("aeioustrnl") for _ in range(draw.randint(3, 9))) for _ in range(size)]
    return [" ".join(draw.choice(vocabulary) for _ in range(draw.randrange(1, words))) for _ in range(n)]


def table(spark, texts, key="doc_id"):
    """Rows whose further columns clash with names that operators use."""
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], f"{key} long, text string, score int, term int")


@pytest.mark.parametrize("visit", [1 << 13, 1])
def test_ranked_documents_match_a_full_scan(spark, visit, monkeypatch):
    monkeypatch.setattr(lexical, "VISIT", visit)          # one posting a visit makes the bounds decide often
    monkeypatch.setattr(lexical, "QUERIES", 400)          # several blocks of queries
    texts = [*ODD, *prose(150), *prose(5)]                # the last five repeat earlier ones, so scores tie
    asked = [None, "", "zzz unknown", *prose(6, 1), "word word WORD a", "日本語 naïve"]
    terms = [Counter(w.translate(LOWER) for w in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")) for t in texts]
    size = [sum(t.values()) for t in terms]
    docs, total = sum(n > 0 for n in size), sum(size)
    df = Counter(w for t in terms for w in t)
    want = []
    for item, text in enumerate(asked):
        own = Counter(w.translate(LOWER) for w in re.findall(r"[^\W_]+", text or ""))
        scores = []
        for i, held in enumerate(terms):
            m = 75 + 25 * size[i] * docs // total
            scores.append((-sum(n * math.floor(1000 * math.log((2 * docs + 2) / (2 * df[w] + 1))) * (10**9 * held[w] // (1000 * held[w] + 12 * m)) for w, n in own.items() if w in held), i))
        want += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:7]) if s < 0]
    found = lexical.search(lexical.index(table(spark, texts).repartition(3)), table(spark, asked, "item_id"), 7)
    assert sorted(map(tuple, found.collect())) == want


def test_rows_without_ids_are_found_too(spark):
    docs = spark.createDataFrame([(None, "rare word"), (7, "rare word"), (7, "rare word"), (8, "other")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "rare"), (1, "rare")], "item_id long, text string")
    assert [(r["rank"], r["doc_id"]) for r in sorted(lexical.search(lexical.index(docs), asked).collect())] == [(1, 7), (2, 7), (3, None)]


def test_neighbours_are_those_of_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 400)          # several cells and blocks of queries
    monkeypatch.setattr(neighbours, "QUERIES", 20)
    monkeypatch.setattr(neighbours, "START", 50)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(1500, 16)).astype(np.float32)
    x[100:500] = x[0]                                     # very many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 16), (2003, [float("inf")] * 16), (2004, [0.0] * 16), (None, [1.0] * 16), (2010, []), (3, rows[3][1]), (2020, [1.0, 2.0]), (2030, [3.0, 1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.search(vectors, vectors.vec_id % 10 == 0, 5).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == {*range(0, 1500, 10), 2020, 2030}
    assert found[2020] == [(1, 2030, 5.0)] and found[2030] == [(1, 2020, 5.0)]
    hits, exact = 0, x.astype(float)
    for q in range(0, 1500, 10):
        score = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(1500), -score)).tolist() if i != q][:5]
        got = sorted(found[q])
        assert [r for r, _, _ in got] == [1, 2, 3, 4, 5] and np.allclose([s for _, _, s in got], score[[i for _, i, _ in got]])
        hits += len({i for _, i, _ in got} & set(best))
    assert hits >= 0.97 * 5 * 150


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return sorted(out)


def test_near_words_of_a_tiny_alphabet(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 9))): draw.randint(3, 60) for _ in range(700)}
    words |= {"a" * n: n for n in range(5, 12)} | {"ab" * n: n for n in range(3, 8)} | {"z" * 2000: 4, "z" * 1999: 9}
    found = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3))
    assert sorted(map(tuple, found.collect())) == expected(words)


def test_words_are_counted_with_their_misspellings(spark):
    texts = [*ODD, "Ça ÇA façade×façade÷ FAÇADE façade", "y" * 70 + " " + "y" * 70, *prose(300, 8)]
    counts = Counter()
    for i, text in [*enumerate(texts), (None, "façade")]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word if h % 5 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    docs = table(spark, texts).select("doc_id", "text").union(spark.createDataFrame([(None, "façade")], "doc_id long, text string"))
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs.repartition(2), every=5).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3} and any(len(w) > 48 for w in counts)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lexical.search(lexical.index(none), table(spark, ["a"], "item_id")).count() == 0
    assert lexical.search(lexical.index(table(spark, ["a"])), none.withColumnRenamed("doc_id", "item_id")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search(vectors, vectors.vec_id % 2 == 0).count() == 0
    assert spelling.variants(spelling.word_counts(none)).count() == 0
