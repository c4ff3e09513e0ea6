"""Document operators against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

import corpus_pipeline
from lendwise.llm import buffers, exact_dedup, language, near_dedup, packing, quality, repeats, secrets, sharding, topk, transcode
from lendwise.llm.bytepair import ByteEncoder, WordEncoder
from lendwise.llm.components import components

VOCABULARY = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " ", "\n\t ", "a", "Ünïcödé ☃ 日本語", "x" * 3000, "word " * 4000, "  two  spaces \r\n\n end ", "<|endoftext|> don't"]
COLUMNS = "doc_id long, text string, score string, kept string"


def table(spark, texts):
    """Rows whose further columns clash with names that operators add."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], COLUMNS)


def prose(n, seed=1, words=40):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("aeioustrnl") for _ in range(draw.randint(2, 9))) for _ in range(300)]
    return [" ".join(draw.choice(vocabulary) for _ in range(words)) for _ in range(n)]


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_exact_groups_and_hash_clashes(spark):
    texts = [*ODD, "a b c", "abc", "ab  c", "abd", *prose(30), *prose(30)]
    plain = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts]
    for size in (16, 1):                                 # one byte makes many texts share a hash
        found = by_id(exact_dedup.classes(table(spark, texts), hash_bytes=size))
        assert len(found) == len(texts)
        for i, r in found.items():
            group = [j for j, p in enumerate(plain) if p == plain[i]]
            keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), keep == i)
            assert r["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()


def test_null_and_repeated_ids_lose_no_text(spark):
    one, two, three, four, five, six = prose(6, 9)
    near = six + " more"
    rows = [(None, one), (4, one), (3, one), (None, two), (None, two), (None, three), (5, four), (5, four), (5, five), (None, near), (9, six)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for size in (16, 1):
        found = exact_dedup.classes(docs, hash_bytes=size).collect()
        assert len(found) == len(rows) and sum(r["kept"] for r in found) == 7
        assert {(r["doc_id"], r["keep_id"]) for r in found if r["group_size"] == 3} == {(None, 3), (4, 3), (3, 3)}
    distinct = corpus_pipeline.distinct_documents(spark, docs, "")
    left = [(3, one), (None, two), (None, three), (5, four), (5, five)]
    assert Counter(map(tuple, distinct.collect())) == Counter([*left, (None, near), (9, six)])
    assert Counter(map(tuple, corpus_pipeline.different_documents(spark, distinct, "").collect())) == Counter([*left, (9, six)])


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, words, percent, monkeypatch):
    monkeypatch.setattr(near_dedup, "SETS", 20)          # families span several blocks
    draw, texts = random.Random(4), list(ODD)
    for text in prose(12, 3, 120):
        for edits in (0, 0, 1, 2, 3, 4, 6, 9):
            row = text.upper().split() if edits == 1 else text.split()
            for _ in range(edits):
                row[draw.randrange(len(row))] = "edit" + str(draw.random())
            texts.append("  ".join(row))
    sets = []
    for t in texts:
        row = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in t or "")) if w]
        sets.append({tuple(row[i:i + words]) for i in range(max(1, len(row) - words + 1))} if row else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = by_id(near_dedup.linked_documents(table(spark, texts), words, percent))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root, strict=True)]


@pytest.mark.parametrize(("percent", "common_share"), [(80, 0), (80, 0.3), (80, 0.7), (90, 0.7), (90, 0.95)])
def test_linked_sets_share_a_signature(percent, common_share):
    draw = np.random.default_rng(3)
    frequent = draw.random(near_dedup.COUNTERS) < common_share
    ends = near_dedup.size_bands(2000, percent)
    for _ in range(1500):
        size = int(draw.integers(1, 400))
        one = draw.integers(0, 1 << 63, size).astype(np.uint64)
        apart = int((100 - percent) * 2 * size // (100 + percent))        # as different as linked sets of this size can be
        lost = int(draw.integers(0, apart + 1))
        other = np.r_[one[lost:], draw.integers(0, 1 << 63, apart - lost).astype(np.uint64)]
        common = size - lost
        if common and 100 * common >= percent * (size + len(other) - common):
            assert np.intersect1d(near_dedup.signatures(one, ends, percent, frequent), near_dedup.signatures(other, ends, percent, frequent)).size


def test_frequent_shingles_are_found_and_ids_may_be_null(spark, monkeypatch):
    passage = " ".join(prose(1, 8, 60))
    texts = [passage + " " + text for text in prose(60, 9, 60)]
    rows = table(spark, texts).repartition(3)
    bits = np.unpackbits(near_dedup.frequent_shingles(rows, 5)).astype(bool)
    shared, own = (near_dedup.shingle_sets(*buffers.texts(pa.record_batch({"text": [t]})), 5)[0] for t in (passage, texts[0]))
    assert bits[(shared % np.uint64(near_dedup.COUNTERS)).astype(int)].all()
    assert not bits[(np.setdiff1d(own, shared) % np.uint64(near_dedup.COUNTERS)).astype(int)].all()
    frame = spark.createDataFrame([(None, texts[0]), (4, texts[0]), (None, texts[1]), (None, None)], "doc_id long, text string")
    found = near_dedup.linked_documents(frame).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter([(None, 4), (4, 4), (None, None), (None, None)])


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "u long, v long")
    assert {r["node"]: r["root"] for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_windows_are_removed(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    length, draw = 12, random.Random(2)
    texts = [*ODD[:6], "ab" * 100, "é" * 40, *("".join(draw.choice("ab") for _ in range(draw.randrange(250))) for _ in range(40))]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[s:s + length] for d in data for s in range(len(d) - length + 1))
    for i, r in by_id(repeats.without_repeats(table(spark, texts), length)).items():
        gone = np.zeros(len(data[i]), bool)
        for s in range(len(data[i]) - length + 1):
            gone[s:s + length] |= seen[data[i][s:s + length]] > 1
        runs = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
        assert (r["kept"], r["n_removed"], r["n_spans"]) == (bytes(np.frombuffer(data[i], np.uint8)[~gone]), gone.sum(), runs)


def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    # Made-up texts with the control character that also stands between pieces.
    marked = ["a\x01b", "\x01", "a \x01 b", "\x01\x01 x\x01", "é\x01\n\x01 <|endoftext|>\x01"]
    texts = [*ODD, *marked, "ab" * 700 + "hello" * 90, "!" * 500, *prose(20)]
    for kind, name in ((ByteEncoder, "byte_bpe_50k.json"), (WordEncoder, "word_bpe_49k.json")):
        path = os.path.join(VOCABULARY, name)
        own, other = kind(path), Tokenizer.from_file(path)
        assert [x.tolist() for x in own.encode(t or "" for t in texts)] == [other.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = by_id(transcode.encode_and_decode(table(spark, texts), os.path.join(VOCABULARY, "byte_bpe_50k.json")))
    assert [found[i]["decoded"] for i in range(len(texts))] == [t or "" for t in texts]


def test_words_are_cut_like_the_library():
    from tokenizers import Tokenizer

    # Made-up strings of signs that end words, change case or combine.
    draw, signs = random.Random(7), [*"aSTdMlLrReV''!.,- \t\n09", "'s", "'LL", *"éÉßŸİΣςЖא×µ½\x85\xa0\u030c’中가J\x00\x1c", "<|endoftext|>"]
    texts = ["".join(draw.choice(signs[:k]) for _ in range(draw.randrange(14))) for k in (25, len(signs)) for _ in range(3000)]
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    other = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in WordEncoder(path).encode(texts)] == [x.ids for x in other]


def test_a_word_is_merged_once(monkeypatch):
    own, merged = WordEncoder(os.path.join(VOCABULARY, "word_bpe_49k.json")), []
    merge = own.merges.words
    monkeypatch.setattr(own.merges, "words", lambda words: merged.extend(words) or merge(words))
    for text in ("Hello, world", "(hello) WORLD!", "world's hello."):
        own.encode([text])
    assert merged.count(b"hello") == merged.count(b"world") == 1


def test_packing_places_every_token_once(spark):
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    texts = [*ODD, *prose(60, words=90)]
    rows = packing.pack(table(spark, texts).repartition(3), path, windows=(256, 128, 64)).collect()
    lengths = [len(x) + 1 for x in WordEncoder(path).encode(t or "" for t in texts)]
    for i, n in enumerate(lengths):
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == n
            at += r["length"]
        assert at == n
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256 and at & (at - 1) == 0


def test_best_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 30)
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in (draw.normal(size=5) if i % 3 else np.ones(5))]) for i in range(150)]
    rows += [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [float("nan")] * 5), (203, [float("inf")] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int) for i, v in rows[:150]}
    want = []
    for q in range(0, 150, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in topk.search(vectors, vectors.vec_id % 10 == 0, 4).collect()) == want


def test_blocks_of_vectors_are_not_broadcast(spark, monkeypatch):
    for name, size in {"CANDIDATES": 30, "QUERIES": 20, "SLICE": 3}.items():
        monkeypatch.setattr(topk, name, size)
    vectors = spark.createDataFrame([(i, [float(i % 7), float(i % 11)]) for i in range(150)], "vec_id long, embedding array<float>")
    best = topk.search(vectors, vectors.vec_id % 3 == 0, 2)
    score = {(a, b): 1024 ** 2 * (a % 7 * (b % 7) + a % 11 * (b % 11)) for a in range(0, 150, 3) for b in range(150) if a != b}
    want = [(a, k + 1, b, score[a, b]) for a in range(0, 150, 3)
            for k, b in enumerate(sorted((b for b in range(150) if b != a), key=lambda b: (-score[a, b], b))[:2])]
    # Allow broadcasts, also where few blocks leave most partitions empty.
    allow = {"spark.sql.autoBroadcastJoinThreshold": "10MB", "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0"}
    former = {name: spark.conf.get(name) for name in allow}
    for name, value in allow.items():
        spark.conf.set(name, value)
    try:
        found = sorted(tuple(r) for r in best.collect())
    finally:
        for name, value in former.items():
            spark.conf.set(name, value)
    assert found == want
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()


def test_secrets_have_exact_spans(spark, sf001):
    # All credentials here are made up for the test.
    texts = [*ODD, 'é token = "abcdef123456" x', "password=token:abcdef1 ok", "API_KEY: abc", "AKIA" + "A1" * 8 + " AKIAABC", "0a" * 12 + " " + "0a" * 11, "Zk3Qw9Xv7Lp2Rt8Ym4Nb6 plain"]
    ratios = secrets.fit(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = by_id(secrets.find(table(spark, texts), ratios))
    spans = [[(s["kind"], s["start"], s["end"]) for s in found[i]["secrets"]] for i in range(len(ODD), len(texts))]
    assert spans[:4] == [[("assign", 2, 23)], [], [], [("access", 0, 20)]]
    assert ("hex", 0, 24) in spans[4] and spans[5] == [("random", 0, 21)]
    clean = by_id(secrets.redact(table(spark, texts), ratios))
    assert clean[0]["text"] is None and clean[len(ODD)]["text"] == 'é [SECRET]" x' and clean[len(ODD) + 1]["text"] == texts[len(ODD) + 1]


def test_shards_share_slots_and_keep_them(spark):
    names = [f"s{i}" for i in range(9)]
    before, after = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:-1], 10_007)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 8)
    assert moved < 0.1 * len(before)
    placed = sharding.place(table(spark, ODD), ["doc_id"], names, 10_007).collect()
    assert all(r["shard"] == names[before[r["slot"]]] for r in placed) and len(placed) == len(ODD)


def test_sharded_documents_are_whole(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    placed = sharding.document_shards(spark, sf001)
    assert placed.columns == [*documents.columns, "slot", "shard"]
    assert placed.select(documents.columns).exceptAll(documents).isEmpty() and placed.count() == documents.count()


def test_quality_and_language_on_held_out_rows(spark):
    good, german = prose(260, 5), [t.replace("e", "ö").replace("s", "sch") for t in prose(130, 5)]
    bad = [" ".join(w + "!!" for w in t.upper().split()) for t in prose(130, 6)]
    texts = [x for group in zip(good[:130], good[130:], bad, german, strict=True) for x in group]
    rows = spark.createDataFrame([(i, t, int(i % 4 != 2), "de" if i % 4 == 3 else "en") for i, t in enumerate(texts)], "doc_id long, text string, quality int, lang string")
    weights = quality.fit(rows.where("doc_id < 400"))
    scores = by_id(quality.score(rows.where("doc_id >= 400"), weights))
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scores.values()]) > 0.95
    names, bits = language.fit(rows.where("doc_id < 400"))
    told = by_id(language.predict(rows.where("doc_id >= 400 and quality = 1"), names, bits))
    assert np.mean([r["lang_pred"] == r["lang"] for r in told.values()]) > 0.95
    odd = by_id(language.predict(table(spark, ODD), names, bits))
    assert [odd[i]["lang_pred"] for i in range(4)] == ["und"] * 4 and len(by_id(quality.score(table(spark, ODD), weights))) == len(ODD)


def test_training_rows_are_read_by_many_tasks(spark):
    rows = spark.createDataFrame([(i, t, i % 2, "en") for i, t in enumerate(prose(40))], "doc_id long, text string, quality int, lang string").repartition(4)
    for fit in (quality.fit, language.fit):
        later = spark.sparkContext.accumulator(0)

        def read(batches, later=later):
            later.add(int(TaskContext.get().partitionId() > 0))
            yield from batches

        fit(rows.mapInArrow(read, rows.schema))
        assert later.value == 3


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    weights = quality.fit(none.selectExpr("doc_id", "text", "1 as quality"))
    names, bits = language.fit(none.selectExpr("text", "score as lang"))
    for frame in (exact_dedup.classes(none), near_dedup.linked_documents(none), repeats.without_repeats(none), packing.pack(none, path),
                  quality.score(none, weights), language.predict(none, names, bits), secrets.find(none, secrets.fit(none)), sharding.place(none, ["doc_id"], ["a"]),
                  topk.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), topk.F.lit(True)), transcode.encode_and_decode(none, os.path.join(VOCABULARY, "byte_bpe_50k.json"))):
        assert frame.count() == 0
