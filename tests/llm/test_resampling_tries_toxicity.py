"""Importance resampling, conversation tries and toxicity scores against plain versions.

All texts and conversations are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from txnlens.llm import prefix_trie, queries, resampling, toxicity, words

DATA = os.environ["TEST_DATA_DIR"] + "/sf0.001"
TEXTS = [None, "", " ,. ", "a", "B a", "same words here", "same words here", "é ü..x İ", "中文" * 900 + " a " + "z" * 5_000, "x1 " * 40_000, "A\x7fb\x00c:D"]
CLASHING = "doc_id bigint, text string, weight string, score string, rank string, _range string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, copies and very long texts, with column names the operators also use."""
    return spark.createDataFrame([(i, t, None, "x", None, None) for i, t in enumerate(TEXTS)], CLASHING)


def plain_words(text):
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_runs(found, count):
    return [zlib.crc32(b" ".join(found[i : i + count])) for i in range(len(found) - count + 1)]


@pytest.mark.parametrize("slice_bytes", [7, 1_000_000])
def test_run_checksums_equal_crc32(monkeypatch, slice_bytes):
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    texts = [*TEXTS[:9], *TEXTS[10:], "".join(random.Random(1).choices("aB0 .é\x7f`:", k=3_000))]
    got = []
    for part in words.read_words(pa.array(["cut off", *texts]).slice(1)):
        runs = [[], [], []]
        for found, (first, checksums) in zip(runs, words.run_checksums(part, 3)):
            found += zip(part.text[first].tolist(), checksums.tolist(), strict=True)
        got += [[[c for t, c in found if t == i] for found in runs] for i in range(part.texts)]
    assert got == [[plain_runs(plain_words(t), n) for n in (1, 2, 3)] for t in texts]


def resampled(docs, target, percent):
    found = {d: plain_words(t) for d, t in docs}
    buckets = {d: [c % 10_000 for n in (1, 2, 3) for c in plain_runs(w, n)] for d, w in found.items()}
    corpus, wanted = Counter(b for v in buckets.values() for b in v), Counter(c % 10_000 for t in target for n in (1, 2, 3) for c in plain_runs(plain_words(t), n))
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for d, v in buckets.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in v)
        h = int(hashlib.sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = [len(v), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((d for d, w in found.items() if len(w) >= 20), key=lambda d: (-rows[d][2], d))
    for rank, d in enumerate(eligible[: percent * len(eligible) // 100], 1):
        rows[d][3] = rank
    return sorted((d, *r) for d, r in rows.items())


def test_resampling_equals_brute_force(spark, odd):
    docs, target = (queries.table(spark, DATA, t) for t in ("documents", "benchmark"))
    expected = resampled([tuple(r) for r in docs.select("doc_id", "text").collect()], [r["text"] for r in target.collect()], 5)
    assert sorted(map(tuple, queries.benchmark_resampling(spark, DATA).collect())) == expected
    assert sorted(map(tuple, resampling.resample(odd, odd.limit(0), percent=100).collect())) == resampled(list(enumerate(TEXTS)), [], 100)
    assert resampling.resample(odd.limit(0), target).count() == 0


def trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = (*own.get(c - c % 100, [])[:h], *turns[h:])
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    children.update(n[:-1] for n in members if n)
    for n, of in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(of) - 1) * len(n[-1][1]) if n else 0
    ends = {n: hashlib.sha256(",".join(str(c) for c in of if rebuilt[c] == n).encode()).hexdigest() for n, of in members.items()}
    return sorted(((of[0], len(n), members[n[:-1]][0] if n else None, len(of), children[n], leaves[n], saved[n], ends[n]) for n, of in members.items()), key=str)


def nodes(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversation_trie_equals_brute_force(spark, folder):
    data = f"{DATA}/../{folder}"
    rows = [tuple(r) for r in queries.table(spark, data, "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert nodes(queries.conversation_prefixes(spark, data)) == trie(rows)


def test_deep_and_turnless_conversations(spark, monkeypatch):
    """Many bands, segments and pieces; families without a first conversation; all turns shared."""
    monkeypatch.setattr(prefix_trie, "SEGMENT", 8)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 3)
    rng = random.Random(1)
    ids = [*range(40), 100, 101, 205, *range(300, 330)]
    rows = [(c, t, rng.choice("ua"), rng.choice(["x", "yy", None])) for c in ids for t in range(45 if c % 7 == 0 else rng.choice([1, 2, 3, 40]))]
    rows = [(c, t, "u", "same") if t < 30 and c % 3 == 0 else (c, t, r, x) for c, t, r, x in rows]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS depth", "'x' AS place", "2 AS a")
    assert nodes(prefix_trie.prefix_trie(df, band=2)) == trie(rows)
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0


def test_toxicity_held_out_accuracy(spark):
    found = queries.document_toxicity(spark, f"{DATA}/../sf0.01").join(queries.table(spark, f"{DATA}/../sf0.01", "labels"), "doc_id").where("toxic is not null").toPandas()
    assert ((found["score"] >= 0.5) == (found["predicted"] == 1)).all()
    held_out = found[found["held_out"]]
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95
    toxic, clean = (held_out[held_out["toxic"] == t]["score"].to_numpy() for t in (1, 0))
    assert (toxic[:, None] > clean[None, :]).mean() > 0.8


def test_toxicity_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(len(TEXTS))], "doc_id bigint, toxic int, score int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(odd, toxicity.train(odd, labels)).collect()}
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1] == scores[2] and scores[5] == scores[6]
    alike = toxicity.score(odd, toxicity.train(odd, labels.selectExpr("doc_id", "1 AS toxic")))
    assert alike.where("score < 0.5").count() == 0
    assert toxicity.train(odd, labels.selectExpr("doc_id", "cast(null AS int) AS toxic")) is None
    assert toxicity.score(odd, None).where("score = 0 AND predicted = 0").count() == len(TEXTS)
    assert toxicity.score(odd.limit(0), None).count() == 0


def test_sparse_weights_find_the_telling_words():
    rng = np.random.default_rng(1)
    documents = [np.unique(np.append(rng.integers(10, 3_000, 60), [1] if i % 4 == 0 else [])).astype(np.int64) for i in range(400)]
    model = toxicity.fit(documents, [int(i % 4 == 0) for i in range(400)])
    assert model.weights[model.features == 1] > 4 and len(model.features) < 300
