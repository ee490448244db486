"""The training-data operators against brute force, round trips and held-out accuracy.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnlens.llm import archives, bpe, language, licenses, near_dedup, packing, pii, quality, queries, stream_dedup, topk
from txnlens.llm.chunks import WordMemo, free_worker_memory
from txnlens.runtime import arrow_batches, bound_arrow_batches

DATA = os.environ["TEST_DATA_DIR"] + "/sf0.001"
ODD = [None, "", "   ", "same text", "same text", "a", "<|endoftext|> x  <|endoftext|>", "don't  I'LL\t z\n\n 　a é 12 3,4.", "ΑΣ İx. ._ é,", "aaaaaaa !!! abab", "long " * 30_000]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, length bigint"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, copies and a very long text, with column names the operators also use."""
    return spark.createDataFrame([(i, t, None, None, None, "x", None) for i, t in enumerate(ODD)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_duplicates_equal_sql(spark):
    got = queries.exact_duplicates(spark, DATA).toPandas().sort_values("doc_id").values.tolist()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{DATA}/documents.parquet'")
    assert got == [list(r) for r in con.execute(stream_dedup.EXACT_DUPLICATES_SQL + " ORDER BY doc_id").fetchall()]


def test_colliding_digests_are_told_apart_by_text(odd, empty):
    rows = by_id(stream_dedup.deduplicate(odd, key=lambda text: F.lit("one digest for all")))
    assert (rows[0]["keep_id"], rows[0]["group_size"]) == (1, 2) and (rows[3]["keep_id"], rows[3]["kept"], rows[4]["kept"]) == (4, False, True)
    assert all(rows[i]["group_size"] == 1 and rows[i]["kept"] for i in (2, 5, 6))
    assert stream_dedup.deduplicate(empty).count() == 0


def test_state_remembers_earlier_arrivals(spark, tmp_path):
    first = spark.createDataFrame([(9, "seen before")], "doc_id bigint, text string")
    later = spark.createDataFrame([(5, "seen before"), (6, "new")], "doc_id bigint, text string")
    stream_dedup.deduplicate(first, state_dir=str(tmp_path))
    rows = by_id(stream_dedup.deduplicate(later, state_dir=str(tmp_path)))
    assert (rows[5]["keep_id"], rows[5]["kept"], rows[6]["kept"]) == (9, False, True)


def test_tokens_equal_the_library(odd, empty):
    definition = queries.tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    rows = by_id(bpe.encode_documents(odd, definition))
    for i, text in enumerate(ODD):
        assert rows[i]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_documents(empty, definition).count() == 0


def test_packing_places_every_token_once(odd, empty):
    definition = queries.tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    assert [x.tolist() for x in packing.tokenize([t or "" for t in ODD], definition)] == [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
    pieces = packing.pack_documents(odd, definition).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() == own["doc_tokens"].iloc[0] == len(library.encode(ODD[i] or "", add_special_tokens=False)) + 1
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= packing.WINDOW
    assert packing.pack_documents(empty, definition).count() == 0


def test_ids_of_odd_letters_equal_the_library():
    """Combining marks, dotted and Greek letters in any order, and a text without spaces."""
    definition = queries.tokenizer_definition("word_bpe_49k.json")
    rng, letters = random.Random(3), [*"aİiIΣσς .,éĖ_!xK", "\u0331", "\u0e48", "\u0301", "\u0307", "\u212a", "\u0345"]
    texts = ["".join(rng.choices(letters, k=12)) for _ in range(20_000)] + ["中文" * 5_000]
    expected = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [i.tolist() for i in packing.tokenize(texts, definition)] == [e.ids for e in expected]


def test_word_memo_forgets_long_words():
    memo = WordMemo(lambda words: [len(w).to_bytes(4, "little") for w in words])
    assert [i.tolist() for i in memo.ids([["a", "b" * 500], ["b" * 500]])] == [[1, 500], [500]]
    assert list(memo._ids) == ["a"]


def test_word_memo_starts_again_after_its_memory_is_freed():
    memo = WordMemo(lambda words: [len(w).to_bytes(4, "little") for w in words])
    before = [list(ids) for ids in memo.ids([["a", "bcd"], []])]
    free_worker_memory()
    assert not memo._ids and [list(ids) for ids in memo.ids([["a", "bcd"], []])] == before == [[1, 3], []]


def test_long_texts_reach_python_in_small_batches_unless_the_session_says_otherwise(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    texts = session.range(0, 40, 1, 1).selectExpr("id AS doc_id", "repeat('x', 1000000) AS text")
    rows = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], names=["rows"]) for b in batches)
    pii.redact(texts)
    assert max(r.rows for r in texts.mapInArrow(rows, "rows bigint").collect()) < 20
    with arrow_batches(session, "1m"):
        bound_arrow_batches(session)
        assert session.conf.get(key) == "1m"
    session.conf.set(key, "32m")
    bound_arrow_batches(session)
    assert session.conf.get(key) == "32m"


def test_best_fit_takes_the_tightest_window():
    lengths = sorted((random.Random(1).randint(1, 100) for _ in range(500)), reverse=True)
    windows, _ = packing.best_fit_decreasing(lengths, 100)
    rooms = []
    for length, window in zip(lengths, windows, strict=True):
        fitting = [r for r in rooms if r >= length]
        assert (rooms[window] == min(fitting)) if fitting else window == len(rooms)
        if not fitting:
            rooms.append(100)
        rooms[window] -= length


def test_top_k_equals_brute_force():
    rng = np.random.default_rng(1)
    vectors, ids = rng.integers(-40, 40, (600, 24)), np.arange(600) * 3
    vectors[100:140] = vectors[7]  # ties
    found = topk.max_score(vectors[::50], ids[::50], vectors, ids, 5)
    for own, query in zip(ids[::50], vectors[::50], strict=True):
        ranked = sorted((-int(s), int(i)) for s, i in zip(vectors @ query, ids, strict=True) if i != own)[:5]
        assert [(-s, i) for q, i, s in found if q == own] == ranked


def test_top_k_leaves_out_broken_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, None]), (2, None), (3, [float("nan"), 1.0]), (4, [-1.0, 2.0]), (5, [float("inf"), 0.0]), (6, [0.5])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").where(topk.is_finite(F.col("embedding")))
    vectors = df.select("vec_id", topk.quantize(F.col("embedding")).alias("vector"))
    assert [tuple(r) for r in topk.top_k(vectors.where("vec_id = 0"), vectors).orderBy("rank").collect()] == [(0, 1, 6, 32768), (0, 2, 4, 0)]


def test_language_held_out_accuracy(spark, odd):
    rows = queries.document_languages(spark, DATA).join(spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    found = by_id(language.identify_language(odd, {"en": "the same text and a long one", "de": "der gleiche und ein langer"}))
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 3)] == ["und", "und", "und", "en"]


def test_quality_held_out_accuracy_and_odd_rows(spark, odd, empty):
    marked = queries.document_quality(spark, DATA).join(spark.read.parquet(f"{DATA}/labels.parquet"), "doc_id").where("quality is not null")
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in marked.collect()]) > 0.9
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.train(odd, none) is None
    assert quality.keep_good(odd, None).count() == len(ODD) and quality.keep_good(empty, None).columns == odd.columns


def test_quality_features_do_not_depend_on_neighbouring_texts():
    texts = ["One  two two", "", " \n", "THE END!!", "é" * 3_000 + " x", "two two"]
    rows = [("a", "en", 5, t) for t in texts]
    batch = lambda some: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], names=list(quality.FIELDS))
    weights = np.random.default_rng(1).normal(size=quality.WIDTH)
    together = quality._batch_evidence(batch(rows), weights)
    assert np.allclose(together, np.concatenate([quality._batch_evidence(batch([r]), weights) for r in rows]))
    assert (together[1:3, :3] == 0).all() and (together[3] != together[5])[:3].all()


def test_text_view_teaches_the_page_view(spark):
    """Most sources have no label; what their pages' texts show tells good ones from bad ones."""
    rng = random.Random(2)
    write = lambda good: " ".join(f"w{rng.randrange(300)}" + ("" if good else "###") for _ in range(60))
    rows = [(i, write(i % 2), None, f"site{i % 400}", 100, None, None) for i in range(4_000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id bigint, quality int")
    docs = spark.createDataFrame(rows, DOCS)
    found = quality.score(docs, quality.train(docs, labels)).where("doc_id % 400 >= 160").toPandas()
    assert ((found["page_score"] > 0.5) == (found["doc_id"] % 2 == 1)).mean() > 0.95
    assert ((found["score"] > 0.5) == (found["doc_id"] % 2 == 1)).all()


def _shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        texts += [" ".join(base), " ".join(base[:-3] + ["new", "last", "words"]), " ".join(base[:50] + [f"v{rng.randrange(500)}" for _ in range(70)])]
    texts += [texts[0], None, "", "one two"]
    rows = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    bags = [_shingles(t or "") for t in texts]
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            close = sum((a & b).values()) >= 0.8 * max(1, sum((a | b).values()))
            assert (rows[i]["class_id"] == rows[j]["class_id"]) == close, (i, j)
    assert near_dedup.near_duplicates(odd).where("kept").count() == len(ODD) - 1


def test_copies_among_many_pages_on_one_template_are_found(spark):
    template = [f"t{i}" for i in range(90)]
    pages = [" ".join([*template, *(f"p{n}-{i}" for i in range(3)), *(f"p{n}-{side}-{i}" for i in range(11))]) for n in range(1_500) for side in "ab"]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id bigint, text string"))
    assert near_dedup.similarities([pages[0]] * 2, [pages[1], pages[2]]).round(2).tolist() == [0.8, 0.75]
    assert rows.where("class_id != doc_id - doc_id % 2").count() == 0


def test_signatures_estimate_weighted_similarity():
    left = " ".join(f"a{i} b c d e" for i in range(60)) + " x y z u v" * 40
    right = " ".join(f"a{i} b c d e" for i in range(45)) + " x y z u v" * 25
    exact = near_dedup.similarities([left], [right])[0]
    a, b = near_dedup.bag_min_hash(*near_dedup.shingle_counts([left, right]), 2)
    assert abs((a == b).mean() - exact) < 0.2


def test_personal_data(odd, empty):
    text = "a@b.co@d.com 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111 1111 1111 +1 (017) 555-7713 phone (415) 555-2671 order 383181"
    base, added = pii.find_spans([text])[0]
    assert [(k, text[s:e]) for k, s, e in base] == [("email", "a@b.co"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert [(k, text[s:e]) for k, s, e in added] == [("phone", "(415) 555-2671")]
    assert by_id(pii.detect(odd))[0]["spans"] == "" and pii.detect(empty).count() == 0
    assert pii.redact(odd).orderBy("doc_id").first()["text"] is None
    assert pii.mask("to a@b.co now", [("email", 3, 9)]) == "to <email> now"


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(5)
    texts = ["".join(rng.choices(["0", "1", "25", "256", ".", "..", "@", "a", "-", " ", "+", "(", ")", "é", "4111 1111 1111 1111", "a.b@c.de"], k=25)) for _ in range(20_000)]
    texts.append("0" * 5_000 + "1.1.1.1")
    digits = lambda text: re.sub("[^0-9]", "", text)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for text in texts:
        expected = [(kind, *m.span()) for kind, (pattern, right) in checks.items() for m in re.finditer(pattern, text) if right(m[0])]
        assert pii.pattern_spans(text) == expected


def test_numbers_without_a_cue_just_before_them():
    # all numbers are made up for the test
    texts = ["SSN of the applicant is 078-05-1120", "212-555-0178 (phone)", "(212) 555-0143", "We met at noon. (646) 555-0172 is where she lives now.", "in 2019 we sold 1,200 units of part 219-09-9999", "7 " * 30_000]
    found = [[(k, t[s:e]) for k, s, e in added] for t, (_, added) in zip(texts, pii.find_spans(texts), strict=True)]
    assert found == [[("ssn", "078-05-1120")], [("phone", "212-555-0178")], [("phone", "(212) 555-0143")], [("phone", "(646) 555-0172")], [], []]


def test_licenses(spark, empty):
    lines = [None, "", "Intro.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.", "All rights reserved.", "He lost his driving licence in town.", "plain"]
    rows = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")))
    assert [rows[i]["licenses"] for i in range(6)] == [[], [], ["creative-commons", "mit"], ["unknown"], [], []]
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_inside_prose(spark):
    prose = "the old mill by the river has been turning since the days when farmers came here from every valley around"
    lines = [
        f"{prose}. Licensed under the Apache License, Version 2.0. {prose}.",
        f"{prose} and the code is released under the MIT License while {prose}",
        " ".join([prose, *licenses.EXAMPLES["bsd"][4:6], prose]),
        f"{prose}. He lost his driving licence in town. {prose}",
    ]
    rows = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")))
    assert [(rows[i]["licenses"], rows[i]["n_paragraphs"]) for i in range(4)] == [(["apache"], 1), (["mit"], 1), (["bsd"], 1), ([], 0)]


def test_every_licence_example_is_found(spark):
    lines = [(family, text) for family, texts in licenses.EXAMPLES.items() for text in texts]
    lines += [("gpl", "Released under GPLv3"), ("apache", "Code: Apache-2.0"), ("none", "Er kam mit ihr"), ("none", "mit uns"), ("none", "The album was released under the old label.")]
    rows = by_id(licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(lines)], "doc_id bigint, text string")))
    got = [(rows[i]["licenses"], text) for i, (_, text) in enumerate(lines)]
    assert got == [([] if family == "none" else [family], text) for family, text in lines]


def test_archives_round_trip(spark, tmp_path):
    body = "<p>" + "é" * 60 + "\r\n\r\nWARC/1.1</p>"
    pages = {1: body, 2: "", 3: body, 4: "short", 5: "short"}
    parts = ["filedesc://x 0.0.0.0 20240101000000 text/plain 9\n1 0 test\n\n"]
    for key, html in pages.items():
        block = f"HTTP/1.1 200 OK\r\nKey: {key}\r\n\r\n{html}"
        parts.append(f"http://x/{key} 192.0.2.1 20240102030405 text/html {len(block.encode())}\n{block}\n")
    (tmp_path / "a.arc").write_bytes("".join(parts).encode())
    archives.convert(spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"), "Key")
    rows = by_id(archives.read_warc(spark, str(tmp_path / "warc")), "key")
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    assert all(r["payload_digest"] == hashlib.sha256(pages[k].encode()).hexdigest() and r["payload_bytes"] == len(pages[k].encode()) for k, r in rows.items())
    assert bytes(rows[1]["payload"]).decode() == body and rows[3]["payload"] is None


def test_pipeline_runs_every_stage(spark):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, DATA)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{DATA}/documents.parquet").count()
