"""Phrases, importance weights and languages against plain Python, on stored and made-up texts."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotesense.llm.importance import (Spans, bucket_counts, document_importance, importance_sample, importance_scores,
                                       intern, ranked_draw)
from quotesense.llm.languages import document_languages, fit_languages, predict_languages
from quotesense.llm.phrases import COUNTED_BITS, blocks, document_phrases, mined_phrases, packed_runs, unpacked_runs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, data_dir, name, *columns):
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns, "text").collect()


def expected_phrases(rows, least, top=2000):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, n in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * n >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in gone:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, words_of[lang], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def test_phrases_equal_separate_counts(spark, data_dir):
    expected = expected_phrases([(r.lang, r.text) for r in texts_of(spark, data_dir, "documents", "lang")], 30)
    assert sorted(map(tuple, document_phrases(spark, data_dir).collect())) == expected
    assert expected


def test_phrases_of_odd_texts(spark, odd_docs, no_docs):
    # Made up: tabs, line ends, repeated words, characters that only look like spaces, and two languages.
    rows = [("x", "a a a a a a.a a\tb b\n\rB\x0bb  a"), (None, "É é é É é"), ("x", "a b, a b; A B"), ("x", None), ("y", "..")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for least in (1, 2):
        assert sorted(map(tuple, mined_phrases(docs, least).collect())) == expected_phrases(rows, least)
    assert sorted(map(tuple, mined_phrases(docs, 1, top=3).collect())) == expected_phrases(rows, 1, 3)
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, mined_phrases(odd_docs, 2).collect())) == expected_phrases(rows, 2)
    assert mined_phrases(no_docs).count() == 0


def test_counted_runs_are_shuffled_in_few_bytes():
    random = np.random.default_rng(1)
    runs = np.unique(random.integers(0, 1 << 63, 1_000_000, dtype=np.uint64) & COUNTED_BITS)
    counts = random.choice([1, 1, 1, 1, 1, 1, 2, 70_000], len(runs))
    rows = packed_runs(runs, counts).to_pylist()
    found = np.concatenate([unpacked_runs(r["part"], r["runs"]) for r in rows], axis=1)
    assert (found == [runs.astype(np.int64), counts]).all()
    assert len(pa.compress(b"".join(r["runs"] for r in rows), "lz4", asbytes=True)) < 5 * len(runs)


def test_blocks_of_long_texts_hold_every_word():
    texts = [b"a b " * 600_000, b"", b"c. " * 900_000, b"d"]
    found = Counter()
    for words, places in blocks(texts):
        assert words[0] == b"." and places[-1] == 0
        found.update(dict(zip(words, np.bincount(places, minlength=len(words)).tolist())))
    assert {w: n for w, n in found.items() if w != b"."} == {b"a": 600_000, b"b": 600_000, b"c": 900_000, b"d": 1}


def features(text):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected_draw(docs, target):
    held, wanted = ([0] * 10000 for _ in range(2))
    for counts, texts in ((held, (t for _, t in docs)), (wanted, target)):
        for text in texts:
            for f in features(text)[1]:
                counts[crc32(f.encode()) % 10000] += 1
    s, t = sum(held), sum(wanted)
    gains = [math.floor(1000 * math.log((b + 1) * (s + 10000) / ((a + 1) * (t + 10000)))) for a, b in zip(held, wanted)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gains[crc32(f.encode()) % 10000] for f in found) // max(1, len(found))
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_importance_draw_equals_plain_python(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in texts_of(spark, data_dir, "documents", "doc_id")]
    target = [r.text for r in texts_of(spark, data_dir, "benchmark")]
    assert sorted(map(tuple, document_importance(spark, data_dir).collect())) == expected_draw(docs, target)


def test_spans_hash_like_the_library_and_share_slots():
    random = np.random.default_rng(3)
    # Made up: spans of all short lengths, many of them equal.
    data = bytes(random.integers(97, 99, 5000, dtype=np.uint8)) * 2
    starts = random.integers(0, 9000, 4000)
    spans = Spans(data, starts, starts + np.append(random.integers(1, 9, 3000), random.integers(1, 99, 1000)))
    assert [int(h) for h in spans.hashes()] == [xxh64_intdigest(spans[i]) for i in range(4000)]
    assert spans.checksums(np.arange(4000)).tolist() == [crc32(spans[i]) for i in range(4000)]
    spans.hashes = lambda: np.zeros(4000, np.uint64)  # all hashes collide: only the bytes tell spans apart
    slots, holder = intern(spans)
    assert all(spans[holder[s]] == spans[i] for i, s in enumerate(slots))
    assert len(set(slots.tolist())) == len({spans[i] for i in range(4000)})


def test_importance_of_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumns({"weight": F.lit("made up"), "rank": F.lit(1), "n": F.lit(2)})
    scores = importance_scores(docs, no_docs)
    assert scores.count() == docs.count()
    assert ranked_draw(scores, 100, 1).filter("rank IS NULL").count() == scores.filter("n_words = 0").count()
    assert importance_sample(docs, docs, 50).columns == docs.columns
    assert ranked_draw(importance_scores(no_docs, docs)).count() == 0
    assert bucket_counts(no_docs).sum() == 0


def test_languages_of_held_out_documents(spark, sf001):
    known = {r.doc_id: r for r in texts_of(spark, sf001, "documents", "doc_id", "lang")}
    found = document_languages(spark, sf001).collect()
    assert len(found) == len(known)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    judged = [r.lang_pred == known[r.doc_id].lang for r in found
              if r.held_out and known[r.doc_id].lang and re.search(r"[^\W\d_]", known[r.doc_id].text or "")]
    assert len(judged) > 100 and np.mean(judged) > 0.97


def test_languages_of_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumns({"class": F.lit("made up"), "score": F.lit("made up")})
    model = fit_languages(docs)
    found = predict_languages(docs, model, score="sure").collect()
    assert len(found) == docs.count() and all(r.score == "made up" for r in found)
    for r in found:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred, r.sure > 0) == (("en", True) if letters else ("und", False))
    assert {r.lang_pred for r in predict_languages(docs, fit_languages(no_docs)).collect()} == {"und"}
    assert predict_languages(no_docs, model).count() == 0


def test_prediction_ignores_neighbours(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    model = fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    one = {tuple(r) for r in predict_languages(docs, model).select("doc_id", "lang_pred", F.round("score", 6)).collect()}
    other = predict_languages(docs.repartition(7).filter("doc_id % 3 = 0"), model)
    assert {tuple(r) for r in other.select("doc_id", "lang_pred", F.round("score", 6)).collect()} <= one
