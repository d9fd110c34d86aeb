"""Near duplicates, benchmark passages, secrets and fingerprints against brute-force versions."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotesense.llm import decontamination, secrets
from quotesense.llm.fingerprints import containment, likeness, merged, with_fingerprint
from quotesense.llm.ngram_join import drop_similar, possible_members, profile, similar_documents


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force_groups(rows, n, least):
    sets = {i: shingles(t, n) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if min(len(x), len(y)) >= least * max(len(x), len(y), 1) and len(x & y) >= least * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), g) for i, g in group.items()}


@pytest.mark.parametrize("n, least", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_similar_documents_equal_brute_force(stored, n, least):
    rows = [(r.doc_id, r.text) for r in stored.select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(stored, n, least).collect()}
    assert found == brute_force_groups(rows, n, least)


def test_similar_documents_of_odd_rows(odd_docs, no_docs):
    found = similar_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.doc_id: r.component_id for r in found} == {
        None: None, 0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6, 8: 8}
    kept = drop_similar(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id IS NOT NULL").collect()) == [0, 1, 2, 3, 5, 6, 8]
    assert similar_documents(no_docs).count() == 0


def test_different_texts_that_share_an_id_stay(spark):
    # Made up: id 1 has two different texts and a copy, id 2 only a copy of one of them, and one row has no id.
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, a, 1), (1, b, 1), (1, a + " end", 1), (2, b, 2), (3, "c", 3), (None, a, 4)]
    kept = drop_similar(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert kept.columns == ["doc_id", "text", "row"]
    found = sorted((r.text[:1], r.row) for r in kept.collect())
    assert [f[0] for f in found] == ["a", "a", "b", "c"] and ("a", 4) in found and ("c", 3) in found


def test_profiles_never_part_similar_sets():
    random = np.random.default_rng(1)
    for size in (1, 5, 40, 3000):
        base = random.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        sets = [np.unique(np.append(base[int(size * lost):], random.integers(0, 1 << 63, int(size * more), dtype=np.uint64)))
                for lost, more in ((0, 0), (0.05, 0.05), (0.2, 0), (0, 0.2), (0.5, 0.5), (0.99, 1))]
        sizes = np.array([len(s) for s in sets])
        for least in (Fraction(4, 5), Fraction(9, 10)):
            stays = possible_members(sizes, [profile(s) for s in sets], least)
            for (i, x), (j, y) in combinations(enumerate(sets), 2):
                both = len(np.intersect1d(x, y))
                if both and both >= least * (len(x) + len(y) - both):
                    assert stays[i] and stays[j]
        assert size < 40 or not possible_members(sizes[[0, 5]], [profile(sets[0]), profile(sets[5])], least).any()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("max_windows", [50_000, 10])
def test_contamination_equals_brute_force(spark, sf001, stored, odd_docs, no_docs, max_windows):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").unionByName(
        spark.createDataFrame([(901, "B c, D"), (902, None), (903, ""), (None, "f g h")], "item_id long, text string"))
    windows = {}
    for item in items.collect():
        words = WORDS.findall(lowered(item.text))
        length = min(10, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + length]), set()).add(item.item_id)
    for docs in (stored, odd_docs):
        found = decontamination.contamination_report(docs, items, max_windows=max_windows).collect()
        want = []
        for row in docs.select("doc_id", "text").collect():
            words, hit, ids = WORDS.findall(lowered(row.text)), set(), set()
            for length in {len(w) for w in windows}:
                for i in range(len(words) - length + 1):
                    if (window := tuple(words[i:i + length])) in windows:
                        hit.update(range(i, i + length))
                        ids |= windows[window]
            want.append((row.doc_id, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
        assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
        clean = decontamination.drop_contaminated(docs, items, max_windows=max_windows)
        assert clean.columns == docs.columns
        assert clean.count() == sum(not w[2] for w in want)
    assert decontamination.contamination_report(no_docs, items).count() == 0
    assert decontamination.drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_secrets_equal_regular_expressions(spark, stored, odd_docs, no_docs):
    # Made-up credentials, none of them real.
    texts = ['Password: "hunter2hunter2" é token=short api_key = secret = abcdefgh12345', "AKIA" + "B" * 12 + "AKIA",
             "0123456789abcdef" * 3 + "G", "secret:" + "ab" * 20, "token==aaaaaaaaa password:x"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = {rule.kind: re.compile(rule.pattern) for rule in secrets.BASE_RULES}
    for docs in (made, stored, odd_docs):
        for row in secrets.find_secrets(docs, secrets.BASE_RULES).select("text", "secrets").collect():
            want = sorted((m.start(), rank, rule.kind, m.end()) for rank, rule in enumerate(secrets.BASE_RULES)
                          for m in patterns[rule.kind].finditer(row.text or "") if len(m[rule.group]) >= rule.least)
            assert [tuple(s) for s in row.secrets] == want
    clean = secrets.redact_secrets(made).collect()
    assert clean[3].text == "[SECRET]" and clean[2].text == "[SECRET]G"
    assert clean[0].text == "[SECRET]\" é token=short api_key = secret = abcdefgh12345"
    assert secrets.find_secrets(no_docs).count() == 0
    assert secrets.redact_secrets(odd_docs).exceptAll(odd_docs).count() == 0


def test_mandatory_trigrams():
    assert secrets.trigram_query("abcd|xyz[0-9]+uvw") == [{"abc", "bcd"}, {"xyz", "uvw"}]
    assert secrets.trigram_query("[0-9]{32,}") == [frozenset()]


def test_fingerprints_estimate_likeness(stored, odd_docs, no_docs):
    docs = with_fingerprint(stored).select("doc_id", "text", "fingerprint")
    other = docs.select((F.col("doc_id") - 1).alias("doc_id"), F.col("text").alias("t"), F.col("fingerprint").alias("f"))
    cut = F.substring(F.col("text"), F.lit(1), (F.char_length("text") * 0.8).cast("int"))
    pairs = docs.join(other, "doc_id").withColumn("cut", cut)
    pairs = with_fingerprint(pairs, "cut", "g").select(
        "text", "t", "cut", likeness(F.col("fingerprint"), F.col("f")).alias("next"),
        likeness(F.col("fingerprint"), F.col("g")).alias("near")).collect()
    errors = []
    for p in pairs:
        for other_text, estimate in ((p.t, p.next), (p.cut, p.near)):
            a, b = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (p.text.split(), other_text.split()))
            errors.append(abs(len(a & b) / len(a | b) - estimate))
    assert max(errors) < 0.35 and sum(errors) / len(errors) < 0.04
    prints = {r.doc_id: r.fingerprint for r in with_fingerprint(odd_docs).collect()}
    assert prints[0] == prints[1] == prints[2] == "ffffffff" and prints[3] == prints[4] != prints[5]
    assert with_fingerprint(no_docs).count() == 0


def test_fingerprints_of_unequal_texts(spark):
    """A passage is found in a long text, and parts that share four words merge to the whole."""
    words = [f"w{i * i % 99_991}" for i in range(30_000)]
    rows = [(n, " ".join(words[:n]), " ".join(words[n - 4:]), " ".join(words),
             " ".join(words[:n // 2] + [f"x{i}" for i in range(n - n // 2)])) for n in (400, 2_000, 15_000)]
    rows.append((20, " ".join(words[:20]), " ".join(words[16:50]), " ".join(words[:50]), ""))
    docs = spark.createDataFrame(rows, "n int, head string, tail string, whole string, half string")
    for name in ("head", "tail", "whole", "half"):
        docs = with_fingerprint(docs, name, name)
    for r in docs.select("n", "whole", merged(F.col("head"), F.col("tail")).alias("both"),
                         containment(F.col("head"), F.col("whole")).alias("inside"),
                         containment(F.col("half"), F.col("whole")).alias("partly")).collect():
        assert r.both == r.whole and r.inside == 1
        assert r.partly is None if r.n == 20 else abs(r.partly - 0.5) < 0.2


def test_private_keys_are_hidden_whole(spark):
    # Made-up keys: no real key has these lines.
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MADEup+/" * 8
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = {f"a {begin}\n{line}\n{line}\nab12==\n{end}\nThe end": "a [SECRET]\nThe end",
             f"{begin}\r\n{line}\r\nab12=\r\n{end}\r\n": "[SECRET]\r\n",
             f"{begin}\n{sealed}{line}\nab12\n{end} b": "[SECRET] b",
             f'{{"key": "{begin}\\n{line}\\nab12\\n{end}\\n"}}': '{"key": "[SECRET]\\n"}',
             f"# {begin}\n# {line}\n# ab12\n# {end}\n": "# [SECRET]\n",
             f"{begin} {line} {line} ab12= {end} b": "[SECRET] b",
             f"{begin}\n{line}\nab12==\nThe end": "[SECRET]\nThe end",
             f"{begin}\n{line}\nab": "[SECRET]",
             f"{begin}\n{line}\n\nNext\n{begin}\nab12\n{end}": "[SECRET]\n\nNext\n[SECRET]",
             f"Keys start with {begin}. They are long.": "Keys start with [SECRET]. They are long.",
             begin + f"\n{line}" * 20_000 + f"\n{end}.": "[SECRET]."}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()] == list(texts.values())
