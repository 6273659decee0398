"""Benchmark decontamination against a brute-force search of every window."""

import hashlib
import re

from stratum.llm.decontaminate import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n_words int"
ITEMS = "item_id long, text string"


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(items):
    """Word runs by length, with the items that have them."""
    runs = {}
    for item, text in items:
        w = split(text)
        k = min(10, len(w))
        for i in range(len(w) - k + 1 if k else 0):
            runs.setdefault(k, {}).setdefault(tuple(w[i : i + k]), set()).add(str(item))
    return runs


def brute(text, runs):
    words, hit, found = split(text), set(), set()
    for k, known in runs.items():
        for j in range(len(words) - k + 1):
            if owners := known.get(tuple(words[j : j + k])):
                hit.update(range(j, j + k))
                found |= owners
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def check(docs, items, got):
    runs = windows(items)
    want = sorted([(d[0], *brute(d[1], runs)) for d in docs], key=str)
    assert sorted([tuple(r) for r in got.collect()], key=str) == want


def test_matches_brute_force_on_small_rows(spark):
    a = " ".join(f"a{i}" for i in range(25))
    items = [(1, a), (12, "One two THREE"), (2, "solo"), (3, None), (4, "..."), (5, a), (6, "É1 é2 x x x x x x x x x x"), (7, "u v w x y z q")]
    docs = [
        (1, "zz " + a + " yy"), (2, "one, two; three! one two"), (3, None), (4, ""), (5, "SOLO solo so lo"), (6, "a3 a4 a5 a6 a7 a8 a9 a10 a11"),
        (7, "a3 a4 a5 a6 a7 a8 a9 a10 a11 a12 b a3 a4 a5 a6 a7"), (8, "É1 é2 " + "x " * 30), (9, "é1 é2 " + "x " * 9), (1, "zz " + a + " yy"), (None, "solo"),
        (10, "u v w x y z"), (11, "b u v w x y z q"), (12, "a a a a a " * 500 + a), (1, "repeated id"),
    ]
    df = spark.createDataFrame([(*d, 7) for d in docs], DOCS)
    check(docs, items, contamination(df, spark.createDataFrame(items, ITEMS)))
    kept = drop_contaminated(df, spark.createDataFrame(items, ITEMS))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d[0] for d in docs if not brute(d[1], windows(items))[-1])


def test_matches_brute_force_on_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = contamination(docs, items)
    assert sum(r.contaminated for r in got.collect()) > 0
    check(rows, [tuple(r) for r in items.select("item_id", "text").collect()], got)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", 3)], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert contamination(docs.limit(0), items).collect() == []
    assert [tuple(r)[:4] for r in contamination(docs, items.limit(0)).collect()] == [(1, 3, 0, 0)]
