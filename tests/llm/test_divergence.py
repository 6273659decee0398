"""Differences between sources against a plain count over all pairs and terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stratum.llm import divergence
from stratum.llm.divergence import source_divergence

DOCS = "doc_id long, text string, lang string, source string, term string, n string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute(rows, least, top=50):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = ["".join(c.lower() if c < "\x80" else c for c in term) for term in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, had in docs.items():
        kept = {t for t, n in had.items() if n >= least}
        own = {s: {t: n for t, n in c.items() if t in kept} for (x, s), c in groups.items() if x == lang}
        whole = sum((Counter(c) for c in own.values()), Counter())
        p = lambda counts, t: 1 + 10**9 * (counts.get(t, 0) + 5) // (sum(counts.values()) + 5 * len(kept))
        shares = {s: {t: p(c, t) for t in kept} for s, c in own.items()}
        for s, c in own.items():
            pairs = [(-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(p(whole, t) - shares[s][t], t.encode(), t) for t in kept if c.get(t) and shares[s][t] > p(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def made_up(seed=5):
    """Sources with words of their own, one that holds most rows, repeated and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 3))) for _ in range(150)]
    rows = []
    for i in range(500):
        source = r.choice(["hot"] * 9 + [f"s{n}" for n in range(9)])
        text = " ".join(r.choice(words[hash_ : hash_ + 60]) for hash_ in [len(source) * 20] for _ in range(r.randint(0, 40)))
        rows.append((i, text, r.choice(["en", "de", None]), source, "clash", "clash"))
    rows += [rows[3]] * 5
    rows += [(900, None, "en", "silent", "", ""), (901, "A-b'C 12é", None, None, "", ""), (902, "rare", "xx", "one", "", ""), (903, "", "xx", "two", "", ""), (904, "Ab " * 50_000, "en", "long", "", "")]
    return rows


@pytest.mark.parametrize(("sources", "terms"), [(32, 4096), (3, 16)])
def test_matches_brute_force(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES", sources)
    monkeypatch.setattr(divergence, "TERMS", terms)
    rows = made_up()
    got = source_divergence(spark.createDataFrame(rows, DOCS), least_documents=20).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute(rows, 20)


def test_whole_table_matches_brute_force(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in docs.collect()]
    assert {tuple(r) for r in source_divergence(docs).collect()} == brute(rows, 30)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).collect() == []
