"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from stratum.llm import spelling
from stratum.llm.spelling import LETTERS, spelling_variants

DOCS = "doc_id long, text string, word string, n string"
RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def edits(word):
    """All strings one letter apart."""
    out = {word[:i] + c + word[i + k :] for i in range(len(word) + 1) for k in (0, 1) for c in LETTERS}
    return (out | {word[:i] + word[i + 1 :] for i in range(len(word))}) - {word}


def brute(texts, near_of):
    lower = lambda word: "".join(c.lower() if c < "\x80" else c for c in word)
    counts = Counter(lower(word) for text in texts for word in RUN.findall(text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: near_of(w, words) for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up(seed=6):
    """Words of few letters, so that many are close, with very different counts; chains of forms; odd texts."""
    r = random.Random(seed)
    words = ["".join(r.choice("abé") for _ in range(r.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(r.choice(words[: 1 << r.randint(1, 8)]) for _ in range(60)) for _ in range(150)]
    texts += [" ".join(w for i in range(6) for w in ["chain" + "s" * i] * 4**i)]
    texts += [None, "", "Straße\nSTRAßE straße,straše x€y", "aaaaa " * 20_000, "aaaa×b aaaa×b aaaa×b", "日本語"] + ["copies copied"] * 9
    return texts


@pytest.mark.parametrize("most_blocks", [1 << 22, 8])
def test_matches_brute_force(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)  # filters far too small may only cost time
    texts = made_up()
    got = spelling_variants(spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)).collect()
    assert {tuple(r) for r in got} == brute(texts, lambda w, words: [x for x in words if one_apart(w, x)])
    assert len(got) == len({r.word for r in got})


def test_whole_table_matches_brute_force(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    got = {tuple(r) for r in spelling_variants(docs).collect()}
    assert got == brute([r.text for r in docs.collect()], lambda w, words: [x for x in edits(w) if x in words])


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).collect() == []
