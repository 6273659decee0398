"""Token counts against the tokenizer itself, for whole texts and their prefixes."""

import os

import pytest
from tokenizers import Tokenizer

from stratum.llm.token_counts import characters_within, count_tokens, token_report

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")
TEXTS = ["", None, " \n", "The cat's 123 mats!", "é ü <|endoftext|>x y\x1cz", "été 日本語 😀😀", " lead and trail  ", "a" * 30_000, "word " * 20_000]


def test_counts_and_prefixes_are_exact(spark):
    tokenizer = Tokenizer.from_file(FILE)
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    for r in count_tokens(df, FILE).withColumn("fit", characters_within(5)).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.n_tokens == count(text)
        for end, at in list(zip(r.word_ends, r.tokens_at))[:20]:
            assert count(text[:end]) == at
        assert count(text[: r.fit]) <= 5
    report = {r.doc_id: r for r in token_report(df, FILE).collect()}
    assert report[8].over_limit and not report[3].over_limit and report[4].n_bytes == len(TEXTS[4].encode())
    assert token_report(df.limit(0), FILE).collect() == []


def test_texts_without_spaces_can_be_cut_inside(spark):
    tokenizer = Tokenizer.from_file(FILE)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = ["東京都の天気は晴れです。" * 30, "short words, then https://example.org/a/b?c=d&e=" + "f0-Z9_'s" * 20 + " end", "naïve😀café" * 25]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in count_tokens(df, FILE).withColumn("fit", characters_within(50)).collect():
        assert r.word_ends == sorted(r.word_ends) and r.tokens_at == sorted(r.tokens_at) and r.word_ends[-1] == len(texts[r.doc_id]) and r.tokens_at[-1] == r.n_tokens
        for end, at in zip(r.word_ends, r.tokens_at, strict=True):
            assert count(texts[r.doc_id][:end]) == at
        assert 30 <= count(texts[r.doc_id][: r.fit]) <= 50


def test_no_longer_prefix_fits_any_budget(spark):
    tokenizer = Tokenizer.from_file(FILE)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = ["The household's re'll 12345x, naïve-cooperation!!'s don'", "internationalisation" * 5 + "!?'re''s" * 6, "東京都の天気は晴れです。😀é" * 8, "ab" * 40 + "a" * 60]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    budgets = range(1, 60)
    for r in count_tokens(df, FILE).select("doc_id", *[characters_within(n).alias(f"fit{n}") for n in budgets]).collect():
        text = texts[r.doc_id]
        tokens = {end: count(text[:end]) for end in range(1, len(text) + 1) if text[end - 1] != " "}
        assert [r[f"fit{n}"] for n in budgets] == [max((end for end, at in tokens.items() if at <= n), default=0) for n in budgets]
        for n in (1, 7, 20, 41):
            one = token_report(df.where(f"doc_id = {r.doc_id}"), FILE, budget=n).first()
            assert one.chars_within_limit == r[f"fit{n}"]
