"""Packed sequences: every token once and in place, no sequence too long, and few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import packing
from stratum.llm.packing import Sequences, pack, packed, token_pieces, training_sequences

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")
DOCS = "doc_id long, text string, start string, length string"


def sequences_used(lengths, capacity):
    number, place = packed(lengths, capacity)
    fill = defaultdict(list)
    for n, at, length in zip(number.tolist(), place.tolist(), lengths):
        fill[n].append((at, length))
    for parts in fill.values():
        end = 0
        for at, length in sorted(parts):
            assert at == end
            end += length
        assert end <= capacity
    assert sorted(fill) == list(range(len(fill)))
    return len(fill)


def fewest(lengths, capacity):
    """The true minimum, by trying every sequence for every piece."""
    best = len(lengths)

    def place(rest, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if not rest:
            best = len(fills)
            return
        for i in {fill: i for i, fill in enumerate(fills) if fill + rest[0] <= capacity}.values():
            place(rest[1:], [*fills[:i], fills[i] + rest[0], *fills[i + 1 :]])
        place(rest[1:], [*fills, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_close_to_the_minimum():
    r = random.Random(2)
    extra = 0
    for _ in range(150):
        lengths = [r.randint(8, 60) for _ in range(r.randint(1, 11))]
        least, got = fewest(lengths, 100), sequences_used(lengths, 100)
        sequences = Sequences(lengths, 100)
        sequences.best_fit()
        assert sequences.needed() <= least <= got <= least + 1
        extra += got - least
    assert extra <= 2


def test_search_saves_sequences():
    r = random.Random(4)
    lengths = [r.randint(600, 1100) for _ in range(600)]
    first = Sequences(lengths, 2048)
    first.best_fit()
    before = len(first.members)
    squares = sum(fill**2 for fill in first.fill)
    first.search()
    assert sum(fill**2 for fill in first.fill) > squares
    assert sequences_used(lengths, 2048) == sum(map(bool, first.members)) < before
    assert sequences_used([], 10) == 0 and sequences_used([10, 10, 1], 10) == 3 and sequences_used([5] * 9, 10) == 5


@needs_tokenizer
def test_every_token_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 10)  # several groups
    tokenizer = Tokenizer.from_file(FILE)
    texts = ["", None, " \n", "The cat's 123 mats!", "é ü <|endoftext|>x y\x1cz", "日本語 " * 700, "word " * 4999, "a" * 3000] + [f"some words {i} " * i for i in range(1, 30)] + ["copy"] * 12
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    rows = pack(token_pieces(df, FILE, 256), 256).collect()
    starts = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == starts[r.doc_id] == r.piece * 256 and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        starts[r.doc_id] += r.length
    assert dict(starts) == {i: len(x) for i, x in enumerate(ids)}
    fill = Counter()
    for r in rows:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 256 and len(fill) <= -(-sum(map(len, ids)) // 256) + len(rows) // 10 + 1

    sequences = training_sequences(df, FILE, 256).collect()
    assert sorted(len(r.ids) for r in sequences) and sum(len(r.ids) for r in sequences) == sum(map(len, ids))
    assert Counter(i for r in sequences for i in r.ids) == Counter(i for x in ids for i in x)
    assert training_sequences(df.limit(0), FILE).collect() == []


@needs_tokenizer
def test_whole_table_needs_no_more_than_its_tokens(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows = pack(token_pieces(docs, FILE)).collect()
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 2048)
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
