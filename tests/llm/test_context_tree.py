"""Context-tree weighting against a direct recursion, and the plain score against its formula."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import stratum.llm.context_tree as ct

DOCS = "doc_id long, text string, score int"
TEXTS = ["the cat sat on the mat", "The cat  ate\nthe rat", "", None, "a rat sat", "é té été the", "zebra", "the the the the cat"] * 2


def tokens(text):
    return (text or "").encode().lower().split()


class Tree:
    """Counts by decision and context, weighted by the textbook recursion."""

    def __init__(self, texts):
        self.seen = Counter()
        self.contexts = set()
        for data in texts:
            for decision, context, bit in self.steps(data):
                for depth in range(ct.DEPTH + 1):
                    self.seen[decision, context[:depth], bit] += 1
                    self.contexts.add((decision, context[:depth]))

    @staticmethod
    def steps(data):
        padded = ct.END * ct.DEPTH + data
        for i in range(ct.DEPTH, len(padded)):
            context = padded[i - ct.DEPTH : i][::-1]
            for bit in range(8):
                yield (1 << bit) | (padded[i] >> (8 - bit)), context, (padded[i] >> (7 - bit)) & 1

    def weighted(self, decision, context, memo):
        key = decision, context
        if key not in memo:
            zeros, ones = self.seen[*key, 0], self.seen[*key, 1]
            own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
            if len(context) < ct.DEPTH:
                below = sum(self.weighted(decision, context + bytes([b]), memo)[0] for b in range(256) if (decision, context + bytes([b])) in self.contexts)
                total = np.logaddexp(own, below) - math.log(2)
                memo[key] = total, math.exp(own - math.log(2) - total)
            else:
                memo[key] = own, 1.0
        return memo[key]

    def score(self, data, memo):
        result = 0.0
        for decision, context, bit in self.steps(data):
            p = 0.5
            for depth in range(ct.DEPTH, -1, -1):
                cut = context[:depth]
                n, total = self.seen[decision, cut, bit], self.seen[decision, cut, 0] + self.seen[decision, cut, 1]
                weight = self.weighted(decision, cut, memo)[1]
                p = weight * (n + 0.5) / (total + 1) + (1 - weight) * p
            result += math.log10(p)
        return result


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_scores_match_the_recursion(spark, monkeypatch, block):
    monkeypatch.setattr(ct, "BLOCK", block)
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], DOCS)
    held = {i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 7 == 2}
    assert held
    training = [tokens(t) for i, t in enumerate(TEXTS) if i not in held]
    tree, memo = Tree([b" ".join(t) + ct.END for t in training]), {}
    counts = Counter(w for t in training for w in [*t, ct.END])
    n, v = sum(counts.values()), len(counts)
    got = ct.score_report(df).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        own = [*tokens(TEXTS[r.doc_id]), ct.END]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, tree.score(b" ".join(own[:-1]) + ct.END, memo), rel_tol=1e-6)


def test_held_out_texts_beat_the_plain_score(spark, data_root):
    rows = ct.score_report(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[1] < rows[0] < 0


def test_empty_table_and_no_training_texts(spark):
    df = spark.createDataFrame([(1, "ab", 0)], DOCS)
    assert ct.score_report(df.limit(0)).collect() == []
    row = ct.language_model_scores(df, F.lit(True)).first()
    assert math.isclose(row.score, 24 * math.log10(0.5), rel_tol=1e-9) and row.n_known == 0
