"""Toxicity and quality: held-out accuracy, odd rows, and parts against direct computation."""

import numpy as np
import pyarrow as pa
import pytest

from stratum.llm.quality import new_model, passages, quality_report
from stratum.llm.toxicity import automaton, drop_toxic, fold, matches, toxicity_report


@pytest.mark.parametrize("report, label, floor", [(toxicity_report, "toxic", 0.93), (quality_report, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, report, label, floor):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = report(docs, labels).where("held_out").join(labels, "doc_id").select(label, "predicted", "score").collect()
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r[label] == r.predicted for r in rows]) >= floor


@pytest.mark.parametrize("report", [toxicity_report, quality_report])
def test_odd_rows_and_missing_labels(spark, report):
    # Made-up texts.
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "you idiot", 0.5), (3, "x " * 50_000, 0.5), (3, "x", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        assert len([r for r in report(docs, known).collect() if 0 <= r.score <= 1]) == 5
    assert report(docs.limit(0), labels).collect() == []
    if report is toxicity_report:
        kept = drop_toxic(docs, labels.limit(0))
        assert kept.columns == docs.columns and sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 3, 3]


def test_folded_terms_count_as_words_outside_exceptions():
    terms = automaton([("idiot", True), ("clown", True), ("réeux", False)])
    found = lambda text: [text[a:b] for _, a, b in matches(text, terms)]
    assert found("an 1D10T, an іdіоt### but no idiotic clown fish or a clown") == ["1D10T", "іdіоt", "clown"]
    assert found("réeuxment préeux Réeux") == ["réeux", "Réeux"]
    assert len(fold("İß½ﬁ日")) == 5


def test_attention_gradients_match_differences():
    x, sizes = passages(pa.array(["Some words here. " * 200, "A!! B!! C!!", None, ""]))
    assert sizes.tolist() == [4, 1, 1, 1]
    model, truth = new_model(x), np.array([1.0, 0.0, 1.0, 0.0])
    x = (x - model.mean) / model.scale
    loss = lambda: -np.mean(np.log(np.where(truth == 1, s := model.forward(x, sizes)["score"], 1 - s)))
    for name, gradient in model.gradients(x, sizes, truth).items():
        value, at = model.parameters[name], (0,) * gradient.ndim
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - gradient[at]) < 1e-6, name
        value[at] += 1e-5
