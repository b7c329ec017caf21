"""Language identification.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetveil.llm import languages

SENTENCES = {
    "en": "the weather is nice and we are going to walk through the old town with our friends",
    "de": "das Wetter ist schön und wir gehen mit unseren Freunden durch die alte Stadt",
    "fi": "sää on kaunis ja kävelemme vanhan kaupungin läpi ystäviemme kanssa"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(" ".join(np.random.default_rng(i).permutation(text.split())), lang)
            for lang, text in SENTENCES.items() for i in range(10)]
    return languages.fit(spark.createDataFrame(rows + [(None, "xx"), ("only text", None), ("12", "yy")],
                                               "text string, lang string"))


def test_only_readable_labelled_texts_teach(model):
    assert model.langs == ["de", "en", "fi"]


def test_probabilities_equal_plain_bayes(model, monkeypatch):
    texts = ["", "...", "Die alte Stadt", "old friends, old town " * 40, "!"]
    want = []
    for text in texts:
        logs = model.prior + sum((model.matrix[g].astype(float) for part in languages.grams(text)
                                  for g in part), np.zeros(3))
        want.append(np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum())
    assert np.allclose(model.posteriors(texts), want)
    monkeypatch.setattr(languages, "SLICE", 50)  # long texts in slices
    assert np.allclose(model.posteriors(texts), want)


def test_grams_fold_case_and_gaps():
    assert np.array_equal(*(np.concatenate(list(languages.grams(t))) for t in ("Ab  c", "aB, C")))
    assert sum(map(len, languages.grams("abcd"))) == 4 + 4 + 3


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 !"), (4, "Stadt"), (4, "Stadt"), (5, "kaupungin läpi " * 90_000)]
    docs = spark.createDataFrame([(i, t, "?") for i, t in rows], "doc_id long, text string, lang_pred string")
    got = [(r.doc.doc_id, r.lang_pred) for r in languages.identify(docs, model).collect()]
    assert sorted(got) == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de"), (5, "fi")]
    assert languages.identify(docs.limit(0), model).count() == 0


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert languages.fit(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert languages.identify(docs, None).first().lang_pred == "und"


def test_held_out_documents(spark, medium):
    rows = languages.document_languages(spark, medium)
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    right = rows.where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97 and rows.where("not score between 0 and 1").isEmpty()
