"""Held-out accuracy of the classifiers, and the sample's shares."""

import os

import pytest
from pyspark.sql import functions as F

from crashlake.llm.language import document_languages, fit_languages, identify_languages
from crashlake.llm.mixing import fitted_weights, mix_sources
from crashlake.llm.quality import ByteConvNet, document_quality, score_quality


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = document_quality(spark, data_dir).join(labels, "doc_id").where("held_out").select("quality", "predicted").collect()
    assert len(rows) > 500 and sum(r.quality == r.predicted for r in rows) / len(rows) > 0.97


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = document_languages(spark, data_dir).join(docs, "doc_id").where("held_out").select("lang", "lang_pred").collect()
    assert len(rows) > 1000 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_rare_languages_are_learned(spark):
    # Made up for the test: one language with 4,000 texts and one with 8.
    texts = [(i, f"the weather in the city was good on day {i}", "en") for i in range(4000)]
    texts += [(i, f"på gården växer äpplen och björnbär år {i}", "sv") for i in range(5000, 5008)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("lang = 'sv'"), fit_languages(docs, sample_rows=50)).collect()
    assert [r.nearest for r in found] == ["sv"] * 8


def test_models_take_odd_rows(documents):
    rows = score_quality(documents, ByteConvNet()).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    found = identify_languages(documents, fit_languages(documents)).join(documents.select("doc_id", "text"), "doc_id").collect()
    for r in found:
        letters = any(c.isalpha() for c in r.text or "")
        assert r.nearest == ("en" if letters else "und") and 0 <= r.score <= 1
        assert r.lang_pred in (r.nearest, "und")
    assert identify_languages(documents.limit(0), fit_languages(documents.limit(0))).count() == 0


def test_weights_meet_the_target_shares(spark):
    cells = [(s, lang, (3 + len(s)) * (5 if lang == "en" else 2) * 100) for s in ("a", "bb", "cccc") for lang in ("en", "de")]
    cells = spark.createDataFrame(cells, "source string, lang string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 0.4), ("bb", 0.3), ("cccc", 0.3)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.6), ("de", 0.4)], "lang string, share double"),
    }
    fit = fitted_weights(cells, targets, share=0.3)
    for name, target in targets.items():
        got = {r[0]: r[1] for r in fit.groupBy(name).agg(F.sum("weight")).collect()}
        for r in target.collect():
            assert got[r[0]] / sum(got.values()) == pytest.approx(r.share, abs=2e-3)


def test_mixing_draws_all_that_the_targets_allow(spark):
    # Source a has 8,000 words and b 2,000. Equal shares allow 4,000 of 10,000; their own shares allow all.
    docs = spark.createDataFrame([(i, "word " * 10, "a" if i % 5 else "b", "en") for i in range(1000)], "doc_id long, text string, source string, lang string")
    for power, rates in ((0.0, {"a": 0.25, "b": 1.0}), (1.0, {"a": 1.0, "b": 1.0})):
        rows = mix_sources(docs, {"source": power, "lang": 1.0, "topic": 1.0}, share=None).select("source", "probability").distinct().collect()
        assert {r.source: r.probability for r in rows} == pytest.approx(rates, abs=0.01)
    assert mix_sources(docs.limit(0), share=None).count() == 0


def test_mixing_keeps_every_row_and_odd_ones(documents):
    rows = mix_sources(documents).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.probability <= 1 for r in rows) and all(r.chosen for r in rows if not r.n_words)
    assert mix_sources(documents.limit(0)).count() == 0
