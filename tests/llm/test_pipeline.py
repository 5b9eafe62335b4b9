"""Stages of the corpus pipeline on unusual inputs."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import COLUMNS, balance_sources, cut_repeated_passages, keep_good_texts, keep_one_of_each_group, pack_sequences


@pytest.mark.parametrize("labels", [[], [(3, 0), (6, 0), (9, 0), (12, 0)]])
def test_all_texts_stay_when_labels_teach_nothing(spark, documents, scratch_dir, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert keep_good_texts(spark, documents, scratch_dir).count() == documents.count()


def test_documents_without_an_id_are_judged_by_their_text(spark, scratch_dir):
    texts = [(i if i < 300 else None, f"A calm and well written sentence, number {i}." if i % 2 else f"#$ {i} @@ || ~~ {i} %%", "en", "s", 40) for i in range(310)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = keep_good_texts(spark, docs, scratch_dir).cache()
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t, *_ in texts if t.startswith("A calm"))
    assert kept.select("doc_id").distinct().count() == kept.count() == keep_one_of_each_group(spark, kept, scratch_dir).count()


def test_cutting_passages_keeps_one_row_for_each(spark):
    """Also where rows repeat a doc_id."""
    passage = "a passage that stands in several documents of this small table, word for word, and is longer than a hundred bytes"
    rows = [(1, passage), (1, passage), (1, "short"), (2, f"before {passage} after"), (3, passage)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    cut = cut_repeated_passages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in cut) == sorted([(1, passage), (1, passage), (1, "short"), (2, "before  after")])
    assert all(r.n_chars == len(r.text) and r.lang == "en" for r in cut)


def test_a_small_source_does_not_shrink_the_sample(spark):
    docs = spark.createDataFrame([(i, "word " * 10, "en", "b" if i == 7 else "a", 50) for i in range(1000)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = balance_sources(spark, docs, "")
    assert kept.columns == COLUMNS and kept.count() > 520 and kept.where("source = 'b'").count() == 1


def test_packing_keeps_all_documents(spark, documents):
    packed = pack_sequences(spark, documents.select(*COLUMNS), "")
    assert packed.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()


def test_whole_pipeline(spark, documents, scratch_dir):
    documents.select(*COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert not packed.isEmpty()
    assert packed.join(documents, "doc_id", "left_anti").isEmpty()
