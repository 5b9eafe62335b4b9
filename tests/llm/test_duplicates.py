"""Duplicate finders and vector search against brute force over made-up rows."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlake.llm import jaccard, near_vectors
from crashlake.llm.graph import components
from crashlake.llm.jaccard import join_similar
from crashlake.llm.near_vectors import link_vectors
from crashlake.llm.nearest import nearest_rows
from crashlake.llm.repeats import remove_repeats
from crashlake.llm.storage import stored
from crashlake.llm.text_arrays import packed, slices
from ..oracle import plan_text


def groups_of(names, linked):
    """The smallest name each one reaches over ``linked(a, b)``."""
    group = {n: n for n in names}
    moved = True
    while moved:
        moved = False
        for a in names:
            for b in names:
                if group[a] < group[b] and linked(a, b):
                    group[b] = group[a]
                    moved = True
    return group


@pytest.mark.parametrize("words, percent, most_paired", [(3, 90, 64), (5, 80, 64), (5, 80, 2)])
def test_similar_documents_equal_brute_force(documents, monkeypatch, words, percent, most_paired):
    """Also where nearly every shared token is too crowded to pair its documents."""
    monkeypatch.setattr(jaccard, "MOST_PAIRED", most_paired)
    sets = {}
    for r in documents.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(documents, words, percent).collect()}
    groups = groups_of(sorted(sets), linked)
    assert got == {i: (len(s), groups[i]) for i, s in sets.items()}
    assert len(set(groups.values())) < len(groups) - 20


def test_colliding_words_are_told_apart(spark):
    # Two words of 2,048 letters whose polynomial hashes modulo 2**64 are equal.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["one two " + "".join(letters[b] for b in bits) for letters in ("ab", "ba")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.component_id for r in join_similar(docs, words=3, percent=90).collect()) == [0, 1]


@pytest.mark.parametrize("task_rows, segment", [(40_000, 2 << 20), (3, 2 << 20), (40_000, 130)])
def test_repeats_equal_brute_force(documents, task_rows, segment):
    """Also where the occurrences of one passage are compared part by part, and where
    texts are searched in segments."""
    seen, want = set(), {}
    for r in sorted(documents.collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[r.doc_id] = (len(data), np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeats(documents, task_rows=task_rows, segment=segment).collect()}
    assert got == want


def test_texts_are_sent_once_beside_kept_columns(spark, documents):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = plan_text(remove_repeats(stored(documents.select("doc_id", "text", "lang"), "texts"), keep=["lang"]))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#\w+, lang#\w+\]", plan), plan


def test_one_byte_repeated_for_megabytes(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.expr("repeat('a', 5000000)").alias("text"))
    row = remove_repeats(docs).first()
    assert (row.n_bytes, row.text, [tuple(r) for r in row.removed]) == (5_000_000, "a", [(1, 5_000_000)])


def test_a_vector_id_with_and_without_numbers_keeps_both_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (2, [1.0, 0.1])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 0, 1), (1, 1, 1), (2, 1, 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = random.normal(size=(160, 32))
    rows[40:80] = rows[:40] + random.normal(scale=0.25, size=(40, 32))
    rows[80:100] = rows[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(200 + i, v, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, score string")


def test_near_vectors_equal_brute_force(vectors):
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(vectors, slice_rows=50).collect()}
    usable = {r.vec_id: np.array(r.embedding) for r in vectors.where("vec_id < 200 or vec_id = 206").collect()}
    linked = lambda a, b: len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] / np.sqrt((usable[a] @ usable[a]) * (usable[b] @ usable[b])) >= 0.9
    groups = groups_of(sorted(usable), linked)
    want = {i: (sum(linked(i, j) for j in usable if j != i), groups[i], groups[i] == i) for i in usable}
    assert got == {r.vec_id: want.get(r.vec_id, (0, r.vec_id, True)) for r in vectors.collect()}


def test_slices_of_vectors_are_compared_without_sending_them_again(spark):
    random = np.random.default_rng(5)
    rows = [(i, 1, v.tolist()) for i, v in enumerate(random.normal(size=(200, 8)))]
    distinct = spark.createDataFrame(rows, "vec_id long, copies long, embedding array<float>")
    slices = stored(near_vectors.packed_slices(distinct, 10), "slices", rows_per_file=2)
    assert sum(len(r.vec_ids) // 8 for r in slices.collect()) == 200
    plan = near_vectors.slice_links(slices, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_nearest_vectors_equal_brute_force(vectors):
    got = nearest_rows(vectors, F.col("vec_id") % 10 == 0, k=4, shard_rows=30, query_rows=7).collect()
    usable = {r.vec_id: np.floor(256 * np.array(r.embedding + [0.0] * (32 - len(r.embedding)))) for r in vectors.where("vec_id not in (200, 203, 204, 205)").collect()}
    want = []
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ usable[i]), i) for i in usable if i != q)[:4]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_repeated_query_rows_are_searched_once(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(0, [float("nan"), 0.0]), (0, [None, 0.0])] + [(i, [i / 10, 0.0]) for i in range(1, 9)]
    got = nearest_rows(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=5).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_search_and_links_of_empty_tables(vectors, documents):
    assert link_vectors(vectors.limit(0)).count() == 0
    assert nearest_rows(vectors.limit(0), F.lit(True)).count() == 0
    assert join_similar(documents.limit(0)).count() == 0
    assert remove_repeats(documents.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_ngram_sets_need_little_working_memory():
    texts = [" ".join(str(k * 7919 % 99991) for k in range(i, i + 400)) for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    jaccard.word_sets(*packed(batch.column("text")[:10]), 5)
    tracemalloc.start()
    try:
        sizes = [len(s) for part in slices([batch]) for s in jaccard.word_sets(*packed(part.column("text")), 5)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [396] * len(texts)
    assert peak < 32 << 20, peak >> 20
