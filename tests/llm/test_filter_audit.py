"""The filter audit against a plain pass over made-up documents, filter by filter."""

import re
from itertools import permutations

import numpy as np

from crashlake.llm import filter_audit, text_arrays
from crashlake.llm.filter_audit import audit_filters, text_counts, transducer


def plain_report(rows, labels):
    texts = {}
    for r in rows:
        if r.doc_id is not None:
            texts[r.text or ""] = min(r.doc_id, texts.get(r.text or "", r.doc_id))
    failed = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": r.doc_id is not None and r.doc_id > texts[text],
        }
        failed.append((r.source or "", {f for f in fails if fails[f]}, *labels.get(r.doc_id, (0, 0))))
    out, total = {}, {}
    for part in {f[0] for f in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                everyone = [f for f in failed if f[0] == part]
                redundant = sum(name in f[1] for f in everyone) - len(gone)
                unique = sum(f[1] == {name} for f in everyone)
                out[part, order, step] = (len(left), len(gone), redundant, unique, sum(f[2] for f in gone), sum(f[3] for f in gone))
                total[part, name] = total.get((part, name), 0) + len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_a_plain_pass(spark, documents):
    extra = [(None, "no id", "s1"), (None, "no id", None), (3, "ONE TWO", "s1"), (3, "ONE TWO", "s2"), (5, "ONE TWO", "s1"), (5, "ONE TWO", "s1"), (7, "a|b " * 60, "s1")]
    docs = documents.select("doc_id", "text", "source").union(spark.createDataFrame(extra, "doc_id long, text string, source string"))
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 300, 3)}
    labels = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in marks.items()] + [(0, 0, 0, "x"), (None, 1, 1, "x")], "doc_id long, quality int, toxic int, fails string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert got == plain_report(docs.collect(), marks)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).count() == len(got)


def test_counts_of_long_texts_and_colliding_words(monkeypatch):
    monkeypatch.setattr(text_arrays, "SLICE_BYTES", 1000)
    monkeypatch.setattr(filter_audit, "BLOCK", 64)
    # Two words of 2,048 letters whose polynomial hashes modulo 2**64 are equal.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    twins = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    texts = [" ".join(twins * 3), "", "é" * 5000, "one two " * 900 + "three", " \t"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    counts = text_counts(data, np.cumsum([0, *(len(t.encode()) for t in texts)]), transducer("#"))
    assert counts["words"].tolist() == [6, 0, 1, 1801, 0]
    assert counts["distinct"].tolist() == [2, 0, 1, 3, 0]
    assert counts["code_points"].tolist() == [len(t) for t in texts]


def test_every_word_can_share_one_hash(monkeypatch):
    monkeypatch.setattr(filter_audit, "word_hashes", lambda data, start, end: np.zeros(len(start), np.uint64))
    text = b"aa ab aa b ab ba aa"
    counts = text_counts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), transducer("#"))
    assert counts["distinct"].tolist() == [4]
