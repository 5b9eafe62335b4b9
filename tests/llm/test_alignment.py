"""Token alignment against both tokenizer libraries and a plain comparison of ends."""

import os
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crashlake.llm import alignment
from crashlake.llm.alignment import Fragment, Tokens, align_tokens


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(text, a, b):
    """Pairs of id lists, by walking over the token ends of both libraries."""
    if not text or "▁" in text:
        return []
    found = a.encode(" " + text, add_special_tokens=False)
    pieces = b.encode(text)
    sizes_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in pieces]
    ends = np.cumsum([len(t) for t in found.tokens]), np.cumsum(sizes_b)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        n, m = np.searchsorted(ends[0], end) + 1, np.searchsorted(ends[1], end) + 1
        groups.append((found.ids[i:n], pieces[j:m]))
        i, j = n, m
    return groups


@pytest.mark.parametrize("range_bytes", [1 << 20, 64])
def test_alignment_equals_a_plain_walk(spark, documents, paths, range_bytes):
    """Also where most texts are cut into ranges of 64 bytes."""
    # Made up for the test: scripts, numbers, odd spaces, names of special tokens.
    odd = ["x▁y z", "   lead  and trail  ", "2024-01-15 3.14159 1234567890", "日本語のテキスト、長い文。" * 9, "<|endoftext|> </s> <0x41>", "a\n\n b\t c", "🙂🙃 👩‍👩‍👧 ok", "!?;" * 60]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(5000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    groups = {r.doc_id: plain_groups(r.text, a, b) for r in docs.collect()}
    links = {i: Counter((x, y) for xs, ys in g for x in xs for y in ys) for i, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    want = {}
    for i, g in groups.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        scores = sum(n for p, n in links[i].items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links[i].items())
        want[i] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), links[i].total(), text, *scores)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *paths, range_bytes=range_bytes).collect()}
    assert got == want


def test_empty_table(documents, paths):
    assert align_tokens(documents.limit(0), *paths).count() == 0


def test_fragments_compose_in_any_bracketing():
    random.seed(3)
    for _ in range(200):
        ends = [np.array(sorted({*random.sample(range(1, 40), random.randint(1, 15)), 40})) for _ in "ab"]
        whole = Tokens(np.arange(len(ends[0])), ends[0], np.arange(len(ends[1])), ends[1])
        parts, rest = [], whole
        for at in sorted(random.sample(range(1, 40), 4)):
            # The two tokenizers may be cut at different places.
            left_a, right_a = rest.cut(at)
            left_b, right_b = rest.cut(max(0, at - random.randint(0, 3)))
            parts.append(Fragment.of(Tokens(*left_a[:2], *left_b[2:])))
            rest = Tokens(*right_a[:2], *right_b[2:])
        parts.append(Fragment.of(rest))
        want = [x.tolist() for x in Fragment.of(whole).whole()]
        while len(parts) > 1:
            k = random.randrange(len(parts) - 1)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        assert [x.tolist() for x in parts[0].whole()] == want


def test_working_memory_is_a_small_part_of_an_executor(monkeypatch, paths):
    monkeypatch.setattr(alignment.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    random.seed(2)
    words = ["".join(random.choices("aeioubdklmnrst", k=random.randint(1, 7))) for _ in range(500)]
    texts = [" " + " ".join(random.choices(words, k=400)) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    align = alignment._short_texts(tuple(paths), True)
    list(align(iter([batch.slice(0, 300)])))
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in align(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 100 << 20
