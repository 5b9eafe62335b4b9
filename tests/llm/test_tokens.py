"""Packing, token files and token counts against the tokenizer library itself."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crashlake.llm import tokens
from crashlake.llm.packing import best_fit_plan, pack_documents
from crashlake.llm.token_counts import BLOCK, WORD_START, TrieCounter, count_tokens, vocabulary_scores
from crashlake.llm.token_files import decode_values, encode_values, read_token_files, write_token_files
from crashlake.llm.tokens import PieceTokenizer


def library_ids(path, text, end_id):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end_id]


def test_packed_pieces_hold_all_tokens_without_gaps(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = pack_documents(documents, path, capacity=256).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    found, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 256 and r.start == 256 * r.piece
        found.setdefault(r.doc_id, []).extend(ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: library_ids(path, t, 1) for i, t in texts.items()}
    for parts in places.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_inside_texts_have_one_id(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    # Made up for the test: names of added tokens, whole, in capitals and split over two texts.
    texts = ["x <|endoftext|> y", "a<|startoftext|><|endoftext|>\u0338b", "<|ENDOFTEXT|> <|endoftext|>", "it's <|endof", "text|>  z", "<|endoftext|>"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, counts = PieceTokenizer(path).encode(data, np.cumsum([0, *(len(t.encode()) for t in texts)]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library_ids(path, t, 0)[:-1] for t in texts]


def test_colliding_words_keep_their_own_ids(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    # Two words of 2,048 letters whose polynomial hashes modulo 2**64 are equal.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join(letters[b] for b in bits) for letters in ("ab", "ba")]
    ids, counts = PieceTokenizer(path).encode(np.frombuffer("".join(texts).encode(), np.uint8), np.array([0, 2048, 4096]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library_ids(path, t, 0)[:-1] for t in texts]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=12))
def test_plan_places_every_item_once(counts):
    used, ranks = {}, {}
    for length, rank, places, sequence, offset in best_fit_plan(counts, 50):
        ranks.setdefault(length, []).extend(range(rank, rank + places))
        for k in range(places):
            used.setdefault(sequence + k, []).extend(range(offset, offset + length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    assert all(sorted(v) == list(range(len(v))) and len(v) <= 50 for v in used.values())
    total = sum(k * n for k, n in counts.items())
    assert math.ceil(total / 50) <= len(used) <= max(1, 2 * math.ceil(total / 50))


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_values_survive_coding(values):
    control, data = encode_values(np.array(values, np.uint32))
    assert decode_values(control, data, len(values)).tolist() == values


@pytest.mark.parametrize("empty", [False, True])
def test_token_files_round_trip(spark, documents, tokenizer_dir, scratch_dir, empty):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = documents.limit(0) if empty else documents
    write_token_files(docs, f"{scratch_dir}/files", path)
    start, want = 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = library_ids(path, r.text, 0)
        want.append((r.doc_id, start, len(ids), ids))
        start += len(ids)
    got = read_token_files(spark, f"{scratch_dir}/files").collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


def best_split(word, scores):
    """Number of pieces in the likeliest split of a word, by trying all last pieces."""
    word, longest = WORD_START + word, max(map(len, scores))
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - k][0] + scores[word[end - k : end]], -k, best[end - k][1] + 1) for k in range(1, min(end, longest) + 1) if word[end - k : end] in scores]
        score, _, count = max(options)
        best.append((score, count))
    return best[-1][1]


def test_token_counts_equal_the_best_split_of_each_word(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    scores = vocabulary_scores(path)
    for r, text in [(r, r.text) for r in count_tokens(documents, path).join(documents.select("doc_id", "text"), "doc_id").collect()]:
        words = (text or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(best_split(w, scores) for w in words))


def test_long_words_are_counted_whole(tokenizer_dir):
    scores = vocabulary_scores(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    # Made up for the test: text without spaces, an address, and a run longer than a block.
    chinese = "我们在城市的道路上看到了很多车辆，今天的天气非常好。" * 20
    address = "https://www.example.org/archive/2024/transportation/collisions/index.html?borough=queens&street=northern+boulevard"
    run = "internationalisation的道路" * (BLOCK // 25)
    texts = [chinese, f"see {address} and {address}x", "", run, "short words"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    words, tokens = TrieCounter(scores).count(data, offsets)
    assert words.tolist() == [1, 4, 0, 1, 2]
    assert tokens.tolist() == [sum(best_split(w, scores) for w in t.encode().split()) for t in texts]


def test_texts_are_tokenized_in_small_parts(tokenizer_dir, monkeypatch):
    path, sizes = os.path.join(tokenizer_dir, "word_bpe_49k.json"), []
    tokenizer = tokens.PieceTokenizer(path, slots=1 << 10)
    encode = tokenizer.encode
    monkeypatch.setattr(tokenizer, "encode", lambda data, offsets: (sizes.append(len(data)), encode(data, offsets))[1])
    monkeypatch.setattr(tokens, "tokenizer_of", lambda _: tokenizer)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["some words " * 5000] * 40})
    found = [n for part in tokens.encoded(iter([batch]), path, 1, "<u4") for n in part.column("n_tokens").to_pylist()]
    assert len(found) == 40 and len(set(found)) == 1
    assert sum(sizes) == 40 * 55_000 and max(sizes) < 600_000
