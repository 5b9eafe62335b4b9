"""Shards hold every document once, in equal numbers, and few bytes move."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlake.llm.resharding import min_cost_flow, planned_moves, read_shards, reshard, write_shards


def shards_of(layout):
    found = {}
    for r in read_shards(layout).collect():
        found.setdefault(r.shard, {})[r.slot] = (r.doc_id, r.text, r.size)
    assert all(sorted(rows) == list(range(len(rows))) for rows in found.values())
    return found


@pytest.mark.parametrize("shards", [3, 5, 8])
def test_every_document_stays_and_rows_are_even(documents, scratch_dir, shards):
    docs = documents.select("doc_id", "text").union(documents.limit(9).selectExpr("null", "text"))
    want = sorted(((r.doc_id, r.text, len((r.text or "").encode()) + 1) for r in docs.collect()), key=str)
    layout = write_shards(docs, f"{scratch_dir}/first", 5)
    before = shards_of(layout)
    evened = reshard(layout, f"{scratch_dir}/evened", shards)
    after = shards_of(evened)
    assert sorted((d for rows in after.values() for d in rows.values()), key=str) == want
    counts = [len(after.get(s, {})) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(want)
    stayed = {r.file for r in layout.collect()} & {r.file for r in evened.collect()}
    # Of as many shards as before, some only take rows, and their files stay as they are.
    assert stayed or shards != 5
    # A shard that remains gives away its smallest documents only.
    for shard in set(before) & set(range(shards)):
        sizes, kept = sorted(d[2] for d in before[shard].values()), [d for d in before[shard].values() if d in after[shard].values()]
        assert sorted(d[2] for d in kept)[-1] == sizes[-1]
    assert shards_of(reshard(evened, f"{scratch_dir}/again", shards)) == after


def test_empty_tables_have_no_shards(documents, scratch_dir):
    layout = write_shards(documents.limit(0), f"{scratch_dir}/first", 4)
    assert read_shards(reshard(layout, f"{scratch_dir}/evened", 4)).count() == 0


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 3), st.integers(1, 9)), min_size=1, max_size=5), st.integers(1, 4))
def test_moves_cost_as_little_as_any_other(found, shards):
    blocks = sorted((shard, rows, rows * size) for shard, rows, size in found)
    blocks.sort(key=lambda b: (b[0], b[2] / b[1]))
    rows = [(shard, size // n) for shard, n, size in blocks for _ in range(n)]
    least = None
    if shards ** len(rows) < 5000:
        for places in product(range(shards), repeat=len(rows)):
            counts = [places.count(s) for s in range(shards)]
            if max(counts) - min(counts) <= 1:
                cost = sum(size for (shard, size), to in zip(rows, places) if shard != to)
                least = cost if least is None else min(least, cost)
    counts, cost = [0] * shards, 0
    places = {s: [size for shard, size in rows if shard == s] for s in range(4)}
    for shard, first, end, to in planned_moves(blocks, shards):
        counts[to] += end - first
        cost += sum(places[shard][first:end])
        if shard < shards:
            counts[shard] -= end - first
    counts = [n + len(places[s]) for s, n in enumerate(counts)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    assert least is None or cost == least


def test_flow_takes_the_cheaper_way_first():
    arcs = [("s", "a", 4, 0), ("a", "t", 3, 5), ("a", "b", 2, 1), ("b", "t", 9, 1), ("s", "b", 1, 7)]
    assert min_cost_flow(arcs, "s", "t") == [4, 2, 2, 3, 1]
