"""How quality filters overlap, and what each one costs in any order.

A document is read once. A transducer with two states, outside and inside a word, goes
over its UTF-8 bytes and writes for every byte what the filters count: beginnings and
ends of words, capitals, code points and symbols. The state after a byte depends on that
byte alone, so the table is applied to many bytes at once. The words it finds go into a
hash table that compares bytes before it calls two of them equal.

All orders of the filters are then computed from one small table: how many documents
fail each combination of filters.
"""

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.storage import read_table, stored
from crashlake.llm.text_arrays import mixed, packed, slices, spans, word_hashes

#: What the transducer writes for a byte.
STARTS, ENDS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Bytes compared at a time.
BLOCK = 1 << 20


def transducer(symbols: str) -> np.ndarray:
    """What to write for each state (0 outside a word, 1 inside) and byte."""
    byte = np.arange(256)
    space = np.isin(byte, list(b" \t\n\v\f\r"))
    count = CODE_POINT * (byte & 0xC0 != 0x80) + CAPITAL * ((byte >= 65) & (byte <= 90)) + SYMBOL * np.isin(byte, list(symbols.encode("ascii")))
    return np.array([count + STARTS * ~space, count + ENDS * space], np.uint8)


def same_bytes(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``left`` equal those from ``right``, range by range."""
    equal = np.ones(len(left), bool)
    block = (np.cumsum(length) - 1) // BLOCK
    bounds = np.flatnonzero(np.diff(block, prepend=-1))
    for a, b in zip(bounds.tolist(), [*bounds[1:].tolist(), len(left)]):
        if b - a == 1:
            equal[a] = np.array_equal(data[left[a] : left[a] + length[a]], data[right[a] : right[a] + length[a]])
        else:
            differ = data[spans(left[a:b], length[a:b])] != data[spans(right[a:b], length[a:b])]
            equal[a:b] = ~np.logical_or.reduceat(differ, np.cumsum(length[a:b]) - length[a:b])
    return equal


def distinct_words(data: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words are the first of their kind that the table has for their text.

    All words look for their slot at once: a free one is taken, an equal word ends the
    search, and a different one sends it to the next slot."""
    hashes = mixed(word_hashes(data, start, end) + mixed(text.astype(np.uint64)))
    bits = max(4, int(2 * len(start)).bit_length())
    slot = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1)
    new, open_ = np.zeros(len(start), bool), np.arange(len(start))
    while len(open_):
        free = table[slot[open_]] < 0
        table[slot[open_[free]]] = open_[free]
        holder = table[slot[open_]]
        own = holder == open_
        new[open_[own]] = True
        open_, holder = open_[~own], holder[~own]
        length = end[open_] - start[open_]
        alike = (hashes[open_] == hashes[holder]) & (text[open_] == text[holder]) & (length == end[holder] - start[holder])
        some = np.flatnonzero(alike)
        alike[some] = same_bytes(data, start[open_[some]], start[holder[some]], length[some])
        open_ = open_[~alike]
        slot[open_] = (slot[open_] + 1) % len(table)
    return new


def text_counts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of each text."""
    inside = table[1] & ENDS == 0
    before = np.zeros(len(data), np.uint8)
    before[1:] = inside[data[:-1]]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = 0
    written = table[before, data]

    def places(what: int) -> np.ndarray:
        return np.flatnonzero(written & what)

    def per_text(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, offsets))

    start, last = places(STARTS), offsets[1:][filled]
    end = np.sort(np.concatenate([places(ENDS), last[inside[data[last - 1]]]]))
    words = per_text(start)
    text = np.repeat(np.arange(len(words)), words)
    return {
        "words": words,
        "distinct": np.bincount(text[distinct_words(data, text, start, end)], minlength=len(words)),
        "capitals": per_text(places(CAPITAL)),
        "code_points": per_text(places(CODE_POINT)),
        "symbols": per_text(places(SYMBOL)),
    }


def failed_filters(docs: DataFrame, part: str, min_words: int, distinct_percent: int, capital_percent: int, symbols: str) -> DataFrame:
    """doc_id, part, a digest of the text, and the filters A to D it fails as bits."""
    table = transducer(symbols)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = packed(batch.column("text"))
            n = text_counts(data, offsets, table)
            fails = [n["words"] < min_words, 100 * n["distinct"] < distinct_percent * n["words"], 100 * n["capitals"] > capital_percent * n["code_points"], n["symbols"] > 0]
            bits = sum(f.astype(np.int32) << k for k, f in enumerate(fails))
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(bits, pa.int32())], ["doc_id", "part", "digest", "fails"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("text").cast("string"))
    return narrow.mapInArrow(read, "doc_id long, part string, digest binary, fails int")


def _with_copies(rows: DataFrame) -> DataFrame:
    """Documents per part, failed filters and labels, with filter E added for copies.

    Every document is first counted as a copy; those with the smallest doc_id of their
    text are then moved over. So a text with very many copies is one row per task."""
    kinds = ["part", "fails", "good", "toxic"]
    rows = stored(rows.groupBy("digest", "doc_id", *kinds).agg(F.count("*").alias("n")), "failed-filters")
    copy = F.col("fails").bitwiseOR(F.lit(16)).alias("fails")
    named = rows.where("doc_id is not null")
    first = named.groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kinds, "n")).alias("rows"))
    first = first.groupBy("digest").agg(F.min(F.struct("doc_id", "rows")).alias("first")).select(F.inline("first.rows"))
    counts = named.select("part", copy, "good", "toxic", "n")
    counts = counts.union(first.select("part", copy, "good", "toxic", -F.col("n"))).union(first.select(*kinds, "n"))
    return counts.union(rows.where("doc_id is null").select(*kinds, "n")).groupBy(*kinds).agg(F.sum("n").alias("n"))


def order_report(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Figures of every order and step. ``counts`` has for each set of failed filters
    (as bits) all its documents, the good ones and the toxic ones."""
    own = np.array([1 << FILTERS.index(f) for order in ORDERS for f in order])
    before = np.array([sum(1 << FILTERS.index(g) for g in order[:k]) for order in ORDERS for k in range(len(order))])
    failed = np.arange(len(counts))
    fails, caught = failed & own[:, None] > 0, failed & before[:, None] > 0
    removed = (fails & ~caught) @ counts
    total = {f: removed[own == f, 0].sum() for f in np.unique(own).tolist()}
    return {
        "kept": (~fails & ~caught) @ counts[:, 0],
        "removed": removed[:, 0],
        "redundant": (fails & caught) @ counts[:, 0],
        "unique_fails": counts[own, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": np.array([total[f] for f in own.tolist()]),
    }


def audit_filters(
    docs: DataFrame, labels: DataFrame, part: str = "source", min_words: int = 50, distinct_percent: int = 65, capital_percent: int = 5, symbols: str = "#$%&*|"
) -> DataFrame:
    """What each of five filters removes from each part of a corpus, in all 120 orders.

    A drops texts under ``min_words`` words, B those whose distinct words are under
    ``distinct_percent`` of all, C those with capitals A-Z above ``capital_percent`` of
    their characters, D those with one of the ASCII ``symbols``, and E texts that a
    document with a smaller doc_id also has.

    Takes doc_id, text and the column named by ``part`` of ``docs``, and doc_id, quality
    and toxic of ``labels``. A null text is empty, a null part the part ''. Rows that
    repeat a doc_id are counted each, and aren't copies of one another. Rows without a
    doc_id have no labels and are no copies. Where labels repeat a doc_id, one good or
    toxic label is enough. An empty table gives no rows.

    Returns per part, filter_order and step (1 to 5) the documents kept so far, removed
    by this step, redundant (they fail this filter too, but were gone already), those
    that fail this filter only, good and toxic ones removed here, and ``shapley``: what
    this filter removes summed over all orders.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_filters(docs, part, min_words, distinct_percent, capital_percent, symbols).join(marks, "doc_id", "left")
    counts = _with_copies(rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}))
    per_part = counts.groupBy("part", "fails").agg(*(F.sum(F.when(when, F.col("n")).otherwise(0)).alias(c) for c, when in (("documents", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))))
    per_part = per_part.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("counts"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, rows in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.zeros((1 << len(FILTERS), 3), np.int64)
                for r in rows:
                    counts[r["fails"]] = r["documents"], r["good"], r["toxic"]
                order = [o for o in ORDERS for _ in FILTERS]
                columns = {"part": [name] * len(order), "filter_order": order, "step": pa.array(list(range(1, 6)) * len(ORDERS), pa.int32())}
                yield pa.RecordBatch.from_pydict(columns | order_report(counts))

    figures = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return per_part.mapInArrow(report, f"part string, filter_order string, step int, {figures}")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over each source, in every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
