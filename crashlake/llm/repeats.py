"""Cut text that also stands earlier in the corpus: every byte of a repeated passage.

Comparing all passages of a corpus with each other is reduced to those that can be
equal. In each passage of the given length the substring with the smallest hash is
its anchor, so equal passages have equal anchors at equal places. Only anchors that
occur twice are followed up: their surroundings meet in one task, which sorts the
suffixes after the anchor and, reversed, the text before it. The sort compares two
suffixes by their prefix hashes, with a binary search for the common part, and checks
the common parts it has found byte by byte. Passages around one anchor are equal
where their left and right parts lie in the same run of the two sorted lists.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.storage import read_table
from crashlake.llm.text_arrays import SLICE_BYTES, SubstringHashes, mixed, packed, slices, spans

#: Bytes of an anchor.
ANCHOR = 24
#: Occurrences of one anchor that are sorted together; more are compared part by part.
TASK_ROWS = 40_000
#: Anchors whose passages are looked through at once.
BLOCK = 1 << 14


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[: len(values) - step], values[step:])
        done += step
    return values


def anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose hash is the smallest of some passage of ``length`` bytes, and the
    starts of the first and the last such passage (they follow each other)."""
    width = length - ANCHOR + 1
    if len(hashes) < width:
        return (np.zeros(0, np.int64),) * 3
    rank = (mixed(hashes) >> np.uint64(32)).astype(np.uint32)
    least = _sliding(rank, width, np.minimum)
    edge = np.zeros(width - 1, np.uint32)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == rank)
    # Passages before the first or after the last one that holds the place count as edge.
    lowest = np.concatenate([edge, least, edge])
    first, last = np.empty_like(at), np.empty_like(at)
    for a in range(0, len(at), BLOCK):
        some = at[a : a + BLOCK]
        passage = some[:, None] + np.arange(width)
        own = (lowest[passage] == rank[some][:, None]) & (passage >= width - 1) & (passage < width - 1 + len(least))
        first[a : a + BLOCK] = some - (width - 1) + own.argmax(axis=1)
        last[a : a + BLOCK] = some - own[:, ::-1].argmax(axis=1)
    return at, first, last


class SuffixOrder:
    """Sort rows of equal width by content within groups, and give the common length
    of neighbours. ``size`` tells how much of each row is text."""

    def __init__(self, rows: np.ndarray, size: np.ndarray, group: np.ndarray):
        self.rows, self.size = rows, size
        for seed in range(1, 100):
            self._hash(seed)
            self.order = self._merge_sort(group)
            a, b = self.order[:-1], self.order[1:]
            self.common = np.where(group[a] == group[b], self._common(a, b), -1)
            # The hashes say these parts are equal; the bytes have to agree.
            inside = np.arange(rows.shape[1]) < self.common[:, None]
            if not ((rows[a] != rows[b]) & inside).any():
                return

    def _hash(self, seed: int) -> None:
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
        power = np.cumprod(np.full(self.rows.shape[1], 0x9E3779B97F4A7C15 + 2 * seed, np.uint64))
        self.prefix = np.zeros((len(self.rows), self.rows.shape[1] + 1), np.uint64)
        np.cumsum(codes[self.rows] * power, axis=1, out=self.prefix[:, 1:])

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.prefix[a, middle] == self.prefix[b, middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether row a comes before row b; a row that ends first does."""
        at = self._common(a, b)
        last = self.rows.shape[1] - 1
        left = np.where(at < self.size[a], self.rows[a, np.minimum(at, last)].astype(int), -1)
        right = np.where(at < self.size[b], self.rows[b, np.minimum(at, last)].astype(int), -1)
        return left < right

    def _merge_sort(self, group: np.ndarray) -> np.ndarray:
        """Merge neighbouring runs of all groups at once: the place of a row in the
        merged run is its own plus the number of rows before it in the other run."""
        order = np.argsort(group, kind="stable")
        first = np.flatnonzero(np.diff(group[order], prepend=group[order][:1] - 1))
        start = np.repeat(first, np.diff(np.append(first, len(order))))
        end = np.repeat(np.append(first[1:], len(order)), np.diff(np.append(first, len(order))))
        width = 1
        while True:
            live = np.flatnonzero(end - start > width)
            if not len(live):
                return order
            own = (live - start[live]) // width
            second = own % 2 == 1
            other = np.minimum(start[live] + (own ^ 1) * width, end[live])
            low, high = other.copy(), np.minimum(other + width, end[live])
            while True:
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                there, here = order[middle], order[live[open_]]
                # Equal rows keep their order: those of the first run come first.
                ahead = np.where(second[open_], ~self._before(here, there), self._before(there, here))
                low[open_[ahead]] = middle[ahead] + 1
                high[open_[~ahead]] = middle[~ahead]
            place = start[live] + own // 2 * 2 * width + (live - start[live]) % width + low - other
            merged = order.copy()
            merged[place] = order[live]
            order = merged
            width *= 2

    def runs(self, length: int) -> np.ndarray:
        """For each row the number of its run of rows that share ``length`` bytes."""
        out = np.zeros(len(self.order), np.int64)
        out[self.order[1:]] = np.cumsum(self.common < length)
        return out


def repeated_ranges(anchor: np.ndarray, place: np.ndarray, left: np.ndarray, before: np.ndarray, right: np.ndarray, after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated passages around each anchor reach: bytes before it and
    after its start; both 0 where no passage also starts at an earlier place.

    ``left`` holds the text before each anchor, last byte first, ``right`` the text
    from it on; ``before`` and ``after`` their sizes. ``place`` orders occurrences."""
    order = np.argsort(place, kind="stable")
    reach = length - ANCHOR
    lefts, rights = SuffixOrder(left, before, anchor), SuffixOrder(right, after, anchor)
    back, ahead = np.full(len(anchor), -1), np.zeros(len(anchor), np.int64)
    for offset in range(reach + 1):
        rows = order[(before[order] >= offset) & (after[order] >= length - offset)]
        key = lefts.runs(offset)[rows] * len(anchor) + rights.runs(length - offset)[rows]
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        later = rows[place[rows[first]][which] < place[rows]]
        ahead[later] = np.maximum(ahead[later], length - offset)
        back[later] = offset
    return np.maximum(back, 0), ahead


def merged_ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each document (a small number), joined where they touch."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    base = doc.astype(np.int64) << 40
    reach = np.maximum.accumulate(base + end)
    first = np.flatnonzero(np.concatenate([[True], base[1:] + start[1:] > reach[:-1]])[: len(doc)])
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return doc[first], start[first], (reach[last] - base[first])


def _segments(batch: pa.RecordBatch, length: int, segment: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The batch's doc_ids, bytes and offsets. Texts above ``segment`` bytes follow one by
    one in segments, with the place where each starts: memory doesn't grow with a text.
    Every passage of ``length`` bytes is in exactly one of them."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    long = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False) > segment
    if not long.all():
        yield ids[~long], *packed(batch.column("text").filter(pa.array(~long))), 0
    for row in np.flatnonzero(long).tolist():
        data, _ = packed(batch.column("text").slice(row, 1))
        for start in range(0, len(data) - length + 1, segment):
            part = data[start : start + segment + length - 1]
            yield ids[row : row + 1], part, np.array([0, len(part)]), start


def _batch_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[SubstringHashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the bytes; of every anchor its text's row, its place in the bytes, how
    many bytes its passages have before it, and how many from it on."""
    hashes = SubstringHashes(data)
    keys = hashes.windows(ANCHOR)
    found = [anchors(keys[a : max(b - ANCHOR + 1, a)], length) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    row = np.repeat(np.arange(len(found)), [len(at) for at, _, _ in found])
    at, first, last = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return hashes, row, at + offsets[row], at - first, last + length - at


def _repeats(docs: DataFrame, length: int, task_rows: int, segment: int) -> DataFrame:
    """Ranges (doc_id, start, end) that together cover all repeated passages."""
    reach = length - ANCHOR

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (t for batch in slices(batches) for t in _segments(batch, length, segment)):
            names, data, offsets, _ = texts
            hashes, row, at, _, _ = _batch_anchors(data, offsets, length)
            key = hashes.of(at, at + ANCHOR)
            order = np.lexsort((key, row))
            new = np.flatnonzero((np.diff(row[order], prepend=-1) != 0) | (np.diff(key[order], prepend=key[order][:1]) != 0))
            count = np.diff(np.append(new, len(order)))
            ids = names[row[order[new]]]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(key[order[new]].view(np.int64)), pa.array(count, pa.int64())], ["doc_id", "anchor", "n"])

    found = docs.select("doc_id", "text").mapInArrow(find, "doc_id long, anchor long, n long")
    shared = found.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    shared = found.select("doc_id", "anchor").join(shared, "anchor")
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", F.ceil(F.col("total") / task_rows).alias("slices"))).alias("wanted"))
    wanted = wanted.select("doc_id", F.col("wanted.anchor").alias("anchors"), F.col("wanted.slices").alias("slices"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ((b, t) for b in slices(batches) for t in _segments(b, length, segment)):
            ids, data, offsets, origin = texts
            hashes, row, at, before, after = _batch_anchors(data, offsets, length)
            key = hashes.of(at, at + ANCHOR)
            wanted = [batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("anchors", "slices")]
            wanted[0] = wanted[0].astype(np.int64).view(np.uint64)
            keys, one = np.unique(wanted[0], return_index=True)
            where = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            some = np.flatnonzero(keys[where] == key)
            parts = wanted[1][one][where]
            order = some[np.lexsort((at[some] - offsets[row[some]], ids[row[some]]))]
            row, at, key, parts, before, after = (x[order] for x in (row, at, key, parts, before, after))
            # Where the same surroundings stand earlier in these texts, all is repeated; only the first go on.
            whole = mixed(hashes.of(at - before, at + after) + (before * 1000 + after).astype(np.uint64))
            _, first, which = np.unique(whole, return_index=True, return_inverse=True)
            first = first[which]
            place = origin + at - offsets[row]
            later = np.flatnonzero((ids[row[first]] != ids[row]) | (place[first] != place))
            doc, start, end = merged_ranges(row[later], (place - before)[later], (place + after)[later])
            kept = np.flatnonzero(first == np.arange(len(at)))
            size = before[kept] + after[kept]
            bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(bounds), pa.py_buffer(data[spans(at[kept] - before[kept], size)])])
            yield _occurrences(key[kept].view(np.int64), ids[row[kept]], place[kept], before[kept], after[kept], parts[kept], text)
            yield _occurrences(ids[doc], ids[doc], start, 0 * start, end - start, 0 * start + 1, pa.nulls(len(doc), pa.binary()))

    schema = "anchor long, doc_id long, place long, before long, after long, slices long, text binary"
    around = docs.join(wanted, "doc_id").mapInArrow(surround, schema)
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = (
        around.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
        .withColumn("other", F.explode(F.expr("sequence(0L, slices - 1)")))
        .withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")})
        .withColumn("task", F.when(F.col("slices") == 1, F.pmod("anchor", F.lit(tasks))).otherwise(F.xxhash64("anchor", "low", "high")))
        .select("task", "anchor", "doc_id", "place", "before", "after", "text")
    )

    def compare(table: pa.Table) -> pa.Table:
        anchor, doc_id, place, before, after = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "place", "before", "after"))
        open_ = np.flatnonzero(table.column("text").is_valid().to_numpy())
        start, end = place.copy(), place + after
        if len(open_):
            data = np.frombuffer(b"".join(table.column("text").drop_null().to_pylist()), np.uint8)
            size = before[open_] + after[open_]
            text = np.zeros((len(open_), reach + length), np.uint8)
            text.ravel()[spans(np.arange(len(open_)) * (reach + length) + reach - before[open_], size)] = data
            order = np.lexsort((place[open_], doc_id[open_]))
            moved = (np.diff(doc_id[open_][order], prepend=doc_id[open_][order][0]) != 0) | (np.diff(place[open_][order], prepend=0) != 0)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(moved)
            left = np.ascontiguousarray(text[:, :reach][:, ::-1])
            back, ahead = repeated_ranges(anchor[open_], rank, left, before[open_], text[:, reach:], after[open_], length)
            start[open_], end[open_] = place[open_] - back, place[open_] + ahead
        names, doc = np.unique(doc_id, return_inverse=True)
        some = end > start
        doc, start, end = merged_ranges(doc[some], start[some], end[some])
        return pa.table({"doc_id": names[doc], "start": start, "end": end})

    return split.groupBy("task").applyInArrow(compare, "doc_id long, start long, end long")


def _occurrences(anchor, doc_id, place, before, after, parts, text) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in (anchor, doc_id, place, before, after, parts)]
    return pa.RecordBatch.from_arrays([*columns, text], ["anchor", "doc_id", "place", "before", "after", "slices", "text"])


def remove_repeats(docs: DataFrame, length: int = 100, task_rows: int = TASK_ROWS, keep: Sequence[str] = (), segment: int = SLICE_BYTES) -> DataFrame:
    """Remove every byte covered by a passage of ``length`` bytes that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.

    Takes doc_id and text; of other columns those named in ``keep`` go along with their
    rows. Returns doc_id, n_bytes, ``removed`` (the ranges cut, as start and end), ``kept``
    (the bytes left) and ``text`` (the same without characters that were cut in half). A null text has no
    bytes. Rows that repeat a doc_id count as one place and are all treated alike; rows without
    one lose nothing. An empty table gives no rows. Texts above ``segment`` bytes are
    searched piece by piece, with the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    kept_columns = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.schema[2:])
    nameless, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    found = _repeats(docs, length, task_rows, segment).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = packed(batch.column("text"))
            kept, removed = [], []
            for a, b, starts, ends in zip(offsets[:-1].tolist(), offsets[1:].tolist(), *(batch.column(c).to_pylist() for c in ("starts", "ends"))):
                text, ranges = data[a:b].tobytes(), []
                if starts:
                    _, first, last = merged_ranges(np.zeros(len(starts), np.int64), np.array(starts), np.array(ends))
                    ranges = list(zip(first.tolist(), last.tolist()))
                    text = b"".join(text[p:q] for p, q in zip([0, *last.tolist()], [*first.tolist(), len(text)]))
                kept.append(text)
                removed.append([{"start": p, "end": q} for p, q in ranges])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary()), pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())]
            columns += [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept", "text", *keep])

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, text string" + kept_columns
    # Both joins deal out the same documents with the same columns, so Spark sends their texts only once.
    nameless = nameless.select("*", *(F.lit(None).cast("array<long>").alias(c) for c in ("starts", "ends")))
    return docs.join(found, "doc_id", "left").mapInArrow(cut, schema).union(nameless.mapInArrow(cut, schema))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages of 100 bytes that stand earlier, and a
    checksum of what it keeps."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
