"""Align the tokens of two tokenizers by the bytes they cover.

Where tokens of both end at the same byte, a group closes; its tokens are linked with one
another. A byte range of a text can be aligned without the rest: it gives an open
beginning up to its first common end, the groups closed after that, and an open
remainder. Two neighbouring fragments compose into one of the same form, in any
bracketing. So a very long text is cut into ranges that different tasks tokenize, and
their fragments are merged level by level. Shorter texts are one fragment each.

How often two ids are linked is counted in documents over the whole corpus. The counts
return to blocks of neighbouring documents, each pair once a block.
"""

import hashlib
import os
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.storage import read_table, stored
from crashlake.llm.text_arrays import packed, slices, spans
from crashlake.llm.tokens import PieceTokenizer, piece_starts

#: Bytes of a text that one task tokenizes at a time, and fragments merged at a time.
RANGE_BYTES = 1 << 20
FAN_IN = 8
#: Slices of documents that share one list of counts.
BLOCK_SLICES = 32
#: Links written out one by one; larger groups are counted by distinct ids first.
MOST_LINKS = 64

SUMMARY = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<long>, times array<int>"


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Text starts, and spaces after something else: no word piece reaches over them."""
    start = data == 32
    start[1:] &= data[:-1] != 32
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(start)


class WordPieceTokenizer(PieceTokenizer):
    """A SentencePiece model over texts that begin with a space: the one it adds."""

    def __init__(self, path: str, slots: int = 1 << 21, keep_ids: int = 1 << 23):
        from sentencepiece import SentencePieceProcessor

        self.model, self.codes = SentencePieceProcessor(model_file=path), {}
        self.lone_space = [self.model.piece_to_id("▁")]
        self._remember(slots, keep_ids)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return word_starts(data, offsets)

    def _ids_of(self, pieces: list[str]) -> list[list[int]]:
        found = self.model.encode([p[1:] for p in pieces], num_threads=1)
        return [ids if len(piece) > 1 else self.lone_space for ids, piece in zip(found, pieces)]


class Vocabularies:
    """Both tokenizers, and how many bytes each of their ids covers."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = PieceTokenizer(path_a, plain_names=True), WordPieceTokenizer(path_b)
        names, model = self.a.tokenizer.get_vocab(), self.b.model
        self.size_a = np.zeros(max(names.values()) + 1, np.int64)
        self.size_a[list(names.values())] = [len(name) for name in names]  # one character stands for a byte
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.size_b = np.array([1 if model.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in enumerate(pieces)])


_vocabularies: dict[tuple[str, str], Vocabularies] = {}


def vocabularies_of(paths: tuple[str, str]) -> Vocabularies:
    """One per worker process; later tasks go on with the pieces it remembers."""
    if paths not in _vocabularies:
        _vocabularies[paths] = Vocabularies(*paths)
    return _vocabularies[paths]


class Tokens(NamedTuple):
    """Ids of both tokenizers with the byte offsets where they end."""

    a: np.ndarray
    end_a: np.ndarray
    b: np.ndarray
    end_b: np.ndarray

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(*map(np.concatenate, zip(self, other)))

    def cut(self, end: int) -> tuple["Tokens", "Tokens"]:
        """The tokens up to an offset, and those after it."""
        k, m = np.searchsorted(self.end_a, end, "right"), np.searchsorted(self.end_b, end, "right")
        return Tokens(self.a[:k], self.end_a[:k], self.b[:m], self.end_b[:m]), Tokens(self.a[k:], self.end_a[k:], self.b[m:], self.end_b[m:])


class Groups(NamedTuple):
    """Closed groups: all ids in a row, and how many of each tokenizer a group has."""

    a: np.ndarray
    b: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray

    def __add__(self, other: "Groups") -> "Groups":
        return Groups(*map(np.concatenate, zip(self, other)))


NO_TOKENS = Tokens(*[np.zeros(0, np.int64)] * 4)
NO_GROUPS = Groups(*[np.zeros(0, np.int64)] * 4)


def common_ends(tokens: Tokens) -> np.ndarray:
    """Offsets where tokens of both tokenizers end."""
    low = min(tokens.end_a[:1].tolist() + tokens.end_b[:1].tolist(), default=0)
    seen = np.zeros(max(tokens.end_a[-1:].tolist() + tokens.end_b[-1:].tolist(), default=0) - low + 1, bool)
    seen[tokens.end_a - low] = True
    return tokens.end_b[seen[tokens.end_b - low]]


def closed(tokens: Tokens, ends: np.ndarray) -> Groups:
    """Groups of tokens that lie between common ends, the last of which ends them all."""
    sizes = [np.diff(np.searchsorted(e, ends, "right"), prepend=0) for e in (tokens.end_a, tokens.end_b)]
    return Groups(tokens.a, tokens.b, *sizes)


class Fragment(NamedTuple):
    """What a byte range tells about its alignment. ``rest`` is None as long as no common
    end was found; ``head`` then holds all tokens."""

    head: Tokens
    groups: Groups = NO_GROUPS
    rest: Tokens | None = None

    @staticmethod
    def of(tokens: Tokens) -> "Fragment":
        ends = common_ends(tokens)
        if not len(ends):
            return Fragment(tokens)
        head, after = tokens.cut(ends[0])
        inner, rest = after.cut(ends[-1])
        return Fragment(head, closed(inner, ends[1:]), rest)

    def __add__(self, other: "Fragment") -> "Fragment":
        """The fragment of both ranges together."""
        if self.rest is None:
            joined = Fragment.of(self.head + other.head)
            return joined if other.rest is None else Fragment(joined.head, joined.groups + other.groups, other.rest)
        middle = self.rest + other.head
        ends = common_ends(middle)
        done, rest = middle.cut(ends[-1]) if len(ends) else (NO_TOKENS, middle)
        return Fragment(self.head, self.groups + closed(done, ends) + other.groups, rest if other.rest is None else other.rest)

    def whole(self) -> Groups:
        """The groups of a complete text, which begins and ends for both tokenizers."""
        return closed(self.head, common_ends(self.head)) + self.groups


def written(groups: Groups) -> np.ndarray:
    """Groups as text, such as ``a1,a2|b1;a3|b2,b3;``, in one byte array."""
    count_a, count_b = np.cumsum(groups.size_a), np.cumsum(groups.size_b)
    place_a = np.arange(len(groups.a)) + np.repeat(count_b - groups.size_b, groups.size_a)
    place_b = np.arange(len(groups.b)) + np.repeat(count_a, groups.size_b)
    ids, after = np.zeros(len(groups.a) + len(groups.b), np.int64), np.full(len(groups.a) + len(groups.b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = groups.a, groups.b
    after[place_a[count_a - 1]], after[place_b[count_b - 1]] = ord("|"), ord(";")
    width = len(str(ids.max(initial=0)))
    digits = np.zeros((len(ids), width + 1), np.uint8)
    digits[:, width] = after
    for k in range(width):
        digits[:, width - 1 - k] = ids // 10**k % 10 + 48
    shown = ids[:, None] >= 10 ** np.arange(width)[::-1]
    shown[:, -1] = True
    return digits[np.concatenate([shown, np.ones((len(ids), 1), bool)], axis=1)]


def linked_pairs(groups: Groups, text: np.ndarray, ids_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked id pairs of each text and how often they are linked. ``text`` has
    each group's text; a pair is the number a * ids_b + b."""
    first_a, first_b = np.cumsum(groups.size_a) - groups.size_a, np.cumsum(groups.size_b) - groups.size_b
    small = groups.size_a * groups.size_b <= MOST_LINKS
    group_a = np.repeat(np.arange(len(small)), groups.size_a)
    own = np.flatnonzero(small[group_a])
    times = groups.size_b[group_a[own]]
    other = spans(first_b[group_a[own]], times)
    owner = [np.repeat(text[group_a[own]], times)]
    pairs, weights = [np.repeat(groups.a[own], times) * ids_b + groups.b[other]], [np.ones(len(other), np.int64)]
    for g in np.flatnonzero(~small).tolist():
        a, n = np.unique(groups.a[first_a[g] : first_a[g] + groups.size_a[g]], return_counts=True)
        b, m = np.unique(groups.b[first_b[g] : first_b[g] + groups.size_b[g]], return_counts=True)
        pairs.append((a[:, None] * ids_b + b).ravel())
        weights.append((n[:, None] * m).ravel())
        owner.append(np.full(len(a) * len(b), text[g]))
    owner, pairs, weights = map(np.concatenate, (owner, pairs, weights))
    order = np.lexsort((pairs, owner))
    owner, pairs, weights = owner[order], pairs[order], weights[order]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
    return owner[new], pairs[new], np.add.reduceat(weights, new) if len(new) else weights


def summary(doc_id: pa.Array, groups: Groups, counts: np.ndarray, block: int, ids_b: int, digest: bool) -> pa.RecordBatch:
    """One row per text from the groups of all; ``counts`` is how many each text has."""
    text = np.repeat(np.arange(len(counts)), counts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    sums = [np.concatenate([[0], np.cumsum(x)])[bounds] for x in (groups.size_a, groups.size_b, groups.size_a * groups.size_b)]
    letters = written(groups)
    ends = np.concatenate([[0], np.flatnonzero(letters == ord(";")) + 1])[bounds].tolist()
    shown = [letters[a : max(b - 1, a)] for a, b in zip(ends, ends[1:])]
    shown = [hashlib.sha256(s).hexdigest() if len(s) and digest else s.tobytes().decode() for s in shown]
    owner, pairs, times = linked_pairs(groups, text, ids_b)
    starts = pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32())
    numbers = [np.diff(sums[0]), np.diff(sums[1]), counts, np.diff(sums[2])]
    columns = [doc_id, *(pa.array(n, pa.int64()) for n in numbers), pa.array(shown, pa.string()), pa.array(np.full(len(counts), block), pa.int64())]
    columns += [pa.ListArray.from_arrays(starts, pa.array(pairs, pa.int64())), pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "pairs", "times"])


def _short_texts(paths: tuple[str, str], digest: bool) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies_of(paths)
        for number, batch in enumerate(slices(batches)):
            data, offsets = packed(batch.column("text"))
            (a, count_a), (b, count_b) = both.a.encode(data, offsets), both.b.encode(data, offsets)
            text_a, text_b = (np.repeat(np.arange(len(offsets) - 1), n) for n in (count_a, count_b))
            size_a, size_b = both.size_a[a], both.size_b[b]
            covered = [np.bincount(t, s, len(offsets) - 1) == np.diff(offsets) for t, s in ((text_a, size_a), (text_b, size_b))]
            good = covered[0] & covered[1]  # a text with U+2581 in it comes back with spaces
            size_a, size_b = size_a[good[text_a]], size_b[good[text_b]]
            tokens = Tokens(a[good[text_a]].astype(np.int64), np.cumsum(size_a), b[good[text_b]].astype(np.int64), np.cumsum(size_b))
            ends = common_ends(tokens)
            last = np.cumsum(np.where(good, np.diff(offsets), 0))
            counts = np.diff(np.searchsorted(ends, last, "right"), prepend=0)
            block = (TaskContext.get().partitionId() << 32) + number // BLOCK_SLICES
            yield summary(batch.column("doc_id"), closed(tokens, ends), counts, block, len(both.size_b), digest)

    return align


def _range_starts(data: np.ndarray, starts_of: Callable, width: int) -> list[int]:
    """For every multiple of ``width`` the next place that no token reaches over."""
    places = [0]
    for at in range(width, len(data), width):
        reach = 1 << 12
        while True:
            window = data[at - 8 : at + reach]
            found = starts_of(window, np.array([0, len(window)]))
            found = found[found >= 8]
            if len(found) or at + reach >= len(data):
                places.append(at - 8 + int(found[0]) if len(found) else len(data))
                break
            reach *= 8
    return [*places, len(data)]


def _long_texts(docs: DataFrame, paths: tuple[str, str], range_bytes: int, longest: int, digest: bool) -> DataFrame:
    """Summaries of texts that are tokenized in several ranges."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            data, offsets = packed(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                text, number = data[a:b], number + 1
                by_a, by_b = _range_starts(text, piece_starts, range_bytes), _range_starts(text, word_starts, range_bytes)
                for k in range(len(by_a) - 1):
                    row = {"row": number, "doc_id": doc_id, "k": k, "start_a": by_a[k], "start_b": by_b[k]}
                    row |= {"text_a": text[by_a[k] : by_a[k + 1]].tobytes(), "text_b": text[by_b[k] : by_b[k + 1]].tobytes()}
                    yield pa.RecordBatch.from_pylist([row], pa.schema(RANGE))

    def fragment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies_of(paths)
        for batch in batches:
            for row in batch.to_pylist():
                found, good = [], True
                for name, tokenizer, sizes in (("a", both.a, both.size_a), ("b", both.b, both.size_b)):
                    data = np.frombuffer(row[f"text_{name}"], np.uint8)
                    ids, _ = tokenizer.encode(data, np.array([0, len(data)]))
                    ends = row[f"start_{name}"] + np.cumsum(sizes[ids])
                    good &= int(sizes[ids].sum()) == len(data)
                    found += [ids.astype(np.int64), ends]
                value = pickle.dumps(Fragment.of(Tokens(*found))) if good else None
                yield pa.RecordBatch.from_pylist([{"row": row["row"], "doc_id": row["doc_id"], "k": row["k"], "fragment": value}], pa.schema(FRAGMENT))

    def merge(table: pa.Table) -> pa.Table:
        rows = table.sort_by("k").to_pylist()
        value = None
        if all(r["fragment"] for r in rows):
            total = pickle.loads(rows[0]["fragment"])
            for r in rows[1:]:
                total += pickle.loads(r["fragment"])
            value = pickle.dumps(total)
        return pa.Table.from_pylist([rows[0] | {"k": rows[0]["k"] // FAN_IN, "fragment": value}], pa.schema(FRAGMENT))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies_of(paths)
        for batch in batches:
            for row in batch.to_pylist():
                groups = pickle.loads(row["fragment"]).whole() if row["fragment"] else NO_GROUPS
                yield summary(pa.array([row["doc_id"]], pa.int64()), groups, np.array([len(groups.size_a)]), -row["row"] - 1, len(both.size_b), digest)

    ranges = stored(docs.mapInArrow(cut, RANGE_SCHEMA), "text-ranges")
    fragments = stored(ranges.repartition("row", "k").mapInArrow(fragment, FRAGMENT_SCHEMA), "fragments")
    left = -(-longest // range_bytes)
    while left > 1:
        level = fragments.groupBy("row", F.expr(f"k div {FAN_IN}")).applyInArrow(merge, FRAGMENT_SCHEMA)
        fragments, left = stored(level, "fragments"), -(-left // FAN_IN)
    return fragments.mapInArrow(finish, SUMMARY)


RANGE = [("row", pa.int64()), ("doc_id", pa.int64()), ("k", pa.int64()), ("start_a", pa.int64()), ("start_b", pa.int64()), ("text_a", pa.binary()), ("text_b", pa.binary())]
RANGE_SCHEMA = "row long, doc_id long, k long, start_a long, start_b long, text_a binary, text_b binary"
FRAGMENT = [("row", pa.int64()), ("doc_id", pa.int64()), ("k", pa.int64()), ("fragment", pa.binary())]
FRAGMENT_SCHEMA = "row long, doc_id long, k long, fragment binary"


def _scored(aligned: DataFrame, ids_b: int) -> DataFrame:
    """Add n_best and count_sum from the corpus-wide counts of linked pairs."""
    in_blocks = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")), "block-pairs")
    counts = in_blocks.groupBy("pair").agg(F.sum("n").alias("docs"))
    highest = F.max("docs").over(Window.partitionBy(F.expr(f"pair div {ids_b}")))  # at most as many rows as B has ids
    counts = stored(counts.withColumn("best", F.col("docs") == highest), "pair-counts")
    known = in_blocks.select("block", "pair").join(counts, "pair")

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        pair, count, best = (known.column(c).to_numpy() for c in ("pair", "docs", "best"))
        order = np.argsort(pair)
        lists = docs.column("pairs").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        which = order[np.searchsorted(pair[order], lists.flatten().to_numpy())]
        times = docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        n_best, total = (np.diff(np.concatenate([[0], np.cumsum(times * x[which])])[ends]) for x in (best, count))
        return docs.drop_columns(["block", "pairs", "times"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))

    schema = SUMMARY.split(", block")[0] + ", n_best long, count_sum long"
    linked = aligned.where(F.size("pairs") > 0).groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
    zero = F.lit(0).cast("long")
    return linked.union(aligned.where(F.size("pairs") == 0).drop("block", "pairs", "times").withColumns({"n_best": zero, "count_sum": zero}))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, digest: bool = False, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align each text's tokens by a byte-level BPE file (A) and a SentencePiece model (B).

    Both see the text after one space. Names of special tokens are plain text. Takes
    doc_id and text; other columns are ignored, and repeated rows are aligned each for
    itself. Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and ''. An empty table gives no rows.

    Returns doc_id, n_a, n_b, n_groups, n_links (pairs of tokens in one group), groups
    (``a1,a2|b1;a3|b2``, or its SHA-256 with ``digest``), n_best (links whose pair is
    found in the most documents of all pairs with its A id) and count_sum (that number
    of documents, summed over links).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumn("text", F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")))
    longest = texts.agg(F.max(F.octet_length("text"))).first()[0] or 0
    paths, is_long = (path_a, path_b), F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    aligned = texts.where(~is_long).mapInArrow(_short_texts(paths, digest), SUMMARY)
    if longest > range_bytes:
        aligned = aligned.union(_long_texts(texts.where(is_long), paths, range_bytes, longest, digest))
    return _scored(stored(aligned, "aligned"), len(vocabularies_of(paths).size_b))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of every document, with a checksum of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, data_dir, "documents"), *paths, digest=True).withColumnRenamed("groups", "groups_sha256")
