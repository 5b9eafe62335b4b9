"""Join documents whose sets of word n-grams overlap almost completely.

Two sets with a high Jaccard similarity must share one of their first tokens under
any fixed order of all tokens. Three orders are used. All put rare tokens first, by a
fixed-size count sketch of the corpus, and break ties by different hashes. The first
order finds candidates: documents that share a token among their first ones. A
bitmap of each set then drops pairs that differ in too many bits, and the other two
orders drop pairs that share no first token there. What remains is grouped, and the groups'
whole sets are compared exactly.

A token that very many documents share doesn't give all their pairs. Its documents are
first split by the size of their sets, which is alike in similar ones. This is enough for
passages that documents of all sizes have in common. Where it isn't, documents are
split by parts of their sets: all tokens are dealt into more parts than two similar sets
have differences, so that at least one part is equal in both. Unlike a single token, a
part is rarely shared by documents that only have a passage in common. Where very many
documents share even a part, as in large groups of near copies, they form one group,
and a comparison within a group skips documents that are already joined.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.graph import Forest, components
from crashlake.llm.storage import read_table, stored
from crashlake.llm.text_arrays import lowered_codes, mixed, packed, slices, spans, word_hashes

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CODES = lowered_codes()
#: Counters per row of the sketch, and counters sent together.
SKETCH = 1 << 19
PART = 1 << 14
#: Documents of one token, or one part, that are still paired one by one.
MOST_PAIRED = 64
#: Documents compared in one task.
GROUP_ROWS = 2048


def word_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes. Words stand between ASCII white
    space, A-Z in lower case. A text with fewer words is one n-gram; one without is
    the empty set."""
    ink = ~_SPACE[data]
    starts, ends = ink.copy(), ink.copy()
    starts[1:] &= ~ink[:-1]
    ends[:-1] &= ~ink[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[inner] = ink[inner]
    ends[inner - 1] = ink[inner - 1]
    start = np.flatnonzero(starts)
    word = mixed(word_hashes(data, start, np.flatnonzero(ends) + 1, _CODES))
    bounds = np.searchsorted(start, offsets)
    factors = mixed(np.arange(101, 101 + words, dtype=np.uint64)) | np.uint64(1)
    count = max(len(word) - words + 1, 0)
    gram = np.zeros(count, np.uint64)
    for k in range(words):
        gram += word[k : k + count] * factors[k]
    gram = mixed(gram)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(gram[a : b - words + 1]))
        else:
            sets.append(mixed((word[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else gram[:0])
    return sets


def _counters(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (tokens % SKETCH).astype(np.int64), ((tokens >> np.uint64(32)) % SKETCH).astype(np.int64)


def token_heat(docs: DataFrame, words: int) -> np.ndarray:
    """How common tokens are, from a count-min sketch over all documents: the
    logarithm of a token's count where it stands out from the counters' average. The
    size is fixed, and a wrong guess costs time and never a link."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SKETCH), np.int64)
        for batch in slices(batches):
            sets = word_sets(*packed(batch.column("text")), words)
            for row, at in zip(total, _counters(np.concatenate(sets))):
                row += np.bincount(at, minlength=SKETCH)
        parts = total.reshape(-1, PART)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.astype("<i8").tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<i8") for c in table.column("counts").to_pylist())
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    sums = docs.select("text").mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, counts binary").collect()
    total = np.zeros((2 * SKETCH // PART, PART), np.int64)
    for row in sums:
        total[row.part] = np.frombuffer(row.counts, "<i8")
    average = total.sum() / total.size
    above = np.maximum(total - average - 4 * np.sqrt(average) - 8, 0)
    return np.ceil(np.log2(above + 1)).astype(np.uint8).reshape(2, SKETCH)


def first_tokens(tokens: np.ndarray, heat: np.ndarray, percent: int, seed: int) -> np.ndarray:
    """The tokens that a similar set must share one of, under order ``seed``: rare
    ones first, in that order."""
    count = len(tokens) - -(-percent * len(tokens) // 100) + 1
    a, b = _counters(tokens)
    rank = (np.minimum(heat[0][a], heat[1][b]).astype(np.uint64) << np.uint64(56)) | (mixed(tokens ^ np.uint64(seed)) >> np.uint64(8))
    order = np.argpartition(rank, count - 1)[:count] if count < len(tokens) else np.arange(len(tokens))
    return tokens[order[np.argsort(rank[order])]]


def size_class(size: int, percent: int) -> int:
    """Sizes of similar sets are in the same class or in neighbouring ones."""
    return int(math.log(size) / (1.000001 * math.log(100 / percent))) if percent < 100 else size


def most_in_class(kind: int, percent: int) -> tuple[int, int]:
    """The largest size in a class, and how many tokens two similar sets up to that
    size have that are not in both."""
    size = math.ceil((100 / percent) ** (1.000001 * (kind + 1))) if percent < 100 else kind
    return size, 2 * size * (100 - percent) // (100 + percent)


def bitmap(tokens: np.ndarray, kind: int, percent: int) -> np.ndarray:
    """Bits that each token of the set flips. Two sets differ in no more bits than
    tokens."""
    words = most_in_class(kind, percent)[0] // 64 + 1
    bits = np.bincount((tokens % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def set_parts(tokens: np.ndarray, kind: int, percent: int) -> np.ndarray:
    """Hashes of the set's parts, of which similar sets have at least one in common.

    There are some parts more than differences, so that not only empty parts can be
    equal. Empty parts are left out unless the set has so many that they could be the
    only equal ones, which then holds for both sets."""
    differences = most_in_class(kind, percent)[1]
    count = differences + differences // 6 + 5
    part = (mixed(tokens) % np.uint64(count)).astype(np.int64)
    sums = np.zeros(count, np.uint64)
    np.add.at(sums, part, mixed(tokens ^ np.uint64(7)))
    hashes = mixed(sums + mixed(np.arange(count, dtype=np.uint64) + np.uint64(kind << 32)))
    empty = np.bincount(part, minlength=count) == 0
    return hashes if empty.sum() >= count - differences else hashes[~empty]


def join_sets(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Join similar sets of ``left`` with those of ``right``; returns each one's group.

    A set is only compared with sets it is not joined with yet, since links within a
    group change nothing."""
    size = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.cumsum(size) - size
    forest, mark = Forest(len(sets)), np.zeros(column.max(initial=0) + 1, bool)
    everyone = np.arange(len(sets))
    for row in left.tolist():
        fit = (100 * size[right] >= percent * size[row]) & (100 * size[row] >= percent * size[right]) & (right != row)
        roots = forest.roots(everyone)
        others = right[fit & (roots[right] != roots[row])]
        if not len(others):
            continue
        own = column[start[row] : start[row] + size[row]]
        mark[own] = True
        common = np.add.reduceat(mark[column[spans(start[others], size[others])]].astype(np.int64), np.cumsum(size[others]) - size[others])
        mark[own] = False
        similar = others[100 * common >= percent * (size[row] + size[others] - common)]
        if len(similar):
            forest.join(np.append(similar, row))
    return forest.roots(everyone)


def _sharing(rows: DataFrame, name: str, **more: Column) -> DataFrame:
    """The rows (token, doc_id, size, rest, ...) whose token several documents have, with
    their number (docs) and ``more`` about them."""
    shared = rows.groupBy("token").agg(F.count("*").alias("docs"), *(c.alias(n) for n, c in more.items())).where("docs > 1")
    return stored(rows.join(shared, "token"), name)


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that share a token which few have. ``rest`` is the
    most that a document can have in common with others if this is the first common
    token."""
    few = rows.where(F.col("docs") <= MOST_PAIRED).select("token", "doc_id", "size", "rest")
    other = few.select("token", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "rest")))
    enough = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("size") + F.col("other_size"))
    pairs = few.join(other, "token").where((F.col("doc_id") < F.col("other_doc_id")) & enough)
    return pairs.select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b"))


def _candidates(sets: DataFrame, firsts: DataFrame, parts_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Pairs (a, b) that connect all documents which may be similar.

    ``sets`` has doc_id, size, tokens under the first order, second and third, and the
    set's class with its bitmaps for this class and the next. ``firsts`` names one
    document of each distinct set, which stands for the others. ``parts_of`` gives the
    parts of some documents' sets; only those with crowded tokens need them."""
    tokens = sets.join(firsts, "doc_id", "left_semi").select("doc_id", "size", "class", F.posexplode("tokens").alias("place", "token")).withColumn("rest", F.expr("size - place")).drop("place")
    tokens = _sharing(tokens, "shared-tokens")
    sized = tokens.where(F.col("docs") > MOST_PAIRED).withColumn("class", F.explode(F.array("class", F.col("class") + 1)))
    sized = _sharing(sized.select(F.xxhash64("token", "class").alias("token"), "doc_id", "size", "rest"), "shared-tokens-by-size")
    # Stored, so that Spark knows whether the ids are few enough to send to the texts.
    crowded = stored(sized.where(F.col("docs") > MOST_PAIRED).select("doc_id").distinct(), "crowded-documents")
    parts = parts_of(crowded).select("doc_id", "size", F.col("size").alias("rest"), F.explode("parts").alias("token"))
    parts = _sharing(parts, "shared-parts", hub=F.min("doc_id"))
    many = parts.where(F.col("docs") > MOST_PAIRED).select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).where("a != b").distinct()

    pairs = stored(_pairs(tokens, percent).union(_pairs(sized, percent)).union(_pairs(parts, percent)).distinct(), "candidate-pairs")
    # Details take much room: only those of documents in pairs are sent about, the smallest first.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    paired = stored(sets.select("doc_id", "size", "second", "third", "class", "bits", "next_bits").join(paired, "doc_id", "left_semi"), "paired-sets")

    def detailed(pairs: DataFrame, *details: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(paired.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in details)), side)
        return pairs

    bits = [F.when(F.col(f"{x}_class") < F.col(f"{y}_class"), F.col(f"{x}_next_bits")).otherwise(F.col(f"{x}_bits")) for x, y in ("ab", "ba")]
    differing = F.aggregate(F.zip_with(*bits, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    close = (100 + percent) * differing <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    pairs = stored(detailed(pairs, "size", "class", "bits", "next_bits").where(close).select("a", "b"), "close-pairs")
    shared = F.arrays_overlap("a_second", "b_second") & F.arrays_overlap("a_third", "b_third")
    return detailed(pairs, "second", "third").where(shared).select("a", "b").union(many)


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents with 100 * common >= percent * union of their n-gram sets.

    Takes doc_id and text; other columns are ignored. Returns doc_id, n_shingles (the
    set's size) and component_id, the smallest doc_id reachable over links. Null texts
    and texts without words have an empty set and link with nothing. Equal sets are
    handled once. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    heat = token_heat(docs, words)

    def all_parts(tokens: np.ndarray) -> np.ndarray:
        """The set's parts in its own size class and the next."""
        if not len(tokens):
            return np.zeros(0, np.int64)
        kind = size_class(len(tokens), percent)
        return np.concatenate([set_parts(tokens, kind + more, percent) for more in (0, 1)]).astype(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = word_sets(*packed(batch.column("text")), words)
            kinds = [size_class(max(len(s), 1), percent) for s in sets]
            each = lambda f: [f(s, c).astype(np.int64) if len(s) else [] for s, c in zip(sets, kinds)]
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.sum(dtype=np.uint64).astype(np.int64) for s in sets], pa.int64()),
                pa.array([mixed(s).sum(dtype=np.uint64).astype(np.int64) for s in sets], pa.int64()),
                pa.array(kinds, pa.int32()),
                pa.array(each(lambda s, _: first_tokens(s, heat, percent, 1)), pa.list_(pa.int64())),
                *(pa.array([first_tokens(s, heat, percent, k).astype(np.int32) if len(s) else [] for s in sets], pa.list_(pa.int32())) for k in (2, 3)),
                *(pa.array(each(lambda s, c: bitmap(s, c + more, percent)), pa.list_(pa.int64())) for more in (0, 1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "key", "check", "class", "tokens", "second", "third", "bits", "next_bits"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = word_sets(*packed(batch.column("text")), words)
            parts = pa.array([all_parts(s) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), parts], ["doc_id", "size", "parts"])

    schema = "doc_id long, size long, key long, check long, class int, tokens array<long>, second array<int>, third array<int>, bits array<long>, next_bits array<long>"
    described = stored(docs.mapInArrow(describe, schema), "word-sets")
    equal = stored(described.where("size > 0").groupBy("size", "key", "check").agg(F.min("doc_id").alias("first")), "distinct-sets")

    def parts_of(crowded: DataFrame) -> DataFrame:
        return docs.join(crowded, "doc_id", "left_semi").mapInArrow(split, "doc_id long, size long, parts array<long>")

    groups = components(_candidates(described, equal.select(F.col("first").alias("doc_id")), parts_of, percent))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("slices"), F.count("*").alias("n"))
    groups = stored(groups.join(sizes, "component"), "candidate-groups")
    bundles = max(1, -(-groups.where("slices = 1").count() // GROUP_ROWS))
    tasks = (
        groups.withColumn("bundle", F.when(F.col("slices") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component")))
        .withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")))
        .withColumn("other", F.explode(F.expr("sequence(0L, slices - 1)")))
        .select("node", "component", "bundle", "slice", (F.col("slices") > 1).alias("large"), F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("node", "ascending")])
        low, high = key[2].as_py(), key[3].as_py()
        ids, group, side = (table.column(c).to_numpy() for c in ("node", "component", "slice"))
        sets = [s for batch in slices(table.to_batches()) for s in word_sets(*packed(batch.column("text")), words)]
        roots, first = [], np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ids)]):
            roots.append(a + join_sets(sets[a:b], np.flatnonzero(side[a:b] == low), np.flatnonzero(side[a:b] == high), percent))
        root = ids[np.concatenate(roots)]
        return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    compared = docs.join(tasks, F.col("doc_id") == F.col("node")).drop("doc_id").groupBy("bundle", "large", "low", "high").applyInArrow(compare, "a long, b long")
    linked = components(compared)
    named = stored(
        equal.join(linked, F.col("first") == F.col("node"), "left").select("size", "key", "check", F.coalesce("component", "first").alias("component_id")), "named-sets"
    )
    return described.join(named, ["size", "key", "check"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return join_similar(read_table(spark, data_dir, "documents"), words=3, percent=90)
