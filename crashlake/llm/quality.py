"""Score texts for quality with a small convolutional network over their bytes.

Learned filters slide over every position of a text, so overlapping chunks cover all
of it. Each filter keeps its strongest response, and a logistic layer combines these
into one probability. Filters see what kind of byte stands at each place (a letter's
case, a digit, a space, single marks), so they carry over to letters that the sample
lacks. Fitting takes a bounded sample on the driver; scoring runs in the tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.folds import hash_order, held_out
from crashlake.llm.storage import read_table
from crashlake.llm.text_arrays import packed, slices

BLOCK = 1 << 17


def _byte_kinds() -> np.ndarray:
    """One row per byte: which kinds it belongs to. Byte 0 pads and has none."""
    groups = [range(97, 123), range(65, 91), range(48, 58), b" ", b"\t\n\r", b".!?", b",;:", b"'\"()-", range(0x80, 0xC0), range(0xC0, 256)]
    groups += [[b] for b in b"#$%&*+/<=>@[\\]^_`{|}~!"]
    return np.array([[byte in group for group in groups] for byte in range(256)], np.float32)


class ByteConvNet:
    """``filters`` filters of ``width`` bytes, max-pooled over a text."""

    def __init__(self, filters: int = 8, width: int = 5, seed: int = 3):
        random = np.random.default_rng(seed)
        self.kinds = _byte_kinds()
        self.informed = False  # whether it has seen both good and bad texts
        self.weights = {
            "filter": random.normal(0, 0.5, (width, self.kinds.shape[1], filters)).astype(np.float32),
            "bias": np.zeros(filters, np.float32),
            "out": random.normal(0, 0.5, filters).astype(np.float32),
            "offset": np.zeros(1, np.float32),
        }

    def _padded(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts with zeros after each, so that no chunk holds bytes of two."""
        width = len(self.weights["filter"])
        sizes = np.maximum(np.diff(offsets), 1)
        starts = np.concatenate([[0], np.cumsum(sizes + width - 1)])
        out = np.zeros(starts[-1], np.uint8)
        place = np.repeat(starts[:-1] - offsets[:-1], np.diff(offsets)) + np.arange(len(data))
        out[place] = data
        return out, starts[:-1], starts[:-1] + sizes

    def _responses(self, data: np.ndarray) -> np.ndarray:
        tables = self.kinds @ self.weights["filter"]
        n = len(data) - len(tables) + 1
        total = np.take(tables[0], data[:n], axis=0)
        for k in range(1, len(tables)):
            total += np.take(tables[k], data[k : n + k], axis=0)
        return total

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each text."""
        padded, starts, ends = self._padded(data, offsets)
        best = np.full((len(starts), len(self.weights["bias"])), -np.inf, np.float32)
        width = len(self.weights["filter"])
        for a in range(0, len(padded) - width + 1, BLOCK):
            found = self._responses(padded[a : a + BLOCK + width - 1])
            first, last = np.searchsorted(ends, a, "right"), np.searchsorted(starts, a + len(found))
            low, high = np.maximum(starts[first:last] - a, 0), np.minimum(ends[first:last] - a, len(found))
            cuts = np.ravel([low, high], "F")
            if len(cuts):
                found = np.concatenate([found, np.full((1, found.shape[1]), -np.inf, np.float32)])
                best[first:last] = np.maximum(best[first:last], np.maximum.reduceat(found, cuts)[::2])
        return best

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.pooled(data, offsets) + self.weights["bias"], 0)
        return 1 / (1 + np.exp(-(hidden @ self.weights["out"] + self.weights["offset"]).astype(float)))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.03) -> "ByteConvNet":
        """Adam on the log loss. A filter learns from its strongest chunk of each text."""
        self.informed = len(np.unique(labels)) > 1
        random = np.random.default_rng(1)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        width, step = len(self.weights["filter"]), 0
        pad = bytes(width - 1)
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for rows in np.split(order, range(batch, len(order), batch)):
                grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
                for row in rows:
                    data = np.frombuffer((texts[row] or b"\0") + pad, np.uint8)
                    found = self._responses(data)
                    at = found.argmax(axis=0)
                    hidden = found[at, np.arange(len(at))] + self.weights["bias"]
                    on = np.maximum(hidden, 0)
                    logit = float(on @ self.weights["out"] + self.weights["offset"][0])
                    miss = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[row]
                    back = miss * self.weights["out"] * (hidden > 0)
                    grads["out"] += miss * on
                    grads["offset"] += miss
                    grads["bias"] += back
                    grads["filter"] += np.einsum("fwk,f->wkf", self.kinds[data[at[:, None] + np.arange(width)]], back)
                step += 1
                for k, g in grads.items():
                    g = g / len(rows) + 1e-4 * self.weights[k]
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self


def sampled_text(limit: int, chunks: int = 8) -> Column:
    """A text, or chunks from all over it where it has more than ``limit`` characters."""
    size = limit // chunks
    step = (F.length("text") - size) / (chunks - 1)
    parts = [F.substring("text", (step * k).cast("int") + 1, F.lit(size)) for k in range(chunks)]
    return F.when(F.length("text") <= limit, F.col("text")).otherwise(F.concat(*parts))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 800, sample_chars: int = 4000) -> ByteConvNet:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out fold, and on
    ``sample_chars`` characters of each. Without any, every score is 0.5."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled"), "quality")
    # Hashes are spread evenly, so the first rows lie below a limit known from the number
    # of labels; about twice the sample is read, however many labels there are.
    order = hash_order(F.col("labelled"))
    found = known.join(docs.select("doc_id"), F.col("doc_id") == F.col("labelled"), "left_semi").count()
    early = known.where((order / F.lit(2.0**64) + 0.5) * found < 2 * sample_rows + 100)
    rows = (
        docs.where("text is not null")
        .select("doc_id", sampled_text(sample_chars).alias("text"))
        .join(early, F.col("doc_id") == F.col("labelled"))
        .orderBy(order)
        .limit(sample_rows)
        .collect()
    )
    net = ByteConvNet()
    if not rows:
        net.weights["out"][:] = 0
        return net
    return net.fit([r.text.encode() for r in rows], np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """Add ``score``, the probability that a text is good, computed over all its bytes.

    Takes doc_id and text and returns doc_id and score. Null and empty texts are
    scored alike; repeated rows stay; an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = net.scores(*packed(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and the decision at 0.7."""
    docs = read_table(spark, data_dir, "documents")
    net = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
