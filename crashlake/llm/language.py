"""Name the language of texts by the nearest centroid of their letter trigrams.

Texts become normalised TF-IDF vectors over hashed trigrams. Each language has
several centroids, found by spherical k-means, as one language may hold several
kinds of text. A text takes the language of the centroid with the largest cosine,
and is rejected when it lies farther from it than nearly all texts it was made of.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.folds import hash_order, held_out
from crashlake.llm.storage import read_table
from crashlake.llm.text_arrays import packed, slices

BUCKETS = 4096
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    """Bytes as small numbers: letters in one case, everything else as 0."""
    codes = np.zeros(256, np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = np.arange(27, 155)
    return codes


_CODES = _letter_codes()


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of hashed trigram counts per text; trigrams end with their text."""
    codes = _CODES[data]
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, BUCKETS), np.float32)
    bucket = (codes[:-2] * 24593 + codes[1:-1] * 769 + codes[2:] * 97) % BUCKETS
    text = np.repeat(np.arange(rows), np.diff(offsets))
    inside = (text[:-2] == text[2:]) & ((codes[:-2] > 0) | (codes[1:-1] > 0))
    found = np.bincount((text[:-2] * BUCKETS + bucket)[inside], minlength=rows * BUCKETS)
    return found.reshape(rows, BUCKETS).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    language_of: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index, cosine, and whether the text is near enough."""
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        top = cosine[np.arange(len(best)), best]
        return self.language_of[best], np.clip(top, 0, 1), top >= self.least[best]


def _clustered(vectors: np.ndarray, count: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from evenly spread starts; empty clusters go."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in slices(batches):
        total += (trigram_counts(*packed(batch.column("text"))) > 0).sum(axis=0)
        rows += batch.num_rows
    bucket = np.arange(-1, BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(np.append(rows, total))], ["bucket", "n"])


def fit_languages(docs: DataFrame, sample_rows: int = 1000, sample_chars: int = 20000, clusters: int = 3) -> LanguageModel | None:
    """Learn from documents with a language outside the held-out fold.

    Trigrams' document frequencies count all of them. Each language's centroids come
    from at most ``sample_rows`` of its own rows, however rare it is, of at most
    ``sample_chars`` characters. None without rows.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = known.select("text").mapInArrow(_document_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = {r.bucket: r.n for r in found.collect()}  # one row per bucket
    frequency = np.array([counts.get(k, 0) for k in range(BUCKETS)])
    weights = np.log((1 + counts.get(-1, 0)) / (1 + frequency)).astype(np.float32) + 0.01
    model = LanguageModel([], weights, *[np.zeros(0)] * 3)

    def learned(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("place")
        vectors = model.vectors(trigram_counts(*packed(sample.column("text").combine_chunks())))
        centroids, nearest = _clustered(vectors, clusters)
        own = (vectors * centroids[nearest]).sum(axis=1)
        least = [float(np.quantile(own[nearest == k], 0.005)) if (nearest == k).any() else 1.0 for k in range(len(centroids))]
        language = [sample.column("lang")[0].as_py()] * len(centroids)
        return pa.table({"lang": language, "cluster": range(len(centroids)), "centroid": [c.astype("<f4").tobytes() for c in centroids], "least": least})

    # Hashes are spread evenly, so a language's first rows lie below a limit known from
    # its size; only about twice the sample is sent, whatever the language's share.
    short = known.where(F.length("text") <= sample_chars).select("text", "lang", hash_order(F.col("doc_id")).alias("hash"))
    sizes = short.groupBy("lang").agg(F.count("*").alias("n"))
    early = (F.col("hash") / F.lit(2.0**64) + 0.5) * F.col("n") < 2 * sample_rows
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    sample = short.join(F.broadcast(sizes), "lang").where(early).select("text", "lang", place.alias("place")).where(F.col("place") <= sample_rows)
    parts = sample.groupBy("lang").applyInArrow(learned, "lang string, cluster long, centroid binary, least double").collect()
    if not parts:
        return None
    parts.sort(key=lambda r: (r.lang, r.cluster))  # a few rows per language
    model.languages = sorted({r.lang for r in parts})
    model.centroids = np.stack([np.frombuffer(r.centroid, "<f4") for r in parts])
    model.language_of = np.array([model.languages.index(r.lang) for r in parts])
    model.least = np.array([r.least for r in parts])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text.

    Takes doc_id and text. Returns doc_id, lang_pred ('und' when the text is null, has
    no letter, or is rejected as unlike every language), nearest (the nearest language
    even then; 'und' without letters) and score, the cosine, 0 without letters.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            near = letters.copy()
            if model is not None:
                language, cosine, enough = model.nearest(trigram_counts(*packed(batch.column("text"))))
                names[letters] = np.array(model.languages, object)[language[letters]]
                score[letters], near = cosine[letters], letters & enough
            columns = [batch.column("doc_id"), pa.array(np.where(near, names, UNKNOWN), pa.string()), pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "nearest", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), letters)
    return narrow.mapInArrow(identify, "doc_id long, lang_pred string, nearest string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's nearest language, ``und`` only where it has no letter."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("nearest").alias("lang_pred"), "score")
