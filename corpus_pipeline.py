"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but the
last return the columns of ``documents``.
"""

import itertools
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.jaccard import join_similar
from crashlake.llm.mixing import mix_sources
from crashlake.llm.packing import pack_documents
from crashlake.llm.quality import fit_quality, score_quality
from crashlake.llm.repeats import remove_repeats
from crashlake.llm.storage import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identified(docs: DataFrame) -> DataFrame:
    """Give every document without a doc_id a number that no other document has."""
    if docs.where("doc_id is null").isEmpty():
        return docs
    docs = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("place")), "identified")
    for seed in itertools.count():
        number = F.xxhash64("place", F.lit(seed))  # differs for all places
        taken = docs.where("doc_id is null").select(number.alias("doc_id")).join(docs.select("doc_id"), "doc_id", "left_semi")
        if taken.isEmpty():
            return docs.withColumn("doc_id", F.coalesce("doc_id", number)).drop("place")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7. All stay where the
    labels don't show it both good and bad texts. Documents without a doc_id get one
    here, by which this stage and the later ones know them."""
    docs = identified(docs)
    net = fit_quality(docs, read_table(spark, data_dir, "labels"))
    if not net.informed:
        return docs.select(*COLUMNS)
    good = score_quality(docs, net).where("score >= 0.7").select("doc_id")
    return docs.select(*COLUMNS).join(good, "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word n-grams, keep the one
    with the smallest doc_id."""
    first = join_similar(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.select(*COLUMNS).join(first, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that stand earlier in the corpus, and
    documents of which nothing is left."""
    cut = remove_repeats(docs, keep=["lang", "source"]).where((F.size("removed") == 0) | (F.length("text") > 0))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw as many documents as sources, languages and topics with their target shares
    allow, and three fifths of all words at least, however small a source is."""
    return mix_sources(docs, share=None, least_share=0.6).where("chosen").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of what is left in training sequences."""
    return pack_documents(docs, posixpath.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", balance_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
