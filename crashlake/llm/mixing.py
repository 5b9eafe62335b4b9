"""Draw a sample whose sources, languages and topics have target shares of the tokens.

Iterative proportional fitting: the tokens of each combination of source, language
and topic get a weight, and the weights are scaled to one marginal after the other
until all agree. A weight never exceeds the tokens there are, so weight / tokens is
the probability with which the combination's documents are drawn. Everything is
DataFrame expressions; documents are read twice and never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.storage import checkpointed, read_table, stored

MARGINS = ("source", "lang", "topic")
#: Exponents that flatten shares: 1 keeps a share of the corpus, 0 makes all equal.
FLATTEN = {"source": 0.5, "lang": 0.7, "topic": 1.0}


def text_topic(text: Column) -> Column:
    """A coarse topic by what a text holds, for corpora without topic labels."""
    return (
        F.when(text.contains(" | "), "tables")
        .when(text.contains("@"), "contacts")
        .when(text.rlike("[0-9]{3}"), "figures")
        .otherwise("prose")
    )


def word_count(text: Column) -> Column:
    """Words between white space, the measure of tokens here."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def flattened_targets(cells: DataFrame, exponents: dict[str, float]) -> dict[str, DataFrame]:
    """Target shares per marginal: the corpus' own shares, raised to an exponent."""
    targets = {}
    for name, power in exponents.items():
        sums = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("part"))
        total = sums.agg(F.sum("part").alias("all"))
        targets[name] = sums.crossJoin(F.broadcast(total)).select(name, (F.col("part") / F.col("all")).alias("share"))
    return targets


def fitted_weights(cells: DataFrame, targets: dict[str, DataFrame], share: float | list[float], rounds: int = 24, tolerance: float = 1e-3) -> DataFrame:
    """Fit the cells' weights to the marginals' target shares.

    ``cells`` has one row per combination with its ``tokens``; ``targets`` maps a
    column to rows (column, share). ``share`` is the part of all tokens to draw; of
    several, each has its own fit, told apart by the column ``share``.
    Stops when no weight moves by more than ``tolerance`` of all that is drawn.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    wanted = total * F.col("share")
    for name, target in targets.items():
        cells = cells.join(target.withColumnRenamed("share", f"{name}_share"), name)
    cells = cells.withColumn("share", F.explode(F.lit(share if isinstance(share, list) else [share])))
    fit = checkpointed(cells.withColumns({"weight": F.col("tokens") * F.col("share"), "last": F.lit(0.0)}))
    for _ in range(0, rounds if total else 0, 4):
        for _ in range(4):
            fit = fit.withColumn("last", F.col("weight"))
            for name in targets:
                scale = F.col(f"{name}_share") * wanted / F.sum("weight").over(Window.partitionBy("share", name))
                fit = fit.withColumn("weight", F.least(F.col("weight") * scale, F.col("tokens").cast("double")))
        fit = checkpointed(fit)
        if fit.agg(F.max(F.abs(F.col("weight") - F.col("last")) / wanted)).first()[0] <= tolerance:
            break
    return fit


def largest_fit(fit: DataFrame, names: list[str], tolerance: float = 1e-3) -> DataFrame:
    """Of fits for several shares, the one that draws most while its marginals meet
    their targets within ``tolerance``, or miss them by no more than that above the
    closest fit where none meets them."""
    drawn = F.sum("weight").over(Window.partitionBy("share"))
    misses = None
    for name in names:
        sums = fit.groupBy("share", name).agg(F.sum("weight").alias("weight"), F.first(f"{name}_share").alias("target"))
        miss = sums.select("share", F.abs(F.col("weight") / drawn - F.col("target")).alias("miss"))
        misses = miss if misses is None else misses.union(miss)
    found = {r.share: r.miss for r in misses.groupBy("share").agg(F.max("miss").alias("miss")).collect()}  # one row per share
    least = min(found.values(), default=0.0)
    limit = tolerance if least <= tolerance else least + tolerance
    return fit.where(F.col("share") == max((s for s, miss in found.items() if miss <= limit), default=1.0))


def mix_sources(docs: DataFrame, exponents: dict[str, float] | None = None, share: float | None = 0.5, seed: int = 17, least_share: float = 0.01) -> DataFrame:
    """Add ``topic``, ``n_words``, ``probability`` and ``chosen`` to every document.

    Takes doc_id, text, source and lang; other columns pass through, but for those
    with the four added names, which are replaced. A null source or language counts
    as ''. Texts without words get probability 1: they carry no tokens to balance.
    A document is chosen if a hash of its doc_id lies below its probability, so
    repeated rows share a fate and every run agrees. ``share`` is the part of all words
    to draw; None draws as many, in whole percents, as the target shares allow, but no
    less than ``least_share``: below that, a small source is drawn whole and stays short
    of its share, so that it can't shrink the sample further.
    """
    docs = docs.drop("topic", "n_words", "probability", "chosen")
    key = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("source", "lang")} | {"topic": text_topic(F.coalesce("text", F.lit("")))}
    keyed = docs.withColumns({"n_words": word_count(F.col("text"))} | {f"_{k}": v for k, v in key.items()})
    cells = stored(
        keyed.groupBy(*(F.col(f"_{name}").alias(name) for name in MARGINS)).agg(F.sum("n_words").alias("tokens")).where("tokens > 0"), "cells"
    )
    targets = flattened_targets(cells, exponents or FLATTEN)
    if share is None:
        fit = largest_fit(fitted_weights(cells, targets, [k / 100 for k in range(round(100 * least_share), 101)]), list(targets))
    else:
        fit = fitted_weights(cells, targets, share)
    rates = stored(fit.select(*(F.col(name).alias(f"_{name}") for name in MARGINS), (F.col("weight") / F.col("tokens")).alias("rate")), "rates")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (
        keyed.join(rates, [f"_{name}" for name in MARGINS], "left")
        .withColumn("probability", F.when(F.col("n_words") == 0, 1.0).otherwise(F.col("rate")))
        .withColumn("chosen", draw < F.col("probability"))
        .withColumnRenamed("_topic", "topic")
        .drop("_source", "_lang", "rate")
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's calibrated probability and whether the sample holds it."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "lang", "topic", "n_words", "probability", "chosen")
