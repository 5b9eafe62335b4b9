"""Combinations of vehicle types and factors that often occur in one crash."""

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_patterns(incidents: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more items that at least ``min_share`` of all incidents have, with
    their number and lift: how many times more often they occur together than chance
    would have it.

    Equal incidents are counted as one row with a weight. Rare items are dropped first, as
    no frequent set holds one. Sets then grow by one item a level, and only those that are
    frequent grow further.
    """
    tagged = lambda kind: F.transform(kind, lambda name: F.struct(F.lit(kind == "contributing_factors").alias("factor"), name.alias("name")))
    items = F.array_sort(F.array_distinct(F.concat(tagged("vehicle_types"), tagged("contributing_factors"))))
    baskets = incidents.select(items.alias("items")).groupBy("items").agg(F.count("*").alias("n"))
    baskets = baskets.withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    total = baskets.agg(F.sum("n")).first()[0] or 0
    least = max(1, int((Decimal(str(min_share)) * total).to_integral_value(ROUND_CEILING)))

    each = baskets.select("basket", "n", F.explode("items").alias("item"))
    # An incident has ten items at most, so at most 10 / min_share of them are frequent.
    single = each.groupBy("item").agg(F.sum("n").alias("of_item")).where(F.col("of_item") >= least)
    kept = each.join(F.broadcast(single), "item").groupBy("basket", "n").agg(F.array_sort(F.collect_list(F.struct("item", "of_item"))).alias("items"))
    kept = kept.groupBy("items").agg(F.sum("n").alias("n"))

    grown = kept.select("items", "n", F.array().cast(kept.schema["items"].dataType).alias("found"), F.lit(0).alias("next")).checkpoint()
    frequent = None
    while True:
        options = grown.select("n", "items", "found", F.explode(F.expr("filter(sequence(next + 1, size(items) + 1), i -> i <= size(items))")).alias("next"))
        grown = options.withColumn("found", F.concat("found", F.array(F.element_at("items", F.col("next"))))).checkpoint()
        level = grown.groupBy("found").agg(F.sum("n").alias("incidents")).where(F.col("incidents") >= least).checkpoint()
        if frequent is not None and level.isEmpty():
            break
        frequent = level if frequent is None else frequent.union(level)
        grown = grown.join(level.select("found"), "found", "left_semi")
    names = lambda factor: F.transform(F.filter("found", lambda f: f["item"]["factor"] == factor), lambda f: f["item"]["name"])
    chance = F.aggregate("found", F.lit(1.0), lambda share, f: share * f["of_item"] / F.lit(float(max(total, 1))))
    return frequent.where(F.size("found") > 1).select(
        names(False).alias("vehicle_types"), names(True).alias("contributing_factors"), "incidents", (F.col("incidents") / F.lit(float(max(total, 1))) / chance).alias("lift")
    )
