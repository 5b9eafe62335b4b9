"""Where incidents cluster more than chance explains."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def positions(kept: DataFrame) -> DataFrame:
    """Decimal coordinates of raw records; those missing, off the globe or at (0, 0)
    are left out."""
    latitude = F.col("latitude").try_cast("decimal(9,6)")
    longitude = F.col("longitude").try_cast("decimal(9,6)")
    return kept.select("collision_id", latitude.alias("latitude"), longitude.alias("longitude")).where(
        "abs(latitude) <= 90 and abs(longitude) <= 180 and not (latitude = 0 and longitude = 0)"
    )


def hotspots(located: DataFrame) -> DataFrame:
    """Incidents per cell of 0.01 degree, with the Getis-Ord Gi* score of the cell and
    the eight around it against all cells that hold an incident.

    Each cell sends its count to its neighbours, so the sums need one grouping of at most
    nine rows a cell. Only the number of cells and their mean and deviation reach the
    driver.
    """
    cells = located.groupBy(
        F.floor(F.col("latitude") * 100).cast("int").alias("y"), F.floor(F.col("longitude") * 100).cast("int").alias("x")
    ).agg(F.count(F.lit(1)).alias("incidents"))
    cells = cells.checkpoint()
    total = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("incidents").alias("s"),
        F.sum(F.col("incidents").cast("decimal(38,0)") * F.col("incidents")).alias("squares"),
    ).first()
    n, s, squares = total.n, int(total.s or 0), int(total.squares or 0)
    mean = s / n if n else 0.0
    deviation = math.sqrt(n * squares - s * s) / n if n else 0.0

    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    sent = cells.withColumn("dy", F.explode(step)).withColumn("dx", F.explode(step))
    own = F.when((F.col("dy") == 0) & (F.col("dx") == 0), F.col("incidents"))
    around = sent.groupBy((F.col("y") + F.col("dy")).alias("y"), (F.col("x") + F.col("dx")).alias("x")).agg(
        F.max(own).alias("incidents"), F.sum("incidents").alias("near"), F.count(F.lit(1)).alias("w")
    )
    w = F.col("w")
    spread = F.lit(deviation) * F.sqrt((n * w - w * w) / F.lit(float(max(n - 1, 1))))
    score = F.when(spread > 0, (F.col("near") - F.lit(mean) * w) / spread)
    return around.where(F.col("incidents").isNotNull()).select(
        (F.col("y") / 100).cast("decimal(5,2)").alias("cell_latitude"),
        (F.col("x") / 100).cast("decimal(5,2)").alias("cell_longitude"),
        "incidents",
        F.round(score, 4).alias("gi_star"),
    )
