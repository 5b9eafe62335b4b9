"""Joins in space: the nearest incident, and incidents shortly after another one close by.

Positions are whole millionths of a degree. A degree of longitude counts 0.76 of one of
latitude, so distances are compared exactly as (25 dy)^2 + (19 dx)^2 in whole numbers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_Y, PER_X = 25, 19

#: Cell sizes of the nearest-neighbour search as powers of two: from 16.8 degrees
#: down to cells of about seven metres.
LEVELS = range(24, 5, -2)


def with_position(records: DataFrame) -> DataFrame:
    """Add ``y`` and ``x``: latitude and longitude in millionths of a degree. Both are
    NULL where one is missing, off the globe, or both are 0."""
    lat, lon = (F.col(c).try_cast("decimal(9,6)") for c in ("latitude", "longitude"))
    usable = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~((lat == 0) & (lon == 0))
    return records.withColumns({"y": F.when(usable, (lat * 1000000).cast("long")), "x": F.when(usable, (lon * 1000000).cast("long"))})


def known_borough() -> Column:
    """The borough in capitals without blanks and line breaks around it, or NULL."""
    name = F.upper(F.trim(F.col("borough"), F.lit(" \t\r\n")))
    return F.when(~name.isin("", "UNKNOWN"), name)


def _cell(y: str, x: str, bits: int) -> Column:
    return F.shiftright(y, bits) * (1 << 32) + F.shiftright(x, bits)


def _boxes(leaves: DataFrame, side: str, bits: int) -> DataFrame:
    """Cells of one size, each with its parent and the box around its points."""
    top = bits + LEVELS.step * -1 not in LEVELS
    boxes = leaves.groupBy(_cell("y0", "x0", bits).alias("cell")).agg(*(f(c).alias(c) for c, f in (("y0", F.min), ("y1", F.max), ("x0", F.min), ("x1", F.max))))
    parent = F.lit(0).cast("long") if top else _cell("y0", "x0", bits - LEVELS.step)
    return boxes.select(parent.alias(f"{side}_parent"), *(F.col(c).alias(f"{side}_{c}") for c in boxes.columns))


def _bound(way: str) -> Column:
    """The least (``low``) or largest (``high``) squared distance between two boxes."""
    total = F.lit(0.0)
    for axis, weight in (("y", PER_Y), ("x", PER_X)):
        before, after = F.col(f"a_{axis}0") - F.col(f"b_{axis}1"), F.col(f"b_{axis}0") - F.col(f"a_{axis}1")
        gap = F.greatest(F.lit(0), before, after) if way == "low" else F.greatest(-before, -after)
        total = total + F.pow(gap * float(weight), F.lit(2.0))
    return total


def nearest_join(places: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest target of every distinct place, at any distance.

    ``places`` has y and x, ``targets`` y, x and ``target``, a struct that decides ties.
    Returns y, x and target; a place has no row if there are no targets.

    Both sides are cut into cells that get smaller level by level. A pair of cells is
    dropped once another target cell is certain to hold a nearer target for all places
    of its partner, so a few pairs a cell remain, however dense or remote the points are.
    Rows with equal positions are reduced to one before the search.
    """
    places = places.select("y", "x").where("y is not null").distinct().checkpoint()
    targets = targets.where("y is not null").groupBy("y", "x").agg(F.min("target").alias("target")).checkpoint()
    sides = {}
    for side, rows in (("a", places), ("b", targets)):
        cells = rows.groupBy(_cell("y", "x", LEVELS[-1]))
        sides[side] = cells.agg(F.min("y").alias("y0"), F.max("y").alias("y1"), F.min("x").alias("x0"), F.max("x").alias("x1")).drop("cell").checkpoint()

    pairs = places.sparkSession.createDataFrame([(0, 0)], "a_cell long, b_cell long")
    for bits in LEVELS:
        a, b = (_boxes(sides[side], side, bits) for side in "ab")
        pairs = pairs.select(F.col("a_cell").alias("a_parent"), F.col("b_cell").alias("b_parent")).join(b, "b_parent").join(a, "a_parent")
        # All pairs of a cell are where its parent was joined, so they aren't sent again.
        pairs = pairs.select("a_cell", "b_cell", _bound("low").alias("low"), F.min(_bound("high")).over(Window.partitionBy("a_parent", "a_cell")).alias("least"))
        # The bounds are rounded; the small allowance keeps ties.
        pairs = pairs.where(F.col("low") <= F.col("least") * (1 + 1e-12)).select("a_cell", "b_cell").checkpoint()

    near = places.withColumn("a_cell", _cell("y", "x", LEVELS[-1])).join(pairs, "a_cell")
    there = targets.select(F.col("y").alias("there_y"), F.col("x").alias("there_x"), "target", _cell("y", "x", LEVELS[-1]).alias("b_cell"))
    dy, dx = (((F.col(c) - F.col(f"there_{c}")) * w).cast("decimal(18,0)") for c, w in (("y", PER_Y), ("x", PER_X)))
    best = near.join(there, "b_cell").groupBy("y", "x").agg(F.min(F.struct((dy * dy + dx * dx).alias("distance"), "target")).alias("best"))
    return best.select("y", "x", "best.target")


def infer_boroughs(kept: DataFrame) -> DataFrame:
    """For each incident without a known borough, the nearest one that has it.

    ``kept`` holds the raw record that each incident keeps. neighbour_id and borough are
    NULL where the incident has no usable position or nobody has a borough.
    """
    located = with_position(kept).select("collision_id", "y", "x", known_borough().alias("borough")).checkpoint()
    targets = located.where("borough is not null").select("y", "x", F.struct("collision_id", "borough").alias("target"))
    lost = located.where("borough is null").drop("borough")
    found = lost.join(nearest_join(lost, targets), ["y", "x"], "left")
    return found.select("collision_id", F.col("target.collision_id").alias("neighbour_id"), F.col("target.borough").alias("borough"))


def secondary_crashes(kept: DataFrame, minutes: int = 60, reach: int = 4500) -> DataFrame:
    """Incidents that follow another one within ``minutes`` and ``reach`` millionths of a
    degree of latitude, with how many they follow and the latest of those.

    Incidents of one position and minute are reduced to one row first, so a crossing with
    very many of them stays small. Each row is then sent to all cells of space and time
    that it can reach, where later incidents look for it. Cells are four times as wide as
    the reach, so most rows go to few of them.
    """
    time = (F.unix_date(F.to_date("event_ts")) * 1440 + F.hour("event_ts") * 60 + F.minute("event_ts")).cast("long")
    located = with_position(kept).where("y is not null").select("collision_id", "event_ts", "y", "x", time.alias("minute")).checkpoint()
    spots = located.groupBy("y", "x", "minute").agg(F.count("*").alias("incidents"), F.min("collision_id").alias("first_id"))
    width = reach * PER_Y // PER_X + 1
    earlier = spots.select(*(F.col(c).alias(f"earlier_{c}") for c in ("y", "x", "minute")), "incidents", "first_id")
    for name, axis, back, ahead in (("row", "y", reach, reach), ("column", "x", width, width), ("period", "minute", 0, minutes)):
        size, at = 4 * ahead, F.col(f"earlier_{axis}")
        spots = spots.withColumn(name, F.floor(F.col(axis) / size))
        earlier = earlier.withColumn(name, F.explode(F.sequence(F.floor((at - back) / size), F.floor((at + ahead) / size))))
    after = F.col("minute") - F.col("earlier_minute")
    dy, dx = ((F.col(c) - F.col(f"earlier_{c}")) * w for c, w in (("y", PER_Y), ("x", PER_X)))
    found = (
        spots.drop("incidents", "first_id").join(earlier, ["row", "column", "period"])
        .where(after.between(1, minutes) & (dy * dy + dx * dx <= (reach * PER_Y) ** 2))
        .groupBy("y", "x", "minute")
        .agg(F.sum("incidents").alias("earlier_incidents"), F.min(F.struct(after.alias("minutes_after"), "first_id")).alias("latest"))
    )
    return located.join(found, ["y", "x", "minute"]).select(
        "collision_id", "event_ts", F.col("latest.first_id").alias("primary_id"), F.col("latest.minutes_after").cast("int").alias("minutes_after"), "earlier_incidents"
    )
