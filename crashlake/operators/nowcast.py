"""How many incidents recent months will end with, once late ones have landed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.profiles import landed_day


def nowcast(incidents: DataFrame, as_of: str) -> DataFrame:
    """Landed and expected incidents of each crash month up to ``as_of``, a month's last day.

    ``incidents`` carries landed_at. A month's age, and an incident's delay, are counted in
    months. Older months show by how much a month grows from one age to the next; a young
    month's count is multiplied by the growth of all ages it has yet to reach. Only counts
    by age and delay are combined, a few thousand rows however many incidents there are.
    """
    day = F.lit(as_of).cast("date")
    number = lambda date: 12 * F.year(date) + F.month(date)
    rows = incidents.where((F.col("crash_date") <= day) & (landed_day() <= day))
    age, delay = number(day) - number("crash_date"), F.greatest(number(landed_day()) - number("crash_date"), F.lit(0))
    counts = rows.groupBy(age.alias("age"), delay.alias("delay")).agg(F.count("*").alias("n")).checkpoint()

    reached = counts.where("age > 0").withColumn("k", F.explode(F.expr("sequence(0, age - 1)")))
    within = lambda months: F.sum(F.when(F.col("delay") <= F.col("k") + months, F.col("n")).otherwise(0))
    growth = reached.groupBy("k").agg(within(0).alias("before"), within(1).alias("after"))
    growth = growth.select("k", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth"))
    still = growth.withColumn("age", F.explode(F.expr("sequence(0, k)"))).groupBy("age").agg(F.product("growth").alias("factor"))

    months = counts.agg(F.max("age").alias("oldest")).where("oldest is not null").select(F.explode(F.expr("sequence(0, oldest)")).alias("age"))
    landed = months.join(counts.groupBy("age").agg(F.sum("n").alias("n")), "age", "left").withColumn("landed", F.coalesce("n", F.lit(0)))
    return landed.join(still, "age", "left").select(
        F.add_months(F.trunc(day, "month"), -F.col("age")).alias("bucket"), "landed", (F.col("landed") * F.coalesce("factor", F.lit(1.0))).alias("expected")
    )
