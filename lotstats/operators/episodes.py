"""Stay episodes: a property number's stays that follow each other within a day, merged.

Each stay covers ``[arrival, release + 1 day]`` for this purpose; episodes are the unions of
overlapping covers. In arrival order, a stay opens a new episode when it arrives more than a
day after the latest release seen before it.

Stays of one property number that arrive on the same day always overlap, so they are first
reduced by a ``groupBy(property_number, arrival_date)`` - a hash aggregate that Spark
partially aggregates before the shuffle. The per-vehicle sweep that follows sees at most
one row per calendar day, so even a property number holding a third of all rows gives its
task no more rows than the data spans days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stay_episodes(valid: DataFrame) -> DataFrame:
    """One row per episode: first arrival, latest release and the number of stays merged."""
    per_day = (valid.filter(F.col("release_date") >= F.col("arrival_date"))
               .groupBy("property_number", F.col("arrival_date").alias("start"))
               .agg(F.max("release_date").alias("end"), F.count(F.lit(1)).alias("stays")))
    order = Window.partitionBy("property_number").orderBy("start")
    seen = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(seen.isNull() | (F.col("start") > F.date_add(seen, 1)), 1).otherwise(0)
    numbered = (per_day.withColumn("_opens", opens)
                .withColumn("_episode", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("property_number", "_episode")
            .agg(F.min("start").alias("episode_start"), F.max("end").alias("episode_end"),
                 F.sum("stays").cast("bigint").alias("stays"))
            .select("property_number", "episode_start", "episode_end", "stays"))
