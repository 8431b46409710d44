"""Daily rosters: the sorted ``(vehicle_age, property_id)`` pairs of each day and bucket.

A roster row holds every vehicle of its day and bucket, so its size is bounded by what one
lot day holds, not by the table. The rows are shuffled by their group once, and the lists
are built after the shuffle: building partial lists map-side and shipping them costs more than
shipping the small rows, because list buffers are objects that spill through a sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotstats.rules import BUCKETS, SMALL_SUFFIX

#: Days whose wide rosters are made from one copy of each stay.
BLOCK_DAYS = 8


def _pair():
    return F.struct(F.col("vehicle_age").alias("vehicle_age"), F.col("property_id").alias("property_id"))


def daily_rosters(ages: DataFrame) -> DataFrame:
    """One row per ``(date, pickupcode, dirtbike)`` with its sorted pair list and length."""
    return (ages.repartition("date", "pickupcode", "dirtbike").groupBy("date", "pickupcode", "dirtbike")
            .agg(F.sort_array(F.collect_list(_pair())).alias("vehicles"))
            .select("date", "pickupcode", "dirtbike", "vehicles",
                    F.size("vehicles").cast("int").alias("quantity")))


def bucket_name():
    """Roster bucket of an age row: the category, with the small suffix for small vehicles."""
    return F.when(F.col("dirtbike"), F.concat(F.col("pickupcode"), F.lit(SMALL_SUFFIX))).otherwise(F.col("pickupcode"))


def rosters_wide(ages: DataFrame) -> DataFrame:
    """One row per date with any vehicle and one sorted list column per bucket."""
    return rosters_of_stretches(ages.select("property_id", "pickupcode", "dirtbike", F.col("date").alias("first_date"), F.col("date").alias("last_date"),
                                            F.date_sub("date", F.col("vehicle_age")).alias("day_zero")))


def rosters_of_stretches(stretches: DataFrame) -> DataFrame:
    """What :func:`rosters_wide` gives, from ``(property_id, pickupcode, dirtbike, first_date, last_date, day_zero)``.

    The calendar is cut into blocks of ``BLOCK_DAYS``. A stretch is shuffled once for each block that
    it reaches into, not once a day, and sorted there once: vehicles keep their order as they age. Each
    day then picks its own from the block's lists. An unused bucket is an empty list, never null.
    """
    first, last = F.unix_date("first_date"), F.unix_date("last_date")
    block = lambda day: F.floor(day / BLOCK_DAYS).cast("int")
    # Ages rise as ``newest`` does, on any day.
    stay = F.struct((-F.unix_date("day_zero")).alias("newest"), "property_id", first.alias("first"), last.alias("last"))
    shared = stretches.select(F.array_position(F.array(*map(F.lit, BUCKETS)), bucket_name()).cast("int").alias("bucket"), stay.alias("stay"),
                              F.explode(F.sequence(block(first), block(last))).alias("block"))
    lists = shared.repartition("block").groupBy("block").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("bucket") == i, F.col("stay")))).alias(b) for i, b in enumerate(BUCKETS, 1)])
    start = F.col("block") * BLOCK_DAYS
    days = lists.select(*BUCKETS, F.explode(F.sequence(start, start + BLOCK_DAYS - 1)).alias("day"))

    def on_day(bucket: str):
        present = F.filter(bucket, lambda s: (s["first"] <= F.col("day")) & (s["last"] >= F.col("day")))
        return F.transform(present, lambda s: F.struct((F.col("day") + s["newest"]).alias("vehicle_age"), s["property_id"].alias("property_id")))

    wide = days.select(F.date_from_unix_date("day").alias("date"), *[on_day(b).alias(b) for b in BUCKETS])
    return wide.filter(reduce(lambda a, b: a | b, [F.size(b) > 0 for b in BUCKETS]))


def flatten_rosters(wide: DataFrame) -> DataFrame:
    """The wide roster back to one row per pair, bucket and day; empty buckets give none."""
    long = wide.unpivot("date", list(BUCKETS), "bucket", "pairs")
    pairs = long.select("date", "bucket", F.inline("pairs"))
    small = F.col("bucket").endswith(SMALL_SUFFIX)
    return pairs.select("date", "property_id", "vehicle_age",
                        F.when(small, F.regexp_replace("bucket", SMALL_SUFFIX + "$", ""))
                        .otherwise(F.col("bucket")).alias("pickupcode"),
                        small.alias("dirtbike"))


def combine_batches(*age_batches: DataFrame) -> DataFrame:
    """Bag union of several batches of age rows: days shared by two batches count twice."""
    out = age_batches[0]
    for batch in age_batches[1:]:
        out = out.unionByName(batch)
    return out
