"""Interval operators: split a stay at its code change, clip to a window, expand to days.

A stay with a code change becomes two segments. The first runs from arrival to the day
before the change under the original code; the second from the change to the release under
the current code, carrying the days already spent (``days_offset``), so the age keeps rising
by one per day across the change. Segments whose end precedes their start are dropped
before expansion: ``sequence`` would otherwise count downwards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.functions.codes import category, is_small
from lotstats.functions.dates import as_date

SEGMENT_COLUMNS = ["property_id", "start_date", "end_date", "code", "vehicle_type", "days_offset"]
AGE_COLUMNS = ["date", "property_id", "vehicle_age", "pickupcode", "dirtbike"]


def split_segments(valid: DataFrame, cap_at_release: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One or two segments per valid stay, in one pass (no union, no second scan).

    ``cap_at_release`` ends the first segment at the release when the change comes later;
    without it the first segment runs to the day before the change, as the source's report
    does. Columns named in ``keep`` are carried along.
    """
    a, r, c = F.col("arrival_date"), F.col("release_date"), F.col("change_date")
    first_end = F.date_sub(c, 1)
    if cap_at_release:
        first_end = F.least(first_end, r)
    first = F.struct(
        a.alias("start_date"),
        F.when(c.isNull(), r).otherwise(first_end).alias("end_date"),
        F.when(c.isNull(), F.col("pickup_code")).otherwise(F.col("original_pickup_code")).alias("code"),
        F.lit(0).alias("days_offset"))
    second = F.when(c.isNotNull(), F.struct(
        c.alias("start_date"), r.alias("end_date"), F.col("pickup_code").alias("code"),
        F.datediff(c, a).alias("days_offset")))
    parts = F.filter(F.array(first, second),
                     lambda s: s.isNotNull() & (s["end_date"] >= s["start_date"]))
    return (valid.select(F.col("property_number").alias("property_id"),
                         F.col("property_type").alias("vehicle_type"),
                         *keep, F.inline(parts))
            .select(*SEGMENT_COLUMNS, *keep))


def expand_days(segments: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """One row per segment and calendar day, both ends included, with the running age.

    With a window, each segment is clipped to it *before* the expansion, so no day outside
    the window is generated; ages still count from the unclipped start. The code is
    classified once per segment, not once per day.
    """
    s, e = F.col("start_date"), F.col("end_date")
    lo = F.greatest(s, F.lit(as_date(start))) if start is not None else s
    hi = F.least(e, F.lit(as_date(end))) if end is not None else e
    clipped = (segments
               .select("property_id", "start_date", "days_offset",
                       category(F.col("code")).alias("pickupcode"),
                       is_small(F.col("vehicle_type")).alias("dirtbike"),
                       lo.alias("lo"), hi.alias("hi"))
               .filter(F.col("lo") <= F.col("hi")))
    days = clipped.select("*", F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date", "property_id",
        (F.datediff("date", "start_date") + F.col("days_offset") + 1).cast("int").alias("vehicle_age"),
        "pickupcode", "dirtbike")


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Every date of ``[start, end]``; empty when ``end`` precedes ``start``."""
    start, end = as_date(start), as_date(end)
    n = max((end - start).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
