"""Daily vehicle ages: from stays to one row per vehicle, segment and lot day.

The age fact keeps one row per ``(date, property_id)``. Where several stays of the same
property number cover a day, the row that the load of the source system would have left
last wins: the category latest in report order, then a full-size vehicle over a small
one, then the greatest age. The choice is made among the stays' segments, before they are
expanded to days (see :mod:`lotstats.operators.spans`).
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotstats.functions.codes import category, is_small
from lotstats.operators.intervals import AGE_COLUMNS, expand_days, split_segments
from lotstats.operators.spans import DaySet, age_spans, clipped_segments, resolve_overlaps, span_days
from lotstats.operators.stays import accepted, resolve_stays, window_filter


def vehicle_ages(stays: DataFrame, start: date | None, end: date | None, *, as_of: date,
                 boundary: str = "day", cap_at_release: bool = True) -> DataFrame:
    """Ages of every selected, valid stay on each day of ``[start, end]``; duplicates kept.

    ``stays`` are raw stay records. Selection is :func:`~lotstats.operators.stays.window_filter`;
    rejected stays are dropped; each stay is split at its code change and each segment is
    clipped to the window and expanded. ``start``/``end`` of None leave that side open.
    """
    picked = stays.filter(window_filter(start, end, as_of=as_of, boundary=boundary))
    if cap_at_release:
        # A capped segment has no day in the window unless its stay does; the scans can use these bounds.
        picked = picked.filter(window_filter(start, end, as_of=as_of))
    segments = split_segments(accepted(resolve_stays(picked, as_of)), cap_at_release=cap_at_release)
    return expand_days(segments, start, end)


def whole_stay_ages(stays: DataFrame, *, as_of: date, cap_at_release: bool = True) -> DataFrame:
    """Ages over the whole length of every valid stay given, with no window at all."""
    segments = split_segments(accepted(resolve_stays(stays, as_of)), cap_at_release=cap_at_release)
    return expand_days(segments)


def whole_stay_stretches(stays: DataFrame, *, as_of: date) -> DataFrame:
    """:func:`whole_stay_ages` before it is written out by day: one row per segment, with the day before the arrival."""
    first = F.col("start_date")
    return split_segments(accepted(resolve_stays(stays, as_of))).select(
        "property_id", category(F.col("code")).alias("pickupcode"), is_small(F.col("vehicle_type")).alias("dirtbike"),
        first.alias("first_date"), F.col("end_date").alias("last_date"), F.date_sub(first, F.col("days_offset") + 1).alias("day_zero"))


def age_fact(stays: DataFrame, start: date | None, end: date | None, *, as_of: date,
             boundary: str = "day", cap_at_release: bool = True) -> DataFrame:
    """The stored daily age table for a window: what :func:`vehicle_ages` has, with one row per key."""
    return span_days(age_spans(stays, start, end, as_of=as_of, boundary=boundary, cap_at_release=cap_at_release))


# Scans of the sources for an age table of separate days; each carries the bounds of its own days.
MAX_SCANS = 6
# Days without a wanted one from which a scan of its own is worth it: most stays are shorter.
SCAN_GAP_DAYS = 60


def age_fact_on(stays: DataFrame, days: list[date], *, as_of: date, max_scans: int = MAX_SCANS) -> DataFrame:
    """:func:`age_fact` of the given days alone, at least one.

    Days are put into at most ``max_scans`` groups, divided at the widest gaps that are long enough.
    Each group reads only stays within its bounds, and only the given days are expanded.
    """
    days = sorted(set(days))
    gaps = sorted((i for i in range(1, len(days)) if (days[i] - days[i - 1]).days > SCAN_GAP_DAYS), key=lambda i: days[i - 1] - days[i])
    cuts = [0, *sorted(gaps[:max_scans - 1]), len(days)]
    parts = []
    for own in (DaySet(days[a:b]) for a, b in zip(cuts, cuts[1:])):
        segments = clipped_segments(stays, own.first, own.last, as_of=as_of).filter(own.count(F.col("first_date"), F.col("last_date")) > 0)
        parts.append(span_days(resolve_overlaps(segments), own))
    return reduce(DataFrame.unionByName, parts)


def audit_ages(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys on which a stored age table and freshly computed rows differ, with both rows' values.

    ``status`` is ``repeated`` for a key that is stored more than once, else ``missing`` (only
    computed), ``stale`` (only stored) or ``changed``.
    """
    values = {"vehicle_age": "age", "pickupcode": "pickupcode", "dirtbike": "dirtbike"}
    kept = stored.groupBy("date", "property_id").agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(f"stored_{n}") for c, n in values.items()])
    fresh = computed.select("date", "property_id", F.lit(True).alias("_fresh"), *[F.col(c).alias(f"computed_{n}") for c, n in values.items()])
    equal = reduce(lambda a, b: a & b, [F.col(f"stored_{n}").eqNullSafe(F.col(f"computed_{n}")) for n in values.values()])
    status = (F.when(F.col("_n") > 1, "repeated").when(F.col("_n").isNull(), "missing").when(F.col("_fresh").isNull(), "stale").when(~equal, "changed"))
    single = F.col("status") != "repeated"
    return (kept.join(fresh, ["date", "property_id"], "full").withColumn("status", status).filter("status is not null")
            .select("date", "property_id", "status",
                    *[x for n in values.values() for x in (F.when(single, F.col(f"stored_{n}")).alias(f"stored_{n}"), F.col(f"computed_{n}"))]))


__all__ = ["AGE_COLUMNS", "age_fact", "age_fact_on", "audit_ages", "vehicle_ages", "whole_stay_ages"]
