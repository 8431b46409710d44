"""The daily age table as spans: one row per vehicle and stretch of days with the same category.

A vehicle is on one row of the age table per day, even where several of its stays cover the day. Few
vehicles have such days, so overlaps are looked for among the stays' segments, before any day is
written out: the segments of a vehicle are passed over once in order. Only days on which segments
overlap are then compared day by day; every other segment is a span as it stands.

Many reports need no days at all. Counts per day come from the spans' ends: one more vehicle on the
first day, one fewer after the last, added up along the calendar.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstats.functions.codes import category, category_name, category_ordinal, is_small
from lotstats.functions.dates import as_date
from lotstats.operators.intervals import split_segments
from lotstats.operators.stays import accepted, resolve_stays, window_filter

#: ``day_zero`` is the day before the arrival: a vehicle's age is the number of days since.
SPAN_COLUMNS = ["property_id", "first_date", "last_date", "day_zero", "pickupcode", "dirtbike"]

_LOW = (1 << 32) - 1
_MIDDLE = 1 << 31


class DaySet:
    """Days out of one stretch of the calendar, for looking up those between two dates.

    The days and, for each date of the stretch, the number of days before it are constants of the
    query, so a lookup costs the same however many days there are and however they are scattered.
    """

    def __init__(self, days: list[date]):
        self.days = sorted({as_date(d) for d in days})
        self.first, self.last = self.days[0], self.days[-1]
        held, before = set(self.days), [0]
        for i in range((self.last - self.first).days + 1):
            before.append(before[-1] + (self.first + timedelta(days=i) in held))
        self._before = _constant(before, "int")
        self._days = _constant(self.days, "date")

    def _rank(self, day: Column) -> Column:
        return F.get(self._before, F.datediff(day, F.lit(self.first)))

    def count(self, first: Column, last: Column) -> Column:
        """How many of the days are in ``[first, last]``, both within the stretch."""
        return self._rank(F.date_add(last, 1)) - self._rank(first)

    def between(self, first: Column, last: Column) -> Column:
        """The days in ``[first, last]`` as an array."""
        return F.slice(self._days, self._rank(first) + 1, self.count(first, last))


def _constant(values: list, kind: str) -> Column:
    """An array that Spark folds into one literal, however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def clipped_segments(stays: DataFrame, start: date | None, end: date | None, *, as_of: date, boundary: str = "day",
                     cap_at_release: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(property_id, first_date, last_date, weight, *keep)`` of the segments of all selected stays, cut to the window.

    Of two segments on one day, the age table keeps the one with the greater ``weight``: the category
    latest in report order, then a full-size vehicle over a small one, then the greatest age.
    """
    picked = stays.filter(window_filter(start, end, as_of=as_of, boundary=boundary))
    if cap_at_release:
        # A capped segment has no day in the window unless its stay does; the scans can use these bounds.
        picked = picked.filter(window_filter(start, end, as_of=as_of))
    segments = split_segments(accepted(resolve_stays(picked, as_of, keep)), cap_at_release, keep)
    first, last = F.col("start_date"), F.col("end_date")
    day_zero = F.unix_date(F.date_sub(first, F.col("days_offset") + 1)).cast("bigint")
    weight = (F.shiftleft(category_ordinal(category(F.col("code"))).cast("bigint"), 40)
              + F.shiftleft((~is_small(F.col("vehicle_type"))).cast("bigint"), 32) + (F.lit(_MIDDLE) - day_zero))
    return segments.select(
        "property_id", (first if start is None else F.greatest(first, F.lit(as_date(start)))).alias("first_date"),
        (last if end is None else F.least(last, F.lit(as_date(end)))).alias("last_date"), weight.alias("weight"), *keep).filter("first_date <= last_date")


def resolve_overlaps(segments: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Spans that never share a day of a vehicle, from segments as :func:`clipped_segments` gives them.

    Segments with equal ends are reduced to the one that counts first, so even a property number with
    a third of all rows has no more of them than the window has pairs of days. Segments that differ in
    a column named in ``apart`` don't count as overlapping; these columns are carried along.
    """
    distinct = segments.groupBy("property_id", *apart, "first_date", "last_date").agg(F.max("weight").alias("weight"))
    in_order = Window.partitionBy("property_id", *apart).orderBy("first_date", "last_date")
    earlier_end = F.max("last_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    shared = (F.coalesce(earlier_end >= F.col("first_date"), F.lit(False))
              | F.coalesce(F.lead("first_date").over(in_order) <= F.col("last_date"), F.lit(False)))
    days = F.when(F.col("shared"), F.sequence("first_date", "last_date")).otherwise(F.array("first_date"))
    pieces = (distinct.withColumn("shared", shared).select("property_id", *apart, "last_date", "weight", "shared", F.explode(days).alias("first_date"))
              .withColumn("last_date", F.when(F.col("shared"), F.col("first_date")).otherwise(F.col("last_date"))))
    return (pieces.groupBy("property_id", *apart, "first_date", "last_date").agg(F.max("weight").alias("weight"))
            .select("property_id", *apart, "first_date", "last_date", *unpacked(F.col("weight"))))


def unpacked(weight: Column) -> list[Column]:
    """``day_zero``, ``pickupcode`` and ``dirtbike`` behind a ``weight``."""
    return [F.date_from_unix_date((F.lit(_MIDDLE) - weight.bitwiseAND(F.lit(_LOW))).cast("int")).alias("day_zero"),
            category_name(F.shiftright(weight, 40).cast("int")).alias("pickupcode"), (F.shiftright(weight, 32).bitwiseAND(F.lit(1)) == 0).alias("dirtbike")]


def age_spans(stays: DataFrame, start: date | None, end: date | None, *, as_of: date, boundary: str = "day",
              cap_at_release: bool = True) -> DataFrame:
    """The age table of a window as spans; no vehicle has two on one day."""
    return resolve_overlaps(clipped_segments(stays, start, end, as_of=as_of, boundary=boundary, cap_at_release=cap_at_release))


def span_days(spans: DataFrame, days: DaySet | None = None) -> DataFrame:
    """One row per span and day, with the vehicle's age; with ``days``, of those days alone."""
    first, last = F.col("first_date"), F.col("last_date")
    written = days.between(first, last) if days else F.sequence(first, last)
    return (spans.select("property_id", "day_zero", "pickupcode", "dirtbike", F.explode(written).alias("date"))
            .select("date", "property_id", F.datediff("date", "day_zero").alias("vehicle_age"), "pickupcode", "dirtbike"))


def counts_per_day(spark: SparkSession, intervals: DataFrame, start: date, end: date, keys: tuple[str, ...] = (), name: str = "quantity") -> DataFrame:
    """``(*keys, date, name)``: intervals that cover each date of ``[start, end]``, for every key found; 0 where none does.

    ``intervals`` lie within the window. Each adds one on its first day and takes it off after its
    last. What is added up along the calendar is one row per key and day, however many intervals.
    """
    first, last, after = F.lit(as_date(start)), F.lit(as_date(end)), F.lit(as_date(end) + timedelta(days=1))
    change = lambda day, n: F.struct(day.alias("date"), F.lit(n).cast("bigint").alias("n"))
    changes = intervals.select(*keys, F.inline(F.array(change(first, 0), change(F.col("first_date"), 1), change(F.date_add("last_date", 1), -1))))
    if not keys:
        changes = changes.unionByName(spark.range(1).select(first.alias("date"), F.lit(0).cast("bigint").alias("n")))
    calendar = Window.partitionBy(*keys).orderBy("date")
    until = F.coalesce(F.lead("date").over(calendar), after)
    return (changes.groupBy(*keys, "date").agg(F.sum("n").alias("n"))
            .select(*keys, "date", F.sum("n").over(calendar).alias(name), F.date_sub(until, 1).alias("until")).filter(F.col("date") <= last)
            .select(*keys, F.explode(F.sequence("date", "until")).alias("date"), name))


def month_parts(spans: DataFrame) -> DataFrame:
    """One row per span and calendar month: ``month`` (its first day), ``days`` and the sum of the vehicle's ages on them."""
    month = F.explode(F.sequence(F.trunc("first_date", "month"), F.trunc("last_date", "month"), F.expr("interval 1 month")))
    cut = spans.select("*", month.alias("month")).withColumns(
        {"first_date": F.greatest("first_date", "month"), "last_date": F.least("last_date", F.last_day("month"))})
    age = lambda day: F.datediff(day, "day_zero").cast("bigint")
    days = F.datediff("last_date", "first_date") + 1
    return cut.select("property_id", "pickupcode", "dirtbike", "month", days.alias("days"),
                      ((age("first_date") + age("last_date")) * days / 2).cast("bigint").alias("age_sum"))
