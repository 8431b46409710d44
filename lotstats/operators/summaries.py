"""Aggregates of daily age rows: counts, mean and exact median age per day and group.

Rows are first counted per day, group and age, which a code-generated aggregate does before the
shuffle. Mean and median then come from the few counts. The exact median is a percentile with
linear interpolation, so the mean of the two middle values for an even count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotstats.functions.dates import as_date
from lotstats.operators.spans import month_parts

SUMMARY_COLUMNS = ["date", "pickupcode", "dirtbike", "quantity", "average", "medianage"]


def _age_counts(ages: DataFrame) -> DataFrame:
    return ages.groupBy("date", "pickupcode", "dirtbike", "vehicle_age").agg(F.count(F.lit(1)).alias("n"))


def _stats(quantity_type: str = "int") -> list:
    """Quantity, mean and median age of the rows behind :func:`_age_counts`."""
    age, n = F.col("vehicle_age"), F.col("n")
    return [F.sum(n).cast(quantity_type).alias("quantity"),
            (F.sum(age * n) / F.sum(F.when(age.isNotNull(), n))).cast("double").alias("average"),
            F.percentile(age, 0.5, n).cast("double").alias("medianage")]


def daily_summary(ages: DataFrame) -> DataFrame:
    """One row per ``(date, pickupcode, dirtbike)`` with rows: quantity, mean and median age."""
    return summary_of_counts(_age_counts(ages))


def summary_of_counts(counts: DataFrame) -> DataFrame:
    """:func:`daily_summary` from the number ``n`` of vehicles per day, category, flag and age."""
    return counts.groupBy("date", "pickupcode", "dirtbike").agg(*_stats()).select(*SUMMARY_COLUMNS)


def summary_rollup(ages: DataFrame) -> DataFrame:
    """Daily summary with subtotals: level 2 per group, 1 per category, 0 per day.

    One ``rollup`` aggregate; the grand total is left out.
    """
    gid = F.grouping_id("date", "pickupcode", "dirtbike")
    rolled = _age_counts(ages).rollup("date", "pickupcode", "dirtbike").agg(*_stats("bigint"), gid.alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 0)
    return (rolled.filter(F.col("_g") != 7)
            .select(level.cast("int").alias("level"), "date", "pickupcode", "dirtbike",
                    "quantity", "average", "medianage"))


def monthly_summary(spans: DataFrame, start: date, end: date) -> DataFrame:
    """Per month, category and flag: vehicle-days, distinct vehicles, mean daily count, mean age.

    ``spans`` are those of the age table, so there is one row per vehicle and month to add up, not one
    per day. The daily count is averaged over every calendar day of the month inside ``[start, end]``,
    days without vehicles included.
    """
    start, end = as_date(start), as_date(end)
    grouped = month_parts(spans).groupBy("month", "pickupcode", "dirtbike").agg(
        F.sum("days").cast("bigint").alias("vehicle_days"),
        F.count_distinct("property_id").alias("distinct_vehicles"),
        (F.sum("age_sum") / F.sum("days")).alias("mean_age"))
    month_end = F.last_day("month")
    days = (F.datediff(F.least(month_end, F.lit(end)), F.greatest(F.col("month"), F.lit(start))) + 1)
    return grouped.select("month", "pickupcode", "dirtbike", "vehicle_days", "distinct_vehicles",
                          (F.col("vehicle_days") / days).alias("avg_daily_quantity"), "mean_age")
