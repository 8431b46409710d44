"""Forecast of the vehicles on the lot, with a range, from the changes from one day to the next.

The number of vehicles hardly returns to a fixed level: tomorrow's is today's plus a change. For each
category, the expected change is a drift, an effect of the weekday and one of the season. They are fitted
by weighted least squares on all daily changes, from sums that one aggregation makes. The forecast adds
the expected changes to the last day's number. How far such a forecast can be off is read from how far
the number moved within as many days before.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import pi

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotstats.functions.dates import as_date

#: Days after which a past change weighs half as much.
HALF_LIFE = 1500
#: How strongly weekday and season are held towards no effect, as a share of all changes' weight.
SHRINKAGE = 0.1
#: Days before the last one whose movements give the range.
RANGE_DAYS = 730
#: Standard deviations to either side within which four of five forecasts fall.
RANGE_WIDTH = 1.2816


def _features(day: Column) -> list[Column]:
    """A constant, six weekdays against Sunday, and the season as a wave over the year."""
    weekday, angle = F.weekday(day), F.dayofyear(day) * (2 * pi / 365.25)
    sunday = (weekday == 6).cast("double")
    return [F.lit(1.0), *[(weekday == k).cast("double") - sunday for k in range(6)], F.sin(angle), F.cos(angle)]


def forecast_occupancy(counts: DataFrame, last_day: date, horizon_days: int) -> DataFrame:
    """``(date, pickupcode, forecast_quantity, lower, upper)`` for each of ``horizon_days`` days after ``last_day``.

    ``counts`` holds every date of the history for each category, days without vehicles included. Four
    of five numbers are expected between ``lower`` and ``upper``. Nothing is forecast below zero.
    """
    last_day, spark = as_date(last_day), counts.sparkSession
    future = [last_day + timedelta(days=k) for k in range(1, horizon_days + 1)]
    history = counts.filter(F.col("date") <= F.lit(last_day))
    calendar = Window.partitionBy("pickupcode").orderBy("date")
    age = F.datediff(F.lit(last_day), "date")
    moved = lambda k: F.col("quantity") - F.lag("quantity", k).over(calendar)
    changes = history.select("pickupcode", "date", "quantity", F.pow(F.lit(0.5), age / HALF_LIFE).alias("w"), age.alias("age"), *[moved(k).alias(f"d{k}") for k in range(1, horizon_days + 1)])
    x = _features(F.col("date"))
    known = lambda value: F.sum(F.when(F.col("d1").isNotNull(), F.col("w") * value))
    recent = F.col("age") < RANGE_DAYS
    fits = changes.groupBy("pickupcode").agg(
        F.max_by("quantity", "date").alias("last"), F.array(*[known(a * b) for a in x for b in x]).alias("xx"), F.array(*[known(a * F.col("d1")) for a in x]).alias("xy"),
        F.array(*[F.coalesce(F.stddev_pop(F.when(recent, F.col(f"d{k}"))), F.lit(0.0)) for k in range(1, horizon_days + 1)]).alias("spread")).collect()
    days = np.array(spark.createDataFrame([(d,) for d in future], "date date").orderBy("date").select(*_features(F.col("date"))).collect(), float)
    rows = []
    for fit in fits:  # one for each category
        effects = np.zeros(len(x))
        if fit.xx[0]:
            hold = np.diag([0.0] + [SHRINKAGE * fit.xx[0]] * (len(x) - 1))
            effects = np.linalg.solve(np.array(fit.xx, float).reshape(len(x), -1) + hold, np.array(fit.xy, float))
        value, width = fit["last"] + np.cumsum(days @ effects), RANGE_WIDTH * np.array(fit.spread)
        rows += zip(future, [fit.pickupcode] * horizon_days, *(np.maximum(v, 0).tolist() for v in (value, value - width, value + width)))
    return spark.createDataFrame(rows, "date date, pickupcode string, forecast_quantity double, lower double, upper double")
