"""Predictive jobs: how long a newly arrived vehicle will stay, and daily counts ahead."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.functions.dates import is_zero
from lotstats.operators import dwell as D
from lotstats.operators import models as M
from lotstats.operators.spans import age_spans, counts_per_day
from lotstats.operators.stays import accepted, resolve_stays, stay_records
from lotstats.plans.params import AS_OF
from lotstats.session import checkpoint_root
from lotstats.sources.tables import Sources, load_sources, read_table

#: Of this many parts of the stays, one is held out to judge the dwell model.
FOLDS = 5
#: Stays are compared up to this length when the model is judged, so that a vehicle still there after it counts, too.
JUDGED_DAYS = 365


def _profiles(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Every valid stay with what was noted of the vehicle on arrival."""
    src = load_sources(spark, data_dir)
    rec = src.receiving.select("receipt_id", "property_number", "receiving_date_time", "pickup_code", "pickup_code_change_date", "original_pickup_code")
    stays = (rec.join(src.release.select("property_number", "release_date_time"), "property_number")
             .join(src.identification.select("property_number", "property_type"), "property_number"))
    return D.arrival_profiles(accepted(resolve_stays(stays, as_of, keep=("receipt_id",))), read_table(spark, data_dir, "arrival_checks"))


def dwell_time_model(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """The fitted dwell model: days on the lot to expect for every profile of a newly arrived vehicle.

    ``predicted_days`` is when half of such vehicles have left, ``lower_days`` and ``upper_days`` when a
    tenth and nine tenths have. A profile is what was noted on arrival; rows in which its last parts are
    null serve profiles not seen before. ``level`` counts the parts that aren't. New arrivals are scored
    with :func:`lotstats.operators.dwell.predict_dwell`.
    """
    return D.fit_dwell(D.observed(_profiles(spark, data_dir, as_of), as_of))


def evaluate_dwell_model(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Mean absolute error on held-out stays of the model and of the overall median, and how many ended within the range.

    Judged are stays that began at least ``JUDGED_DAYS`` before ``as_of``; longer ones count as that long.
    """
    stays = D.observed(_profiles(spark, data_dir, as_of), as_of).withColumn("held_out", F.pmod(F.xxhash64("receipt_id"), F.lit(FOLDS)) == 0)
    training = stays.filter(~F.col("held_out"))
    median = training.filter("left").agg(F.median("days")).first()[0]
    judged = stays.filter(F.col("held_out") & (F.datediff(F.lit(as_of), "arrival_date") >= JUDGED_DAYS))
    capped = lambda days: F.least(days, F.lit(JUDGED_DAYS))
    error = lambda days: F.avg(F.abs(capped(days) - capped(F.col("days"))))
    return D.predict_dwell(D.fit_dwell(training), judged).agg(
        error(F.col("predicted_days")).alias("model_error"), error(F.lit(median)).alias("median_error"),
        F.avg(capped(F.col("days")).between(capped(F.col("lower_days")), capped(F.col("upper_days"))).cast("int")).alias("within_range"), F.count(F.lit(1)).alias("stays"))


def loaded_days(src: Sources) -> tuple[date, date]:
    """The first and last lot day the extract covers: those of the earliest and latest real arrival.

    Rows loaded later than that only correct earlier days, so they do not move the day.
    """
    recv = F.col("receiving_date_time")
    real = src.receiving.filter(~is_zero(recv))
    return tuple(real.agg(F.min(F.to_date(recv)), F.max(F.to_date(recv))).first())


def history_counts(spark: SparkSession, data_dir: str, last_day: date | None = None) -> tuple[DataFrame, date]:
    """Vehicles per category on every loaded day up to ``last_day``, and that day; checkpointed, for they are few rows."""
    src = load_sources(spark, data_dir)
    first, loaded = loaded_days(src)
    last = last_day or loaded
    checkpoint_root(spark)
    return counts_per_day(spark, age_spans(stay_records(src), first, last, as_of=last), first, last, ("pickupcode",)).checkpoint(), last


def occupancy_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28, last_day: date | None = None) -> DataFrame:
    """Daily vehicle counts per category for ``horizon_days`` after the last loaded day, with the range of four in five."""
    counts, last = history_counts(spark, data_dir, last_day)
    return M.forecast_occupancy(counts, last, horizon_days)


def backtest_occupancy(spark: SparkSession, data_dir: str, horizon_days: int = 28, windows: int = 6, step_days: int = 60) -> DataFrame:
    """Accuracy of forecasts made on earlier days, each from what was known then.

    Per last known day ``cut``: mean absolute error of the forecast and of the last value, and the share
    of the true counts within the range.
    """
    counts, last = history_counts(spark, data_dir)
    cuts = [last - timedelta(days=horizon_days + i * step_days) for i in range(windows)]
    made = reduce(DataFrame.unionByName, [M.forecast_occupancy(counts, cut, horizon_days).withColumn("cut", F.lit(cut)) for cut in cuts])
    naive = counts.select(F.col("date").alias("cut"), "pickupcode", F.col("quantity").alias("last_value"))
    actual = F.col("quantity")
    return (made.join(counts, ["date", "pickupcode"]).join(naive, ["cut", "pickupcode"]).groupBy("cut")
            .agg(F.avg(F.abs(F.col("forecast_quantity") - actual)).alias("model_error"), F.avg(F.abs(F.col("last_value") - actual)).alias("last_value_error"),
                 F.avg(actual.between(F.floor("lower"), F.ceil("upper")).cast("int")).alias("within_range")))
