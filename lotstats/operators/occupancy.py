"""Occupancy views over daily age rows and stays: flows, shares, bands, rankings, dwell times."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotstats.functions.codes import category, is_small
from lotstats.functions.dates import as_date, is_zero, ntz
from lotstats.operators.intervals import date_spine
from lotstats.operators.spans import counts_per_day, month_parts

# Age bands of the lot report: (label, first day, last day or None), bounds inclusive.
AGE_BANDS = (("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("366+", 366, None))


def released_within_raw(df: DataFrame, first: date, last: date) -> Column:
    """Raw-timestamp bounds implied by a real release in ``[first, last]`` on or after the arrival.

    Stated on the raw columns they reach both Parquet scans, so only those releases (and
    arrivals before the end) are read and joined. Frames without the raw timestamps get no
    extra test.
    """
    if not {"release_date_time", "receiving_date_time"} <= set(df.columns):
        return F.lit(True)
    after_last = ntz(as_date(last) + timedelta(days=1))
    return ((F.col("release_date_time") >= ntz(as_date(first))) & (F.col("release_date_time") < after_last)
            & (F.col("receiving_date_time") < after_last))


def daily_flows(spark, valid: DataFrame, start: date, end: date) -> DataFrame:
    """Per date of ``[start, end]``: arrivals, releases and vehicles on the lot; quiet days are zeros.

    ``valid`` are resolved, accepted stays (see :func:`lotstats.operators.stays.resolve_stays`). A stay
    gives a row for its arrival and its release, and one more for each end of the days that no earlier
    stay of the vehicle covers. The vehicles on the lot are these changes added up along the calendar,
    so no stay is written out by day.
    """
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    arrival, release = F.col("arrival_date"), F.col("release_date")
    stays = (valid.filter((arrival <= last) & ((release >= first) | (arrival >= first)))
             .groupBy("property_number", "arrival_date", "release_date", "release_open").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("property_number").orderBy("arrival_date", "release_date").rowsBetween(Window.unboundedPreceding, -1)
    # greatest passes over nulls. A release before the arrival covers no day.
    stays = stays.withColumn("free", F.greatest(arrival, first, F.date_add(F.max(F.when(release >= arrival, release)).over(earlier), 1)))
    event = lambda when, day, **values: F.struct(F.when(when, day).alias("date"), *[
        F.coalesce(values.get(c, F.lit(None)), F.lit(0)).cast("bigint").alias(c) for c in ("arrivals", "releases", "change")])
    covers = (F.col("free") <= release) & (release >= arrival)
    events = F.array(event(F.lit(True), arrival, arrivals=F.col("n")), event(~F.col("release_open") & (release >= arrival), release, releases=F.col("n")),
                     event(covers, F.col("free"), change=F.lit(1)), event(covers, F.date_add(release, 1), change=F.lit(-1)))
    daily = (stays.select(F.inline(events)).filter(F.col("date").between(first, last)).groupBy("date")
             .agg(*[F.sum(c).alias(c) for c in ("arrivals", "releases", "change")]))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    # One row per day of the window.
    return date_spine(spark, start, end).join(daily, "date", "left").select(
        "date", count("arrivals").alias("arrivals"), count("releases").alias("releases"),
        F.sum(count("change")).over(Window.orderBy("date")).alias("on_lot"))


def rolling_mean(spark, daily: DataFrame, start: date, end: date, value: str = "on_lot",
                 days: int = 7) -> DataFrame:
    """Per date of ``[start, end]``: the value and its trailing ``days``-day mean, missing days as 0.

    Each day's value is sent, with its offset, to the ``days`` dates whose trailing window
    contains it and summed there: a distributed aggregation, where a window function without
    a partition key would run in a single task. The offset-0 copy is the day's own value, so
    ``daily`` is read once.
    """
    start, end = as_date(start), as_date(end)
    spread = daily.select(F.posexplode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("_k", "date"),
                          F.col(value).alias("_v"))
    sums = spread.groupBy("date").agg(F.sum("_v").alias("_sum"),
                                      F.sum(F.when(F.col("_k") == 0, F.col("_v"))).alias("_own"))
    spine = date_spine(spark, start, end)
    return (spine.join(sums, "date", "left")
            .select("date", F.coalesce(F.col("_own"), F.lit(0)).cast("bigint").alias(value),
                    (F.coalesce(F.col("_sum"), F.lit(0)) / F.lit(float(days))).alias(f"rolling_mean_{days}d")))


def category_share(spark, spans: DataFrame, start: date, end: date) -> DataFrame:
    """Per date and category with vehicles: their number and their share of the date's vehicles.

    ``spans`` are those of the age table. The share's window runs over the counts, at most nine rows per date.
    """
    counts = counts_per_day(spark, spans, start, end, ("pickupcode",)).filter("quantity > 0")
    total = F.sum("quantity").over(Window.partitionBy("date"))
    return counts.select("date", "pickupcode", "quantity", (F.col("quantity") / total).cast("double").alias("share"))


def age_band():
    """Band label of ``vehicle_age``."""
    age = F.col("vehicle_age")
    expr = None
    for label, lo, hi in AGE_BANDS:
        test = (age >= lo) if hi is None else age.between(lo, hi)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def age_band_counts(ages: DataFrame) -> DataFrame:
    """Per date and age band: rows and rows of small vehicles."""
    return (ages.groupBy("date", age_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("quantity"), F.count_if(F.col("dirtbike")).alias("small"))
            .select("date", "band", F.col("quantity").cast("bigint"), F.col("small").cast("bigint")))


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Filtering on ``row_number`` lets Spark insert a partial per-group limit before the
    shuffle, so a large group sends at most ``k`` rows per task across the network.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn(rank_name, rank).filter(F.col(rank_name) <= k)


def dwell_population(valid: DataFrame, year: int) -> DataFrame:
    """Completed stays released in ``year``: dwell days (both ends counted) and final category."""
    first, last = date(year, 1, 1), date(year, 12, 31)
    done = valid.filter(released_within_raw(valid, first, last) & ~F.col("release_open") & F.col("release_date").between(F.lit(first), F.lit(last))
                        & (F.col("release_date") >= F.col("arrival_date")))
    return done.select(category(F.col("pickup_code")).alias("category"),
                       (F.datediff("release_date", "arrival_date") + 1).cast("int").alias("dwell_days"))


def dwell_by_category(valid: DataFrame, year: int) -> DataFrame:
    """Count, mean, exact median and maximum dwell of completed stays per final category."""
    return (dwell_population(valid, year).groupBy("category").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("dwell_days").alias("mean_days"),
        F.median("dwell_days").cast("double").alias("median_days"),
        F.max("dwell_days").cast("int").alias("max_days")))


def dwell_quantiles(valid: DataFrame, year: int, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 dwell per category, rank error at most 1/``accuracy``.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches
    across tasks, so no group's values are ever gathered in one place.
    """
    q = F.percentile_approx("dwell_days", [0.5, 0.9, 0.99], accuracy)
    return (dwell_population(valid, year).groupBy("category")
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("category", F.col("stays").cast("bigint"),
                    *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def code_change_lag(valid: DataFrame) -> DataFrame:
    """Per (category before, category after) of code changes: count, mean lag, changes after release."""
    changed = valid.filter(F.col("change_date").isNotNull())
    return (changed.groupBy(category(F.col("original_pickup_code")).alias("from_category"),
                            category(F.col("pickup_code")).alias("to_category"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.avg(F.datediff("change_date", "arrival_date")).alias("mean_lag_days"),
                 F.count_if(F.col("change_date") > F.col("release_date")).alias("after_release"))
            .select("from_category", "to_category", F.col("changes").cast("bigint"),
                    F.col("mean_lag_days").cast("double"), F.col("after_release").cast("bigint")))


def occupancy_at(valid: DataFrame, instant: datetime) -> DataFrame:
    """Distinct vehicles on the lot at ``instant`` per category of the code then in force."""
    t = ntz(instant)
    recv, change = F.col("receiving_date_time"), F.col("pickup_code_change_date")
    raw = F.col("release_date_time")  # tested too, for the scan can't see the resolved time
    present = valid.filter((recv <= t) & (is_zero(raw) | (raw > t)) & (t < F.col("release_ts")))
    in_force = F.when(F.col("change_date").isNull() | (change <= t), F.col("pickup_code")).otherwise(
        F.col("original_pickup_code"))
    return (present.groupBy(category(in_force).alias("category"), is_small(F.col("property_type")).alias("dirtbike"))
            .agg(F.count_distinct("property_number").cast("bigint").alias("vehicles")))


def monthly_distinct_approx(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: an estimate of distinct vehicles (HyperLogLog++) and exact vehicle-days, from the age table's spans."""
    return (month_parts(spans).groupBy("month")
            .agg(F.approx_count_distinct("property_id", rsd).cast("double").alias("approx_vehicles"),
                 F.sum("days").cast("bigint").alias("vehicle_days")))


def vehicles_per_lot(spark, spans: DataFrame, receiving: DataFrame, start: date, end: date) -> DataFrame:
    """``(date, lot_code, on_lot)`` of the storage lots with vehicles, from the age table's spans.

    A vehicle's lot is the smallest lot code among its arrival rows.
    """
    lot_of = receiving.groupBy(F.col("property_number").alias("property_id")).agg(F.min("lot_code").alias("lot_code"))
    placed = spans.select("property_id", "first_date", "last_date").join(lot_of, "property_id", "left")
    return counts_per_day(spark, placed, start, end, ("lot_code",), "on_lot").filter("on_lot > 0").select("date", "lot_code", "on_lot")


def lot_occupancy(on_lots: DataFrame, lots: DataFrame) -> DataFrame:
    """``on_lots (date, lot_code, on_lot)`` with each lot's capacity and utilization."""
    return (on_lots.join(lots.select("lot_code", "capacity"), "lot_code", "left")
            .select("date", "lot_code", "on_lot", "capacity", (F.col("on_lot") / F.col("capacity")).cast("double").alias("utilization")))


def over_capacity(on_lots: DataFrame, sections: DataFrame, percent: int = 90) -> DataFrame:
    """Lot days of ``on_lots (date, lot_code, on_lot)`` above a share of the spaces usable that day.

    A lot without a usable section has no spaces, so any vehicle on it is too many.
    """
    usable = ((F.col("s.lot_code") == F.col("o.lot_code")) & (F.col("usable_from") <= F.col("date"))
              & (F.col("usable_to").isNull() | (F.col("usable_to") >= F.col("date"))))
    spaces = (on_lots.alias("o").join(sections.alias("s"), usable, "left").groupBy("date", "o.lot_code", "on_lot")
              .agg(F.coalesce(F.sum("spaces"), F.lit(0)).cast("bigint").alias("capacity")))
    return (spaces.filter(F.col("on_lot") * 100 > F.col("capacity") * percent)
            .select("date", "lot_code", "on_lot", "capacity", F.try_divide("on_lot", "capacity").cast("double").alias("utilization")))


def overdue(ages_on_day: DataFrame, valid: DataFrame, year: int, q: float = 0.9) -> DataFrame:
    """Vehicles on the lot whose age exceeds the ``q`` quantile of completed stays of their category.

    The quantile is exact (interpolated), per category of the completed stays released in
    ``year``; there are at most nine categories, so the threshold table is broadcast.
    """
    thresholds = (dwell_population(valid, year).groupBy(F.col("category").alias("pickupcode"))
                  .agg(F.percentile("dwell_days", q).cast("double").alias("threshold_days")))
    return (ages_on_day.join(F.broadcast(thresholds), "pickupcode")
            .filter(F.col("vehicle_age") > F.col("threshold_days"))
            .select("property_id", "pickupcode", "dirtbike", "vehicle_age", "threshold_days",
                    (F.col("vehicle_age") - F.col("threshold_days")).alias("days_over")))
