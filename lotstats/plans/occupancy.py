"""Occupancy and dwell-time reports: daily flows, rolling counts, shares, bands, rankings."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.functions.dates import start_of_day
from lotstats.operators import occupancy as O
from lotstats.operators.ages import age_fact
from lotstats.operators.joins import broadcast_if_small
from lotstats.operators.spans import age_spans
from lotstats.operators.stays import accepted, resolve_stays, stay_records, window_filter
from lotstats.plans.params import AS_OF, QUARTER_END, QUARTER_START, REPORT_DAY, YEAR_END, YEAR_START
from lotstats.sources.tables import Sources, load_sources, read_table


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_records(load_sources(spark, data_dir))


def _facts(spark, data_dir, start, end, as_of) -> DataFrame:
    return age_fact(_stays(spark, data_dir), start, end, as_of=as_of)


def _spans(spark, data_dir, start, end, as_of) -> DataFrame:
    return age_spans(_stays(spark, data_dir), start, end, as_of=as_of)


def _valid(spark, data_dir, as_of) -> DataFrame:
    return accepted(resolve_stays(_stays(spark, data_dir), as_of))


def daily_flows(spark: SparkSession, data_dir: str, start: date = QUARTER_START, end: date = QUARTER_END,
                as_of: date = AS_OF) -> DataFrame:
    """Per day: arrivals, releases and vehicles on the lot."""
    stays = _stays(spark, data_dir).filter(F.col("receiving_date_time") < start_of_day(end + timedelta(days=1)))
    return O.daily_flows(spark, accepted(resolve_stays(stays, as_of)), start, end)


def rolling_occupancy_7d(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                         end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Vehicles on the lot per day with the trailing seven-day mean."""
    lead_in = start - timedelta(days=6)
    stays = _stays(spark, data_dir).filter(window_filter(lead_in, end, as_of=as_of))
    daily = O.daily_flows(spark, accepted(resolve_stays(stays, as_of)), lead_in, end).select("date", "on_lot")
    return O.rolling_mean(spark, daily, start, end, "on_lot", 7)


def category_share(spark: SparkSession, data_dir: str, start: date = QUARTER_START, end: date = QUARTER_END,
                   as_of: date = AS_OF) -> DataFrame:
    """Each category's share of the vehicles on the lot per day."""
    return O.category_share(spark, _spans(spark, data_dir, start, end, as_of), start, end)


def age_band_counts(spark: SparkSession, data_dir: str, start: date = QUARTER_START, end: date = QUARTER_END,
                    as_of: date = AS_OF) -> DataFrame:
    """Vehicles on the lot per day and age band."""
    return O.age_band_counts(_facts(spark, data_dir, start, end, as_of))


def long_stay_alerts(spark: SparkSession, data_dir: str, day: date = REPORT_DAY, as_of: date = AS_OF,
                     threshold: int = 90) -> DataFrame:
    """Vehicles on the lot for at least ``threshold`` days on ``day``."""
    return (_facts(spark, data_dir, day, day, as_of).filter(F.col("vehicle_age") >= threshold)
            .select("property_id", "vehicle_age", "pickupcode", "dirtbike"))


def oldest_vehicles_top(spark: SparkSession, data_dir: str, day: date = REPORT_DAY, as_of: date = AS_OF,
                        k: int = 5) -> DataFrame:
    """The ``k`` oldest vehicles of each category on ``day``; ties broken by property id."""
    facts = _facts(spark, data_dir, day, day, as_of)
    top = O.top_per_group(facts, "pickupcode", [F.col("vehicle_age").desc(), F.col("property_id").asc()], k)
    return top.select("pickupcode", F.col("rank").cast("int"), "property_id", "vehicle_age", "dirtbike")


def dwell_time_by_category(spark: SparkSession, data_dir: str, year: int = 2025, as_of: date = AS_OF) -> DataFrame:
    """Length of completed stays released in ``year``, per final category."""
    return O.dwell_by_category(_valid(spark, data_dir, as_of), year)


def dwell_quantiles_approx(spark: SparkSession, data_dir: str, year: int = 2025, as_of: date = AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed stay length per category."""
    return O.dwell_quantiles(_valid(spark, data_dir, as_of), year)


def code_change_lag(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """How long after arrival codes change, per pair of categories before and after."""
    return O.code_change_lag(_valid(spark, data_dir, as_of))


def occupancy_at_instant(spark: SparkSession, data_dir: str, instant: datetime = datetime(2025, 11, 15, 12),
                         as_of: date = AS_OF) -> DataFrame:
    """Vehicles on the lot at one moment, by the category of the code in force then."""
    return O.occupancy_at(_valid(spark, data_dir, as_of), instant)


def distinct_vehicles_approx(spark: SparkSession, data_dir: str, start: date = YEAR_START,
                             end: date = YEAR_END, as_of: date = AS_OF) -> DataFrame:
    """Approximate distinct vehicles on the lot per month, with exact vehicle-days."""
    return O.monthly_distinct_approx(_spans(spark, data_dir, start, end, as_of))


def lot_occupancy(spark: SparkSession, data_dir: str, start: date = QUARTER_START, end: date = QUARTER_END,
                  as_of: date = AS_OF) -> DataFrame:
    """Vehicles on each storage lot per day against the lot's capacity."""
    lots = broadcast_if_small(read_table(spark, data_dir, "storage_lots"))
    return O.lot_occupancy(_per_lot(spark, data_dir, start, end, as_of), lots)


def _per_lot(spark, data_dir, start, end, as_of) -> DataFrame:
    src = load_sources(spark, data_dir)
    return O.vehicles_per_lot(spark, age_spans(stay_records(src), start, end, as_of=as_of), src.receiving, start, end)


def lot_capacity_alerts(spark: SparkSession, data_dir: str, start: date = YEAR_START, end: date = YEAR_END,
                        as_of: date = AS_OF, percent: int = 90) -> DataFrame:
    """Lot days on which the vehicles exceed a share of the spaces usable that day."""
    return O.over_capacity(_per_lot(spark, data_dir, start, end, as_of), read_table(spark, data_dir, "lot_sections"), percent)


def late_row_dates(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 12, 1),
                   start: date = date(2025, 9, 1), end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Window dates whose daily ages change once rows loaded after ``cutoff`` are taken in.

    Only property numbers with a row loaded after the cutoff can change, so both views are
    recomputed for those vehicles alone and compared as multisets per date; the row totals
    of the early view follow from the full view's totals. The rows of those vehicles are
    checkpointed once (their number is set by the late loads, not the table size) and both
    views read them; one aggregation gives the changed dates and the row counts together.
    """
    from lotstats.functions.dates import ntz
    from lotstats.session import checkpoint_root
    checkpoint_root(spark)
    src = load_sources(spark, data_dir)
    t = ntz(cutoff)
    late_keys = (src.receiving.filter(F.col("loaded_at") > t).select("property_number")
                 .unionByName(src.release.filter(F.col("loaded_at") > t).select("property_number")).distinct())
    late_keys = late_keys.checkpoint(eager=True)
    late = Sources(*(df.join(late_keys, "property_number", "left_semi").checkpoint(eager=True)
                     for df in (src.receiving, src.release, src.identification)))
    early = Sources(late.receiving.filter(F.col("loaded_at") <= t), late.release.filter(F.col("loaded_at") <= t),
                    late.identification)

    after = age_fact(stay_records(late), start, end, as_of=as_of)
    before = age_fact(stay_records(early), start, end, as_of=as_of)
    signed = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    per_row = signed.groupBy(*after.columns).agg(F.count_if(F.col("_n") == 1).alias("_a"),
                                                 F.count_if(F.col("_n") == -1).alias("_b"))
    changed = (per_row.groupBy("date")
               .agg(F.max((F.col("_a") != F.col("_b")).cast("int")).alias("_changed"),
                    F.sum("_a").alias("_after_late"), F.sum("_b").alias("_before_late"))
               .filter(F.col("_changed") == 1))
    totals = age_fact(stay_records(src), start, end, as_of=as_of).groupBy("date").agg(
        F.count(F.lit(1)).alias("_after_all"))
    out = changed.join(totals, "date", "left")
    after_rows = F.coalesce(F.col("_after_all"), F.lit(0))
    return out.select("date",
                      (after_rows - F.col("_after_late") + F.col("_before_late")).cast("bigint").alias("before_rows"),
                      after_rows.cast("bigint").alias("after_rows"))


def overdue_vehicles(spark: SparkSession, data_dir: str, day: date = REPORT_DAY, year: int = 2025,
                     as_of: date = AS_OF) -> DataFrame:
    """Vehicles on the lot on ``day`` that have stayed longer than 90% of the completed stays
    of their category released in ``year``: the first candidates for auction or disposal."""
    stays = _stays(spark, data_dir)
    valid = accepted(resolve_stays(stays, as_of))
    return O.overdue(age_fact(stays, day, day, as_of=as_of), valid, year)
