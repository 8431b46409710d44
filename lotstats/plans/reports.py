"""Report jobs over the source tables: stays, daily ages, rosters and summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.operators import ages as A
from lotstats.operators import intervals as I
from lotstats.operators import rosters as R
from lotstats.operators import stays as S
from lotstats.operators import summaries as M
from lotstats.operators.spans import age_spans
from lotstats.plans.params import AS_OF, QUARTER_END, QUARTER_START
from lotstats.sinks.files import replace_window
from lotstats.session import run_folder
from lotstats.sources.tables import load_sources


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stay_records(load_sources(spark, data_dir))


def stay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All joined stay records, no window: the raw material of every other report."""
    return _stays(spark, data_dir)


def stays_overlapping(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                      end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Stays on the lot at any time during ``[start, end]``, whole days, release resolved."""
    return S.select_window(_stays(spark, data_dir), start, end, as_of=as_of)


def stays_overlapping_midnight(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                               end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Window selection with the source system's literal midnight bounds."""
    return S.select_window(_stays(spark, data_dir), start, end, as_of=as_of, boundary="midnight")


def stays_since(spark: SparkSession, data_dir: str, start: date = date(2025, 12, 29),
                as_of: date = AS_OF) -> DataFrame:
    """Stays still on the lot at or after ``start``, open stays included."""
    return S.select_window(_stays(spark, data_dir), start, None, as_of=as_of)


def stays_until(spark: SparkSession, data_dir: str, end: date | None = date(2016, 1, 10),
                as_of: date = AS_OF) -> DataFrame:
    """Stays that had arrived by the end of ``end``; with ``end=None``, every stay."""
    return S.select_window(_stays(spark, data_dir), None, end, as_of=as_of)


def open_stays(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Vehicles still on the lot as of ``as_of``, with days on the lot so far."""
    return S.open_stays(_stays(spark, data_dir), as_of)


def valid_stays(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Stays that pass validation, with resolved dates."""
    return S.valid_stays(_stays(spark, data_dir), as_of)


def rejected_stays(spark: SparkSession, data_dir: str, strict: bool = False,
                   output: str | None = None) -> DataFrame:
    """Quarantined stays with their reason, written as a side table and read back."""
    rejects = S.rejected_stays(_stays(spark, data_dir), strict=strict)
    output = output or run_folder(spark, "rejected_stays")
    rejects.write.mode("overwrite").parquet(output)
    return spark.read.schema(rejects.schema).parquet(output)


def stay_segments(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Every valid stay split at its code change into dated segments."""
    return I.split_segments(S.valid_stays(_stays(spark, data_dir), as_of))


def segment_days(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Every segment expanded to one row per day with the running age, no window."""
    return A.whole_stay_ages(_stays(spark, data_dir), as_of=as_of)


def vehicle_ages(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                 end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """One row per vehicle, segment and lot day in the window, with age and category."""
    return A.vehicle_ages(_stays(spark, data_dir), start, end, as_of=as_of)


def vehicle_ages_midnight(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                          end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Daily ages of the stays picked with the literal midnight window."""
    return A.vehicle_ages(_stays(spark, data_dir), start, end, as_of=as_of, boundary="midnight")


def vehicle_ages_uncapped(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                          end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Daily ages where a change after release stretches the first segment past the release."""
    return A.vehicle_ages(_stays(spark, data_dir), start, end, as_of=as_of, cap_at_release=False)


def age_fact(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
             end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """The daily age table for the window: one row per date and vehicle."""
    return A.age_fact(_stays(spark, data_dir), start, end, as_of=as_of)


def daily_summary(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                  end: date = QUARTER_END, as_of: date = AS_OF, output: str | None = None) -> DataFrame:
    """Per day, category and flag: count, mean and median age; written partitioned by date.

    In an ``output`` table that has other dates, those stay, and aren't returned.
    """
    summary = M.daily_summary(A.age_fact(_stays(spark, data_dir), start, end, as_of=as_of))
    return replace_window(summary, output or run_folder(spark, "daily_summary"), start, end)


def daily_summary_frame(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                        end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """The daily summary as a lazy DataFrame, without writing it anywhere."""
    return M.daily_summary(A.age_fact(_stays(spark, data_dir), start, end, as_of=as_of))


def summary_rollup(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                   end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Daily summary with per-category and per-day subtotals."""
    return M.summary_rollup(A.age_fact(_stays(spark, data_dir), start, end, as_of=as_of))


def monthly_summary(spark: SparkSession, data_dir: str, start: date = date(2025, 1, 1),
                    end: date = date(2025, 12, 31), as_of: date = AS_OF) -> DataFrame:
    """Monthly vehicle-days, distinct vehicles, mean daily count and mean age."""
    return M.monthly_summary(age_spans(_stays(spark, data_dir), start, end, as_of=as_of), start, end)


def daily_rosters(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                  end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Per day, category and flag, the sorted (age, vehicle) list."""
    return R.daily_rosters(A.vehicle_ages(_stays(spark, data_dir), start, end, as_of=as_of))


def daily_rosters_wide(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                       end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Per day, 18 bucket lists; the selected stays are expanded over their whole length."""
    picked = S.stay_records(load_sources(spark, data_dir)).filter(
        S.window_filter(start, end, as_of=as_of))
    return R.rosters_of_stretches(A.whole_stay_stretches(picked, as_of=as_of))


def rosters_flattened(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                      end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """The wide roster turned back into one row per vehicle, bucket and day."""
    return R.flatten_rosters(daily_rosters_wide(spark, data_dir, start, end, as_of))


def rosters_combined(spark: SparkSession, data_dir: str,
                     first: tuple[date, date] = (date(2025, 10, 1), date(2025, 11, 15)),
                     second: tuple[date, date] = (date(2025, 11, 1), date(2025, 12, 31)),
                     as_of: date = AS_OF) -> DataFrame:
    """Rosters of two windows accumulated: days in both windows count twice."""
    stays = _stays(spark, data_dir)
    batches = [A.vehicle_ages(stays, s, e, as_of=as_of) for s, e in (first, second)]
    return R.daily_rosters(R.combine_batches(*batches))


def supplied_records(spark: SparkSession, data_dir: str, as_of: date = AS_OF,
                     rows: DataFrame | None = None) -> DataFrame:
    """Daily ages of caller-supplied stay rows, over their whole length, with no join or window.

    ``rows`` may be any DataFrame with the seven stay columns; by default the joined
    stay records of ``data_dir`` are supplied.
    """
    supplied = S.conform_stays(rows if rows is not None else _stays(spark, data_dir))
    return A.whole_stay_ages(supplied, as_of=as_of)


def ages_report_order(spark: SparkSession, data_dir: str, start: date = QUARTER_START,
                      end: date = QUARTER_END, as_of: date = AS_OF) -> DataFrame:
    """Daily ages numbered in report order: date, category order, small first, vehicle, age."""
    from lotstats.functions.codes import category_ordinal
    from lotstats.operators.ordering import with_position
    ages = A.vehicle_ages(_stays(spark, data_dir), start, end, as_of=as_of)
    keys = [F.col("date").asc(), category_ordinal(F.col("pickupcode")).asc(), F.col("dirtbike").desc(),
            F.col("property_id").asc(), F.col("vehicle_age").asc()]
    return with_position(spark, ages, keys).select(
        "position", "date", "property_id", "vehicle_age", "pickupcode", "dirtbike")
