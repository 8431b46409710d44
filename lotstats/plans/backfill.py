"""Keeping the daily age table current: pending dates, incremental and forced backfills.

The age table is a Parquet table partitioned by ``date``. A backfill works out the dates
of its window that the table lacks, computes the age rows of all of them in one Spark job,
and merges them in by ``(date, property_id)``: matching rows are updated, others inserted,
nothing deleted. Running again after an interruption first completes a commit that was cut off,
then picks up the dates still missing. Only pending dates are expanded and merged, so a daily run
over a long window costs what its few new days cost. The number of Spark jobs does not grow with
the number of dates.

The window bounds are always recomputed: populated dates are only looked for strictly
inside the window, which refreshes the newest day on every run.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.functions.dates import as_date
from lotstats.operators.ages import age_fact, age_fact_on, audit_ages
from lotstats.operators.intervals import AGE_COLUMNS, date_spine
from lotstats.operators.stays import stay_records
from lotstats.operators.summaries import daily_summary
from lotstats.plans.params import AS_OF, BACKFILL_END, BACKFILL_START, MONTH_END, MONTH_START
from lotstats.session import checkpoint_root, run_folder
from lotstats.sinks.files import finish_commits, read_or_empty, replace_window, upsert_dates, write_partitioned
from lotstats.sources.tables import SCHEMAS, load_sources, read_table

AGE_SCHEMA = SCHEMAS["prior_ages"]

# Window of a backfill run without start and day count: from this day to the day before as_of.
DEFAULT_FIRST_DAY = date(2000, 1, 1)


def populated_dates(target: DataFrame, start: date, end: date) -> DataFrame:
    """Distinct dates of the age table strictly between ``start`` and ``end``."""
    start, end = as_date(start), as_date(end)
    return (target.filter((F.col("date") > F.lit(start)) & (F.col("date") < F.lit(end)))
            .select("date").distinct())


def pending_dates(spark: SparkSession, target: DataFrame, start: date, end: date,
                  force: bool = False) -> DataFrame:
    """Dates of ``[start, end]`` a backfill must compute (all of them with ``force``)."""
    spine = date_spine(spark, start, end)
    if force:
        return spine
    return spine.join(populated_dates(target, start, end), "date", "left_anti")


def missing_dates(spark: SparkSession, target: DataFrame, start: date, end: date,
                  force: bool = False) -> DataFrame:
    """Pending dates newest first, with ``position`` 1 for the latest.

    There is at most one row per day of the window, so numbering them in one window
    partition is bounded by the window length.
    """
    newest_first = F.row_number().over(_by_date_desc())
    return (pending_dates(spark, target, start, end, force)
            .select(newest_first.cast("int").alias("position"), "date"))


def _by_date_desc():
    from pyspark.sql import Window
    return Window.orderBy(F.col("date").desc())


def stop_at_first_empty(rows: DataFrame, days: list[date]) -> tuple[DataFrame, list[date]]:
    """What a run over ``days``, newest first, has when it stops at the first day without a row."""
    rows = rows.checkpoint(eager=True)
    empty = set(days) - {r[0] for r in rows.select("date").distinct().collect()}
    return rows, [d for d in days if not empty or d > max(empty)]


def run_backfill(spark: SparkSession, stays: DataFrame, target_path: str, start: date, end: date, *,
                 as_of: date, force: bool = False, stop_at_empty: bool = False,
                 only_dates: list[date] | None = None) -> None:
    """Merge the pending dates of ``[start, end]`` into the age table at ``target_path``.

    ``stop_at_empty`` processes pending dates newest first and stops at the first one with no
    vehicles. ``only_dates`` limits the run to those pending dates (the others are left for a later
    run). Restart-safe: dates committed by an interrupted run are populated and are skipped next
    time, and re-merging the same rows changes nothing.
    """
    checkpoint_root(spark)
    finish_commits(spark, target_path, AGE_SCHEMA)
    target = read_or_empty(spark, target_path, AGE_SCHEMA)
    # At most one row per day of the window.
    days = [r[0] for r in pending_dates(spark, target, start, end, force).collect()]
    if only_dates is not None:
        days = sorted(set(days) & {as_date(d) for d in only_dates})
    rows_on = lambda some: age_fact_on(stays, some, as_of=as_of)
    if stop_at_empty and days:
        rows, days = stop_at_first_empty(rows_on(days), days)
        rows_on = lambda some: rows.filter(F.col("date").isin(some))
    upsert_dates(spark, target_path, rows_on, days, AGE_SCHEMA)


def backfill_window(start: date | None = None, n_days: int | None = None, *,
                    as_of: date) -> tuple[date, date]:
    """The window of a run from a start date and a day count.

    ``[start, start + n_days - 1]``; with neither, 2000-01-01 to the day before ``as_of``.
    Giving only one of them, or fewer than one day, is refused.
    """
    if start is None and n_days is None:
        return DEFAULT_FIRST_DAY, as_date(as_of) - timedelta(days=1)
    if start is None or n_days is None:
        raise ValueError("give both a start date and a number of days, or neither")
    if n_days < 1:
        raise ValueError(f"the number of days must be at least 1, not {n_days}")
    start = as_date(start)
    return start, start + timedelta(days=n_days - 1)


# Jobs over a data folder. The age table starts as the folder's prior_ages table; since
# input folders are never written, each job works on a fresh copy under the checkpoint
# root unless a target path is given.


def start_target(spark: SparkSession, data_dir: str, target: str | None = None) -> str:
    """Path of an age table to work on; a new one is seeded with the folder's prior_ages."""
    if target is not None:
        return target
    target = run_folder(spark, "age_table")
    write_partitioned(read_table(spark, data_dir, "prior_ages"), target)
    return target


def _read_target(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, AGE_SCHEMA).select(*AGE_COLUMNS)


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_records(load_sources(spark, data_dir))


def populated_dates_job(spark: SparkSession, data_dir: str, start: date = BACKFILL_START,
                        end: date = BACKFILL_END) -> DataFrame:
    """Dates the loaded age table already holds strictly inside the window."""
    return populated_dates(read_table(spark, data_dir, "prior_ages"), start, end)


def missing_dates_job(spark: SparkSession, data_dir: str, start: date = BACKFILL_START,
                      end: date = BACKFILL_END, force: bool = False) -> DataFrame:
    """Window dates a backfill of the loaded age table must compute, newest first."""
    return missing_dates(spark, read_table(spark, data_dir, "prior_ages"), start, end, force)


def backfill_incremental(spark: SparkSession, data_dir: str, start: date = BACKFILL_START,
                         end: date = BACKFILL_END, as_of: date = AS_OF, target: str | None = None,
                         force: bool = False, stop_at_empty: bool = False) -> DataFrame:
    """Fill the window dates the age table lacks and return the whole table afterwards."""
    path = start_target(spark, data_dir, target)
    run_backfill(spark, _stays(spark, data_dir), path, start, end, as_of=as_of, force=force,
                 stop_at_empty=stop_at_empty)
    return _read_target(spark, path)


def backfill_forced(spark: SparkSession, data_dir: str, start: date = BACKFILL_START,
                    end: date = BACKFILL_END, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Recompute and merge every window date, populated or not."""
    return backfill_incremental(spark, data_dir, start, end, as_of, target, force=True)


def backfill_stop_at_empty(spark: SparkSession, data_dir: str, start: date = BACKFILL_START,
                           end: date = BACKFILL_END, as_of: date = AS_OF,
                           target: str | None = None) -> DataFrame:
    """Backfill newest first that stops at the first pending date without vehicles."""
    return backfill_incremental(spark, data_dir, start, end, as_of, target, stop_at_empty=True)


def backfill_n_days(spark: SparkSession, data_dir: str, start: date | None = date(2025, 11, 1),
                    n_days: int | None = 61, force: bool = False, as_of: date = AS_OF,
                    target: str | None = None) -> DataFrame:
    """Backfill over ``[start, start + n_days - 1]`` (default window without both)."""
    first, last = backfill_window(start, n_days, as_of=as_of)
    return backfill_incremental(spark, data_dir, first, last, as_of, target, force=force)


def backfill_resume(spark: SparkSession, data_dir: str, start: date = BACKFILL_START,
                    end: date = BACKFILL_END, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Restart a backfill on a table an earlier run may have left part-way.

    The same call as an incremental backfill: committed dates are populated and skipped,
    the window bounds and any dates still missing are merged.
    """
    return backfill_incremental(spark, data_dir, start, end, as_of, target)


def upsert_ages(spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = MONTH_END,
                as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Merge the daily ages of a window into the age table by date and vehicle.

    The batch is the window's age table, with one row per key.
    """
    path = start_target(spark, data_dir, target)
    finish_commits(spark, path, AGE_SCHEMA)
    stays, days = _stays(spark, data_dir), [start + timedelta(days=i) for i in range((end - start).days + 1)]
    upsert_dates(spark, path, lambda some: age_fact_on(stays, some, as_of=as_of), days, AGE_SCHEMA)
    return _read_target(spark, path)


def partitioned_write(spark: SparkSession, data_dir: str, start: date = MONTH_START,
                      end: date = MONTH_END, as_of: date = AS_OF, target: str | None = None) -> DataFrame:
    """Replace whole dates of the age table with freshly computed rows; other dates stay."""
    path = start_target(spark, data_dir, target)
    finish_commits(spark, path, AGE_SCHEMA)
    write_partitioned(age_fact(_stays(spark, data_dir), start, end, as_of=as_of), path)
    return _read_target(spark, path)


def stored_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts, mean and median ages of the loaded age table."""
    return daily_summary(read_table(spark, data_dir, "prior_ages"))


def summary_backfill(spark: SparkSession, data_dir: str, start: date = BACKFILL_START,
                     end: date = BACKFILL_END, as_of: date = AS_OF, target: str | None = None,
                     summary_target: str | None = None) -> DataFrame:
    """Backfill the age table, then rewrite the summary table's window dates from it."""
    path = start_target(spark, data_dir, target)
    run_backfill(spark, _stays(spark, data_dir), path, start, end, as_of=as_of)
    window_rows = _read_target(spark, path).filter(F.col("date").between(F.lit(as_date(start)),
                                                                         F.lit(as_date(end))))
    return replace_window(daily_summary(window_rows), summary_target or run_folder(spark, "daily_summary"), start, end)


def age_table_audit(spark: SparkSession, data_dir: str, start: date = date(2025, 7, 1), end: date = BACKFILL_END,
                    as_of: date = AS_OF) -> DataFrame:
    """Missing, stale, changed and repeated rows on the dates that the age table holds in the window."""
    stored = read_table(spark, data_dir, "prior_ages").filter(F.col("date").between(F.lit(start), F.lit(end)))
    # At most one date per day of the window.
    days = [r[0] for r in stored.select("date").distinct().collect()]
    computed = age_fact_on(_stays(spark, data_dir), days, as_of=as_of) if days else spark.createDataFrame([], AGE_SCHEMA)
    return audit_ages(stored, computed)
