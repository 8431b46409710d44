"""Data-quality and source-profile jobs over the lot tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.functions.codes import base_code, category, is_hold, is_small
from lotstats.functions.dates import is_zero
from lotstats.operators import quality as Q
from lotstats.operators.joins import broadcast_if_small
from lotstats.session import run_folder
from lotstats.sources.tables import SOURCE_TABLES, load_sources, read_table, scan_with_rejects, union_all


def _receiving(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_receiving")


def zero_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival row, whether its arrival and its code-change time stand for no date."""
    return _receiving(spark, data_dir).select(
        "receipt_id", is_zero(F.col("receiving_date_time")).alias("arrival_zero"),
        is_zero(F.col("pickup_code_change_date")).alias("change_zero"))


def hold_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival row, whether the current code is exactly a police hold code."""
    return _receiving(spark, data_dir).select("receipt_id", "pickup_code",
                                              is_hold(F.col("pickup_code")).alias("is_hold"))


def base_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival row, the numeric base of the current code, from its digits alone."""
    return _receiving(spark, data_dir).select("receipt_id", "pickup_code",
                                              base_code(F.col("pickup_code")).alias("base_code"))


def code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival row, the category of the current code."""
    return _receiving(spark, data_dir).select("receipt_id", "pickup_code",
                                              category(F.col("pickup_code")).alias("category"))


def small_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identification row, whether the vehicle is of a small type."""
    return read_table(spark, data_dir, "vehicle_identification").select(
        "property_number", "property_type", is_small(F.col("property_type")).alias("dirtbike"))


def source_scan(spark: SparkSession, data_dir: str, rejects_output: str | None = None) -> DataFrame:
    """Read the three sources with declared schemas, quarantining rows that break them.

    The rejects of all three tables are written as one side table (``rejects_output``); the
    conformed arrival table is returned.
    """
    scans = {name: scan_with_rejects(spark, data_dir, name) for name in SOURCE_TABLES}
    rejects_output = rejects_output or run_folder(spark, "source_rejects")
    union_all([bad for _, bad in scans.values()]).write.mode("overwrite").parquet(rejects_output)
    return scans["vehicle_receiving"][0]


def dedup_receipts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Arrival records with repeated extract rows removed, written and read back."""
    output = output or run_folder(spark, "receipts")
    Q.dedup_receipts(_receiving(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property numbers repeated in a source table: exact repeats versus conflicting rows."""
    src = load_sources(spark, data_dir)
    frames = [src.receiving, src.release, src.identification]
    return union_all([Q.duplicate_keys(df, name) for df, name in zip(frames, SOURCE_TABLES)])


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, zero-date and real counts of every date column of the sources."""
    return Q.sentinel_counts(_receiving(spark, data_dir), "vehicle_receiving",
                             ["receiving_date_time", "pickup_code_change_date"]).unionByName(
        Q.sentinel_counts(read_table(spark, data_dir, "vehicle_release"), "vehicle_release",
                          ["release_date_time"]))


def unmatched_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property numbers the inner joins drop, and which tables have them."""
    src = load_sources(spark, data_dir)
    return Q.unmatched_keys(src.receiving, src.release, src.identification)


def release_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with more than one different release time."""
    return Q.release_corrections(read_table(spark, data_dir, "vehicle_release"))


def key_whitespace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival property numbers with stray white space or lower case, and release matches."""
    return Q.key_whitespace(_receiving(spark, data_dir), read_table(spark, data_dir, "vehicle_release"))


def late_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival records that reached the extract more than a day after the arrival."""
    return Q.late_loaded(_receiving(spark, data_dir))


def _in_year(ts, year: int):
    return ~is_zero(ts) & (ts >= F.lit(f"{year}-01-01").cast("timestamp_ntz")) & (
        ts < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))


def release_type_mix(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Releases per month and release type (trimmed, upper-cased) over distinct release rows."""
    rel = read_table(spark, data_dir, "vehicle_release")
    rows = rel.filter(_in_year(F.col("release_date_time"), year)).distinct()
    return (rows.groupBy(F.trunc(F.to_date("release_date_time"), "month").alias("month"),
                         Q.canonical_key(F.col("release_type")).alias("release_type"))
            .agg(F.count(F.lit(1)).alias("releases")))


def tow_company_arrivals(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Monthly distinct arrivals per tow company, with the company's name and contract.

    Counting distinct receipt ids per (month, company) aggregates map-side, so the company
    that brings a tenth of all vehicles does not load one task.
    """
    rec = _receiving(spark, data_dir).filter(_in_year(F.col("receiving_date_time"), year))
    counts = rec.groupBy(F.trunc(F.to_date("receiving_date_time"), "month").alias("month"),
                         "tow_company_code").agg(F.count_distinct("receipt_id").alias("arrivals"))
    companies = broadcast_if_small(read_table(spark, data_dir, "tow_companies")
                                   .select("tow_company_code", "company_name", "contract_type"))
    return (counts.join(companies, "tow_company_code", "left")
            .select("month", "tow_company_code", "company_name", "contract_type",
                    F.col("arrivals").cast("bigint").alias("arrivals")))
