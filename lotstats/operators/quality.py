"""Data-quality views of the source tables: repeats, conflicts, sentinels and key hygiene.

All of these are single aggregations (with map-side partial aggregation) or semi/anti joins
on the property number; none gathers a key's rows into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotstats.functions.dates import is_zero, ntz
from lotstats.session import checkpoint_root


def duplicate_keys(df: DataFrame, table_name: str, key: str = "property_number") -> DataFrame:
    """Keys with more than one row: row count and number of distinct whole rows.

    Keys are counted first, so only the few rows that share one are compared whole, long texts
    included. Nulls compare equal in grouping.
    """
    again = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(key)
    whole = df.join(again, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (whole.groupBy(key).agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("property_number"),
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows")))


def sentinel_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per date column: rows, nulls, exact 1899-12-31 zeros, other zero dates and real values."""
    one_row = []
    for c in columns:
        col = F.col(c)
        exact = col == ntz("1899-12-31 00:00:00")
        one_row += [
            F.count(F.lit(1)).alias(f"{c}__rows"),
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(F.coalesce(exact, F.lit(False))).alias(f"{c}__zero_1899"),
            F.count_if(col.isNotNull() & is_zero(col) & ~exact).alias(f"{c}__other_zero"),
            F.count_if(~is_zero(col)).alias(f"{c}__real"),
        ]
    counts = df.agg(*one_row)
    stacked = ", ".join(
        f"'{c}', `{c}__rows`, `{c}__nulls`, `{c}__zero_1899`, `{c}__other_zero`, `{c}__real`"
        for c in columns)
    return counts.selectExpr(
        f"stack({len(columns)}, {stacked}) as (column_name, rows, nulls, zero_1899, other_zero, real)"
    ).select(F.lit(table_name).alias("table_name"), "column_name",
             *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "zero_1899", "other_zero", "real")])


def unmatched_keys(receiving: DataFrame, release: DataFrame, identification: DataFrame,
                   key: str = "property_number") -> DataFrame:
    """Keys present in some but not all three tables, with where each occurs.

    One union of the three key columns tagged by table and one aggregation, instead of two
    full outer joins.
    """
    def tagged(df: DataFrame, i: int) -> DataFrame:
        return df.select(F.col(key).alias("property_number"),
                         *[F.lit(i == j).alias(f"_in{j}") for j in range(3)])
    keys = tagged(receiving, 0).unionByName(tagged(release, 1)).unionByName(tagged(identification, 2))
    flags = keys.groupBy("property_number").agg(
        F.bool_or("_in0").alias("in_receiving"), F.bool_or("_in1").alias("in_release"),
        F.bool_or("_in2").alias("in_identification"))
    return flags.filter(~(F.col("in_receiving") & F.col("in_release") & F.col("in_identification")))


def canonical_key(key: Column) -> Column:
    """A property number without leading or trailing white space, letters upper-cased."""
    return F.upper(F.regexp_replace(key, r"^\s+|\s+$", ""))


def key_whitespace(receiving: DataFrame, release: DataFrame) -> DataFrame:
    """Arrival keys not in canonical form, and whether a release matches exactly or canonically.

    Any release that matches an odd key, exactly or canonically, has that key's canonical
    form, so the release keys are first cut down by a semi join on the canonical forms of
    the odd keys; only their distinct spellings are joined back, and one aggregation per
    odd key settles both flags. The odd keys are checkpointed, since both steps read them.
    """
    checkpoint_root(receiving.sparkSession)
    odd = (receiving.select("property_number").distinct()
           .withColumn("normalized", canonical_key(F.col("property_number")))
           .filter(F.col("property_number") != F.col("normalized"))).checkpoint(eager=True)
    spellings = (release.select(F.col("property_number").alias("_release"),
                                canonical_key(F.col("property_number")).alias("normalized"))
                 .join(odd.select("normalized"), "normalized", "left_semi").distinct())
    exact = F.coalesce(F.col("_release") == F.col("property_number"), F.lit(False))
    return (odd.join(spellings, "normalized", "left").groupBy("property_number", "normalized")
            .agg(F.max(exact).alias("exact_release"), F.max(F.col("_release").isNotNull()).alias("normalized_release"))
            .select("property_number", "normalized", "exact_release", "normalized_release"))


def release_corrections(release: DataFrame) -> DataFrame:
    """Vehicles with two or more distinct non-null release times on record."""
    return (release.groupBy("property_number").agg(
        F.count_distinct("release_date_time").alias("releases"),
        F.min("release_date_time").alias("first_release"),
        F.max("release_date_time").alias("last_release"),
        F.max("loaded_at").alias("latest_loaded"))
        .filter(F.col("releases") >= 2)
        .select("property_number", F.col("releases").cast("bigint").alias("releases"),
                "first_release", "last_release", "latest_loaded"))


def dedup_receipts(receiving: DataFrame) -> DataFrame:
    """One row per receipt id. Rows sharing a receipt id are copies, so any one will do.

    ``dropDuplicates`` on the id aggregates map-side first, so many copies of one receipt
    are reduced before the shuffle.
    """
    return receiving.dropDuplicates(["receipt_id"])


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def late_loaded(receiving: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Distinct receipts loaded more than ``min_hours`` after the arrival they describe."""
    recv = F.col("receiving_date_time")
    lag = hours_between(recv, F.col("loaded_at"))
    late = (receiving.filter(~is_zero(recv))
            .select("receipt_id", "property_number", "receiving_date_time", "loaded_at",
                    lag.cast("double").alias("lag_hours"))
            .filter(F.col("lag_hours") > min_hours))
    return dedup_receipts(late)
