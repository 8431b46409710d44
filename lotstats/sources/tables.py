"""Declared schemas of the lot tables, readers, and schema conformance with a quarantine.

Each table lives at ``<folder>/<name>.parquet``. Parquet columns are read by name, so the
column order of a file does not matter. :func:`conform` casts every declared column to its
declared type without failing: a row whose key is null or whose value cannot take the type
goes to a rejects frame instead, tagged with the table name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, TS, D, I, L, B = StringType(), TimestampNTZType(), DateType(), IntegerType(), LongType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "vehicle_receiving": _schema(
        ("receipt_id", L), ("property_number", S), ("receiving_date_time", TS), ("pickup_code", S),
        ("pickup_code_change_date", TS), ("original_pickup_code", S), ("tow_company_code", S),
        ("lot_code", S), ("remarks", S), ("loaded_at", TS)),
    "vehicle_release": _schema(
        ("property_number", S), ("release_date_time", TS), ("release_type", S), ("loaded_at", TS)),
    "vehicle_identification": _schema(
        ("property_number", S), ("property_type", S), ("make", S), ("model_year", I), ("color", S),
        ("plate", S), ("plate_state", S), ("vin", S)),
    "tow_companies": _schema(
        ("tow_company_code", S), ("company_name", S), ("contract_type", S), ("active", B)),
    "storage_lots": _schema(
        ("lot_code", S), ("lot_name", S), ("capacity", I), ("opened_on", D), ("closed_on", D)),
    "prior_ages": _schema(
        ("date", D), ("property_id", S), ("vehicle_age", I), ("pickupcode", S), ("dirtbike", B)),
    "arrival_checks": _schema(
        ("receipt_id", L), ("damage_grade", I), ("estimated_value", I), ("keys_present", B), ("owner_reached", B), ("lien_reported", B)),
    "lot_sections": _schema(("section_id", L), ("lot_code", S), ("spaces", I), ("usable_from", D), ("usable_to", D)),
    "stay_changes": _schema(
        ("change_seq", L), ("op", S), ("receipt_id", L), ("property_number", S), ("receiving_date_time", TS), ("release_date_time", TS),
        ("pickup_code", S), ("pickup_code_change_date", TS), ("original_pickup_code", S), ("property_type", S), ("lot_code", S), ("changed_at", TS)),
}

# Key column of each table; a row without it cannot be joined and is quarantined.
KEYS = {
    "vehicle_receiving": "property_number",
    "vehicle_release": "property_number",
    "vehicle_identification": "property_number",
    "tow_companies": "tow_company_code",
    "storage_lots": "lot_code",
    "prior_ages": "property_id",
    "arrival_checks": "receipt_id",
    "lot_sections": "section_id",
    "stay_changes": "receipt_id",
}

SOURCE_TABLES = ("vehicle_receiving", "vehicle_release", "vehicle_identification")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with its declared columns and types; a column that the files lack is an error.

    Files that hold other types are cast, and values that don't fit become null;
    :func:`scan_with_rejects` sets such rows aside instead.
    """
    path, schema = table_path(folder, name), SCHEMAS[name]
    raw = spark.read.parquet(path)
    if {f.name: f.dataType for f in raw.schema.fields if f.name in schema.fieldNames()} == {f.name: f.dataType for f in schema.fields}:
        return spark.read.schema(schema).parquet(path)
    return conform(raw, schema)


def _cast(raw: DataFrame, field: StructField) -> Column:
    if field.name not in raw.columns:
        raise ValueError(f"the table has no column {field.name}; it has {', '.join(raw.columns)}")
    if raw.schema[field.name].dataType == field.dataType:
        return F.col(field.name)
    return F.col(field.name).try_cast(field.dataType).alias(field.name)


def conform(raw: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``raw`` to ``schema`` by column name; values that do not fit become null."""
    return raw.select(*[_cast(raw, f) for f in schema.fields])


def scan_with_rejects(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read a table with its declared schema and split off the rows that break it.

    Returns ``(good, rejects)``. ``good`` holds every row whose key is present and whose
    values all take their declared types, unchanged and with repeats kept. ``rejects``
    holds the others as ``table_name, reason, row`` where ``row`` is the input row as JSON
    text, so that nothing is lost.
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(folder, name))
    casts = [_cast(raw, f) for f in schema.fields]
    broken = []
    for f in schema.fields:
        if raw.schema[f.name].dataType != f.dataType:
            broken.append(F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
                                 F.lit(f"bad_{f.name}")))
    key = KEYS[name]
    reason = F.coalesce(F.when(F.col(key).isNull(), F.lit(f"missing_{key}")), *broken, F.lit(None).cast("string"))
    tagged = raw.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).select(*casts)
    rejects = tagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row"))
    return good, rejects


@dataclass(frozen=True)
class Sources:
    """The three source tables of stays."""

    receiving: DataFrame
    release: DataFrame
    identification: DataFrame


def load_sources(spark: SparkSession, folder: str | Sources) -> Sources:
    """The three source tables from ``folder``, or as given where they came from elsewhere.

    So any job also takes ``Sources`` in place of a folder, for example of tables read over JDBC.
    """
    return folder if isinstance(folder, Sources) else Sources(*(read_table(spark, folder, n) for n in SOURCE_TABLES))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
