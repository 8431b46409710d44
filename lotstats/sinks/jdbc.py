"""Relational databases over JDBC: partitioned source reads and a staged, transactional upsert.

Reading splits the scan into ``num_partitions`` range queries on a numeric or date column,
so the database is read in parallel. The upsert writes the batch to a staging table with
Spark's JDBC writer (parallel inserts in batches), then applies one ``MERGE`` from the
staging table inside a single transaction: matches are updated, the rest inserted, nothing
deleted. Should anything fail, the transaction is rolled back and the target is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table (or ``(subquery) alias``) with zone-less timestamps, in parallel ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """Standard SQL ``MERGE`` of ``staging`` into ``target`` on ``keys``; no delete branch."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def upsert_jdbc(spark: SparkSession, batch: DataFrame, url: str, target: str, *,
                keys: list[str] = ("date", "property_id"), staging: str | None = None,
                properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Merge ``batch`` (one row per key) into ``target`` in one database transaction.

    The staging table is replaced on every call, so a retried call starts clean, and the
    merge of the same batch twice leaves the same table.
    """
    staging = staging or f"{target}_staging"
    props = dict(properties or {})
    writer = batch.write.format("jdbc").option("url", url).option("dbtable", staging).option(
        "batchsize", str(batch_size)).option("truncate", "true")
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()
    statement = merge_statement(target, staging, list(keys), batch.columns)
    _run_in_transaction(spark, url, props, statement)


def _run_in_transaction(spark: SparkSession, url: str, props: dict[str, str], statement: str) -> None:
    # Spark has no public call that runs a DML statement over JDBC, so the driver opens a
    # JDBC connection through the JVM gateway, as PySpark users commonly do for DDL and MERGE.
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for key, value in props.items():
        info.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
