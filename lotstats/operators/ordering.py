"""Numbering rows in a global order without funnelling them through one task.

The rows are range-partitioned and sorted by Spark, and each row takes an id made of its
partition index and its place in the partition. The ids are checkpointed, so the numbering
is fixed even if a task is retried. A position is then the row's place in its partition
plus the number of rows in all earlier partitions; that offset table has one row per
partition, so it is small whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstats.session import checkpoint_root

_LOW_BITS = 33


def with_position(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order``; ties numbered in any order."""
    checkpoint_root(spark)
    ided = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_mid"), _LOW_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    counts = ided.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ided.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(*df.columns, (F.col("_offset") + index + 1).cast("bigint").alias(name))
