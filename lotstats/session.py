"""Session helpers: building a session for batch jobs and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "lotstats",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
    partitions and splits skewed ones; the session time zone is pinned to UTC so that
    dates never shift (all source timestamps are zone-less anyway).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    The setting is read from the session. Only a local-mode session without one gets a
    fresh private folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lotstats-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


#: State of streaming queries in RocksDB: on the executors' disks, of which only the changes are saved with each batch.
DISK_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started in the block keep their state outside the heap, unless the session names a store itself."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    if not any(before.values()):
        for name, value in DISK_STATE.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for the tables one job run writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/lotstats-runs/{name}-{uuid.uuid4().hex}"
