"""Spark session setup and tuning. Job results do not depend on these settings."""

import shutil
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Read when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share much of their generated code, so cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Added in local mode, where tables are small and short tasks should still use every core.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "4m",
}

# Defaults, applied only if neither the cluster nor the caller has set a value.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding both sorts, if every build-side partition is under this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task write a year of monthly partitions concurrently, without sorting by month first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streams keep state for every credit, which exceeds the heap for a large loan book.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_lock = threading.Lock()
_override_ref_counts: Counter[tuple[int, str]] = Counter()
_overridden_values: dict[tuple[int, str], str] = {}


def is_local_master(master: str) -> bool:
    """Return whether the master URL selects single-process local mode, such as ``local[8]``."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    local_conf = LOCAL_SETTINGS if master and is_local_master(master) else {}
    builder = SparkSession.builder.appName("loanloom").config(
        map={**STARTUP_SETTINGS, **local_conf, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. With concurrent threads, the last to exit restores it."""
    key = id(spark), name
    with _lock:
        _overridden_values.setdefault(key, spark.conf.get(name))
        _override_ref_counts[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                spark.conf.set(name, _overridden_values.pop(key))


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so Python tasks run without installing it."""
    package = Path(__file__).parent
    archive = Path(SparkFiles.getRootDirectory(), "shipped", f"{package.name}-library")
    with _lock:
        if package.is_dir() and not archive.with_suffix(".zip").exists():
            spark.sparkContext.addPyFile(
                shutil.make_archive(str(archive), "zip", package.parent, package.name)
            )
