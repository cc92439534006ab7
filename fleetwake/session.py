"""Spark session helpers, and the shared scratch space that jobs use to truncate lineage."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"

# Performance and cleanup settings. None of them affects query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Trace files are often tiny, and the default of 4 MB would give each task only a few of them.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Reference counts of active ``default_settings`` contexts, keyed by session ID and config key.
_DEFAULT_REF_COUNTS: Counter[tuple[str, str]] = Counter()
_DEFAULTS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("fleetwake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark's config defaults, preserving values explicitly set on the session.

    Contexts may overlap, including across threads. The first to enter sets a key and the last to exit unsets it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _DEFAULTS_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _DEFAULT_REF_COUNTS[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _DEFAULT_REF_COUNTS[session_id, key]:
                spark.conf.set(key, defaults[key])
            _DEFAULT_REF_COUNTS[session_id, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in managed_keys:
                _DEFAULT_REF_COUNTS[session_id, key] -= 1
                if not _DEFAULT_REF_COUNTS[session_id, key]:
                    del _DEFAULT_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


def file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies tuned defaults for listing and writing files."""
    defaults = {
        # Spark would start one task per path, which costs far more than listing the path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # The default INT96 has no statistics, so timestamp filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # With one open writer per signal, a task does not have to buffer and sort all its rows before writing.
        "spark.sql.maxConcurrentOutputFileWriters": 32,
    }
    return default_settings(spark, defaults)


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark only reads this setting at startup, so a value set later has to be applied here.
        if (
            current_dir is None
            or urlsplit(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint that survives executor loss.

    Intended for results that require a scan of the telemetry, are much smaller than it, and are read
    more than once.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the scratch space as Parquet and read it back.

    A checkpoint inherits the size estimate of its source plan, whereas a table reports its actual size.
    This lets Spark broadcast a small result and prevents estimates from compounding in iterative joins.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that call it, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
