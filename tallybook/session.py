"""Spark session defaults. The library also works with any other classic (non-Connect) session."""

import re
import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Streams keep one state row per key indefinitely, which would exhaust the heap in the default store.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs and streams reuse more than the 100 generated classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to its active overrides, newest first, followed by the original value.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallybook").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, conf: Mapping[str, str] | None = None, memory: str = "4g"
) -> SparkSession:
    """Return a local-mode session, using a temporary checkpoint directory if none is set."""
    jvm_options = ["-XX:+UseParallelGC", "-XX:ReservedCodeCacheSize=512m"]
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for every local file it creates.
        jvm_options += [
            "-Djdk.lang.Process.launchMechanism=vfork",
            "-XX:+UseTransparentHugePages",
        ]
    local_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session(f"local[{cores}]", {**local_conf, **(conf or {})})
    if not get_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(local_folder(spark.sparkContext.master))
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's shared checkpoint directory for intermediate results, if set."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@cache
def local_folder(master: str) -> str:
    """Return a temporary fallback for the checkpoint directory. Only valid in local mode."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.mkdtemp(prefix="tallybook-")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    Contexts in different threads may overlap; the last one to exit restores the original value.
    """
    with _conf_overrides_lock:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _conf_overrides.setdefault((spark, key), [previous_value]).insert(0, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for key, value in settings.items():
                _remove_conf_override(spark, key, value)


def _remove_conf_override(spark: SparkSession, key: str, value: str) -> None:
    values = _conf_overrides[spark, key]
    values.remove(value)
    if len(values) == 1:
        del _conf_overrides[spark, key]
    if values[0] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, values[0])


def read_stream_with_conf(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_stream: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the stream from `read_stream` in `spark`, with `settings` applied only to its source.

    A file source reads its session's config on every micro-batch, long after a `session_settings`
    context has exited. The source is therefore opened in a copy of the session and exposed to
    `spark` through a global temporary view.
    """
    source_session = spark.newSession()
    view_name = f"tallybook_{uuid4().hex}"
    for key, value in {**spark.conf.getAll, **settings}.items():
        if source_session.conf.get(key, None) != value:
            source_session.conf.set(key, value)
    read_stream(source_session).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_small_file_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack many small files into one task. Large files are still split by size.

    By default Spark lists each path in a separate task, and adds a 4 MB open cost to every file
    when it plans scan partitions. For files of a few KB, task startup overhead dominates.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
