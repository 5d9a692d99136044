"""Helpers for creating Spark sessions, inspecting parallelism and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles are often followed by an explode, so even small partitions benefit from a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs with several reports generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Long training runs checkpoint repeatedly, and only the latest checkpoint is read.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs about ten JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Over TCP, a small Python task waits about 40 ms for an ACK, which adds up in iterative training. Unix domain sockets
# are enabled only in local mode because cluster managers often use temp paths that exceed the socket path limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    defaults = DEFAULT_SETTINGS | (
        LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("modelyard").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark``, overridden by ``settings``. Other sessions are unaffected."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, or the core count if that is larger.

    This is the number of salt buckets needed to distribute a hot key across all reducers.
    """
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), core_count(spark))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
