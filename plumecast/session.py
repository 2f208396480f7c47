"""Spark session setup, partition sizing and concurrent job submission."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because streaming state can exceed the heap while a query processes a backlog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_JOBS = 8

# Sensor data is highly compressible: a sort or aggregation needs about 20 times the on-disk size in memory.
BYTES_PER_TASK = 8 << 20

# Maximum size of an input split or a shuffle partition coalesced by adaptive query execution (AQE).
MAX_TASK_BYTES = 16 << 20
TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Number of shuffle partitions for an aggregation or join before AQE coalesces them.
INITIAL_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("plumecast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    config_keys = (INITIAL_TASKS_SETTING, "spark.sql.shuffle.partitions")
    config_values = (spark.conf.get(key, None) for key in config_keys)
    return int(next(filter(None, config_values), spark.sparkContext.defaultParallelism))


def estimate_partitions(rows: DataFrame, source: str = "LogicalRelation") -> int:
    """Estimate the partition count for a DataFrame's source tables from plan statistics, without reading data.

    Only leaf nodes of type ``source`` (file relations by default) with a known size are counted.
    """
    plan = rows._jdf.queryExecution().analyzed()
    leaf_seq = plan.collectLeaves()
    default_size = plan.conf().defaultSizeInBytes()
    leaves = (leaf_seq.apply(i) for i in range(leaf_seq.size()))
    sizes = (
        int(str(leaf.computeStats().sizeInBytes()))
        for leaf in leaves
        if leaf.nodeName() == source
    )
    return math.ceil(
        sum(size for size in sizes if size < default_size) / BYTES_PER_TASK
    )


def limit_partition_bytes(spark: SparkSession, table_bytes: int) -> None:
    """Limit input and shuffle partition sizes for a large table, unless they are already configured.

    AQE coalesces aggregation partitions but never splits them, so the initial partition count is raised as needed.
    Spark has no per-query equivalents and plans queries lazily, so these settings persist for the session.
    """
    if table_bytes > MAX_TASK_BYTES * spark.sparkContext.defaultParallelism:
        for key in TASK_BYTES_SETTINGS:
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, MAX_TASK_BYTES)
        current_partitions = spark.conf.get(
            INITIAL_TASKS_SETTING, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        if (required_partitions := math.ceil(table_bytes / BYTES_PER_TASK)) > int(
            current_partitions
        ):
            spark.conf.set(INITIAL_TASKS_SETTING, required_partitions)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first failure is raised once all running actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_actions = [
            partial(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return list(pool.map(lambda action: action(), wrapped_actions))
