"""Utilities for directories and scratch tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


class Location:
    """A path on a Hadoop-compatible file system, with file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def folders_holding(self, file_name: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of subdirectories that match the glob ``pattern`` and contain ``file_name``."""
        statuses = (
            self._fs.globStatus(self._hadoop_path(self._path, f"{pattern}/{file_name}"))
            or []
        )
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        self._fs.delete(self._hadoop_path(self._path, name), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove_now(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which is shared by all executors and survives executor loss.

    If none is configured, local sessions use a temporary directory that is deleted on exit; others raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="plumecast-"))
        Location(spark, temp_dir).remove_at_exit()
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so that iterative training can truncate its lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/plumecast/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it can be reused without recomputation.

    Unlike a cache, the scratch table survives executor loss and gives the optimizer accurate size statistics.
    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    Location(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path and register it for cleanup with the enclosing ``scratch_scope``, if any."""
    path = new_shared_path(spark, "scratch")
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Track scratch tables created inside the block and delete them on exit. Yields the list of their paths."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield scratch_paths
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            Location(spark, path).remove_now()


def run_with_scratch_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``compute`` and delete its intermediate scratch tables. Its last step must materialize the result."""
    with scratch_scope(spark) as scratch_paths:
        result = compute()
        result_path = scratch_paths.pop()
    if (outer_scope_paths := _scoped_scratch_paths.get()) is not None:
        outer_scope_paths.append(result_path)
    return result
