"""Output tables with atomic commits and idempotent tagged writes.

Each write goes to a new directory, ``<table>/<number>-<full|part>-<tag>``, and is committed once Spark creates its
``_SUCCESS`` marker. A table consists of its latest full commit plus all later partial commits. Nothing is overwritten,
so readers never see incomplete writes. A write with an already committed tag is skipped, so retries add no duplicates.
A partial commit tagged ``fold_<number>`` is a compaction that supersedes all commits from that number up to its own.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumecast.functions.sql import with_columns, over
from plumecast.session import run_concurrently
from plumecast.sources.files import Location, new_shared_path

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
SUCCESS_FILE = "_SUCCESS"
FOLD_TAG = "fold_"
MAX_UNFOLDED_WRITES = 8
FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "header": "true",
    "escape": '"',
    "ignoreNullFields": "false",
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written yet."""


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write to a table."""

    number: int
    is_full: bool
    tag: str

    @classmethod
    def from_folder(cls, name: str) -> Self:
        number, kind, tag = name.split("-", 2)
        return cls(int(number), kind == "full", tag)

    @property
    def supersedes_from(self) -> int:
        """The number of the first commit that this commit supersedes."""
        if self.is_full:
            return 0
        return (
            int(self.tag.removeprefix(FOLD_TAG))
            if self.tag.startswith(FOLD_TAG)
            else self.number + 1
        )

    @property
    def folder(self) -> str:
        return f"{self.number:08d}-{'full' if self.is_full else 'part'}-{self.tag}"


class Table:
    """A table that supports full replacement and appends. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._location = Location(spark, path)
        self._written: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        active_commits: list[Commit] = []
        for commit in self._listed(SUCCESS_FILE):
            while (
                active_commits and active_commits[-1].number >= commit.supersedes_from
            ):
                active_commits.pop()
            active_commits.append(commit)
        return active_commits

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self._listed(SUCCESS_FILE, tag))

    def tagged(self, tag: str) -> DataFrame:
        """Read the rows committed with this tag."""
        return self.rows_of(*self._listed(SUCCESS_FILE, tag))

    def read(self) -> DataFrame:
        commits = self.commits()
        if not commits:
            raise MissingTableError(
                f"There is no table at {self.path}; run the job that writes it first"
            )
        base_df = self.rows_of(commits[0])
        return (
            self._combine(base_df, self.rows_of(*commits[1:]))
            if commits[1:]
            else base_df
        )

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Read only the rows in the given commits."""
        schema = StructType.fromJson(
            json.loads(self._location.read_text(f"{commits[0].folder}/{SCHEMA_FILE}"))
        )
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        df = self.spark.read.load(paths, self.file_format, schema, **FILE_OPTIONS)
        return df if df.columns == schema.names else df.select(*schema.names)

    def replace(
        self, rows: DataFrame, tag: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        return self._write(rows, True, tag, partition_by)

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``rows`` and return them read back from storage."""
        return self._write(rows, False, tag)

    def compact(self) -> None:
        """Compact all commits into one to keep reads fast after many small writes."""
        self.replace(self.read())

    def fold(self) -> None:
        """Compact the most recent commits once the commit count exceeds ``MAX_UNFOLDED_WRITES``.

        Older commits are included while each is at most twice the total size of those after it. Their rows are thus
        rewritten only after the data has grown by 50%, which avoids rewriting the bulk of a large table.
        """
        commits = self.commits()
        if len(commits) <= MAX_UNFOLDED_WRITES:
            return
        sizes = [
            Location(self.spark, f"{self.path}/{commit.folder}").size()
            for commit in commits
        ]
        start_index = len(commits) - 2
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        if start_index == 0:
            self.compact()
        else:
            self.append(
                self._merge(self.rows_of(*commits[start_index:])),
                f"{FOLD_TAG}{commits[start_index].number}",
            )

    def discard_superseded(self) -> None:
        """Delete superseded commits, limited to those written by this instance."""
        active_commits = self.commits()
        for commit in [
            commit for commit in self._written if commit not in active_commits
        ]:
            self._location.remove(commit.folder)
            self._written.remove(commit)

    def _combine(self, first: DataFrame, changes: DataFrame) -> DataFrame:
        return first.unionByName(changes)

    def _merge(self, changes: DataFrame) -> DataFrame:
        return changes

    def _listed(self, marker: str, tag: str = "*") -> list[Commit]:
        return [
            Commit.from_folder(name)
            for name in self._location.folders_holding(marker, f"????????-????-{tag}")
        ]

    def _next_number(self) -> int:
        return 1 + max(
            (commit.number for commit in self._listed(SCHEMA_FILE)), default=0
        )

    def _write(
        self,
        rows: DataFrame,
        is_full: bool,
        tag: str | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if tag and self.has(tag):
            return self.tagged(tag)
        commit = Commit(self._next_number(), is_full, tag or uuid.uuid4().hex[:8])
        self._location.create_text(f"{commit.folder}/{SCHEMA_FILE}", rows.schema.json())
        path = f"{self.path}/{commit.folder}"
        rows.write.save(
            path, self.file_format, "append", list(partition_by) or None, **FILE_OPTIONS
        )
        self._written.append(commit)
        log.info("Wrote %s", path)
        return self.rows_of(commit)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    Rows are deduplicated by key, keeping the highest ``version``, or the latest write if there is no version column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.version = version

    def upsert(
        self, rows: DataFrame, tag: str | None = None, delete_flag: str | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Keys whose ``delete_flag`` column is true are deleted."""
        changes = (
            rows.withColumnRenamed(delete_flag, "_deleted")
            if delete_flag
            else with_columns(rows, _deleted="false")
        )
        if self.exists():
            self.append(with_columns(changes, _commit=str(self._next_number())), tag)
        else:
            self.replace(changes.filter("NOT _deleted").drop("_deleted"), tag)

    def _combine(self, first: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self.keys)
        candidates = changes
        if self.version:
            matched_base_df = with_columns(
                first.join(changed_keys, self.keys, "semi"),
                _deleted="false",
                _commit="0",
            )
            candidates = changes.unionByName(matched_base_df)
        latest_df = (
            self._merge(candidates).filter("NOT _deleted").select(*first.columns)
        )
        return latest_df.unionByName(first.join(changed_keys, self.keys, "anti"))

    def _merge(self, changes: DataFrame) -> DataFrame:
        order_by = (
            f"{self.version} DESC, _commit DESC" if self.version else "_commit DESC"
        )
        return (
            with_columns(changes, _rank=f"row_number() {over(self.keys, order_by)}")
            .filter("_rank = 1")
            .drop("_rank")
        )


@dataclass(frozen=True)
class Workspace:
    """The root directory for a job's tables."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None, job: str) -> Self:
        """Open ``output_dir``, where a job can resume, or default to a new path under the checkpoint directory."""
        return cls(
            spark,
            str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, job),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def table(self, name: str, file_format: str = "parquet") -> Table:
        return Table(self.spark, self.path(name), file_format)

    def keyed_table(
        self, name: str, keys: Sequence[str], version: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys, version)

    def replace(
        self, tag: str | None = None, /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Replace multiple tables concurrently and return each one read back from storage."""
        writes = [
            partial(self.table(name).replace, df, tag) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def append(
        self, tag: str | None = None, /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Append to multiple tables concurrently and return the appended rows read back from storage."""
        writes = [
            partial(self.table(name).append, df, tag) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))
