"""Stream processing for out-of-order readings with bounded lateness.

Lateness is determined by each row's event and arrival times, not by a watermark, so it is independent of batching.
The same threshold closes an hour: once arrival times have passed it, any further row for that hour is late.

This requires micro-batches to be in arrival order. Order within a batch does not matter, so a backlog of files that
overlap in time is safe to process as one batch. A batch that is too far out of order fails the stream before it writes.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from plumecast.functions.clock import (
    MICROS_PER_HOUR,
    epoch_micros,
    hour_instant,
    hours_since_epoch,
)
from plumecast.functions.sql import with_columns, aliased_columns, string, aggregate_by
from plumecast.operators.hourly import is_on_time
from plumecast.session import run_concurrently
from plumecast.settings import LATE_AFTER_HOURS
from plumecast.sources.files import Location, materialize
from plumecast.sources.store import Table, Workspace
from plumecast.streaming.runner import BatchHandler, run_stream

log = logging.getLogger(__name__)

STATION_HOUR = ["station_id", "hour"]


class OutOfOrderError(ValueError):
    """Raised when a micro-batch contains rows too old to process correctly with the retained state."""


class ArrivalTracker:
    """Tracks each feed's arrival high-water mark, persisted as a small record per micro-batch.

    No hour closes until all ``n_feeds`` feeds have delivered data.
    """

    RECORD, COMPLETE = "arrivals.json", "_SUCCESS"

    def __init__(self, workspace: Workspace, n_feeds: int = 1):
        self._n_feeds = n_feeds
        self._folder = Location(workspace.spark, workspace.path("arrival_clock"))
        self._written: str | None = None

    def admit(self, arrivals: DataFrame, tag: str, strict: bool = False) -> int:
        """Validate a batch's :func:`arrival_times`, advance the high-water marks, and return the first open hour.

        No row may belong to a closed hour. For jobs that keep the first arrival, ``strict`` also rejects any row that
        arrived before an already processed row.
        """
        records = self._folder.folders_holding(self.COMPLETE)
        last_record = (
            json.loads(self._folder.read_text(f"{records[-1]}/{self.RECORD}"))
            if records
            else {"no": 0, "marks": {}}
        )
        high_water_marks = last_record["marks"]
        if last_record.get("tag") != tag:
            feed_bounds = aggregate_by(
                arrivals,
                ["feed"],
                hour="min(hour)",
                first="min(arrival)",
                last="max(arrival)",
            )
            for feed, min_hour, min_arrival, max_arrival in feed_bounds.collect():
                mark = high_water_marks.get(feed)
                if mark and (
                    min_hour < _first_open_hour(mark) or (strict and min_arrival < mark)
                ):
                    raise OutOfOrderError(
                        f"The files of '{feed}' are not in order of arrival: {tag} reaches back behind the batches "
                        "before it. Nothing of it was written. Run the job into a new folder, without files_per_batch."
                    )
                high_water_marks[feed] = max(mark or max_arrival, max_arrival)
            self._record(
                {"no": last_record["no"] + 1, "tag": tag, "marks": high_water_marks}
            )
        return (
            min(map(_first_open_hour, high_water_marks.values()))
            if len(high_water_marks) == self._n_feeds
            else 0
        )

    def _record(self, record: dict) -> None:
        name = f"{record['no']:012d}-{uuid.uuid4().hex[:8]}"
        self._folder.create_text(f"{name}/{self.RECORD}", json.dumps(record))
        self._folder.create_text(f"{name}/{self.COMPLETE}", "")
        if self._written:
            self._folder.remove(self._written)
        self._written = name


def _first_open_hour(arrival: list[int]) -> int:
    return arrival[0] // MICROS_PER_HOUR - LATE_AFTER_HOURS


def arrival_times(
    df: DataFrame,
    feed: str,
    event_time_col: str = "ts",
    arrival_time_col: str = "received_at",
    id_col: str = "reading_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select each row's ``feed``, event ``hour`` and ``arrival`` sort key, plus the columns in ``keep``."""
    arrival = f"array({epoch_micros(arrival_time_col)}, {id_col})"
    return df.select(
        *aliased_columns(
            feed=string(feed), hour=hours_since_epoch(event_time_col), arrival=arrival
        ),
        *keep,
    )


def with_watermark(
    df: DataFrame, event_time: str, arrival_time_col: str = "received_at"
) -> DataFrame:
    """Add ``event_time`` with a watermark that never drops on-time rows.

    A single station with a fast clock would push a plain watermark past all other stations' rows. Spark uses the
    minimum of a query's watermarks, so a second watermark tracks arrival time on a branch that yields no rows.
    """

    def apply_watermark(time_expr: str) -> DataFrame:
        return with_columns(df, event_time=time_expr).withWatermark(
            "event_time", f"{LATE_AFTER_HOURS + 1} hours"
        )

    return apply_watermark(event_time).unionByName(
        apply_watermark(hour_instant(arrival_time_col)).filter("event_time IS NULL")
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of on-time readings, with the hourly state retained by the previous batch."""

    readings: DataFrame
    remembered: DataFrame | None
    first_open_hour: int
    tag: str

    def with_remembered(self, new_rows: DataFrame) -> DataFrame:
        """Union the new rows with the retained state, flagging the new ones with ``is_fresh``."""
        flagged = with_columns(new_rows, is_fresh="true")
        return (
            flagged
            if self.remembered is None
            else flagged.unionByName(with_columns(self.remembered, is_fresh="false"))
        )

    def not_remembered(self, hours: DataFrame) -> DataFrame:
        return (
            hours
            if self.remembered is None
            else hours.join(self.remembered, STATION_HOUR, "anti")
        )


def run_stateful_stream(
    readings: DataFrame,
    workspace: Workspace,
    process_batch: Callable[[MicroBatch], DataFrame],
    sink: Table,
    strict: bool = False,
) -> None:
    """Run ``process_batch`` on each micro-batch. It writes to ``sink`` and returns the state for the next batch.

    The returned rows are the job's entire state, stored in the ``state`` table. Using a table instead of per-key state
    reuses the batch jobs' windows and aggregations, and avoids skewing a high-volume station onto one task.
    State is written last, so a replayed batch sees the state it started from. Late rows are counted and appended to
    ``late_readings``.
    """
    state = workspace.table("state")
    late_table = workspace.table("late_readings")
    tracker = ArrivalTracker(workspace)

    def write_late_readings(batch: DataFrame, tag: str) -> None:
        if n_late := late_table.append(
            batch.filter(f"NOT {is_on_time()}"), tag
        ).count():
            log.warning("Set aside %d late readings in %s", n_late, late_table.path)

    def handle_batch(batch: DataFrame, tag: str) -> None:
        if not state.has(tag):
            on_time = batch.filter(is_on_time())
            first_open_hour = tracker.admit(
                arrival_times(on_time, "readings"), tag, strict
            )
            micro_batch = MicroBatch(
                on_time, state.read() if state.exists() else None, first_open_hour, tag
            )
            _, next_state = run_concurrently(
                workspace.spark,
                [
                    partial(write_late_readings, batch, tag),
                    partial(process_batch, micro_batch),
                ],
            )
            state.replace(next_state, tag)
            state.discard_superseded()

    run_stream(readings, workspace, handle_batch, [sink, late_table])


def run_watermarked(
    stream: DataFrame,
    arrivals: DataFrame,
    workspace: Workspace,
    sink: Table,
    write_batch: BatchHandler,
    mode: str = "append",
) -> None:
    """Run a stream with Spark-managed state, failing rather than letting the watermark drop an on-time row.

    The inputs' :func:`arrival_times` are unioned with the output so they can be validated before it is written.
    Spark updates state as a batch is consumed, so even a replayed batch is read in full.
    """
    tracker = ArrivalTracker(workspace)

    def handle_batch(batch: DataFrame, tag: str) -> None:
        combined = materialize(batch)
        tracker.admit(combined.filter("feed IS NOT NULL"), tag)
        write_batch(combined.filter("feed IS NULL").select(*stream.columns), tag)

    run_stream(
        stream.unionByName(arrivals, allowMissingColumns=True),
        workspace,
        handle_batch,
        [sink],
        mode,
    )
