"""Streaming jobs that monitor service metrics, data quality, drift and station outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.functions.clock import (
    MICROS_PER_HOUR,
    Calendar,
    hour_instant,
    hour_start,
    week_start,
)
from plumecast.functions.numeric import is_finite, nan_to_null
from plumecast.functions.sql import array, with_columns, aliased_columns, aggregate_by
from plumecast.operators.drift import ENOUGH_VALUES, FrozenReference
from plumecast.operators.filters import near_values_of
from plumecast.operators.gates import count_impossible
from plumecast.operators.hourly import is_on_time, with_hour
from plumecast.operators.series import HOURLY
from plumecast.operators.traffic import count_latencies, exact_latency_metrics
from plumecast.plans.drift import freeze_reference_bins
from plumecast.settings import (
    CHANNELS,
    DRIFT_LIMITS,
    HISTORY_LIMITS,
    MAX_GAP_HOURS,
    SEGMENTS,
    SITE,
    STATION,
    TARGET,
    DriftLimits,
    GateLimits,
)
from plumecast.sources.files import materialize
from plumecast.sources.store import Table, Workspace
from plumecast.sources.tables import stream_table
from plumecast.streaming.arrivals import (
    STATION_HOUR,
    MicroBatch,
    arrival_times,
    run_stateful_stream,
    run_watermarked,
    with_watermark,
)
from plumecast.streaming.runner import run_stream

QUALITY_WINDOW = "24 hours"
QUALITY_SLIDE = "6 hours"


def _append_counts(
    table: Table, counts: DataFrame, keys: list[str], tag: str
) -> DataFrame:
    """Append partial counts and return all stored counts for the affected keys. The last key must be a time column."""
    appended = table.append(counts, tag)
    if len(table.commits()) == 1:
        return appended
    return (
        table.read()
        .filter(near_values_of(appended, keys[-1]))
        .join(appended.select(*keys).distinct(), keys, "semi")
    )


def stream_request_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ``windows`` table of traffic, errors and exact latency percentiles per endpoint and hour.

    Late requests are never dropped. Each micro-batch appends to ``latency_counts``, and only the affected windows
    are recomputed from that table.
    """
    workspace = Workspace.open(spark, output_dir, "stream-requests")
    keys = ["endpoint", "hour"]
    counts = workspace.table("latency_counts")
    windows = workspace.keyed_table("windows", ["endpoint", "window_start"])

    def handle_batch(batch: DataFrame, tag: str) -> None:
        metrics = exact_latency_metrics(
            _append_counts(counts, count_latencies(with_hour(batch), keys), keys, tag),
            keys,
        )
        window_metrics = with_columns(
            metrics, window_start=hour_start("hour"), calls_per_minute="n_calls / 60"
        )
        metric_columns = (
            "n_calls",
            "n_errors",
            "availability",
            "calls_per_minute",
            "mean_ms",
            "p50_ms",
            "p95_ms",
            "max_ms",
        )
        windows.upsert(
            window_metrics.select("endpoint", "window_start", *metric_columns), tag
        )

    run_stream(
        stream_table(spark, data_dir, "request_log", files_per_batch),
        workspace,
        handle_batch,
        [counts, windows],
    )
    return windows.read()


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    limits: GateLimits = HISTORY_LIMITS,
) -> DataFrame:
    """Maintain the ``windows`` table of null targets and out-of-range values per site and 24-hour sliding window."""
    readings = stream_table(spark, data_dir, "readings", files_per_batch).filter(
        is_on_time()
    )
    quality_checks = aliased_columns(
        is_null=f"{nan_to_null(TARGET)} IS NULL",
        impossible=count_impossible(limits.ranges),
    )
    metrics = (
        with_watermark(
            readings.select(*SITE, "ts", "received_at", *quality_checks),
            hour_instant("ts"),
        )
        .groupBy(*SITE, F.window("event_time", QUALITY_WINDOW, QUALITY_SLIDE))
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                null_share="count_if(is_null) / count(*)",
                n_impossible="sum(impossible)",
            )
        )
    )
    quality_results = with_columns(
        metrics,
        window_start=hour_start(f"unix_micros(window.start) DIV {MICROS_PER_HOUR}"),
        status=f"""CASE WHEN n_impossible > 0 THEN 'hard'
            WHEN null_share > {limits.max_target_null_share}D THEN 'soft' ELSE 'ok' END""",
    ).select(*SITE, "window_start", "n_rows", "null_share", "n_impossible", "status")
    workspace = Workspace.open(spark, output_dir, "stream-quality")
    windows = workspace.keyed_table("windows", [*SITE, "window_start"])
    run_watermarked(
        quality_results,
        arrival_times(readings, "readings"),
        workspace,
        windows,
        windows.upsert,
        "update",
    )
    return windows.read()


def stream_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Maintain ``weekly_drift``, which compares each site's weekly production readings with its frozen reference.

    ``reference_bins`` is written before the stream first starts and never changes. Late readings are never dropped:
    each micro-batch appends to ``bin_counts``, and the affected weeks are recomputed from that table.
    """
    workspace = Workspace.open(spark, output_dir, "stream-drift")
    bins = workspace.table("reference_bins")
    if not bins.exists():
        freeze_reference_bins(spark, data_dir, workspace.root, segments, limits)
    reference = FrozenReference(
        bins.read().withColumnRenamed("channel", "variable"), SITE, limits
    )
    weekly_drift = workspace.keyed_table(
        "weekly_drift", [*SITE, "week_start", "channel"]
    )
    counts = workspace.table("bin_counts")
    keys = [*SITE, "variable", "first_day"]

    def handle_batch(batch: DataFrame, tag: str) -> None:
        batch_counts = reference.tally(
            with_columns(batch, first_day=f"unix_date({week_start('ts')})"),
            CHANNELS,
            "first_day",
        )
        bin_sums = array(
            f"sum(batch_bins[{bin_no}])" for bin_no in range(reference.limits.bins)
        )
        psi_scores = reference.stability(
            aggregate_by(
                _append_counts(counts, batch_counts, keys, tag),
                keys,
                batch_bins=bin_sums,
            )
        )
        columns = (
            "date_from_unix_date(first_day) AS week_start",
            "variable AS channel",
            "n_batch AS n_values",
        )
        weekly_drift.upsert(
            psi_scores.filter(ENOUGH_VALUES).selectExpr(
                *SITE, *columns, "psi", "status"
            ),
            tag,
        )

    readings = stream_table(spark, data_dir, "readings", files_per_batch, spread=True)
    run_stream(
        readings.filter(segments.since(segments.batches[0])),
        workspace,
        handle_batch,
        [counts, weekly_drift],
    )
    return weekly_drift.read()


def stream_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``outages``: gaps in a station's target values that are too long to fill, including ongoing ones.

    An ongoing outage extends through the latest hour of any station. An out-of-order reading can shorten, split or
    cancel an outage, so the state retains the open hours with a valid target and the last valid hour before them.
    """
    workspace = Workspace.open(spark, output_dir, "stream-outages")
    outages = workspace.keyed_table("outages", [*STATION, "start_ts"])

    def process_batch(batch: MicroBatch) -> DataFrame:
        flags = {"is_live": f"{is_finite(TARGET)} IS TRUE", "is_reported": "false"}
        combined = batch.with_remembered(
            with_hour(batch.readings).select(*STATION_HOUR, *aliased_columns(**flags))
        )
        hours = with_columns(
            aggregate_by(
                combined, STATION_HOUR, **{flag: f"bool_or({flag})" for flag in flags}
            ),
            next_live=f"lead(if(is_live, hour, NULL)) IGNORE NULLS {HOURLY.over()}",
            is_last=f"{HOURLY.shifted('hour', 1)} IS NULL",
        )
        should_retain = f"is_last OR (is_live AND (next_live IS NULL OR next_live > {batch.first_open_hour}))"
        candidates = materialize(
            hours.filter(
                f"{should_retain} OR is_reported OR (is_live AND next_live > hour + 1)"
            )
        )
        latest_hour = candidates.selectExpr("coalesce(max(hour), 0)").first()[0]

        gaps = with_columns(
            candidates, n_hours=f"coalesce(next_live - 1, {latest_hour}) - hour"
        )
        is_outage = f"(is_live AND n_hours > {MAX_GAP_HOURS})"
        changes = gaps.filter(f"{is_outage} OR is_reported").select(
            *STATION,
            *aliased_columns(
                start_ts=hour_start("hour + 1"), end_ts=hour_start("hour + n_hours")
            ),
            "n_hours",
            *aliased_columns(ongoing="next_live IS NULL", cancelled=f"NOT {is_outage}"),
        )
        outages.upsert(changes, batch.tag, delete_flag="cancelled")
        return with_columns(gaps.filter(should_retain), is_reported=is_outage).select(
            *STATION_HOUR, *flags
        )

    run_stateful_stream(
        stream_table(spark, data_dir, "readings", files_per_batch),
        workspace,
        process_batch,
        outages,
    )
    return outages.read()
