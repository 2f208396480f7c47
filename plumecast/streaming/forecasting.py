"""Streaming jobs that compute features, generate forecasts and join them to the next day's actuals."""

from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.clock import MICROS_PER_HOUR, epoch_micros
from plumecast.functions.numeric import is_finite
from plumecast.functions.sql import all_of, with_columns, aliased_columns, aggregate_by
from plumecast.models.registry import load_production_model
from plumecast.operators.features import (
    FEATURES,
    INPUT_CHANNELS,
    NEXT_DAY,
    FeatureSpec,
    build_hourly_features,
)
from plumecast.operators.hourly import (
    ARRIVAL_ORDER,
    first_per_hour,
    is_on_time,
    with_hour,
)
from plumecast.operators.series import UP_TO_HERE, SeriesSpec
from plumecast.operators.skew import join_many
from plumecast.settings import ROW_KEY, STATION, TARGET
from plumecast.sources.files import materialize
from plumecast.sources.store import Workspace
from plumecast.sources.tables import stream_table
from plumecast.streaming.arrivals import (
    STATION_HOUR,
    ArrivalTracker,
    MicroBatch,
    arrival_times,
    run_stateful_stream,
)
from plumecast.streaming.runner import run_stream


def _get_hours_to_retain(
    hours: DataFrame, batch: MicroBatch, spec: FeatureSpec = NEXT_DAY
) -> DataFrame:
    """Return the hours within the feature lookback window of any open hour."""
    return hours.filter(f"hour > {batch.first_open_hour - spec.history_hours}").drop(
        "is_fresh"
    )


def stream_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintain ``features`` to match what a batch job would compute from the on-time readings.

    An out-of-order reading or a correction updates or deletes the rows whose lookback window includes it.
    """
    workspace = Workspace.open(spark, output_dir, "stream-features")
    table = workspace.keyed_table("features", ROW_KEY)
    columns = ("reading_id", *INPUT_CHANNELS)

    def build_last_change_column(series: SeriesSpec) -> dict[str, str]:
        return {
            "last_change": f"max(if(is_fresh, hour, NULL)) {series.over(UP_TO_HERE)}"
        }

    def process_batch(batch: MicroBatch) -> DataFrame:
        combined = batch.with_remembered(
            with_hour(batch.readings).select(*STATION_HOUR, *columns)
        )
        hours = aggregate_by(
            combined,
            STATION_HOUR,
            **{c: f"max_by({c}, reading_id)" for c in (*columns, "is_fresh")},
        )
        recomputed = build_hourly_features(hours, also=build_last_change_column).filter(
            f"hour - last_change < {NEXT_DAY.history_hours}"
        )
        changes = recomputed.select(
            *ROW_KEY, *FEATURES, *aliased_columns(gone=f"NOT {NEXT_DAY.is_complete()}")
        )
        table.upsert(changes, batch.tag, delete_flag="gone")
        return _get_hours_to_retain(hours, batch)

    run_stateful_stream(
        stream_table(spark, data_dir, "readings", files_per_batch),
        workspace,
        process_batch,
        table,
    )
    return table.read()


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Append an immutable next-day forecast to ``forecasts`` for the first reading of each hour.

    A forecast only uses readings that arrived earlier. If a later arrival in the same micro-batch supplies an hour
    that the features need, the row is 'incomplete', just as it would be with smaller batches.
    """
    model = load_production_model(spark, data_dir, registry_dir)
    workspace = Workspace.open(spark, output_dir, "stream-scoring")
    table = workspace.table("forecasts")

    def build_point_in_time_check(series: SeriesSpec) -> dict[str, str]:
        return {"came_last": all_of(model.spec.known_on_arrival(series).values())}

    def process_batch(batch: MicroBatch) -> DataFrame:
        hours = batch.with_remembered(
            batch.not_remembered(first_per_hour(batch.readings, INPUT_CHANNELS))
        )
        scored = model.forecast(
            build_hourly_features(
                with_columns(hours, arrival=ARRIVAL_ORDER),
                model.spec,
                also=build_point_in_time_check,
            )
        )
        new_forecasts = with_columns(
            scored.filter("is_fresh"), forecast="if(came_last, forecast, NULL)"
        )
        output_columns = aliased_columns(
            **model.forecast_times, status="nvl2(forecast, 'ok', 'incomplete')"
        )
        table.append(
            new_forecasts.select(*STATION, *output_columns, "forecast", "version_no"),
            batch.tag,
        )
        return _get_hours_to_retain(hours, batch, model.spec)

    run_stateful_stream(
        stream_table(spark, data_dir, "readings", files_per_batch),
        workspace,
        process_batch,
        table,
        strict=True,
    )
    return table.read().drop("version_no")


def stream_late_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join forecasts to actuals and append each match, with its residual, to ``pairs`` once both have arrived.

    The ``state`` table only retains rows for open hours, so even a long backlog leaves just its last few days there.
    Redelivered rows are deduplicated by partial aggregation, and skewed hours are joined in blocks.
    """
    forecasts = stream_table(spark, data_dir, "forecast_log", files_per_batch).filter(
        f"{is_on_time('base_ts', 'issued_at')} AND {epoch_micros('target_ts')} % {MICROS_PER_HOUR} = 0"
    )
    readings = stream_table(spark, data_dir, "readings", files_per_batch).filter(
        f"{is_on_time()} AND {is_finite(TARGET)}"
    )
    forecast_columns = ["forecast_id", "target_ts", "forecast"]
    label_columns = ["reading_id", "actual"]
    forecast_feed = arrival_times(
        forecasts,
        "forecast_log",
        "target_ts",
        "issued_at",
        "forecast_id",
        [*STATION, *forecast_columns],
    )
    label_feed = arrival_times(
        with_columns(readings, actual=TARGET),
        "readings",
        keep=[*STATION, *label_columns],
    )

    workspace = Workspace.open(spark, output_dir, "stream-labels")
    table = workspace.table("pairs")
    state = workspace.table("state")
    tracker = ArrivalTracker(workspace, n_feeds=2)

    def handle_batch(batch: DataFrame, tag: str) -> None:
        if state.has(tag):
            return
        first_open_hour = tracker.admit(batch, tag)
        columns = [*STATION_HOUR, *forecast_columns, *label_columns]
        df = with_columns(batch.select(*columns), is_fresh="true")
        if state.exists():
            df = df.unionByName(with_columns(state.read(), is_fresh="false"))
        deduplicated = materialize(
            aggregate_by(df, columns, is_fresh="every(is_fresh)")
        )
        pairs = join_many(
            deduplicated.filter("forecast_id IS NOT NULL").selectExpr(
                *STATION_HOUR, *forecast_columns, "is_fresh AS new_forecast"
            ),
            deduplicated.filter("reading_id IS NOT NULL").selectExpr(
                *STATION_HOUR, *label_columns, "is_fresh AS new_reading"
            ),
            STATION_HOUR,
        )
        new_pairs = pairs.filter("new_forecast OR new_reading").selectExpr(
            "forecast_id",
            "reading_id",
            *STATION,
            "target_ts",
            "forecast",
            "actual",
            "actual - forecast AS residual",
        )
        table.append(new_pairs, tag)
        state.replace(
            deduplicated.filter(f"hour >= {first_open_hour}").drop("is_fresh"), tag
        )
        state.discard_superseded()

    run_stream(
        forecast_feed.unionByName(label_feed, allowMissingColumns=True),
        workspace,
        handle_batch,
        [table],
    )
    return table.read()
