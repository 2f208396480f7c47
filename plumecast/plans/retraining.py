"""Replay the production batches, refitting the model whenever monitoring triggers retraining.

The model that scores a batch depends on earlier retraining decisions, but there are only a few candidates: one per
possible holdout segment. All candidates are fitted and evaluated together in a fixed number of scans, so the
sequential pass over the batches only has to select from a few precomputed rows per site.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.clock import Calendar
from plumecast.functions.numeric import relative_change
from plumecast.functions.sql import (
    array,
    with_columns,
    aliased_columns,
    over,
    string,
    aggregate_by,
    explode_records,
)
from plumecast.models import ridge
from plumecast.operators import drift
from plumecast.operators.accuracy import with_errors
from plumecast.operators.decisions import RETRAIN, decide
from plumecast.operators.features import FEATURES
from plumecast.operators.skew import join_lookup
from plumecast.operators.splits import assign_segments
from plumecast.plans.modelling import DEFAULT_ALPHA
from plumecast.session import run_concurrently
from plumecast.settings import RETRAIN_POLICY, SEGMENTS, SITE, RetrainPolicy
from plumecast.sources.files import materialize
from plumecast.sources.store import Workspace
from plumecast.sources.tables import read_table

# Segments are numbered from 0; the first holdout is the validation segment.
FIRST_HOLDOUT = 1
MODEL_KEY = [*SITE, "holdout_no"]


def retrain_flagged_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: Calendar = SEGMENTS,
    policy: RetrainPolicy = RETRAIN_POLICY,
) -> DataFrame:
    """Evaluate each site's batches in order with a ridge model fitted on all segments before its holdout.

    A batch that triggers retraining becomes the holdout for later batches. The refitted models are written to
    ``candidates`` and the per-batch decisions to ``decisions``; the production model is not modified.
    """
    segmented = assign_segments(
        read_table(spark, data_dir, "feature_rows"), segments=segments
    )
    rows = with_columns(
        segmented,
        segment_no=f"int(array_position({_segment_names_array(segments)}, segment)) - 1",
    )

    def fit_and_score() -> tuple[DataFrame, DataFrame]:
        models = materialize(_fit_per_holdout(rows, segments))
        return models, materialize(_error_per_holdout(rows, models, segments))

    def measure_drift() -> DataFrame:
        return materialize(_drift_per_holdout(rows, segments))

    (models, error_metrics), drift_metrics = run_concurrently(
        spark, [fit_and_score, measure_drift]
    )
    workspace = Workspace.open(spark, output_dir, "retraining")
    candidate_steps = decide(
        error_metrics.join(drift_metrics, [*MODEL_KEY, "batch"]), policy
    )
    steps = workspace.table("decisions").replace(
        _select_active_holdout_steps(candidate_steps, segments)
    )
    refits = steps.filter("retrain").select(
        *SITE, *aliased_columns(holdout_no="segment_no", holdout="batch")
    )
    workspace.table("candidates").replace(
        models.join(refits, MODEL_KEY).drop("holdout_no")
    )
    return steps.drop("segment_no", "holdout_no")


def _segment_names_array(segments: Calendar) -> str:
    return array(map(string, segments.names))


def _last_segment_index(segments: Calendar) -> int:
    return len(segments.names) - 1


def _fit_per_holdout(rows: DataFrame, segments: Calendar) -> DataFrame:
    training_rows = ridge.gather_stations(
        rows.filter(f"segment_no < {_last_segment_index(segments)}")
    )
    segment_moments = ridge.partial_moments(training_rows, [*SITE, "segment_no"])
    moments_by_holdout = with_columns(
        segment_moments,
        holdout_no=f"explode(sequence(segment_no + 1, {_last_segment_index(segments)}))",
    )
    return ridge.fit_ridge(moments_by_holdout, MODEL_KEY, [DEFAULT_ALPHA])


def _error_per_holdout(
    rows: DataFrame, models: DataFrame, segments: Calendar
) -> DataFrame:
    """For each non-empty candidate holdout, compute each later batch's MAE and relative change from the holdout MAE."""
    holdout_expr = f"explode(sequence({FIRST_HOLDOUT}, least(segment_no, {_last_segment_index(segments) - 1})))"
    evaluation_rows = with_columns(
        rows.filter(f"segment_no >= {FIRST_HOLDOUT}"), holdout_no=holdout_expr
    )
    model_params = models.select(*MODEL_KEY, "n_fit", *ridge.PREDICTION_COLUMNS)
    predictions = with_columns(
        join_lookup(evaluation_rows, model_params, MODEL_KEY),
        prediction=ridge.joined_prediction(),
    )
    error_metrics = aggregate_by(
        with_errors(predictions),
        [*MODEL_KEY, "n_fit", "segment_no"],
        n_rows="count(*)",
        mae="avg(abs(error))",
    )
    with_holdout_mae = with_columns(
        error_metrics,
        holdout_mae=f"max(if(segment_no = holdout_no, mae, NULL)) {over(MODEL_KEY)}",
    )
    later_batches = with_holdout_mae.filter(
        "segment_no > holdout_no AND holdout_mae IS NOT NULL"
    )
    return with_columns(
        later_batches,
        batch=f"{_segment_names_array(segments)}[segment_no]",
        degradation=relative_change("mae", "holdout_mae"),
    )


def _drift_per_holdout(rows: DataFrame, segments: Calendar) -> DataFrame:
    """For each candidate holdout, compute each later batch's maximum population stability index (PSI).

    The reference period covers all segments up to and including the holdout.
    """
    segment_counts = drift.count_by_period(rows, SITE, FEATURES, segments)
    scenarios = []
    for holdout_no in range(FIRST_HOLDOUT, _last_segment_index(segments)):
        reference_segments = segments.names[: holdout_no + 1]
        batch_count_exprs = {
            batch: "0L" if batch in reference_segments else batch
            for batch in segments.batches
        }
        scenarios.append(
            {
                "holdout_no": str(holdout_no),
                "reference": " + ".join(reference_segments),
                **batch_count_exprs,
            }
        )
    table = explode_records(
        segment_counts.table, [*segment_counts.groups, "value"], scenarios
    )
    counts = replace(
        segment_counts,
        table=table,
        groups=(*MODEL_KEY, "variable"),
        sides=("reference", *segments.batches),
    )
    return aggregate_by(
        drift.stability(counts), [*MODEL_KEY, "batch"], max_psi="max(psi)"
    )


def _select_active_holdout_steps(
    candidate_steps: DataFrame, segments: Calendar
) -> DataFrame:
    """For each site and batch, select the step evaluated against the holdout that is active at that batch."""
    step_expr = f"""struct(segment_no, holdout_no, batch, {_segment_names_array(segments)}[holdout_no] AS holdout, n_fit, n_rows, mae,
        degradation, max_psi, decision = {string(RETRAIN)} AS retrain)"""
    steps_by_site = aggregate_by(
        candidate_steps, SITE, steps=f"sort_array(collect_list({step_expr}))"
    )
    active_holdout_expr = f"coalesce(array_max(filter(taken, earlier -> earlier.retrain).segment_no), {FIRST_HOLDOUT})"
    merge_expr = f"(taken, step) -> if(step.holdout_no = {active_holdout_expr}, array_append(taken, step), taken)"
    return steps_by_site.selectExpr(
        *SITE, f"inline(aggregate(steps, slice(steps, 1, 0), {merge_expr}))"
    )
