"""Structured Streaming jobs that score incoming requests."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.models.requests import Predictor, answers, first_deliveries
from spendloom.operators.monitoring import AlertThresholds
from spendloom.operators.registry import get_active_models
from spendloom.plans.registry import ensure_registry
from spendloom.plans.scoring import by_forests, load_models, log_answers, not_logged_by
from spendloom.sources.workspace import Workspace
from spendloom.streaming.backfill import IMMEDIATE_TRIGGER_INTERVAL, Backfill
from spendloom.streaming.monitoring import live_stats, start_prediction_stats
from spendloom.streaming.runner import (
    with_cached_batch,
    build_file_stream_reader,
    read_input_stream,
    start,
    await_queries,
)

__all__ = ["stream_score_and_monitor", "stream_scoring", "stream_scoring_model_rollout"]

_STREAM_NAME = "scoring"


def start_scoring(
    workspace: Workspace,
    requests_df: DataFrame,
    models_dir: str,
    interval: str | None = None,
    global_only: Column | None = None,
) -> StreamingQuery:
    """Start a query that logs one prediction per request id, however late its duplicates arrive.

    When a new registry version is published, the next micro-batch reloads the models in
    `models_dir`, so a rollout needs no restart. The global model scores all requests until a
    registry exists, and always scores those matching `global_only`. Requests that a batch job
    has already logged in the workspace are skipped.
    """
    registry = workspace.registry

    @lru_cache(maxsize=1)
    def load_predictor(version: str | None) -> Predictor:
        scorer, models = load_models(workspace.spark, models_dir)
        global_predictor = by_forests(scorer, None)
        if version is None:
            return global_predictor
        routed_predictor = by_forests(
            scorer, get_active_models(models, registry.read(version))
        )
        if global_only is None:
            return routed_predictor
        return lambda df: global_predictor(df.filter(global_only)).union(
            routed_predictor(df.filter(~global_only))
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        version = registry.newest().label if registry.exists() else None
        commits = workspace.predictions.table.commits()
        external_commits = [
            commit
            for commit in commits
            if not commit.label.startswith(f"{_STREAM_NAME}-")
        ]
        pending_df = not_logged_by(workspace, batch_df, external_commits)
        log_answers(workspace, pending_df, load_predictor(version), label)

    return start(
        workspace,
        _STREAM_NAME,
        first_deliveries(requests_df),
        with_cached_batch(process_batch),
        interval,
    )


def _start_scoring_from_inputs(
    workspace: Workspace, data_dir: str, interval: str | None
) -> StreamingQuery:
    requests_df = read_input_stream(workspace.spark, data_dir, "score_requests")
    ensure_registry(workspace, data_dir)
    return start_scoring(workspace, requests_df, data_dir, interval)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming requests with each customer's model, falling back to the global model."""
    workspace = Workspace(spark, out_dir)
    await_queries(_start_scoring_from_inputs(workspace, data_dir, interval))
    return answers(workspace.predictions.read())


def stream_score_and_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: AlertThresholds = AlertThresholds(),
    interval: str | None = None,
) -> DataFrame:
    """Score incoming requests and update statistics and alerts from the prediction log.

    Monitoring reads the log as a separate stream, so after a restart it catches up with exactly
    the predictions that were logged.
    """
    workspace = Workspace(spark, out_dir)
    scoring_query = _start_scoring_from_inputs(workspace, data_dir, interval)
    if interval is None:
        await_queries(scoring_query)
    predictions_df = workspace.predictions.stream(build_file_stream_reader(spark))
    await_queries(
        scoring_query,
        start_prediction_stats(workspace, predictions_df, limits, interval),
    )
    return live_stats(workspace).read_or_empty()


def stream_scoring_model_rollout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    go_live: str = "2025-07-01",
) -> DataFrame:
    """Publish the model registry when a running scoring stream reaches the `go_live` date.

    Earlier requests are scored by the global model and are not rescored afterwards.
    """
    workspace = Workspace(spark, out_dir)
    is_before_go_live = F.col("requested_at") < F.lit(go_live).cast("timestamp_ntz")
    period = F.when(is_before_go_live, "before").otherwise("since")
    backfill = Backfill(workspace, data_dir, "score_requests", period)
    query = start_scoring(
        workspace,
        backfill.stream,
        data_dir,
        IMMEDIATE_TRIGGER_INTERVAL,
        global_only=is_before_go_live,
    )
    try:
        backfill.release("before", query)
        ensure_registry(workspace, data_dir)
        backfill.release("since", query)
    finally:
        query.stop()
    return answers(workspace.predictions.read())
