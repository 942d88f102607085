"""Streaming jobs that monitor the prediction log incrementally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions.dates import month_start
from spendloom.operators import drift, monitoring
from spendloom.operators.drift import DriftRule
from spendloom.operators.monitoring import AlertThresholds
from spendloom.plans.monitoring import write_report_if_nonempty
from spendloom.schemas import CUSTOMER, STATS_SCHEMA
from spendloom.sources.prediction_log import parse_log
from spendloom.sources.store import Table
from spendloom.sources.workspace import Workspace
from spendloom.streaming.backfill import IMMEDIATE_TRIGGER_INTERVAL, Backfill
from spendloom.streaming.runner import (
    read_input_stream,
    start,
    make_upsert_handler,
    await_queries,
)

__all__ = ["stream_drift", "stream_prediction_stats"]


def live_stats(workspace: Workspace) -> Table:
    """Return the per-customer stats table. Alert flags share the row, so they stay consistent."""
    schema = f"{STATS_SCHEMA}, high_volatility boolean, suspicious_mean boolean"
    return workspace.table("monitoring/live_stats", schema=schema, key=[CUSTOMER])


def read_live_alerts(workspace: Workspace) -> DataFrame:
    """Return the currently active alerts with their messages."""
    return monitoring.build_alerts(live_stats(workspace).read_or_empty())


def start_prediction_stats(
    workspace: Workspace,
    log_df: DataFrame,
    limits: AlertThresholds = AlertThresholds(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts into `live_stats` from a stream of log records."""
    stats_df = monitoring.with_alert_flags(
        monitoring.compute_prediction_stats(log_df), limits
    )
    return start(
        workspace,
        "stats",
        stats_df,
        make_upsert_handler(live_stats(workspace)),
        interval,
    )


def stream_prediction_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: AlertThresholds = AlertThresholds(),
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's prediction statistics and alerts as log records arrive."""
    workspace = Workspace(spark, out_dir)
    log_df = parse_log(read_input_stream(spark, data_dir, "prediction_log"))
    await_queries(start_prediction_stats(workspace, log_df, limits, interval))
    return live_stats(workspace).read_or_empty()


def _drift_table(workspace: Workspace) -> Table:
    """Return the drift table. Each batch commits totals that form the next batch's baseline."""
    schema = (
        "column_name string, previous_mean double, current_mean double, drift_score double,"
        " drifted boolean, value_sum double, value_count bigint, logged_at timestamp_ntz"
    )
    return workspace.table("monitoring/live_drift", schema=schema)


def read_drift_history(
    workspace: Workspace, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Return one drift check per month for each column that has had a value by then.

    Each batch is assigned to the latest month seen so far, so late rows count towards the current
    month. If a month spans several batches, its check compares the mean before the first batch
    with the mean after the last.
    """
    checks_df = _drift_table(workspace).read_or_empty(label_column="batch")
    checks_df = checks_df.withColumn(
        "batch", F.substring_index("batch", "-", -1).try_cast("bigint")
    )
    checks_df = checks_df.withColumn(
        "logged_at", F.max("logged_at").over(Window.partitionBy("batch"))
    )
    latest_logged_at = F.max("logged_at").over(
        Window.partitionBy(drift.COLUMN).orderBy("batch")
    )
    # Take the max across columns: unlike `customer_id`, a new column is absent from earlier batches.
    batch_month = month_start(F.max("latest").over(Window.partitionBy("batch")))
    monthly_df = (
        checks_df.withColumn("latest", latest_logged_at)
        .withColumn("batch_month", batch_month)
        .filter(F.col("value_count") > 0)
        .groupBy("batch_month", drift.COLUMN)
        .agg(
            F.min_by("previous_mean", "batch").alias("previous_mean"),
            F.max_by("current_mean", "batch").alias("current_mean"),
        )
    )
    return drift.with_drift(monthly_df, rule)


def start_drift(
    workspace: Workspace,
    log_df: DataFrame,
    rule: DriftRule = DriftRule(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that checks a stream of log records for drift after each micro-batch."""
    checks_table = _drift_table(workspace)
    reports_table = workspace.table("monitoring/drift", "json")

    def handle_batch(batch_df: DataFrame, label: str) -> None:
        # A check and its baseline share one labelled commit, so replaying a batch is idempotent.
        commits = checks_table.commits()
        baseline_df = (
            checks_table.read_commit(commits[-1].label)
            if commits
            else checks_table.read_or_empty()
        )
        checks_table.append(drift.check_incremental(baseline_df, batch_df, rule), label)
        write_report_if_nonempty(
            reports_table,
            drift.report_drifted_columns(checks_table.read_commit(label)),
            label,
        )

    return start(
        workspace,
        "drift",
        drift.unpivot_log(log_df, "logged_at"),
        handle_batch,
        interval,
    )


def stream_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Stream the log month by month, checking each batch for drift against the previous means."""
    workspace = Workspace(spark, out_dir)
    backfill = Backfill(workspace, data_dir, "prediction_log", month_start("logged_at"))
    query = start_drift(
        workspace, parse_log(backfill.stream), rule, IMMEDIATE_TRIGGER_INTERVAL
    )
    try:
        backfill.catch_up(query)
        for month in backfill.periods:
            backfill.release(month, query)
    finally:
        query.stop()
    return read_drift_history(workspace, rule)
