"""Jobs that monitor logged predictions for drift, anomalies and model degradation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import accuracy, drift, monitoring
from spendloom.operators.accuracy import DEGRADATION_THRESHOLD
from spendloom.operators.drift import DriftRule
from spendloom.operators.monitoring import AlertThresholds
from spendloom.plans.logs import load_log, load_predictions
from spendloom.plans.spend import load_series
from spendloom.schemas import STATS_SCHEMA
from spendloom.session import run_concurrently, checkpoint, materialize
from spendloom.sources.inputs import load_optional
from spendloom.sources.store import Table
from spendloom.sources.workspace import Workspace

__all__ = [
    "accuracy_monitor",
    "drift_across_runs",
    "drift_report",
    "log_column_means",
    "model_degradation_alerts",
    "monitor_predictions",
    "monitor_run_history",
    "prediction_alerts",
]


def new_run_label() -> str:
    """Return the current UTC timestamp, used to label a run's reports."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S.%f")


def write_report_if_nonempty(table: Table, df: DataFrame, run_label: str) -> None:
    """Append `df` under `run_label`. Empty reports are skipped, so every file has findings."""
    if not df.isEmpty():
        table.append(df, run_label)


def _report_alerts(workspace: Workspace, alerts: DataFrame, run_label: str) -> None:
    write_report_if_nonempty(
        workspace.table("monitoring/alerts", "text"),
        alerts.select("message"),
        run_label,
    )


def _report_drift(
    workspace: Workspace, drift_checks: DataFrame, run_label: str
) -> None:
    write_report_if_nonempty(
        workspace.table("monitoring/drift", "json"),
        drift.report_drifted_columns(drift_checks),
        run_label,
    )


def monitor(
    workspace: Workspace,
    log_df: DataFrame,
    baseline: DataFrame,
    run_label: str,
    limits: AlertThresholds = AlertThresholds(),
    rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Write one run's history, alerts, drift report and new baseline, and return its statistics.

    The baseline is written last, so a retry after a partial failure never compares against itself.
    """
    stats = monitoring.with_alert_flags(
        monitoring.compute_prediction_stats(log_df), limits
    )
    if workspace.baseline.has(run_label) or log_df.isEmpty():
        return stats
    spark = workspace.spark
    stats, means = run_concurrently(
        spark,
        lambda: materialize(stats),
        lambda: checkpoint(drift.compute_column_means(log_df)),
    )
    run_concurrently(
        spark,
        lambda: workspace.table("monitoring/history", "csv").append(stats, run_label),
        lambda: _report_alerts(workspace, monitoring.build_alerts(stats), run_label),
        lambda: _report_drift(
            workspace, drift.check_against_baseline(means, baseline, rule), run_label
        ),
    )
    workspace.baseline.replace(drift.as_baseline(means), run_label)
    return stats


def _load_latest_baseline(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load the last run's baseline, falling back to the optional `drift_baseline` input."""
    if workspace.baseline.exists():
        return workspace.baseline.read()
    return load_optional(workspace.spark, data_dir, "drift_baseline")


def monitor_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: AlertThresholds = AlertThresholds(),
    rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Run monitoring over the whole log, and return each customer's statistics and alert flags."""
    workspace = Workspace(spark, out_dir)
    baseline = _load_latest_baseline(workspace, data_dir)
    return monitor(
        workspace, load_log(spark, data_dir), baseline, new_run_label(), limits, rule
    )


def prediction_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Raise alerts for customers whose predictions are too volatile or have an implausible mean."""
    stats = monitoring.compute_prediction_stats(load_predictions(spark, data_dir))
    alerts = materialize(
        monitoring.build_alerts(monitoring.with_alert_flags(stats, limits))
    )
    _report_alerts(Workspace(spark, out_dir), alerts, new_run_label())
    return alerts


def log_column_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the mean of every numeric column of the log as the baseline for drift checks."""
    means = checkpoint(drift.compute_column_means(load_log(spark, data_dir)))
    Workspace(spark, out_dir).baseline.replace(
        drift.as_baseline(means), new_run_label()
    )
    return means


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Compare the log's column means with the baseline, and store them as the next baseline."""
    workspace = Workspace(spark, out_dir)
    run_label = new_run_label()
    means = checkpoint(drift.compute_column_means(load_log(spark, data_dir)))
    drift_checks = checkpoint(
        drift.check_against_baseline(
            means, _load_latest_baseline(workspace, data_dir), rule
        )
    )
    _report_drift(workspace, drift_checks, run_label)
    workspace.baseline.replace(drift.as_baseline(means), run_label)
    return drift_checks


def drift_across_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Backfill the drift check for each day in the log to show when drift began."""
    workspace = Workspace(spark, out_dir)
    history_table = workspace.table("monitoring/daily_means")
    history_table.replace(drift.check_daily(load_log(spark, data_dir), rule))
    report_table = workspace.table(
        "monitoring/daily_drift", "json", partition_by=["run_date"]
    )
    report_table.replace(drift.report_drifted_columns(history_table.read(), "run_date"))
    return history_table.read()


def monitor_run_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: AlertThresholds = AlertThresholds(),
    only_month: str | None = None,
) -> DataFrame:
    """Backfill the statistics and alerts as of the end of each month.

    Set `only_month` to the first day of a month to rerun that month and leave the others unchanged.
    """
    workspace = Workspace(spark, out_dir)
    stats = monitoring.compute_cumulative_stats(load_predictions(spark, data_dir))
    if only_month:
        stats = stats.filter(stats["run_month"] == only_month)
    partition_cols = ["run_month"]
    schema = f"{STATS_SCHEMA}, run_month date"
    table = workspace.table(
        "monitoring/monthly",
        schema=schema,
        key=partition_cols,
        partition_by=partition_cols,
    )
    table.upsert(stats)
    history = table.read().select(*stats.columns)

    alerts = monitoring.build_alerts(
        monitoring.with_alert_flags(history, limits), *partition_cols
    )
    alerts_table = workspace.table(
        "monitoring/monthly_alerts", "text", partition_by=partition_cols
    )
    alerts_table.replace(alerts.select(*partition_cols, "message"))
    return history


def accuracy_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = DEGRADATION_THRESHOLD,
) -> DataFrame:
    """Compare predictions with actual spend by month and model kind, and flag degradation."""
    workspace = Workspace(spark, out_dir)
    run_label = new_run_label()
    predictions = load_predictions(spark, data_dir)
    actuals = load_series(spark, data_dir)
    history_table = workspace.table("monitoring/accuracy")
    history_table.replace(
        accuracy.compute_monthly_accuracy(predictions, actuals, threshold), run_label
    )
    metrics = history_table.read(run_label)
    alerts_table = workspace.table("monitoring/accuracy_alerts", "json")
    write_report_if_nonempty(alerts_table, metrics.filter("degraded"), run_label)
    return metrics


def model_degradation_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = DEGRADATION_THRESHOLD,
) -> DataFrame:
    """Find the months in which a customer's model degraded relative to its historical MSE."""
    predictions = load_predictions(spark, data_dir)
    actuals = load_series(spark, data_dir)
    alerts = materialize(accuracy.find_degraded_models(predictions, actuals, threshold))
    table = Workspace(spark, out_dir).table("monitoring/degradation_alerts", "json")
    write_report_if_nonempty(table, alerts, new_run_label())
    return alerts
