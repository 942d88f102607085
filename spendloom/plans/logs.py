"""Jobs that read, write and transform the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators import monitoring
from spendloom.operators.columns import kept, filter_rejected
from spendloom.schemas import CUSTOMER, OBSERVED_FEATURES
from spendloom.session import run_concurrently, materialize, ensure_parallelism
from spendloom.sources import artifacts
from spendloom.sources.arrivals import FileArrivalTracker
from spendloom.sources.inputs import load
from spendloom.sources.prediction_log import PredictionLog, parse_log
from spendloom.sources.workspace import Workspace

__all__ = [
    "flatten_prediction_features",
    "prediction_file_scan",
    "prediction_log_append",
    "prediction_spread_approx",
]


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prediction log and parse its features."""
    return parse_log(ensure_parallelism(load(spark, data_dir, "prediction_log")))


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prediction log without `features`, so that column is pruned from the scan."""
    return parse_log(load(spark, data_dir, "prediction_log")).drop("features")


def prediction_file_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load single-prediction JSON files into a log table and record invalid files as rejects."""
    workspace = Workspace(spark, out_dir)
    table = workspace.table("prediction_files")
    files = ensure_parallelism(load(spark, data_dir, "artifact_files"))
    records = materialize(artifacts.parse_prediction_records(files))
    rejected = filter_rejected(records).select("file_path", "reason")
    run_concurrently(
        spark,
        lambda: table.replace(kept(records)),
        lambda: workspace.rejects("prediction_files").replace(rejected),
    )
    feature_names = F.sort_array(F.map_keys("features"))
    return table.read().withColumn("feature_names", feature_names).drop("features")


def prediction_log_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    label: str | None = None,
) -> DataFrame:
    """Append predictions to a JSON log partitioned by day and return a summary of the full log.

    Each input file is appended once, so a rerun only adds new files. If `label` is given, the
    caller tracks processed input instead: the entire input is appended once per label.
    """
    workspace = Workspace(spark, out_dir)
    log = PredictionLog(spark, f"{workspace.root}/daily_log", daily=True)
    if label:
        log.append(load_log(spark, data_dir), label)
    else:
        tracker = FileArrivalTracker(workspace, "daily_log", data_dir, "prediction_log")
        for commit in log.table.lacks(tracker.loads):
            log.append(
                parse_log(ensure_parallelism(tracker.rows(commit.label))), commit.label
            )
    return monitoring.summarize_daily_log(log.read())


def flatten_prediction_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the log with one column per logged feature and return the nine model features."""
    base_columns = ("logged_at", CUSTOMER, "prediction", "model_used")
    log = monitoring.with_other_features(
        load_log(spark, data_dir).select(*base_columns, "features")
    )
    columns = monitoring.get_feature_column_names(log)
    workspace = Workspace(spark, out_dir)
    flat_log = workspace.replace_wide(
        "flat_log", log, "features", columns, F.col("features").getItem
    )
    return flat_log.select(
        *base_columns, *(columns[name] for name in OBSERVED_FEATURES), "other_features"
    )


def prediction_spread_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and the prediction distribution per month and model type."""
    return monitoring.compute_monthly_distribution(load_predictions(spark, data_dir))
