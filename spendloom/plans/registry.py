"""Jobs that maintain the model registry and track training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.models.inspection import describe_models
from spendloom.models.packing import pack_model_column
from spendloom.operators import registry, training_runs
from spendloom.operators.columns import kept, filter_rejected
from spendloom.schemas import CUSTOMER, OBSERVED_FEATURES
from spendloom.session import run_concurrently, materialize, ensure_parallelism
from spendloom.sources import artifacts
from spendloom.sources.inputs import has_input, load, load_optional
from spendloom.sources.workspace import Workspace

__all__ = [
    "build_model_registry",
    "error_distribution",
    "error_quantiles_approx",
    "experiment_registry",
    "model_store_audit",
    "model_store_roundtrip",
    "registry_upsert",
    "training_run_summary",
]


def load_registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's latest valid metadata, with a status showing if the model exists."""
    metadata = kept(
        artifacts.parse_model_metadata(load(spark, data_dir, "artifact_files"))
    )
    models = load_optional(spark, data_dir, "customer_models")
    return registry.with_model_status(registry.get_latest_metadata(metadata), models)


def publish_registry(workspace: Workspace, data_dir: str) -> None:
    """Overwrite the registry from the model folders, falling back to the trained forests."""
    spark = workspace.spark
    forests_table = Workspace(spark, data_dir).forests.customers
    if forests_table.exists() and not has_input(spark, data_dir, "artifact_files"):
        entries = registry.build_registry_entries(forests_table.read())
    else:
        metrics = load_optional(spark, data_dir, "training_metrics")
        entries = registry.with_training_record(
            load_registry_entries(spark, data_dir), metrics
        )
    workspace.registry.replace(entries)


def ensure_registry(workspace: Workspace, data_dir: str) -> None:
    """Create the workspace's registry if it does not already exist."""
    if not workspace.registry.exists():
        publish_registry(workspace, data_dir)


def record_training_run(
    workspace: Workspace, metrics: DataFrame, label: str | None = None
) -> None:
    """Upsert a run's attempts into the training records, allowing replays and out-of-order runs."""
    states = training_runs.merge_attempt_states(
        training_runs.to_attempt_states(metrics)
    )
    workspace.training_records.upsert(states, label)


def build_model_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the registry from the model folders, and report skipped folders and missing models."""
    workspace = Workspace(spark, out_dir)
    publish_registry(workspace, data_dir)
    entries = workspace.registry.read()

    files = load(spark, data_dir, "artifact_files")
    rejected_df = filter_rejected(artifacts.parse_model_metadata(files)).select(
        "folder", "reason"
    )
    is_missing = F.col("status") == registry.MODEL_MISSING
    count_exprs = (
        F.count("*").alias("registered"),
        F.count_if(is_missing).alias("model_missing"),
    )
    workspace.export_all(
        {
            "registry/skipped_folders": rejected_df.union(
                artifacts.find_folders_without_metadata(files)
            ),
            "registry/missing_models": entries.filter(is_missing).select(
                CUSTOMER, "model_path"
            ),
            "registry/counts": entries.agg(*count_exprs),
        }
    )
    return entries.drop("trained_at")


def experiment_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse an experiment's metrics files into one table, and quarantine the malformed ones."""
    entries = artifacts.parse_experiment_metrics(
        load(spark, data_dir, "artifact_files")
    )
    rejected_df = filter_rejected(entries).select("file_path", "reason")
    Workspace(spark, out_dir).rejects("metrics_files").replace(rejected_df)
    return kept(entries).drop("file_path")


def registry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the daily training runs in order. A failed run never overwrites the last success."""
    metrics = load(spark, data_dir, "training_metrics")
    workspace = Workspace(spark, out_dir)
    run_date = F.col("trained_at").cast("date")
    # Collects one row per day. The label includes the row count, so runs with new rows are reapplied.
    for day, row_count in sorted(metrics.groupBy(run_date).count().collect()):
        record_training_run(
            workspace, metrics.filter(run_date == day), f"{day}-{row_count}"
        )
    return training_runs.training_records(workspace.training_records.read_or_empty())


def model_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile metadata, stored models and training records to find missing or orphaned models."""
    metadata = kept(
        artifacts.parse_model_metadata(load(spark, data_dir, "artifact_files"))
    )
    models = load_optional(spark, data_dir, "customer_models")
    metrics = load_optional(spark, data_dir, "training_metrics")
    return registry.audit_registry(
        registry.get_latest_metadata(metadata), models, metrics
    )


def model_store_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import existing forests into the model store, then reload and summarize them."""
    store = Workspace(spark, out_dir).forests
    models = ensure_parallelism(load(spark, data_dir, "customer_models")).withColumn(
        "trees", pack_model_column("trees")
    )
    run_concurrently(
        spark,
        lambda: store.save_customers(models, OBSERVED_FEATURES),
        lambda: store.save_global(
            load(spark, data_dir, "global_trees"), OBSERVED_FEATURES
        ),
    )
    return describe_models(store.load_all())


def _load_run_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_runs.get_first_attempts_per_run(
        load(spark, data_dir, "training_metrics")
    )


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's trained, skipped and failed customer counts, and mean and median MSE."""
    return training_runs.summarize_runs(
        materialize(_load_run_attempts(spark, data_dir))
    )


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of customer MSE per training run, bucketed by order of magnitude."""
    return training_runs.compute_error_histogram(_load_run_attempts(spark, data_dir))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of customer MSE per training run."""
    return training_runs.compute_error_quantiles(_load_run_attempts(spark, data_dir))
