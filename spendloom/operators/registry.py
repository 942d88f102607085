"""Build and query the model registry, which tracks each customer's model status and metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.numbers import finite_or_null
from spendloom.schemas import CUSTOMER
from spendloom.session import materialize

ACTIVE = "active"
MODEL_MISSING = "model_missing"
TRAINED = "trained"

# Limits the broadcast to about 64 MB.
MAX_BROADCAST_KEYS = 750_000


def get_latest_metadata(metadata: DataFrame) -> DataFrame:
    """Return each customer's most recently modified entry, breaking ties by greatest file path."""
    latest_entry = F.max_by(
        F.struct("model_path", "features_used"), F.struct("modified_at", "file_path")
    )
    return (
        metadata.groupBy(CUSTOMER)
        .agg(latest_entry.alias("entry"))
        .select(CUSTOMER, "entry.*")
    )


def with_model_status(entries: DataFrame, models: DataFrame) -> DataFrame:
    """Add `status`: `active` if the stored model's path matches the entry, else `model_missing`."""
    stored_paths = models.select(CUSTOMER, F.col("model_path").alias("_stored_path"))
    status = F.when(F.col("model_path") == F.col("_stored_path"), ACTIVE).otherwise(
        MODEL_MISSING
    )
    return entries.join(stored_paths, CUSTOMER, "left").select(
        *entries.columns, status.alias("status")
    )


def with_training_record(entries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add `mse`, `training_status` and `trained_at` from each customer's lowest `metric_id`."""
    attempt = F.min_by(F.struct("mse", "status", "trained_at"), "metric_id")
    first_attempts = metrics.groupBy(CUSTOMER).agg(attempt.alias("attempt"))
    return entries.join(first_attempts, CUSTOMER, "left").select(
        *entries.columns,
        finite_or_null(F.col("attempt.mse")).alias("mse"),
        F.coalesce("attempt.status", F.lit("unknown")).alias("training_status"),
        F.col("attempt.trained_at").alias("trained_at"),
    )


def build_registry_entries(models: DataFrame) -> DataFrame:
    """Build registry entries from model store rows, which already include training metadata."""
    return models.filter(F.col("model_path").isNotNull()).select(
        CUSTOMER,
        "model_path",
        "features_used",
        F.lit(ACTIVE).alias("status"),
        "mse",
        F.coalesce(models["status"], F.lit("unknown")).alias("training_status"),
        "trained_at",
    )


def get_active_models(models: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the stored models that the registry marks as active."""
    active_entries = registry.filter(F.col("status") == ACTIVE)
    return models.join(active_entries, [CUSTOMER, "model_path"], "left_semi")


def get_active_models_for_customers(
    customers: DataFrame, models: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the given customers' active models, avoiding a shuffle of the models if possible.

    Selection uses only the key columns. The smaller of the keep and drop key sets is then broadcast
    for a semi or anti join. The models are shuffled only if both sets exceed `MAX_BROADCAST_KEYS`.
    """
    model_keys = models.select(CUSTOMER, "model_path").distinct()
    selected_keys = get_active_models(model_keys, registry).join(
        customers, CUSTOMER, "left_semi"
    )
    join_key = F.struct(CUSTOMER, F.xxhash64("model_path").alias("path"))
    flagged_keys = model_keys.join(
        selected_keys.withColumn("keep", F.lit(True)), model_keys.columns, "left"
    )
    flagged_keys = materialize(
        flagged_keys.select(
            join_key.alias("_key"), F.col("keep").isNotNull().alias("keep")
        )
    )
    n_keep, n_drop = flagged_keys.agg(
        F.count_if("keep"), F.count_if(~F.col("keep"))
    ).first()
    filter_keys = flagged_keys.filter(F.col("keep") == (n_keep < n_drop)).select("_key")
    if min(n_keep, n_drop) <= MAX_BROADCAST_KEYS:
        filter_keys = F.broadcast(filter_keys)
    return models.join(
        filter_keys,
        join_key == F.col("_key"),
        "left_semi" if n_keep < n_drop else "left_anti",
    )


def audit_registry(
    entries: DataFrame, models: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one `finding` per customer that is registered, has a model or was ever trained."""
    registered_df = entries.select(
        CUSTOMER, F.lit(True).alias("is_registered"), "model_path"
    )
    stored_df = models.select(CUSTOMER, F.col("model_path").alias("stored_path"))
    trained_df = metrics.filter(F.col("status") == TRAINED).select(CUSTOMER).distinct()
    finding = (
        F.when(F.col("model_path") == F.col("stored_path"), "ok")
        .when(F.col("is_registered") & F.col("has_model"), "wrong_path")
        .when(F.col("is_registered"), MODEL_MISSING)
        .when(F.col("has_model"), "unregistered_model")
        .otherwise("never_stored")
    )
    flag_cols = ["is_registered", "has_model", "was_trained"]
    return (
        registered_df.join(
            stored_df.withColumn("has_model", F.lit(True)), CUSTOMER, "full"
        )
        .join(trained_df.withColumn("was_trained", F.lit(True)), CUSTOMER, "full")
        .fillna(False, flag_cols)
        .select(CUSTOMER, *flag_cols, finding.alias("finding"))
    )
