"""Training run history: the latest attempt per customer and summary metrics per daily run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import finite_or_null
from spendloom.operators.ranking import exact_median
from spendloom.operators.registry import TRAINED
from spendloom.schemas import CUSTOMER

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def to_attempt_states(metrics: DataFrame) -> DataFrame:
    """Convert training attempts to states that `merge_attempt_states` can merge in any order."""
    # Structs compare field by field: the max is the latest attempt, with ties broken by the
    # lowest metric id.
    attempt = F.struct(
        "trained_at",
        F.bitwise_not("metric_id").alias("precedence"),
        "status",
        finite_or_null(F.col("mse")).alias("mse"),
    )
    success = F.when(F.col("status") == TRAINED, attempt)
    return metrics.select(
        CUSTOMER, attempt.alias("last_attempt"), success.alias("last_success")
    )


def merge_attempt_states(states: DataFrame) -> DataFrame:
    """Return each customer's latest attempt and latest success. Duplicate states have no effect."""
    return states.groupBy(CUSTOMER).agg(
        *(F.max(name).alias(name) for name in ("last_attempt", "last_success"))
    )


def training_records(states: DataFrame) -> DataFrame:
    """Flatten merged attempt states into top-level columns."""
    return states.select(
        CUSTOMER,
        F.col("last_attempt.status").alias("last_status"),
        F.col("last_attempt.trained_at").alias("last_attempt_at"),
        F.col("last_success.trained_at").alias("last_trained_at"),
        F.col("last_success.mse").alias("mse"),
    )


def get_first_attempts_per_run(metrics: DataFrame) -> DataFrame:
    """Return each customer's first attempt in each daily run.

    `mse` is null unless training succeeded and the value is finite.
    """
    status = F.col("status")
    outcome_exprs = {
        "trained": status == TRAINED,
        "failed": status.startswith("error:"),
        "mse": F.when(status == TRAINED, finite_or_null(F.col("mse"))),
    }
    return metrics.groupBy(
        F.col("trained_at").cast("date").alias("run_date"), CUSTOMER
    ).agg(
        *(
            F.min_by(expr, "metric_id").alias(name)
            for name, expr in outcome_exprs.items()
        )
    )


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Return trained, skipped and failed customer counts and the mean and median MSE per run."""
    counts = attempts.groupBy("run_date").agg(
        F.count_if("trained").alias("trained_count"),
        F.count_if(~F.col("trained") & ~F.col("failed")).alias("skipped_count"),
        F.count_if("failed").alias("failed_count"),
        F.avg("mse").alias("mse_mean"),
    )
    medians = exact_median(attempts, "mse", ["run_date"], "mse_median")
    return counts.join(medians, "run_date", "left")


def _count_integer_digits(value: Column) -> Column:
    # log10 can round up for values just below a power of ten, so check and correct the result.
    exponent = F.floor(F.log10(value))
    digits = F.when(F.pow(10.0, exponent) > value, exponent).otherwise(exponent + 1)
    return F.when(value < 1, 0).otherwise(digits)


def compute_error_histogram(attempts: DataFrame) -> DataFrame:
    """Compute an MSE histogram for each run, bucketed by order of magnitude."""
    models_per_run = F.sum("model_count").over(Window.partitionBy("run_date"))
    return (
        attempts.filter(F.col("mse").isNotNull())
        .groupBy("run_date", _count_integer_digits(F.col("mse")).alias("bucket"))
        .agg(
            F.count("*").alias("model_count"),
            F.min("mse").alias("min_mse"),
            F.max("mse").alias("max_mse"),
        )
        .withColumn("share", F.col("model_count") / models_per_run)
        .select("run_date", "bucket", "model_count", "share", "min_mse", "max_mse")
    )


def compute_error_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate MSE quantiles for each run.

    Uses a mergeable sketch with a relative rank error of at most 1/`accuracy`.
    """
    quantiles = F.percentile_approx("mse", list(ERROR_QUANTILES.values()), accuracy)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(ERROR_QUANTILES)
    )
    with_mse = attempts.filter(F.col("mse").isNotNull())
    return with_mse.groupBy("run_date").agg(
        F.count("*").alias("model_count"), *quantile_cols
    )
