"""Accuracy metrics that compare logged predictions with actual customer spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start
from spendloom.functions.text import model_kind
from spendloom.operators.skew import SHARD, salt_hot_keys
from spendloom.schemas import CUSTOMER, MONTH, TARGET

DEGRADATION_THRESHOLD = 0.30
ROWS_PER_SHARD = 1_000_000

_KEYS = [CUSTOMER, "log_month"]


def _select_predictions(log: DataFrame) -> DataFrame:
    return log.dropna(subset=[CUSTOMER, "prediction"]).select(
        CUSTOMER,
        month_start("logged_at").alias("log_month"),
        "model_used",
        "prediction",
    )


def _select_actuals(series: DataFrame) -> DataFrame:
    return series.select(
        CUSTOMER,
        F.col(MONTH).alias("log_month"),
        F.col(TARGET).cast("double").alias("actual"),
    )


def compute_monthly_accuracy(
    log: DataFrame, series: DataFrame, threshold: float = DEGRADATION_THRESHOLD
) -> DataFrame:
    """Compute MSE, MAE and MAPE per month and model kind, and flag whether the MSE has `degraded`.

    Absolute error requires joining every prediction to its actual, so hot keys are salted.
    """
    predictions, actuals = salt_hot_keys(
        _select_predictions(log),
        _select_actuals(series),
        _KEYS,
        "prediction",
        ROWS_PER_SHARD,
    )
    abs_error = F.abs(F.col("prediction") - F.col("actual"))
    previous_mse = F.lag("mse").over(
        Window.partitionBy("model_kind").orderBy("log_month")
    )
    degraded = F.col("mse") > F.col("previous_mse") * (1 + threshold)
    return (
        predictions.join(actuals, [*_KEYS, SHARD])
        .groupBy("log_month", model_kind(F.col("model_used")).alias("model_kind"))
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg(abs_error * abs_error).alias("mse"),
            F.avg(abs_error).alias("mae"),
            F.avg(F.try_divide(100 * abs_error, F.abs("actual"))).alias("mape"),
        )
        .withColumn("previous_mse", previous_mse)
        .withColumn("degraded", F.coalesce(degraded, F.lit(False)))
    )


def find_degraded_models(
    log: DataFrame, series: DataFrame, threshold: float = DEGRADATION_THRESHOLD
) -> DataFrame:
    """Find the months in which a customer's model has degraded.

    A month is degraded if its MSE exceeds the MSE over all earlier months by more than the fraction
    `threshold`. MSE is variance plus squared bias, so the log is pre-aggregated to one row per
    model and month before the join with the actuals.
    """
    model_keys = [CUSTOMER, "model_used"]
    min_pred = F.min("prediction")
    max_pred = F.max("prediction")
    moments = (
        _select_predictions(log)
        .groupBy(*model_keys, "log_month")
        .agg(
            F.count("*").alias("n_predictions"),
            # Avoid rounding error in the mean, so exactly correct predictions have zero MSE.
            F.when(min_pred == max_pred, min_pred)
            .otherwise(F.avg("prediction"))
            .alias("mean"),
            F.var_pop("prediction").alias("variance"),
        )
    )
    model_window = Window.partitionBy(*model_keys).orderBy("log_month")
    past_window = model_window.rowsBetween(Window.unboundedPreceding, -1)
    mse, count = F.col("mse"), F.col("n_predictions")
    return (
        moments.join(_select_actuals(series), _KEYS)
        .withColumn("mse", F.col("variance") + (F.col("mean") - F.col("actual")) ** 2)
        .withColumn(
            "past_mse",
            F.sum(mse * count).over(past_window) / F.sum(count).over(past_window),
        )
        .filter(mse > F.col("past_mse") * (1 + threshold))
        .select(*model_keys, "log_month", "n_predictions", "mse", "past_mse")
    )
