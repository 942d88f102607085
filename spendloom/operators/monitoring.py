"""Compute statistics and alerts from a prediction log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start
from spendloom.functions.text import model_kind
from spendloom.operators.columns import deduplicate_column_names, collect_pivot_values
from spendloom.operators.runs import forward_fill_runs
from spendloom.schemas import CUSTOMER, OBSERVED_FEATURES
from spendloom.session import materialize

FEATURE_PREFIX = "feat_"

# Maps each alert flag to its statistic column and message template.
_ALERTS = {
    "high_volatility": (
        "std_prediction",
        "High prediction volatility for customer %d (std=%s)",
    ),
    "suspicious_mean": (
        "mean_prediction",
        "Suspicious mean prediction for customer %d: %s",
    ),
}


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for prediction alerts. A value equal to a threshold does not trigger an alert."""

    max_std: float = 500
    min_mean: float = 0
    max_mean: float = 3000


def get_feature_column_names(log: DataFrame) -> dict[str, str]:
    """Map feature names to unique column names: model features first, then other logged ones."""
    logged_features = collect_pivot_values(
        log.select(F.explode(F.map_keys("features")))
    )
    names = list(dict.fromkeys([*OBSERVED_FEATURES, *logged_features]))
    return dict(
        zip(names, deduplicate_column_names(FEATURE_PREFIX + name for name in names))
    )


def with_other_features(log: DataFrame) -> DataFrame:
    """Add `other_features`, a sorted array of the row's feature names that no model uses."""
    unused_features = F.array_except(
        F.map_keys("features"), F.lit(list(OBSERVED_FEATURES))
    )
    return log.withColumn("other_features", F.sort_array(unused_features))


def _first_record_agg() -> Column:
    return F.min(F.struct("logged_at", "model_used"))


def _build_stats_columns(
    first_record: Column,
    mean: Column,
    std: Column,
    min_value: Column,
    max_value: Column,
    row_count: Column,
) -> list[Column]:
    """Build the statistics columns. Identical predictions get a standard deviation of exactly 0."""
    return [
        first_record["model_used"].alias("model_type"),
        mean.alias("mean_prediction"),
        F.when(std.isNotNull() & (min_value == max_value), 0.0)
        .otherwise(std)
        .alias("std_prediction"),
        min_value.alias("min_prediction"),
        max_value.alias("max_prediction"),
        row_count.alias("num_samples"),
    ]


def compute_prediction_stats(log: DataFrame) -> DataFrame:
    """Compute each customer's first logged model and prediction stats, in batch or streaming."""
    value = F.col("prediction")
    stats_cols = _build_stats_columns(
        _first_record_agg(),
        F.avg(value),
        F.stddev(value),
        F.min(value),
        F.max(value),
        F.count("*"),
    )
    return log.filter(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*stats_cols)


def compute_cumulative_stats(log: DataFrame) -> DataFrame:
    """Compute the output of `compute_prediction_stats` as of the end of each month.

    The log is scanned once to compute moments per customer and month, which are then accumulated.
    """
    value = F.col("prediction")
    moments = materialize(
        log.groupBy(month_start("logged_at").alias("run_month"), CUSTOMER).agg(
            _first_record_agg().alias("first"),
            F.count("*").alias("rows"),
            F.count(value).alias("n"),
            F.sum(value).alias("sum"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    running_window = Window.partitionBy(CUSTOMER).orderBy("run_month")
    n = F.sum("n").over(running_window)
    mean = F.try_divide(F.sum("sum").over(running_window), n)
    # Center on the customer's first mean to avoid catastrophic cancellation with large values.
    origin = F.col("origin")
    sum_squares = F.sum(
        F.col("n") * (F.col("variance") + (F.col("mean") - origin) ** 2)
    ).over(running_window)
    sum_squared_deviations = F.greatest(
        sum_squares - n * (mean - origin) ** 2, F.lit(0.0)
    )
    stats_cols = _build_stats_columns(
        F.min("first").over(running_window),
        mean,
        F.when(n > 1, F.sqrt(sum_squared_deviations / (n - 1))),
        F.min("low").over(running_window),
        F.max("high").over(running_window),
        F.sum("rows").over(running_window),
    )
    changes = (
        moments.filter(F.col(CUSTOMER).isNotNull())
        .withColumn("origin", F.first("mean", ignorenulls=True).over(running_window))
        .select("run_month", CUSTOMER, *stats_cols)
    )
    return forward_fill_runs(changes, moments, CUSTOMER, "run_month")


def with_alert_flags(
    stats: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Add `high_volatility` and `suspicious_mean` flags. A null statistic triggers no alert."""
    flags = {
        "high_volatility": F.col("std_prediction") > thresholds.max_std,
        "suspicious_mean": ~F.col("mean_prediction").between(
            thresholds.min_mean, thresholds.max_mean
        ),
    }
    return stats.withColumns(
        {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
    )


def build_alerts(flagged_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per triggered alert, with the value that triggered it and a message."""
    alert_structs = (
        F.when(
            F.col(flag),
            F.struct(
                F.lit(flag).alias("alert"),
                F.col(stat_col).alias("alert_value"),
                F.format_string(template, CUSTOMER, stat_col).alias("message"),
            ),
        )
        for flag, (stat_col, template) in _ALERTS.items()
    )
    return flagged_df.select(
        *passthrough_cols, CUSTOMER, F.inline(F.array_compact(F.array(*alert_structs)))
    )


def summarize_daily_log(log: DataFrame) -> DataFrame:
    """Summarize the log per `log_date` for reconciliation against the records written."""
    return log.groupBy("log_date").agg(
        F.count("*").alias("record_count"),
        F.sum(F.size("features")).alias("feature_value_count"),
        F.count_distinct(CUSTOMER).alias("customer_count"),
        F.avg("prediction").alias("mean_prediction"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


def compute_monthly_distribution(
    log: DataFrame, accuracy: int = 1_000, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers and prediction quantiles per month and model kind by sketch."""
    quantiles = F.percentile_approx("prediction", [0.5, 0.95], accuracy)
    approx_customers = F.hll_sketch_estimate(F.hll_sketch_agg(CUSTOMER, sketch_bits))
    return (
        log.filter(F.col("prediction").isNotNull())
        .groupBy(
            month_start("logged_at").alias("log_month"),
            model_kind(F.col("model_used")).alias("model_kind"),
        )
        .agg(
            F.count("*").alias("n_predictions"),
            approx_customers.alias("approx_customers"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
        )
    )
