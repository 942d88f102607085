"""Drift detection based on changes in the means of the prediction log's numeric columns.

The monitored columns are `customer_id`, `prediction`, and `feat_<name>` for every feature ever
logged. They are unpivoted to (name, value) rows, so new features need no schema change.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import finite_or_null
from spendloom.operators.monitoring import FEATURE_PREFIX
from spendloom.operators.runs import forward_fill_runs
from spendloom.schemas import CUSTOMER
from spendloom.session import checkpoint

COLUMN = "column_name"


@dataclass(frozen=True)
class DriftRule:
    """A column drifts if |current - previous| / (previous + epsilon) exceeds `threshold`.

    The denominator is signed, so a negative baseline is never flagged unless `absolute` is set.
    Columns listed in `ignore` are scored but never flagged.
    """

    threshold: float = 0.30
    epsilon: float = 1e-5
    absolute: bool = False
    ignore: tuple[str, ...] = ()


def unpivot_log(log: DataFrame, *keys: str) -> DataFrame:
    """Unpivot a batch or streaming log to one `value` row for each column present in a record."""
    fixed_cols = [CUSTOMER, "prediction"]
    values = F.concat(
        F.array(*(F.col(n).cast("double") for n in fixed_cols)),
        F.map_values("features"),
    )
    names = F.concat(F.lit(fixed_cols), F.map_keys("features"))
    prefix = F.when(F.col("position") >= len(fixed_cols), FEATURE_PREFIX).otherwise("")
    return (
        log.select(*keys, names.alias("names"), values.alias("values"))
        .select(*keys, "names", F.posexplode_outer("values").alias("position", "value"))
        .select(
            *keys, F.concat(prefix, F.get("names", "position")).alias(COLUMN), "value"
        )
    )


def compute_column_totals(log: DataFrame, *keys: str) -> DataFrame:
    """Compute `value_sum` and `value_count` per key and column. The count is 0 if all are null."""
    grouped = unpivot_log(log, *keys).groupBy(*keys, COLUMN)
    return grouped.agg(
        F.sum("value").alias("value_sum"), F.count("value").alias("value_count")
    )


def _mean_from_totals() -> Column:
    return F.try_divide("value_sum", "value_count")


def compute_column_means(log: DataFrame) -> DataFrame:
    """Compute `mean_value` and `value_count` for each column with at least one non-null value."""
    totals = compute_column_totals(log).filter(F.col("value_count") > 0)
    return totals.select(COLUMN, _mean_from_totals().alias("mean_value"), "value_count")


def as_baseline(means: DataFrame) -> DataFrame:
    """Convert column means to the baseline schema used by later drift checks."""
    return means.select(COLUMN, F.col("mean_value").alias("previous_mean"))


def with_drift(means: DataFrame, rule: DriftRule) -> DataFrame:
    """Add `drift_score` and `drifted` to rows with a `previous_mean` and a `current_mean`."""
    previous_mean = F.col("previous_mean")
    denominator = (
        F.abs(previous_mean) if rule.absolute else previous_mean
    ) + rule.epsilon
    score = F.try_divide(F.abs(F.col("current_mean") - previous_mean), denominator)
    drifted = (score > rule.threshold) & ~F.col(COLUMN).isin(list(rule.ignore))
    return means.withColumns(
        {"drift_score": score, "drifted": F.coalesce(drifted, F.lit(False))}
    )


def check_against_baseline(
    means: DataFrame, baseline: DataFrame, rule: DriftRule
) -> DataFrame:
    """Score drift for the columns present in both the current means and the baseline."""
    joined = means.join(baseline, COLUMN).select(
        COLUMN,
        finite_or_null(F.col("previous_mean")).alias("previous_mean"),
        F.col("mean_value").alias("current_mean"),
    )
    return with_drift(joined, rule)


def check_incremental(
    previous_check: DataFrame, new_values: DataFrame, rule: DriftRule
) -> DataFrame:
    """Merge `unpivot_log` rows into the previous check's totals and score the change in means.

    `logged_at` is the column's latest timestamp in `new_values`, or null if it is absent there.
    """
    previous_totals = previous_check.select(
        COLUMN, "value_sum", "value_count", "current_mean"
    )
    totals = (
        previous_totals.unionByName(new_values, allowMissingColumns=True)
        .groupBy(COLUMN)
        .agg(
            F.expr("sum(coalesce(value_sum, value)) AS value_sum"),
            F.expr("coalesce(sum(value_count), 0) + count(value) AS value_count"),
            F.expr("max(current_mean) AS previous_mean"),
            F.expr("max(logged_at) AS logged_at"),
        )
    )
    return with_drift(totals.withColumn("current_mean", _mean_from_totals()), rule)


def check_daily(log: DataFrame, rule: DriftRule) -> DataFrame:
    """Replay a check for each day with records, comparing cumulative means to the previous run."""
    log = log.withColumn("run_date", F.col("logged_at").cast("date"))
    daily_totals = checkpoint(compute_column_totals(log, "run_date"))
    running_window = Window.partitionBy(COLUMN).orderBy("run_date")
    running_mean = F.sum("value_sum").over(running_window) / F.sum("value_count").over(
        running_window
    )
    mean_updates = daily_totals.filter(F.col("value_count") > 0).select(
        "run_date", COLUMN, running_mean.alias("current_mean")
    )
    means = forward_fill_runs(mean_updates, daily_totals, COLUMN, "run_date").select(
        "run_date",
        COLUMN,
        F.lag("current_mean").over(running_window).alias("previous_mean"),
        "current_mean",
    )
    return with_drift(means, rule)


def report_drifted_columns(checks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the drifted columns, formatted for reporting."""
    status = F.lit("DRIFT DETECTED").alias("status")
    return checks.filter("drifted").select(
        *passthrough_cols,
        COLUMN,
        "previous_mean",
        "current_mean",
        "drift_score",
        status
    )
