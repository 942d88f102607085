"""Builds training tables from a monthly series. Each table requires one shuffle by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendloom.functions.dates import calendar_features
from spendloom.operators.columns import (
    fill_nulls_with_zero,
    numeric_columns,
    require_columns,
)
from spendloom.operators.series import fill_gaps
from spendloom.schemas import CUSTOMER, MONTH, OBSERVED_FEATURES, TARGET

ROLLING_MONTHS = 3


def _mean_target(window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum(TARGET).over(window).cast("double"), F.count(TARGET).over(window)
    )


def feature_columns(df: DataFrame, key: str = CUSTOMER) -> list[str]:
    """Return a training table's numeric columns in schema order, excluding the key and target."""
    require_columns(df, [key, MONTH, TARGET])
    return numeric_columns(df, exclude=[key, TARGET])


def build_observed_features(
    series: DataFrame, key: str = CUSTOMER, *, past_only: bool = False
) -> DataFrame:
    """Build calendar, profile, lag and rolling features for every month in the series.

    Lags are row-based, so they skip missing months. Profile aggregates cover all of a key's months,
    including the current row, which leaks the target and understates holdout error; `past_only`
    restricts them to earlier months. Features without enough history default to 0.
    """
    history_window = Window.partitionBy(key).orderBy(MONTH)
    frame_end = -1 if past_only else Window.unboundedFollowing
    profile_window = history_window.rowsBetween(Window.unboundedPreceding, frame_end)
    rolling_window = history_window.rowsBetween(-ROLLING_MONTHS, -1)
    has_full_window = F.count(TARGET).over(rolling_window) == ROLLING_MONTHS
    target = F.col(TARGET).cast("double")
    features = {
        **calendar_features(MONTH),
        "avg_target": _mean_target(profile_window),
        "max_target": F.max("_value").over(profile_window),
        "min_target": F.min("_value").over(profile_window),
        "count_records": F.count(TARGET).over(profile_window),
        "lag_1": F.lag("_value").over(history_window),
        "rolling_3_mean": F.when(has_full_window, _mean_target(rolling_window)),
    }
    features_df = series.withColumn("_value", target).select(
        key,
        MONTH,
        F.col("_value").alias(TARGET),
        *(features[name].alias(name) for name in OBSERVED_FEATURES),
    )
    return fill_nulls_with_zero(features_df, OBSERVED_FEATURES)


def build_calendar_features(
    series: DataFrame,
    key: str = CUSTOMER,
    *,
    lags: Sequence[int] = (1, 2, 3),
    windows: Sequence[int] = (3, 6),
) -> DataFrame:
    """Build lags and rolling means over consecutive calendar months, filling gaps with 0.

    Each key's first month is dropped because it has no history. Longer lags are null until there
    is enough history, and rolling means allow partial windows.
    """
    history_window = Window.partitionBy(key).orderBy(MONTH)
    features_df = (
        fill_gaps(series, key)
        .withColumn("_value", F.col(TARGET).cast("double"))
        .select(
            key,
            MONTH,
            F.col("_value").alias(TARGET),
            *(
                F.lag("_value", lag).over(history_window).alias(f"lag_{lag}")
                for lag in lags
            ),
            *(
                _mean_target(history_window.rowsBetween(-n, -1)).alias(f"roll_mean_{n}")
                for n in windows
            ),
            calendar_features(MONTH)["month"].alias("month"),
            F.row_number().over(history_window).alias("_row_no"),
        )
    )
    return features_df.filter(F.col("_row_no") > 1).drop("_row_no")


def build_calendar_features_for_months(
    series: DataFrame, requested: DataFrame, key: str = CUSTOMER
) -> DataFrame:
    """Add calendar features to the `requested` keys and months, dropping those with no history.

    A requested month may fall in a gap or after the key's last month; such months count as 0.
    """
    first_months = series.groupBy(key).agg(F.min(MONTH).alias("_first"))
    requested_with_history = requested.join(first_months, key).filter(
        F.col(MONTH) > F.col("_first")
    )
    extended_series = (
        series.join(requested, key, "left_semi")
        .unionByName(requested_with_history.select(key, MONTH, F.lit(0).alias(TARGET)))
        .groupBy(key, MONTH)
        .agg(F.sum(TARGET).alias(TARGET))
    )
    return requested.join(
        build_calendar_features(extended_series, key).drop(TARGET), [key, MONTH]
    )
