"""Operations on a monthly time series: one row per key and month, with a `target`.

Each key has at most one row per calendar month, so window partitions stay small regardless of the
number of underlying invoice lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import calendar_months_between
from spendloom.schemas import CUSTOMER, MONEY_SUM, MONTH, TARGET


def compute_spend_profile(series: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Compute the mean, maximum and minimum target and the number of months for each key."""
    return series.groupBy(key).agg(
        (F.sum(TARGET).cast("double") / F.count(TARGET)).alias("avg_target"),
        F.max(TARGET).cast("double").alias("max_target"),
        F.min(TARGET).cast("double").alias("min_target"),
        F.count(TARGET).alias("count_records"),
    )


def compute_history_lengths(series: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Compute each key's `observed_months` and `calendar_rows`, its first-to-last month span."""
    return series.groupBy(key).agg(
        F.count("*").alias("observed_months"),
        calendar_months_between(F.min(MONTH), F.max(MONTH)).alias("calendar_rows"),
    )


def fill_gaps(series: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Zero-fill missing months between each key's first and last, flagging them as `is_filled`."""
    next_month = F.lead(MONTH).over(Window.partitionBy(key).orderBy(MONTH))
    is_filled = F.col("_offset") > 0
    return (
        series.withColumn(
            "_gap",
            F.coalesce(calendar_months_between(F.col(MONTH), next_month) - 1, F.lit(0)),
        )
        .withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), F.col("_gap").cast("int")))
        )
        .select(
            key,
            F.add_months(MONTH, "_offset").alias(MONTH),
            F.when(is_filled, 0).otherwise(F.col(TARGET)).alias(TARGET),
            is_filled.alias("is_filled"),
        )
    )


def merge_load(
    stored_df: DataFrame, load_df: DataFrame, key: str = CUSTOMER
) -> DataFrame:
    """Add stored targets to an incremental load's rows, keeping the prior value as `old_target`."""
    # Shuffle only the stored months present in the load. Distinct months are few, so broadcast.
    load_months = F.broadcast(load_df.select(MONTH).distinct())
    existing_df = stored_df.join(load_months, MONTH, "left_semi").withColumnRenamed(
        TARGET, "old_target"
    )
    merged_target = (F.col(TARGET) + F.coalesce("old_target", F.lit(0))).cast(MONEY_SUM)
    return load_df.join(existing_df, [key, MONTH], "left").withColumn(
        TARGET, merged_target
    )


def diff_series(old_df: DataFrame, new_df: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Return the `added`, `removed` and `changed` months. A missing month is not treated as 0."""
    old = F.col("old_target")
    new = F.col("new_target")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        old_df.withColumnRenamed(TARGET, "old_target")
        .join(new_df.withColumnRenamed(TARGET, "new_target"), [key, MONTH], "full")
        .filter(~old.eqNullSafe(new))
        .select(key, MONTH, change_type.alias("change_type"), old, new)
    )
