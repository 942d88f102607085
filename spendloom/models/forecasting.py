"""Recursive multi-step forecasting of future months using stored models."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import calendar_features
from spendloom.models.batches import to_feature_matrix, replace_column_values
from spendloom.models.scoring import Scorer
from spendloom.schemas import CUSTOMER, MONTH, TARGET
from spendloom.session import materialize


def _build_forecast_state(series: DataFrame) -> DataFrame:
    """Return one row per customer with next month's features and the state to update them."""
    age = F.col("age")
    target = F.col(TARGET)
    count = F.count("*")
    total = F.sum(target).cast("double")
    last_3_total = F.sum(F.when(age <= 3, target)).cast("double")
    return (
        series.withColumn(
            "age", F.rank().over(Window.partitionBy(CUSTOMER).orderBy(F.desc(MONTH)))
        )
        .groupBy(CUSTOMER)
        .agg(
            F.max(MONTH).alias(MONTH),
            total.alias("total"),
            (total / count).alias("avg_target"),
            F.max(target).cast("double").alias("max_target"),
            F.min(target).cast("double").alias("min_target"),
            count.alias("count_records"),
            *(
                F.max(F.when(age == n, target)).cast("double").alias(f"lag_{n}")
                for n in (1, 2)
            ),
            F.when(count >= 3, last_3_total / 3).otherwise(0.0).alias("rolling_3_mean"),
        )
    )


def _advance_forecast_state(
    ends: pa.RecordBatch, prediction: np.ndarray, step: str, calendar: dict[str, int]
) -> pa.RecordBatch:
    """Record a step's predictions and use them as the latest targets in next month's features."""
    state_cols = (
        "total",
        "count_records",
        "max_target",
        "min_target",
        "lag_1",
        "lag_2",
    )
    total, count, max_target, min_target, lag_1, lag_2 = to_feature_matrix(
        ends, state_cols
    ).T
    total, count = total + prediction, count + 1
    updates = {
        step: prediction,
        "total": total,
        "avg_target": total / count,
        "max_target": np.maximum(max_target, prediction),
        "min_target": np.minimum(min_target, prediction),
        "count_records": count,
        "lag_1": prediction,
        "lag_2": lag_1,
        "rolling_3_mean": np.where(count >= 3, (lag_2 + lag_1 + prediction) / 3, 0.0),
    }
    return replace_column_values(ends, updates | calendar)


def forecast(
    series: DataFrame, scorer: Scorer, models: DataFrame, horizon: int
) -> DataFrame:
    """Predict `horizon` months for every customer, feeding each prediction into the next step.

    Step 1 is the month after the latest month across all customers. The state carried between
    steps is a single fixed-size row per customer.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    state = materialize(_build_forecast_state(series))
    last_month = F.lit(state.agg(F.max(MONTH)).first()[0]).cast("date")
    months = series.sparkSession.range(1, horizon + 1, numPartitions=1)
    months = months.withColumns(calendar_features(F.add_months(last_month, "id"))).drop(
        "id"
    )
    first_month, *later_months = (month.asDict() for month in months.collect())

    steps = [f"step_{step_no}" for step_no in range(1, horizon)]
    initial_cols = {
        name: F.lit(value)
        for name, value in (first_month | dict.fromkeys(steps, 0.0)).items()
    }
    feedback = [
        partial(_advance_forecast_state, step=step, calendar=month)
        for step, month in zip(steps, later_months)
    ]
    scored = scorer.roll_forward(
        state.drop(MONTH).withColumns(initial_cols), models, feedback
    )

    step_predictions = F.posexplode(F.array(*steps, "prediction")).alias(
        "offset", "prediction"
    )
    return scored.select(CUSTOMER, "model_used", step_predictions).select(
        CUSTOMER,
        (F.col("offset") + 1).cast("bigint").alias("step"),
        F.add_months(last_month, F.col("offset") + 1).alias("forecast_month"),
        "model_used",
        "prediction",
    )
