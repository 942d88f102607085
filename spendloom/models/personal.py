"""Scoring with stored non-tree per-customer models: linear models and user-supplied estimators.

Both public functions take rows with a `request_id` and the nine features, and add
`local_prediction`. It is null if the customer has no model, or if the model fails to load or does
not return a finite value.
"""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.numbers import finite_or_null
from spendloom.models.batches import replace_column_values
from spendloom.models.requests import feature_map
from spendloom.models.scoring import LOCAL, ROWS_PER_SHARD
from spendloom.operators.skew import SHARD, salt_hot_keys
from spendloom.schemas import CUSTOMER, OBSERVED_FEATURES


def _shard_by_customer(df: DataFrame, models: DataFrame) -> tuple[DataFrame, DataFrame]:
    return salt_hot_keys(df, models, [CUSTOMER], "request_id", ROWS_PER_SHARD)


def apply_linear(df: DataFrame, models: DataFrame) -> DataFrame:
    """Predict with each customer's linear model (`intercept`, `coefficients`, `features_used`)."""
    values = feature_map(OBSERVED_FEATURES)
    terms = F.zip_with(
        "coefficients", "features_used", lambda weight, name: weight * values[name]
    )
    prediction = F.aggregate(terms, F.col("intercept"), lambda acc, term: acc + term)
    linear_models = models.select(
        CUSTOMER, "intercept", "coefficients", "features_used"
    )
    salted_requests, salted_models = _shard_by_customer(df, linear_models)
    joined = salted_requests.join(salted_models, [CUSTOMER, SHARD], "left")
    return joined.select(*df.columns, finite_or_null(prediction).alias(LOCAL))


def apply_estimators(df: DataFrame, models: DataFrame) -> DataFrame:
    """Predict with each customer's pickled `model`.

    Unpickling can execute arbitrary code, so only use models from a trusted source.
    """

    def predict(requests: pa.Table, model_table: pa.Table) -> pa.Table:
        if not len(requests) or not len(model_table):
            return requests
        x = np.column_stack(
            [
                requests[name].to_numpy()
                for name in model_table["features_used"][0].as_py()
            ]
        )
        try:
            predictions = pickle.loads(model_table["model"][0].as_py()).predict(x)
            return replace_column_values(
                requests, {LOCAL: np.asarray(predictions, float).reshape(len(x))}
            )
        except Exception:
            return requests

    unscored = df.withColumn(LOCAL, F.lit(None).cast("double"))
    salted_requests, salted_models = _shard_by_customer(
        unscored, models.select(CUSTOMER, "model", "features_used")
    )
    cogrouped = salted_requests.groupBy(CUSTOMER, SHARD).cogroup(
        salted_models.groupBy(CUSTOMER, SHARD)
    )
    scored = cogrouped.applyInArrow(predict, salted_requests.schema)
    return scored.withColumn(LOCAL, finite_or_null(F.col(LOCAL))).drop(SHARD)
