"""Parquet storage for tree models: one row per customer model, and one per global model tree."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.text import GLOBAL_MODEL, customer_model_name
from spendloom.models.packing import unpack_model_column
from spendloom.schemas import CUSTOMER, NODE
from spendloom.sources.store import LARGE_ROW_OPTIONS, Commit, Table

_CUSTOMER_MODEL_SCHEMA = (
    "customer_id bigint, model_path string, features_used array<string>, trees binary,"
    " status string, n_rows bigint, n_train bigint, test_predictions array<double>, mse double,"
    " train_mse double, trained_at timestamp_ntz"
)
_GLOBAL_MODEL_SCHEMA = f"tree_no bigint, nodes array<{NODE}>, model_path string, features_used array<string>"


class ModelStore:
    """Save and load the per-customer models and the global model of one model family."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.customers = Table(
            spark,
            f"{path}/customers",
            schema=_CUSTOMER_MODEL_SCHEMA,
            key=[CUSTOMER],
            options=LARGE_ROW_OPTIONS,
            # Skipped and failed fits are written too, but never overwrite an existing model.
            live_if="model_path IS NOT NULL",
        )
        self.global_trees = Table(
            spark, f"{path}/global/trees", schema=_GLOBAL_MODEL_SCHEMA
        )
        self.global_metadata = Table(spark, f"{path}/global/metadata", "json")

    def save_customers(
        self,
        models: DataFrame,
        features: Sequence[str],
        label: str | None = None,
        *,
        replace_all: bool = False,
    ) -> Commit:
        """Upsert rows of `customer_id` and serialized `trees`, along with any training metrics.

        Other customers' models are preserved unless `replace_all` is set.
        """
        has_model = F.col("trees").isNotNull()
        model_path = F.concat(
            F.lit(f"{self.customers.path}#"), F.col(CUSTOMER).cast("string")
        )
        models_with_metadata = models.withColumns(
            {
                "model_path": F.when(has_model, model_path),
                "features_used": F.when(has_model, F.lit(list(features))),
            }
        )
        write = self.customers.replace if replace_all else self.customers.upsert
        return write(models_with_metadata, label)

    def save_global(
        self, trees: DataFrame, features: Sequence[str], label: str | None = None
    ) -> Commit:
        """Overwrite the global model with rows of `tree_no` and `nodes`."""
        trees_with_metadata = trees.withColumns(
            {
                "model_path": F.lit(self.global_trees.path),
                "features_used": F.lit(list(features)),
            }
        )
        return self.global_trees.replace(trees_with_metadata, label)

    def save_global_metadata(
        self, features: Sequence[str], mse: float | None, label: str
    ) -> None:
        """Save the path, holdout MSE and feature order of the global model committed as `label`."""
        model_commit = next(
            commit for commit in self.global_trees.commits() if commit.label == label
        )
        metadata = self.spark.range(1, numPartitions=1).select(
            F.lit(model_commit.path).alias("model_path"),
            F.lit(GLOBAL_MODEL).alias("type"),
            F.struct(F.lit(mse).cast("double").alias("mse")).alias("metric"),
            F.lit(list(features)).alias("features_used"),
        )
        self.global_metadata.replace(metadata, label)

    def load_all(self) -> DataFrame:
        """Load all stored models, with one row per tree."""
        customer_trees = _explode_customer_trees(self.customers.read_or_empty())
        return customer_trees.unionByName(
            _select_global_trees(self.global_trees.read_or_empty())
        )

    def load(self, model_name: str) -> DataFrame:
        """Load the trees of `global_model` or `customer_<id>_model`, or raise `FileNotFoundError`."""
        if customer_match := re.fullmatch(r"customer_(-?\d+)_model", model_name):
            models = self.customers.read_or_empty().filter(
                F.col(CUSTOMER) == int(customer_match[1])
            )
            trees = _explode_customer_trees(models)
        else:
            trees = _select_global_trees(self.global_trees.read_or_empty())
        if trees.filter(F.col("model_name") == model_name).isEmpty():
            raise FileNotFoundError(f"No model named {model_name} in {self.path}")
        return trees


def _explode_customer_trees(models: DataFrame) -> DataFrame:
    return models.select(
        customer_model_name(F.col(CUSTOMER)).alias("model_name"),
        "model_path",
        "features_used",
        F.posexplode(unpack_model_column("trees")).alias("tree_no", "nodes"),
    ).withColumn("tree_no", F.col("tree_no").cast("bigint"))


def _select_global_trees(trees: DataFrame) -> DataFrame:
    model_name = F.lit(GLOBAL_MODEL).alias("model_name")
    return trees.select(model_name, "model_path", "features_used", "tree_no", "nodes")
