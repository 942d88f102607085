"""Read and write the prediction log.

Records have `logged_at`, `customer_id`, `features` (a map from names to doubles), `prediction`
(finite or null) and `model_used`. Records written by scoring also have a `request_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

from spendloom.functions import json_values
from spendloom.functions.dates import month_start
from spendloom.functions.numbers import finite_or_null
from spendloom.session import get_parallelism
from spendloom.sources.store import FORMAT_OPTIONS, Commit, Table

_JSON_RECORD_SCHEMA = (
    "timestamp timestamp_ntz, customer_id bigint, features map<string,double>, prediction double,"
    " model_used string, request_id bigint"
)


def parse_log(raw_df: DataFrame) -> DataFrame:
    """Parse `features` if it is a JSON string, and replace invalid numbers with null."""
    if isinstance(raw_df.schema["features"].dataType, StringType):
        raw_df = raw_df.withColumn(
            "features", json_values.parse_numeric_members(F.col("features"))
        )
    return raw_df.withColumn("prediction", finite_or_null(F.col("prediction")))


class PredictionLog:
    """An append-only JSON log, partitioned by day or month within each commit."""

    def __init__(self, spark: SparkSession, path: str, *, daily: bool = False):
        self._daily = daily
        self.table = Table(
            spark,
            path,
            "json",
            schema=f"{_JSON_RECORD_SCHEMA}, log_date date",
            partition_by=["log_date"],
        )

    def append(self, records_df: DataFrame, label: str | None = None) -> Commit:
        """Append records to the log. Repeating an append with the same label is a no-op."""
        logged_at = F.col("logged_at")
        output_df = records_df.select(
            logged_at.alias("timestamp"),
            "customer_id",
            F.map_filter("features", lambda _, value: value.isNotNull()).alias(
                "features"
            ),
            "prediction",
            "model_used",
            *({"request_id"} & set(records_df.columns)),
            (logged_at.cast("date") if self._daily else month_start(logged_at)).alias(
                "log_date"
            ),
        )
        # Rebalance so that small partitions get one file and skewed ones are split across tasks.
        return self.table.append(
            output_df.hint("rebalance", get_parallelism(self.table.spark), "log_date"),
            label,
        )

    def read(self) -> DataFrame:
        """Read all records with their `log_date` partition. A missing log reads as empty."""
        return self.table.read_or_empty().withColumnRenamed("timestamp", "logged_at")

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Read the log as a stream that picks up new commits."""
        reader = reader.schema(_JSON_RECORD_SCHEMA).options(**FORMAT_OPTIONS["json"])
        records_df = reader.json(
            f"{self.table.path}/commit=*", recursiveFileLookup=True
        )
        return records_df.withColumnRenamed("timestamp", "logged_at")
