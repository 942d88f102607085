"""Directory layout for job outputs and the tables shared between pipeline stages."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.training_runs import merge_attempt_states
from spendloom.schemas import CUSTOMER, INPUT_SCHEMAS, MONEY_SUM, MONTH, SERIES_SCHEMA
from spendloom.session import run_concurrently, materialize, new_shared_folder
from spendloom.sources.model_store import ModelStore
from spendloom.sources.prediction_log import PredictionLog
from spendloom.sources.store import LARGE_ROW_OPTIONS, Table

FORESTS_FOLDER = "models/forests"
PREDICTIONS_FOLDER = "predictions"
# Spark and Parquet performance degrades sharply on wider tables.
COLUMNS_PER_GROUP = 2_000


class Workspace:
    """A catalog of the tables under `root`, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_shared_folder(spark)).rstrip("/")
        self._rejects: dict[str, Table] = {}

    def for_policy(self, policy: str) -> "Workspace":
        """Return a workspace that isolates the results of a policy that bypasses the registry."""
        return Workspace(self.spark, f"{self.root}/policies/{policy}")

    def table(self, name: str, file_format: str = "parquet", **table_kwargs) -> Table:
        """Return the table at `<root>/<name>`."""
        return Table(self.spark, f"{self.root}/{name}", file_format, **table_kwargs)

    def export(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the CSV report `reports/<name>`, preserving the row order of `df`."""
        self.table(f"reports/{name}", "csv", partition_by=partition_by).replace(
            df, label
        )

    def export_all(
        self, reports: Mapping[str, DataFrame], label: str | None = None
    ) -> None:
        """Overwrite multiple CSV reports concurrently."""
        export_tasks = (
            partial(self.export, name, df, label=label) for name, df in reports.items()
        )
        run_concurrently(self.spark, *export_tasks)

    def replace_wide(
        self,
        name: str,
        df: DataFrame,
        source_column: str,
        column_names: Mapping[str, str],
        build_column: Callable[[str], Column],
    ) -> DataFrame:
        """Write `df` in wide format, replacing `source_column` with one generated column per value.

        `column_names` maps each value to its column name. The first `COLUMNS_PER_GROUP` columns are
        written to the table `name`, which is returned. Further groups go to `name_2`, `name_3` and
        so on, in which case all tables share the join key `row_no`. The report `<name>_legend` maps
        each value to its column and table.
        """
        values, join_key = list(column_names), []
        if len(values) > COLUMNS_PER_GROUP:
            join_key = ["row_no"]
            df = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
        table_names = []
        for group_number, offset in enumerate(
            range(0, max(len(values), 1), COLUMNS_PER_GROUP), 1
        ):
            group = values[offset : offset + COLUMNS_PER_GROUP]
            table_name, base_columns = (
                (f"{name}_{group_number}", join_key)
                if offset
                else (name, df.drop(source_column).columns)
            )
            generated_columns = (
                build_column(value).alias(column_names[value]) for value in group
            )
            self.table(table_name).replace(df.select(*base_columns, *generated_columns))
            table_names += [table_name] * len(group)
        legend = {
            "value": values,
            "column_name": list(column_names.values()),
            "table_name": table_names,
        }
        legend_table = pa.table(legend, pa.schema(dict.fromkeys(legend, pa.string())))
        self.export(
            f"{name}_legend", self.spark.createDataFrame(legend_table).coalesce(1)
        )
        return self.table(name).read().drop(*join_key)

    def rejects(self, name: str) -> Table:
        """Return the table `rejects/<name>`, which stores rejected rows with their reasons."""
        return self._rejects.setdefault(name, self.table(f"rejects/{name}"))

    @cached_property
    def deliveries(self) -> Table:
        """Every file seen by ingestion, with its validation status and, if accepted, its content."""
        schema = (
            "file_path string, delivered_at timestamp_ntz, content string, reason string,"
            " row_count bigint, column_names array<string>, status string, part_no bigint,"
            " header string, records_before bigint, version string"
        )
        return self.table(
            "raw/files",
            schema=schema,
            partition_by=["version"],
            options=LARGE_ROW_OPTIONS,
        )

    @cached_property
    def raw_lines(self) -> Table:
        """Snapshots of the invoice lines used as input to each run."""
        return self.table("raw/lines")

    @cached_property
    def manifest(self) -> Table:
        """One entry for every stored file and every published version of the data."""
        schema = (
            "stage string, version string, created_at timestamp_ntz, delivered_at timestamp_ntz,"
            " source_path string, stored_path string, row_count bigint, column_names array<string>"
        )
        return self.table("manifest", schema=schema)

    @cached_property
    def series(self) -> Table:
        """The published versions of spend per customer and month."""
        splittable_options = {"multiLine": False}
        return self.table(
            "series/versions", "csv", schema=SERIES_SCHEMA, options=splittable_options
        )

    @cached_property
    def running_series(self) -> Table:
        """Incrementally updated spend per customer and month, with each row's previous value."""
        schema = f"{SERIES_SCHEMA}, old_target {MONEY_SUM}"
        return self.table("series/running", schema=schema, key=[CUSTOMER, MONTH])

    @cached_property
    def features(self) -> Table:
        """The feature table used for training."""
        return self.table("features", key=[CUSTOMER])

    @cached_property
    def forests(self) -> ModelStore:
        """The random forest models used for scoring."""
        return ModelStore(self.spark, f"{self.root}/{FORESTS_FOLDER}")

    @cached_property
    def boosters(self) -> ModelStore:
        """The boosted models trained by the experiment."""
        return ModelStore(self.spark, f"{self.root}/models/boosters")

    @cached_property
    def customer_codes(self) -> Table:
        """The customer ID encoding used by the global boosted model."""
        return self.table("models/boosters/global/customer_codes")

    @cached_property
    def booster_registry(self) -> Table:
        """The path, error and training time of each customer's boosted model."""
        return self.table("experiment/registry")

    def personal_models(self, kind: str, key: str) -> Table:
        """Return the table of `linear` models or pickled `estimators`, one per value of `key`."""
        return self.table(f"models/{kind}/{key}")

    @cached_property
    def feature_legend(self) -> Table:
        """The source column and level of each feature, for forests trained on a custom table."""
        schema = "name string, source_column string, level string"
        return self.table(f"{FORESTS_FOLDER}/features", schema=schema)

    @cached_property
    def registry(self) -> Table:
        """The model registry, with the status, path and MSE of each customer's model."""
        schema = (
            "customer_id bigint, model_path string, features_used array<string>, status string,"
            " mse double, training_status string, trained_at timestamp_ntz"
        )
        return self.table("registry", schema=schema, key=[CUSTOMER])

    @cached_property
    def training_records(self) -> Table:
        """Each customer's latest training attempt and latest successful attempt."""
        attempt_type = "struct<trained_at:timestamp_ntz,precedence:bigint,status:string,mse:double>"
        return self.table(
            "training_records",
            schema=f"customer_id bigint, last_attempt {attempt_type}, last_success {attempt_type}",
            key=[CUSTOMER],
            merge=merge_attempt_states,
        )

    @cached_property
    def forecasts(self) -> Table:
        """The batch forecasts, partitioned by forecast month."""
        schema = "customer_id bigint, model_used string, prediction double, forecast_month date"
        partition_columns = ["forecast_month"]
        return self.table(
            "forecasts",
            schema=schema,
            key=partition_columns,
            partition_by=partition_columns,
        )

    @cached_property
    def predictions(self) -> PredictionLog:
        """The prediction log that scoring appends to."""
        return PredictionLog(self.spark, f"{self.root}/{PREDICTIONS_FOLDER}")

    @cached_property
    def rejected_requests(self) -> Table:
        """Rejected scoring requests with their reasons, deduplicated by request ID."""
        return self.table("rejects/score_requests", key=["request_id"])

    @cached_property
    def baseline(self) -> Table:
        """The baseline column means for the next drift check."""
        return self.table("monitoring/baseline", schema=INPUT_SCHEMAS["drift_baseline"])
