"""Parsers for the JSON artifacts written by training and scoring.

The input has one row per file: `file_path`, `modified_at` and `content`. Each parser returns one
row per candidate file with a `reason` column, which is null unless the file is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions import json_values
from spendloom.functions.dates import parse_iso_time
from spendloom.functions.numbers import parse_id
from spendloom.operators.columns import with_column_no_pushdown

MODEL_ROOT = "local/customer/"
EXPERIMENT_ROOT = "experiment/customers/"
PREDICTION_ROOT = "predictions/"

_NOT_AN_OBJECT = "not a JSON object"


def _with_json_fields(files: DataFrame) -> DataFrame:
    return with_column_no_pushdown(
        files, "members", json_values.parse_object(F.col("content"))
    )


def _get_json_field(name: str) -> Column:
    return F.col("members")[name]


def _filter_subfolder_files(files: DataFrame, root: str) -> DataFrame:
    """Filter to files in subfolders of `root`, adding the subfolder name as `folder`."""
    folder = F.regexp_extract("file_path", rf"\A{root}([^/]+)/", 1)
    files_under_root = files.filter(F.col("file_path").startswith(root))
    return files_under_root.withColumn("folder", folder).filter(F.col("folder") != "")


def _path_in_folder(root: str, file_name: str) -> Column:
    return F.concat(F.lit(root), "folder", F.lit(f"/{file_name}"))


def parse_model_metadata(files: DataFrame) -> DataFrame:
    """Parse each model folder's metadata. The customer ID comes from the folder name, not the JSON."""
    is_metadata = F.col("file_path") == _path_in_folder(MODEL_ROOT, "metadata.json")
    customer_id = parse_id(F.col("folder"))
    reason = F.when(customer_id.isNull(), "folder name is not a customer id").when(
        F.col("members").isNull(), _NOT_AN_OBJECT
    )
    return _with_json_fields(
        _filter_subfolder_files(files, MODEL_ROOT).filter(is_metadata)
    ).select(
        "folder",
        "file_path",
        "modified_at",
        customer_id.alias("customer_id"),
        json_values.as_string(_get_json_field("model_path")).alias("model_path"),
        json_values.as_string_array(_get_json_field("features_used")).alias(
            "features_used"
        ),
        reason.alias("reason"),
    )


def find_folders_without_metadata(files: DataFrame) -> DataFrame:
    """Return the non-empty model folders that have no metadata file, with a rejection `reason`."""
    is_metadata = F.col("file_path") == _path_in_folder(MODEL_ROOT, "metadata.json")
    return (
        _filter_subfolder_files(files, MODEL_ROOT)
        .groupBy("folder")
        .agg(F.bool_or(is_metadata).alias("described"))
        .filter(~F.col("described"))
        .select("folder", F.lit("no metadata.json").alias("reason"))
    )


def parse_experiment_metrics(files: DataFrame) -> DataFrame:
    """Return the model path, MSE and training timestamp for each experiment folder."""
    is_metrics = F.col("file_path") == _path_in_folder(EXPERIMENT_ROOT, "metrics.json")
    return _with_json_fields(
        _filter_subfolder_files(files, EXPERIMENT_ROOT).filter(is_metrics)
    ).select(
        "file_path",
        "folder",
        parse_id(F.col("folder")).alias("customer_id"),
        _path_in_folder(EXPERIMENT_ROOT, "model.txt").alias("model_path"),
        json_values.as_number(_get_json_field("mse")).alias("mse"),
        parse_iso_time(json_values.as_string(_get_json_field("trained_at"))).alias(
            "trained_at"
        ),
        F.when(F.col("members").isNull(), _NOT_AN_OBJECT).alias("reason"),
    )


def parse_prediction_records(files: DataFrame) -> DataFrame:
    """Parse the log record in each prediction file. A valid timestamp and model name are required."""
    path = F.col("file_path")
    prediction_files = files.filter(
        path.startswith(PREDICTION_ROOT) & path.endswith(".json")
    )
    records = _with_json_fields(prediction_files).select(
        "file_path",
        "members",
        parse_iso_time(json_values.as_string(_get_json_field("timestamp"))).alias(
            "logged_at"
        ),
        json_values.as_integer(_get_json_field("customer_id")).alias("customer_id"),
        json_values.as_number(_get_json_field("prediction")).alias("prediction"),
        json_values.as_string(_get_json_field("model_used")).alias("model_used"),
        json_values.numeric_members(
            json_values.as_object(_get_json_field("features"))
        ).alias("features"),
    )
    reason = (
        F.when(F.col("members").isNull(), _NOT_AN_OBJECT)
        .when(F.col("logged_at").isNull(), "no readable timestamp")
        .when(F.col("model_used").isNull(), "no model name")
    )
    return records.withColumn("reason", reason).drop("members")
