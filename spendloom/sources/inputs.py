"""Load input tables from a data directory.

A table `NAME` resolves to `NAME.parquet` first, then to its raw format: a `NAME/` folder of source
files, or `NAME.csv` for manually exported or edited tables. The data directory may also be a
workspace, in which case its trained forests and prediction log are available as inputs too.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom import folders
from spendloom.functions.numbers import parse_money
from spendloom.operators.columns import require_no_violations, kept, require_columns
from spendloom.schemas import INPUT_SCHEMAS
from spendloom.session import materialize
from spendloom.sources import artifacts, csv_blocks, workbooks
from spendloom.sources.invoice_csv import (
    INVOICE_HEADERS,
    REQUIRED_HEADERS,
    cast_invoice_fields,
)
from spendloom.sources.model_store import ModelStore
from spendloom.sources.prediction_log import PredictionLog
from spendloom.sources.store import FORMAT_OPTIONS, empty_dataframe
from spendloom.sources.workbooks import LEDGER_HEADERS
from spendloom.sources.workspace import FORESTS_FOLDER, PREDICTIONS_FOLDER

Reader = Callable[[SparkSession, str], DataFrame]

# Delivered files above this size are read line by line and split into parts.
LARGE_FILE_BYTES = 4 * 1024 * 1024
# Limits the number of file paths inlined in a query plan.
MAX_NAMED_FILES = 10_000


def _build_multiline_file_filter(spark: SparkSession, path: str) -> Column | None:
    """Build a filter matching CSV files with quoted line breaks, or return None if there are none.

    If more than `MAX_NAMED_FILES` qualify, the filter matches every file. Raises an error listing
    the affected files if quoting is malformed.
    """
    lines = csv_blocks.read_lines(spark, path)
    unterminated = lines.filter(
        csv_blocks.quote_state_after(F.col("text")) != csv_blocks.BETWEEN_RECORDS
    )
    file_paths = [
        row.file
        for row in unterminated.select("file").distinct().take(MAX_NAMED_FILES + 1)
    ]
    if not file_paths:
        return None
    is_within_limit = len(file_paths) <= MAX_NAMED_FILES
    file_filter = (
        F.col("_metadata.file_path").isin(file_paths)
        if is_within_limit
        else F.lit(True)
    )
    quoted_lines = lines.filter(file_filter & F.col("text").contains('"'))
    quote_states = csv_blocks.compute_quote_states(
        csv_blocks.group_into_blocks(quoted_lines)
    )
    require_no_violations(
        quote_states.filter(~F.col("is_sound")).select("file"), "Broken quoting in"
    )
    return file_filter


def read_csv(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str],
    required_headers: Sequence[str],
) -> DataFrame:
    """Read CSV files with a common header as string columns, renamed by `column_mapping`.

    Raises if any of `required_headers` is missing; other missing headers become null columns. Also
    raises on malformed quoting, because an unclosed quote would consume the following records.
    """
    reader = spark.read.options(**FORMAT_OPTIONS["csv"], enforceSchema=False)
    is_multiline = _build_multiline_file_filter(spark, path)
    df = reader.csv(path, multiLine=False)
    if is_multiline is not None:
        # Only multiline files need to be read whole by a single task. The rest stay splittable.
        multiline_df = (
            reader.csv(path, multiLine=True)
            .select("*", "_metadata")
            .filter(is_multiline)
        )
        df = multiline_df.union(df.select("*", "_metadata").filter(~is_multiline))
    require_columns(df, required_headers)
    null_string = F.lit(None).cast("string")
    columns = {
        new: df[old] if old in df.columns else null_string
        for old, new in column_mapping.items()
    }
    return df.select(
        *(column.alias(name) for name, column in columns.items()), "_metadata"
    )


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines from CSV exports of any size. `loaded_on` is the file's modification date."""
    lines = cast_invoice_fields(
        read_csv(spark, path, INVOICE_HEADERS, REQUIRED_HEADERS)
    )
    return lines.withColumn(
        "loaded_on", F.col("_metadata.file_modification_time").cast("date")
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read expenses from CSV files that use the ledger sheet's headers."""
    expenses = read_csv(spark, path, LEDGER_HEADERS, list(LEDGER_HEADERS))
    return expenses.withColumns(
        {name: parse_money(F.col(name)) for name in ("my_net_cost", "original_cost")}
    )


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read segment rules from CSV, including the optional `mode` column. Drops incomplete rows."""
    required = ["segment_name", "field_name", "keyword"]
    column_names = [
        *required,
        *{"mode"}.intersection(spark.read.csv(path, header=True).columns),
    ]
    return read_csv(
        spark, path, {name: name for name in column_names}, required
    ).dropna(subset=required)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan `path` recursively with the `binaryFile` source, which skips zero-byte files."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _decode_uri(uri: str) -> Column:
    """Normalize a file URI to match the `path` column returned by `scan_files`."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), ":///", ":/"
    )


def _find_zero_byte_files(scan_df: DataFrame) -> DataFrame:
    """Return `path` and empty `content` for the zero-byte files that a scan lists but skips."""
    listed_files = folders.get_input_files(scan_df).select(
        _decode_uri("value").alias("path")
    )
    return listed_files.join(scan_df, "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )


def _with_file_metadata(scan_df: DataFrame, folder: str) -> DataFrame:
    prefix_length = len(folders.qualify_path(scan_df.sparkSession, folder))
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return scan_df.select(
        F.substr("path", F.lit(prefix_length + 2)).alias("file_path"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
        *scan_df.drop("path", "modificationTime", "length").columns,
    )


def _cast_content_to_string(files: DataFrame) -> DataFrame:
    return files.withColumn("content", F.col("content").cast("string"))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file under `folder`: relative `file_path`, UTC `modified_at` and `content`.

    `modified_at` is null for zero-byte files.
    """
    scan_df = scan_files(spark, folder)
    return _with_file_metadata(
        scan_df.unionByName(_find_zero_byte_files(scan_df), allowMissingColumns=True),
        folder,
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files like `read_files`, decoding `content` as UTF-8."""
    return _cast_content_to_string(read_files(spark, folder))


def _split_large_files(large_files: DataFrame, folder: str) -> DataFrame:
    lines = csv_blocks.read_lines(large_files.sparkSession, folder)
    lines = lines.filter(F.col("_metadata.file_size") > LARGE_FILE_BYTES)
    parts = csv_blocks.split_into_parts(
        materialize(csv_blocks.group_into_blocks(lines))
    )
    # Reading by line strips a three-byte BOM and may append a trailing newline. The size
    # difference shows which of these happened, so the original content can be restored.
    content = F.col("content")
    size_diff = F.col("length") - F.col("file_bytes")
    bom = F.when((F.col("part_no") == 0) & (size_diff >= 2), "\ufeff").otherwise("")
    has_extra_newline = F.col("is_last") & size_diff.isin(-1, 2)
    restored = F.concat(
        bom, F.left(content, F.length(content) - has_extra_newline.cast("int"))
    ).alias("content")
    return (
        parts.withColumn("path", _decode_uri("file"))
        .join(large_files.drop("content"), "path")
        .select("path", "modificationTime", restored, "part_no", "header")
    )


def _get_delivery_times(
    scan_df: DataFrame, empty_files: DataFrame, folder: str
) -> DataFrame:
    spark = scan_df.sparkSession
    all_files = scan_df.drop("content").unionByName(
        empty_files.drop("content"), allowMissingColumns=True
    )
    delivery = F.substring_index("file_path", "/", 1).alias("delivery")
    min_mtimes = (
        _with_file_metadata(all_files, folder)
        .groupBy(delivery)
        .agg(F.min("modified_at").alias("oldest"))
    )
    min_mtimes = materialize(min_mtimes)
    undated = [
        row.delivery for row in min_mtimes.filter(F.col("oldest").isNull()).collect()
    ]
    mtimes_ms = [
        folders.get_modification_time_ms(spark, f"{folder}/{name}") for name in undated
    ]
    mtime_lookup = F.map_from_arrays(
        F.lit(undated).cast("array<string>"), F.lit(mtimes_ms).cast("array<long>")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    fallback_time = F.timestamp_add(
        "millisecond", mtime_lookup[F.col("delivery")], epoch
    )
    return min_mtimes.select(
        "delivery", F.coalesce("oldest", fallback_time).alias("delivered_at")
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read delivered files, treating each top-level entry of `folder` as one delivery.

    `delivered_at` is the modification time of the delivery's oldest non-empty file. Files larger
    than `LARGE_FILE_BYTES` are split across multiple rows, as described in `invoice_csv`.
    """
    scan_df = scan_files(spark, folder)
    is_large = F.col("length") > LARGE_FILE_BYTES
    empty_files = _find_zero_byte_files(scan_df)
    dfs = [
        _cast_content_to_string(scan_df.filter(~is_large)),
        _cast_content_to_string(empty_files),
    ]
    if not scan_df.filter(is_large).isEmpty():
        dfs.append(materialize(_split_large_files(scan_df.filter(is_large), folder)))
    files = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    files = _with_file_metadata(files, folder).withColumn(
        "delivery", F.substring_index("file_path", "/", 1)
    )
    timestamped_files = files.join(
        _get_delivery_times(scan_df, empty_files, folder), "delivery"
    )
    return timestamped_files.drop("delivery", "modified_at")


def _read_customer_models(spark: SparkSession, path: str) -> DataFrame:
    return ModelStore(spark, path).customers.read_or_empty()


def _read_global_model(spark: SparkSession, path: str) -> DataFrame:
    return ModelStore(spark, path).global_trees.read_or_empty()


def _read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    return PredictionLog(spark, path).read()


def _read_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    files = _cast_content_to_string(
        _with_file_metadata(scan_files(spark, folder), folder)
    )
    return kept(artifacts.parse_prediction_records(files))


def _read_workbook_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.to_expenses(workbooks.read_cells(read_files(spark, folder)))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Fallback paths and their readers for each input, tried in order after `NAME.parquet`.
_ALTERNATE_FORMAT_READERS = {
    "invoice_lines": {"invoice_lines.csv": read_invoice_csv},
    "invoice_files": {"invoice_files": read_deliveries},
    "expenses": {
        "expenses.csv": read_ledger_csv,
        "expense_workbooks": _read_workbook_ledger,
    },
    "expense_workbooks": {"expense_workbooks": read_files},
    "segment_rules": {"segment_rules.csv": read_rules_csv},
    "artifact_files": {"artifact_files": read_text_files},
    "customer_models": {FORESTS_FOLDER: _read_customer_models},
    "global_trees": {FORESTS_FOLDER: _read_global_model},
    "prediction_log": {
        PREDICTIONS_FOLDER: _read_prediction_log,
        "artifact_files": _read_prediction_files,
    },
}


def _readers_by_path(data_dir: str, name: str) -> dict[str, Reader]:
    readers = {
        f"{name}.parquet": _read_parquet,
        **_ALTERNATE_FORMAT_READERS.get(name, {}),
    }
    return {
        f"{data_dir}/{relative_path}": reader
        for relative_path, reader in readers.items()
    }


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input `name` exists in any supported format."""
    return any(folders.exists(spark, path) for path in _readers_by_path(data_dir, name))


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the first existing path for the input `name`, or raise `FileNotFoundError`."""
    candidates = _readers_by_path(data_dir, name)
    for path in candidates:
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(f"Input '{name}' not found at {' or '.join(candidates)}")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = resolve_input_path(spark, data_dir, name)
    return _readers_by_path(data_dir, name)[path](spark, path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name`. Raises `FileNotFoundError` if it is missing."""
    return _read(spark, data_dir, name).drop("_metadata")


def load_with_file_metadata(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a record-level table like `load`, keeping Spark's source file `_metadata` column."""
    return _read(spark, data_dir, name).withColumn("_metadata", F.col("_metadata"))


def load_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, or return an empty DataFrame if it is missing."""
    if has_input(spark, data_dir, name):
        return load(spark, data_dir, name)
    return empty_dataframe(spark, StructType.fromDDL(INPUT_SCHEMAS[name]))


def get_input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that is stable until one of the named inputs changes."""
    return folders.fingerprint(
        spark, *(resolve_input_path(spark, data_dir, name) for name in names)
    )
