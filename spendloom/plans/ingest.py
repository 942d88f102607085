"""Jobs that ingest delivered invoice files and maintain versioned snapshots of the data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import utc_now, format_version_timestamp
from spendloom.operators import invoices
from spendloom.operators.columns import (
    cast_decimals_to_double,
    require_columns,
    require_non_empty,
)
from spendloom.operators.series import diff_series
from spendloom.schemas import CUSTOMER, MONTH
from spendloom.session import run_concurrently, materialize, ensure_parallelism
from spendloom.sources import invoice_csv
from spendloom.sources.inputs import load
from spendloom.sources.store import Commit
from spendloom.sources.workspace import Workspace

__all__ = [
    "ingest_invoice_files",
    "invoice_column_types",
    "invoice_csv_scan",
    "preprocess_latest_snapshot",
    "snapshot_spend_changes",
    "snapshot_versions",
]

INGEST = "ingest"
PREPROCESS = "preprocess"
SNAPSHOT = "snapshot"
_FILE_KEY = ["file_path", "delivered_at"]


def _is_accepted() -> Column:
    return F.col("status") == invoice_csv.ACCEPTED


def _delivered_at(*times: datetime) -> Column:
    # Cast from strings so that the session time zone does not affect the comparison.
    return F.col("delivered_at").isin(
        [F.lit(str(time)).cast("timestamp_ntz") for time in times]
    )


def ingest(workspace: Workspace, files: DataFrame, label: str | None = None) -> None:
    """Validate new files, store the accepted ones and record each file's validation status."""
    deliveries = workspace.deliveries
    is_initial_load = not deliveries.exists()
    if not is_initial_load:
        # Anti-join on the file key only, to avoid shuffling the content of already ingested files.
        new_keys = files.select(*_FILE_KEY).join(
            deliveries.read(), _FILE_KEY, "left_anti"
        )
        files = files.join(materialize(new_keys), _FILE_KEY, "left_semi")
    if is_initial_load or label or not files.isEmpty():
        inspected = invoice_csv.inspect_files(files).withColumns(
            {
                "content": F.when(_is_accepted(), F.col("content")),
                "version": format_version_timestamp(F.col("delivered_at")),
            }
        )
        deliveries.append(inspected, label)

    # This also recovers from a run that stopped after storing files but before the manifest write.
    for commit in workspace.manifest.lacks(deliveries):
        _record_files_in_manifest(workspace, commit)


def _record_files_in_manifest(workspace: Workspace, commit: Commit) -> None:
    files = invoice_csv.get_first_row_per_file(
        workspace.deliveries.read_commit(commit.label)
    )
    rejected = files.filter(~_is_accepted()).select(
        "file_path", "version", "status", "reason"
    )
    workspace.rejects("invoice_files").append(rejected, commit.label)
    stored_path = F.concat(
        F.lit(f"{commit.path}/version="), "version", F.lit("#"), "file_path"
    )
    entries = files.filter(_is_accepted()).select(
        F.lit(INGEST).alias("stage"),
        "version",
        utc_now().alias("created_at"),
        "delivered_at",
        F.col("file_path").alias("source_path"),
        stored_path.alias("stored_path"),
        "row_count",
        "column_names",
    )
    workspace.manifest.append(entries, commit.label)


def _record_version_in_manifest(
    workspace: Workspace, stage: str, source_path: str, commit: Commit, df: DataFrame
) -> None:
    entry = df.agg(
        F.lit(stage).alias("stage"),
        F.lit(commit.label).alias("version"),
        utc_now().alias("created_at"),
        F.lit(source_path).alias("source_path"),
        F.lit(commit.path).alias("stored_path"),
        F.count("*").alias("row_count"),
        F.lit(df.columns).alias("column_names"),
    )
    workspace.manifest.append(entry, f"{stage}-{commit.label}")


def snapshot_lines(
    workspace: Workspace, lines: DataFrame, source_path: str, label: str
) -> Commit:
    """Validate invoice lines and store them as a raw snapshot under `label`."""
    require_non_empty(require_columns(lines, invoices.REQUIRED_COLUMNS), source_path)
    commit = workspace.raw_lines.replace(lines, label)
    _record_version_in_manifest(
        workspace, SNAPSHOT, source_path, commit, workspace.raw_lines.read(label)
    )
    return commit


def publish_series(
    workspace: Workspace, lines: DataFrame, source_path: str, label: str | None = None
) -> DataFrame:
    """Aggregate invoice lines into a monthly series and publish it as a new sorted CSV version."""
    series = invoices.monthly_series(lines).orderBy(CUSTOMER, MONTH)
    commit = workspace.series.replace(series, label)
    published = workspace.series.read(commit.label)
    _record_version_in_manifest(workspace, PREPROCESS, source_path, commit, published)
    return published


def get_latest_snapshot(workspace: Workspace) -> Row:
    """Return the `delivered_at`, `version` and `label` of the latest delivery.

    Raises `FileNotFoundError` if no invoice file has been accepted.
    """
    entries = workspace.manifest.read_or_empty().filter(F.col("stage") == INGEST)
    # The label includes the file count, so a late-arriving file produces a new label.
    label = F.concat_ws("-", "version", F.count("*")).alias("label")
    deliveries = entries.groupBy("delivered_at", "version").agg(label)
    if latest := deliveries.orderBy(F.desc("delivered_at")).first():
        return latest
    raise FileNotFoundError(f"No invoice file has been accepted in {workspace.root}")


def preprocess_latest(workspace: Workspace) -> DataFrame:
    """Publish the monthly series for the latest snapshot under that snapshot's label."""
    latest = get_latest_snapshot(workspace)
    label = latest.label
    in_snapshot = (F.col("version") == latest.version) & _delivered_at(
        latest.delivered_at
    )
    files = workspace.deliveries.read().filter(in_snapshot & _is_accepted())
    source_path = f"{workspace.deliveries.path}/*/version={latest.version}"
    rejected = invoice_csv.unusable_files(files)
    series, _ = run_concurrently(
        workspace.spark,
        lambda: publish_series(
            workspace, invoice_csv.parse_invoice_records(files), source_path, label
        ),
        lambda: workspace.rejects("refused_files").replace(rejected, label),
    )
    return series.withColumn("version", F.lit(latest.version))


def ingest_into_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Workspace:
    """Ingest the files delivered to `data_dir` into the workspace at `out_dir` and return it."""
    files = ensure_parallelism(load(spark, data_dir, "invoice_files"))
    workspace = Workspace(spark, out_dir)
    ingest(workspace, files)
    return workspace


def _load_inspected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_csv.inspect_files(
        ensure_parallelism(load(spark, data_dir, "invoice_files"))
    )


def _get_last_two_delivery_times(files: DataFrame) -> list[datetime]:
    times = files.select("delivered_at").distinct().orderBy(F.desc("delivered_at"))
    return [row.delivered_at for row in times.take(2)]


def ingest_invoice_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate delivered CSV files, store accepted ones by version and return each file's status.

    Accepted files get a manifest entry, and rejected files are recorded with a reason. A rerun
    skips files that were already ingested.
    """
    files = invoice_csv.get_first_row_per_file(
        ingest_into_workspace(spark, data_dir, out_dir).deliveries.read()
    )
    return files.select("file_path", "version", "status", "row_count", "column_names")


def preprocess_latest_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new files, then publish spend per customer and month for the latest delivery."""
    return cast_decimals_to_double(
        preprocess_latest(ingest_into_workspace(spark, data_dir, out_dir))
    )


def snapshot_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List stored deliveries with their file counts, row counts and columns; flag the latest."""
    workspace = ingest_into_workspace(spark, data_dir, out_dir)
    entries = workspace.manifest.read().filter(F.col("stage") == INGEST)
    column_names = F.array_distinct(F.flatten(F.collect_set("column_names")))
    summary = entries.groupBy("delivered_at", "version").agg(
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.sort_array(column_names).alias("column_names"),
    )
    versions = workspace.table("manifest_versions", key=["delivered_at"])
    if not versions.exists():
        versions.upsert(summary)
    elif not (changed_rows := summary.subtract(versions.read())).isEmpty():
        versions.upsert(changed_rows)
    latest = versions.read().select(F.max("delivered_at")).scalar()
    return versions.read().withColumn("is_latest", F.col("delivered_at") == latest)


def snapshot_spend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-months that differ between the two latest deliveries.

    Models trained on these months are stale.
    """
    files = ensure_parallelism(load(spark, data_dir, "invoice_files"))
    accepted = invoice_csv.inspect_files(files).filter(_is_accepted())
    # Only scan older deliveries if one of the latest two has no accepted files.
    times = _get_last_two_delivery_times(
        accepted.filter(_delivered_at(*_get_last_two_delivery_times(files)))
    )
    if len(times) < 2:
        times = _get_last_two_delivery_times(accepted)
    lines = invoice_csv.parse_invoice_records(
        accepted.filter(_delivered_at(*times)), "delivered_at"
    )
    series_by_delivery = materialize(
        invoices.monthly_series(lines, "delivered_at", CUSTOMER)
    )
    current = series_by_delivery.filter(_delivered_at(*times[:1])).drop("delivered_at")
    previous = series_by_delivery.filter(_delivered_at(*times[1:])).drop("delivered_at")
    return cast_decimals_to_double(diff_series(previous, current))


def invoice_csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all delivered CSV files into one typed table and record unusable files as rejects."""
    files = _load_inspected_files(spark, data_dir)
    Workspace(spark, out_dir).rejects("unusable_files").replace(
        invoice_csv.unusable_files(files)
    )
    return invoice_csv.parse_invoice_records(files)


def invoice_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted file to help detect schema drift."""
    return invoice_csv.infer_column_types(_load_inspected_files(spark, data_dir))
