"""Incremental, exactly-once file ingestion, independent of the event dates in each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.columns import require_no_violations
from spendloom.session import materialize
from spendloom.sources.inputs import (
    resolve_input_path,
    load_with_file_metadata,
    scan_files,
)
from spendloom.sources.workspace import Workspace

_FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


class FileArrivalTracker:
    """Track the incremental loads of an input for one consumer.

    On construction, new files are recorded as a commit to `loads` before their rows are read. The
    consumer publishes its result under that commit's label. After a restart,
    `table.lacks(arrivals.loads)` therefore returns only the pending loads, with the same files.
    """

    def __init__(
        self, workspace: Workspace, consumer: str, data_dir: str, input_name: str
    ):
        spark = workspace.spark
        self._rows = load_with_file_metadata(spark, data_dir, input_name)
        self.schema = self._rows.drop("_metadata").schema
        self.loads = workspace.table(f"arrivals/{consumer}", schema=_FILE_SCHEMA)
        seen_files = self.loads.read_or_empty()
        scan_df = scan_files(spark, resolve_input_path(spark, data_dir, input_name))
        files = scan_df.select(
            *(f"_metadata.{column}" for column in seen_files.columns)
        )
        if self.loads.exists():
            files = materialize(
                files.join(seen_files, ["file_path", "file_size"], "left_anti")
            )
            modified_files = files.join(seen_files, "file_path", "left_semi").select(
                "file_path"
            )
            require_no_violations(
                modified_files,
                "Files changed after they were taken; add new rows as new files",
            )
            if files.isEmpty():
                return
        self.loads.append(files)

    def rows(self, label: str) -> DataFrame:
        """Return the rows of one load. Files older than its oldest file are pruned from the scan."""
        files = self.loads.read_commit(label)
        min_mtime_micros = (
            files.agg(F.unix_micros(F.min("file_modification_time"))).first()[0] or 0
        )
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_mtime_micros)
        )
        join_condition = F.col("_metadata.file_path") == files["file_path"]
        return (
            self._rows.filter(is_recent)
            .join(files, join_condition, "left_semi")
            .drop("_metadata")
        )
