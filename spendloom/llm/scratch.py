"""Intermediate tables on shared storage that survive executor loss and are scoped to an operator."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spendloom.folders import TemporaryDirectory
from spendloom.llm.batches import MEGABYTE
from spendloom.session import new_scratch_folder, get_shared_folder

# Values are hashes or large packed arrays, so dictionary encoding does not help, and sizes must be
# checked after every row to keep pages and row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def write_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. The default path lasts until the app exits."""
    return write_parts([df], path or new_scratch_folder(df.sparkSession))


def write_parts(dfs: Iterable[DataFrame], path: str) -> DataFrame:
    """Write one or more DataFrames to a new table, cleaning up shuffle files after each write."""
    for index, df in enumerate(dfs):
        with _shuffle_cleanup_enabled(df.sparkSession):
            df.write.options(**_PARQUET_OPTIONS).parquet(
                path, "append" if index else "error"
            )
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores an operator's intermediate tables and deletes them on exit."""

    def __init__(self):
        self._stored: list[tuple[DataFrame, TemporaryDirectory]] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and truncate its lineage."""
        temp_dir = TemporaryDirectory(
            df.sparkSession, get_shared_folder(df.sparkSession)
        )
        table = write_table(df, f"{temp_dir.path}/table")
        self._stored.append((table, temp_dir))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables early. They must not be read afterwards."""
        for table, temp_dir in self._stored:
            if table in tables:
                temp_dir.remove()
        self._stored = [entry for entry in self._stored if entry[0] not in tables]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._stored))
