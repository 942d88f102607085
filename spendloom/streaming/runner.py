"""Read files as a stream and run a handler on each micro-batch, with effectively-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spendloom import folders
from spendloom.schemas import INPUT_SCHEMAS
from spendloom.session import SHUFFLE_PARTITIONS, scratch_scope, get_parallelism
from spendloom.sources.store import Table
from spendloom.sources.workspace import Workspace

# Approximate input size per task in each micro-batch when processing a backlog.
BATCH_BYTES_PER_TASK = 256 * 1024 * 1024

# By default, Spark ignores arriving files that are more than a week older than the latest file.
UNLIMITED_FILE_AGE = "36500d"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SETTINGS_LOCK = threading.Lock()

# Receives a micro-batch and its label. A replayed batch has the same label, so writes that use
# the label are idempotent.
BatchHandler = Callable[[DataFrame, str], object]


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in size-limited micro-batches."""
    batch_bytes = BATCH_BYTES_PER_TASK * get_parallelism(spark)
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` as a stream of its existing and newly arriving files."""
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"Input '{name}' not found at {path}")
    # The file source requires a directory or a glob, so a single file is passed as a glob.
    source_path = (
        path if folders.is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
    return (
        build_file_stream_reader(spark).schema(INPUT_SCHEMAS[name]).parquet(source_path)
    )


def make_upsert_handler(table: Table) -> BatchHandler:
    """Return a handler that upserts each micro-batch of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # Already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, label)

    return upsert_batch


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its micro-batch, so that repeated reads do not recompute it."""

    def cached_handler(batch_df: DataFrame, label: str) -> None:
        try:
            # The count also updates the state store when a replayed batch has nothing to write.
            batch_df.persist().count()
            handler(batch_df, label)
        finally:
            batch_df.unpersist()

    return cached_handler


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume the query `name` in update mode, so aggregations emit only changed rows.

    With an `interval` such as `1 minute`, the query runs until stopped. Otherwise it processes
    the available data and terminates.
    """
    spark = workspace.spark
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"{name}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workspace.root}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
    )
    # State grows with key cardinality, so keep it on disk. A query retains its startup settings.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        SHUFFLE_PARTITIONS: str(get_parallelism(spark)),
    }
    with _SETTINGS_LOCK, _temporary_conf_defaults(spark, settings):
        return writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
