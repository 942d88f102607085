"""SparkSession defaults and helpers for shared storage, checkpointing and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendloom import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Jobs also run in other sessions."""
    builder = SparkSession.builder.appName("spendloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if necessary."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="spendloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_folder(spark: SparkSession) -> str:
    """Return a new unique path on shared storage."""
    return f"{get_shared_folder(spark)}/spendloom-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new temporary path on shared storage.

    It is removed when the enclosing `scratch_scope` exits, or otherwise when the application ends.
    """
    temp_dir = folders.TemporaryDirectory(spark, get_shared_folder(spark))
    if scope := _scratch_scope.get():
        scope.callback(temp_dir.remove)
    return f"{temp_dir.path}/scratch"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created inside the `with` block."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss.

    Use this for aggregates or when partitioning must be preserved. Otherwise use `materialize`.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet on shared storage and read it back.

    Downstream steps benefit from column pruning, and joins are planned with accurate size stats.
    """
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for CPU-bound stages: configured shuffle partitions, at least one per core.

    Adaptive query execution sizes partitions by bytes, so it would coalesce small but expensive
    rows, such as customer histories for model fitting, into very few tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return num_cores
    return max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive parsing, unless it has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores / 2 else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
