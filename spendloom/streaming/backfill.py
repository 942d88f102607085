"""Replay an input into a stream one period at a time, for jobs whose result depends on timing."""

from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql.streaming import StreamingQuery

from spendloom import folders
from spendloom.sources.arrivals import FileArrivalTracker
from spendloom.sources.workspace import Workspace
from spendloom.streaming.runner import UNLIMITED_FILE_AGE

# Trigger interval for backfill queries, so each period is processed as soon as it is released.
IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"


class Backfill:
    """Stages input rows, unchanged, until their period is released into `stream`.

    Each input file is copied once. Staged rows persist across restarts until they are released.
    """

    def __init__(self, workspace: Workspace, data_dir: str, name: str, period: Column):
        self._spark = workspace.spark
        self._inbox = f"{workspace.root}/inbox/{name}"
        tracker = FileArrivalTracker(workspace, f"backfill/{name}", data_dir, name)
        staging_table = workspace.table(f"held/{name}", partition_by=["period"])
        for load in staging_table.lacks(tracker.loads):
            staging_table.append(
                tracker.rows(load.label).withColumn("period", period), load.label
            )

        self._waiting = defaultdict(list)
        for load in staging_table.commits():
            for dir_name in folders.list_names(self._spark, load.path):
                if dir_name.startswith("period="):
                    self._waiting[dir_name.partition("=")[2]].append(load)
        self.periods = sorted(self._waiting)
        reader = self._spark.readStream.schema(tracker.schema)
        self.stream = reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
            f"{self._inbox}/period-*"
        )

    def release(self, period: str, query: StreamingQuery) -> None:
        """Release a period to a running query, one batch per load, and block until processed."""
        for load in self._waiting.pop(period, ()):
            self.catch_up(query)
            target_path = f"{self._inbox}/period-{period}-{load.label}"
            folders.reveal(self._spark, f"{load.path}/period={period}", target_path)
        self.catch_up(query)

    @staticmethod
    def catch_up(query: StreamingQuery) -> None:
        """Block until a running query has processed all released data, including earlier runs'."""
        # The first call may return based on a file listing that started before the last release.
        query.processAllAvailable()
        query.processAllAvailable()
