"""Reconstruct snapshots of recurring runs by forward-filling change records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill_runs(
    changes: DataFrame, runs: DataFrame, key: str, run_col: str
) -> DataFrame:
    """Forward-fill each row of `changes` across later runs, until the next change for its key.

    `run_col` is a date column in both DataFrames. There is at most one run per calendar day, so
    the list of runs is small enough to number in a single partition and broadcast.
    """
    run_window = Window.orderBy(run_col)
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index_cols = {
        "_run_no": F.row_number().over(run_window),
        "_runs": F.count("*").over(full_window),
    }
    numbered_runs = F.broadcast(runs.select(run_col).distinct().withColumns(index_cols))
    next_change = F.lead("_run_no").over(Window.partitionBy(key).orderBy(run_col))
    return (
        changes.join(numbered_runs, run_col)
        .withColumn("_until", F.coalesce(next_change - 1, "_runs").cast("int"))
        .withColumn("_run_no", F.explode(F.sequence("_run_no", "_until")))
        .drop(run_col)
        .join(numbered_runs, "_run_no")
        .select(*changes.columns)
    )
