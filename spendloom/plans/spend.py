"""Jobs that validate invoice lines and aggregate them into monthly spend per customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators import invoices
from spendloom.operators.columns import (
    cast_decimals_to_double,
    require_columns,
    require_non_empty,
)
from spendloom.operators.series import merge_load, fill_gaps, compute_spend_profile
from spendloom.schemas import CUSTOMER, MONTH, TARGET
from spendloom.session import run_concurrently
from spendloom.sources.arrivals import FileArrivalTracker
from spendloom.sources.inputs import load
from spendloom.sources.workspace import Workspace

__all__ = [
    "clean_invoice_lines",
    "customer_spend_profile",
    "fill_month_gaps",
    "invoice_quality_gate",
    "monthly_spend",
    "monthly_spend_merge",
]

# Lines loaded before this date form the initial load of a new workspace's running series.
NEW_LOAD_FROM = "2025-11-16"


def load_series(spark: SparkSession, data_dir: str, key: str = CUSTOMER) -> DataFrame:
    """Load all invoice lines and aggregate them into a monthly series with exact decimal totals."""
    return invoices.monthly_series(load(spark, data_dir, "invoice_lines"), key)


def update_series(workspace: Workspace, data_dir: str, new_from: str) -> None:
    """Incrementally merge newly arrived invoice line files into the running series.

    Each merge reads only the new files and writes only the affected months. The first update
    initializes the series from the lines loaded before `new_from`, then merges the rest.
    """
    table = workspace.running_series
    tracker = FileArrivalTracker(workspace, "running_series", data_dir, "invoice_lines")
    initial_label = f"{tracker.loads.commits()[0].label}-start"
    if table.exists() and not table.has(initial_label):
        raise ValueError(
            f"{table.path} has no record of its source files; use a new workspace"
        )
    for commit in table.lacks(tracker.loads):
        lines = tracker.rows(commit.label)
        if commit.number == 1:
            require_columns(lines, ["loaded_on"])
            is_new = F.col("loaded_on") >= date.fromisoformat(new_from)
            table.replace(invoices.monthly_series(lines.filter(~is_new)), initial_label)
            lines = lines.filter(is_new)
        existing_df = table.read().select(CUSTOMER, MONTH, TARGET)
        table.upsert(
            merge_load(existing_df, invoices.monthly_series(lines)), commit.label
        )


def clean_invoice_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store lines with parsed dates and totals, and quarantine those missing a customer or date."""
    lines = load(spark, data_dir, "invoice_lines")
    workspace = Workspace(spark, out_dir)
    valid_df = invoices.clean_lines(lines)
    rejected_df = invoices.dropped_lines(lines)
    table = workspace.table("invoice_lines")
    run_concurrently(
        spark,
        lambda: table.replace(valid_df),
        lambda: workspace.rejects("invoice_lines").replace(rejected_df),
    )
    return table.read()


def invoice_quality_gate(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the faulty lines in each day's load. With `strict`, any unreadable date is an error."""
    lines = require_non_empty(load(spark, data_dir, "invoice_lines"), "invoice_lines")
    if strict:
        invoices.require_valid_dates(lines)
    return invoices.load_quality(lines)


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend for every month in which they made a purchase."""
    return cast_decimals_to_double(load_series(spark, data_dir))


def monthly_spend_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_from: str = NEW_LOAD_FROM,
) -> DataFrame:
    """Merge new lines into the stored series, and return it with the latest load's merge actions.

    In a new workspace, the lines loaded before `new_from` form the initial load.
    """
    workspace = Workspace(spark, out_dir)
    update_series(workspace, data_dir, new_from)

    table = workspace.running_series
    is_unchanged = F.col("load") != table.newest().label
    merge_action = F.when(is_unchanged, "kept").when(
        F.col("old_target").isNull(), "inserted"
    )
    merged_df = table.read(label_column="load").select(
        CUSTOMER,
        MONTH,
        F.when(is_unchanged, F.col(TARGET))
        .otherwise(F.col("old_target"))
        .alias("old_target"),
        TARGET,
        merge_action.otherwise("updated").alias("merge_action"),
    )
    return cast_decimals_to_double(merged_df)


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean, maximum and minimum monthly spend, and month count."""
    return compute_spend_profile(load_series(spark, data_dir))


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly spend, zero-filling months without purchases."""
    return cast_decimals_to_double(fill_gaps(load_series(spark, data_dir)))
