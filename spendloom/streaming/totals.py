"""Streaming jobs that incrementally update monthly spend, the delivery report and segment totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators import invoices, ledger, segments
from spendloom.operators.columns import cast_decimals_to_double
from spendloom.plans.ingest import ingest
from spendloom.schemas import CUSTOMER, MONEY_SUM, MONTH, SERIES_SCHEMA
from spendloom.session import ensure_parallelism
from spendloom.sources.inputs import load
from spendloom.sources.invoice_csv import (
    ACCEPTED,
    EMPTY,
    UNREADABLE,
    get_first_row_per_file,
)
from spendloom.sources.store import Table
from spendloom.sources.workspace import Workspace
from spendloom.streaming.runner import (
    read_input_stream,
    start,
    make_upsert_handler,
    await_queries,
)

__all__ = ["stream_file_ingest", "stream_monthly_spend", "stream_segment_monthly"]


def live_series_table(workspace: Workspace) -> Table:
    """Return the table of spend and invoice line counts per customer and month."""
    schema = f"{SERIES_SCHEMA}, line_count bigint"
    return workspace.table("series/live", schema=schema, key=[CUSTOMER, MONTH])


def start_monthly_spend(
    workspace: Workspace, lines_df: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Start one query that upserts into `live_series_table` and one that quarantines rejected lines."""
    totals_table = live_series_table(workspace)
    rejects_table = workspace.rejects("streamed_lines")
    return [
        start(
            workspace,
            "spend",
            invoices.monthly_totals(lines_df),
            make_upsert_handler(totals_table),
            interval,
        ),
        start(
            workspace,
            "dropped_lines",
            invoices.dropped_lines(lines_df),
            rejects_table.append,
            interval,
        ),
    ]


def stream_monthly_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate monthly spend as invoice lines arrive. Late lines update their invoice month."""
    workspace = Workspace(spark, out_dir)
    lines_df = read_input_stream(spark, data_dir, "invoice_lines")
    await_queries(*start_monthly_spend(workspace, lines_df, interval))
    return cast_decimals_to_double(live_series_table(workspace).read_or_empty())


def delivery_report(workspace: Workspace) -> Table:
    """Return the table of file counts by status and accepted row counts per delivery."""
    schema = (
        "delivered_at timestamp_ntz, version string, accepted_files bigint, empty_files bigint,"
        " unreadable_files bigint, row_count bigint"
    )
    return workspace.table("delivery_report", schema=schema, key=["delivered_at"])


def start_file_ingest(
    workspace: Workspace, files_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start ingesting new files, recomputing the report for deliveries affected by each micro-batch."""
    report_table = delivery_report(workspace)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ingest(workspace, ensure_parallelism(batch_df), label)
        affected_versions_df = (
            workspace.deliveries.read_commit(label).select("version").distinct()
        )
        status_counts = (
            F.count_if(F.col("status") == status).alias(f"{status}_files")
            for status in (ACCEPTED, EMPTY, UNREADABLE)
        )
        report_df = (
            get_first_row_per_file(workspace.deliveries.read())
            .join(affected_versions_df, "version", "left_semi")
            .groupBy("delivered_at", "version")
            .agg(
                *status_counts,
                F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            )
        )
        report_table.upsert(report_df, label)

    return start(workspace, "file_ingest", files_df, process_batch, interval)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Validate and version each invoice file as it lands, and update the delivery report."""
    workspace = Workspace(spark, out_dir)
    files_df = read_input_stream(spark, data_dir, "invoice_files")
    await_queries(start_file_ingest(workspace, files_df, interval))
    return delivery_report(workspace).read_or_empty()


def live_segment_costs_table(workspace: Workspace) -> Table:
    """Return the table of net and original costs per segment and month."""
    schema = (
        "segment_name string, expense_month date,"
        f" net_cost {MONEY_SUM}, original_cost {MONEY_SUM}"
    )
    key_cols = [segments.SEGMENT, "expense_month"]
    return workspace.table("ledger/live_segments", schema=schema, key=key_cols)


def start_segment_monthly(
    workspace: Workspace,
    expenses_df: DataFrame,
    rules_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts into `live_segment_costs_table` using the current segment rules.

    Each micro-batch is tagged as a static DataFrame, which allows any number of rules, and then
    added to the stored totals. The commit label makes the upsert idempotent, so a replayed batch
    is not double-counted.
    """
    table = live_segment_costs_table(workspace)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        costs_df = segments.aggregate_monthly_costs(
            segments.explode_by_segment(batch_df, rules_df)
        )
        table.upsert(
            ledger.add_stored_totals(costs_df, table.read_or_empty(), table.key), label
        )

    cleaned_df = ledger.clean_ledger(expenses_df).drop("category", "expense_date")
    return start(workspace, "segments", cleaned_df, process_batch, interval)


def stream_segment_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate monthly costs per segment as expenses arrive."""
    workspace = Workspace(spark, out_dir)
    expenses_df = read_input_stream(spark, data_dir, "expenses")
    rules_df = load(spark, data_dir, "segment_rules")
    await_queries(start_segment_monthly(workspace, expenses_df, rules_df, interval))
    return cast_decimals_to_double(live_segment_costs_table(workspace).read_or_empty())
