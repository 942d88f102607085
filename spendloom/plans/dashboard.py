"""Jobs that read a directory of expense workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import month_label
from spendloom.operators import ledger, segments
from spendloom.operators.columns import cast_decimals_to_double
from spendloom.operators.segments import SEGMENT
from spendloom.plans.ledger import build_matrix_reports
from spendloom.plans.segments import (
    DETAIL_SEGMENTS,
    ESSENTIALS,
    MISCELLANEOUS,
    sort_by_net_cost,
    export_details,
)
from spendloom.session import (
    run_concurrently,
    checkpoint,
    materialize,
    ensure_parallelism,
)
from spendloom.sources import workbooks
from spendloom.sources.inputs import load
from spendloom.sources.workbooks import LEDGER_SHEET
from spendloom.sources.workspace import Workspace

__all__ = ["workbook_dashboard_refresh", "workbook_scan"]

WHOLE_LEDGER = "all"
DASHBOARD_SEGMENTS = (ESSENTIALS, MISCELLANEOUS, *DETAIL_SEGMENTS)


def read_workbooks(workspace: Workspace, files: DataFrame, sheet: str) -> DataFrame:
    """Return ledger entries from valid workbooks, and record invalid ones with a reject reason."""
    cells = materialize(workbooks.read_cells(ensure_parallelism(files), sheet))
    workspace.rejects("workbooks").replace(workbooks.get_invalid_workbooks(cells))
    return workbooks.parse_ledger_entries(cells)


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = LEDGER_SHEET,
) -> DataFrame:
    """Load the given sheet from every workbook into a single typed ledger."""
    files = load(spark, data_dir, "expense_workbooks")
    return read_workbooks(Workspace(spark, out_dir), files, sheet)


def workbook_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = LEDGER_SHEET,
    names: Sequence[str] = DASHBOARD_SEGMENTS,
) -> DataFrame:
    """Rebuild all expense dashboard tables and return the monthly costs for each view.

    There is one view for the full ledger and one for each segment in `names`.
    """
    workspace = Workspace(spark, out_dir)
    rules = segments.filter_rules(load(spark, data_dir, "segment_rules"), names)
    entries = read_workbooks(
        workspace, load(spark, data_dir, "expense_workbooks"), sheet
    )
    table = workspace.table("ledger/cleaned")
    table.replace(ledger.clean_ledger(entries))
    expenses = table.read()

    segment_rows = materialize(segments.explode_by_segment(expenses, rules))
    view_rows = segment_rows.unionByName(
        expenses.withColumn(SEGMENT, F.lit(WHOLE_LEDGER))
    )
    costs = segments.aggregate_monthly_costs(view_rows).select(
        F.col(SEGMENT).alias("view_name"),
        "expense_month",
        month_label("expense_month").alias("month_label"),
        "expense_count",
        *ledger.COSTS,
    )
    monthly_costs, matrix = run_concurrently(
        spark,
        lambda: checkpoint(costs),
        lambda: checkpoint(ledger.pivot_category_costs(expenses)),
    )
    sorted_costs = monthly_costs.orderBy("view_name", "expense_month")
    reports = {
        "totals": ledger.grand_totals(expenses),
        "monthly_totals": sorted_costs,
        "months": sorted_costs.select("view_name", "month_label"),
        **build_matrix_reports(matrix),
        "segment_totals": segments.aggregate_segment_totals(segment_rows, rules),
        "segment_titles": sort_by_net_cost(
            segments.aggregate_title_costs(segment_rows)
        ),
    }
    run_concurrently(
        spark,
        lambda: export_details(workspace, "dashboard/segment_expenses", segment_rows),
        lambda: workspace.export_all(
            {f"dashboard/{name}": df for name, df in reports.items()}
        ),
    )
    return cast_decimals_to_double(monthly_costs)
