"""Jobs that clean the expense ledger and aggregate it by month and category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import month_label
from spendloom.operators import ledger
from spendloom.operators.columns import (
    cast_decimals_to_double,
    deduplicate_column_names,
)
from spendloom.operators.ledger import ALL_MONTHS, OVERVIEW_CATEGORIES
from spendloom.session import checkpoint
from spendloom.sources.inputs import load
from spendloom.sources.workspace import Workspace

__all__ = [
    "category_matrix_reconciliation",
    "expense_category_pivot",
    "ledger_monthly_totals",
    "ledger_normalize",
    "ledger_strict_dates",
    "ledger_totals",
    "month_category_totals",
]


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the expense ledger."""
    return ledger.clean_ledger(load(spark, data_dir, "expenses"))


def build_matrix_reports(matrix: DataFrame) -> dict[str, DataFrame]:
    """Split the category matrix into one report per cost type, with month labels in date order."""
    sorted_matrix = matrix.orderBy("expense_month")
    return {
        f"category_matrix_{cost_type}": sorted_matrix.filter(
            F.col("cost_type") == cost_type
        ).drop("expense_month", "cost_type")
        for cost_type in ("net", "original")
    }


def ledger_normalize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ledger with normalized dates, month labels and categories. No rows are dropped."""
    cleaned = load_ledger(spark, data_dir).select(
        F.col("expense_date").cast("string").alias("date_text"),
        "expense_month",
        month_label("expense_month").alias("month_label"),
        "expense_title",
        "description",
        "category",
        "my_net_cost",
        "original_cost",
    )
    table = Workspace(spark, out_dir).table("ledger/normalized")
    table.replace(cleaned)
    return table.read()


def ledger_strict_dates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate date strings against `M/d/yyyy`. If `strict` is set, raise on invalid dates."""
    validation_results = ledger.validate_date_formats(load(spark, data_dir, "expenses"))
    if strict:
        ledger.require_valid_dates(validation_results)
    return validation_results


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total net and original cost as both numbers and formatted strings."""
    return cast_decimals_to_double(ledger.grand_totals(load_ledger(spark, data_dir)))


def ledger_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and original cost per month. The result also lists the month filter options."""
    return cast_decimals_to_double(ledger.monthly_totals(load_ledger(spark, data_dir)))


def month_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and original cost per month and category, including non-overview categories."""
    return cast_decimals_to_double(
        ledger.aggregate_category_costs(load_ledger(spark, data_dir))
    )


def expense_category_pivot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    categories: Sequence[str] = OVERVIEW_CATEGORIES,
    month: str = ALL_MONTHS,
) -> DataFrame:
    """Export net and original cost as month-by-category pivot tables.

    `month` (e.g. `Mar 2025`) filters the returned rows only. The exports always include all months.
    """
    matrix = checkpoint(
        ledger.pivot_category_costs(load_ledger(spark, data_dir), categories)
    )
    Workspace(spark, out_dir).export_all(build_matrix_reports(matrix))
    filtered = ledger.filter_by_month(matrix, month)
    return cast_decimals_to_double(
        filtered.toDF(*deduplicate_column_names(map(str.lower, filtered.columns)))
    )


def category_matrix_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = OVERVIEW_CATEGORIES,
) -> DataFrame:
    """Reconcile the grand totals with the category matrix, broken down by exclusion reason."""
    return cast_decimals_to_double(
        ledger.reconcile_category_matrix(load_ledger(spark, data_dir), categories)
    )
