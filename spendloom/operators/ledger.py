"""Clean an expense ledger and aggregate it by month and category. Sums remain exact decimals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendloom.functions.dates import (
    month_label,
    month_start,
    parse_date,
    parse_slash_date,
)
from spendloom.functions.numbers import format_money, round_cents, total
from spendloom.functions.text import capitalize, is_null_or_empty
from spendloom.operators.columns import (
    require_no_violations,
    fill_nulls_with_zero,
    require_columns,
    with_column_no_pushdown,
)
from spendloom.schemas import MONEY_SUM

# The categories of the overview matrix, in display order.
OVERVIEW_CATEGORIES = (
    "Rent",
    "Wifi/phone",
    "Electricity",
    "Gas",
    "Insurance",
    "Groceries",
    "Restaurant",
    "Travel",
    "Petrol",
    "Gym",
    "Misc",
    "Other_misc",
)

ALL_MONTHS = "All"
COSTS = ("net_cost", "original_cost")
DETAIL_COLUMNS = (
    "expense_date",
    "expense_title",
    "description",
    "my_net_cost",
    "original_cost",
)


def clean_ledger(expenses: DataFrame) -> DataFrame:
    """Build the ledger for all reports, with typed `expense_date`, `expense_month` and `category`.

    No rows are dropped. Unparseable dates become null, and category casing is normalized.
    """
    require_columns(expenses, [*DETAIL_COLUMNS, "categories"])
    if isinstance(expenses.schema["expense_date"].dataType, StringType):
        expenses = expenses.withColumn(
            "expense_date", parse_date(F.col("expense_date"))
        )
    return expenses.select(
        *DETAIL_COLUMNS,
        month_start("expense_date").alias("expense_month"),
        capitalize(F.col("categories")).alias("category"),
    )


def filter_dated_rows(ledger: DataFrame) -> DataFrame:
    """Keep rows with a non-null `expense_month`."""
    ledger = with_column_no_pushdown(ledger, "expense_month", F.col("expense_month"))
    return ledger.filter(F.col("expense_month").isNotNull())


def filter_by_month(df: DataFrame, label: str) -> DataFrame:
    """Filter by a month label such as `Mar 2025`. `All` keeps every row, including undated ones."""
    return (
        df if label == ALL_MONTHS else df.filter(month_label("expense_month") == label)
    )


def validate_date_formats(expenses: DataFrame) -> DataFrame:
    """Check whether each distinct non-empty date string is a valid date in `M/d/yyyy` format."""
    parsed_date = parse_slash_date(F.col("date_text"))
    return (
        expenses.filter(~is_null_or_empty(F.col("expense_date")))
        .groupBy(F.col("expense_date").alias("date_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumns({"parsed_date": parsed_date, "is_valid": parsed_date.isNotNull()})
        .select("date_text", "parsed_date", "is_valid", "row_count")
    )


def require_valid_dates(validation_df: DataFrame) -> None:
    """Raise an error listing the invalid date strings if `validate_date_formats` found any."""
    invalid_df = validation_df.filter(~F.col("is_valid")).select("date_text")
    require_no_violations(invalid_df, "Expense dates not written M/d/yyyy")


def aggregate_costs(ledger: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `expense_count`, `net_cost` and `original_cost` per key."""
    return ledger.groupBy(*keys).agg(
        F.count("*").alias("expense_count"),
        total("my_net_cost").alias("net_cost"),
        total("original_cost").alias("original_cost"),
    )


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of `aggregate_costs` to a coarser grain."""
    metric_cols = ("expense_count", *COSTS)
    return totals.groupBy(*keys).agg(*(total(name).alias(name) for name in metric_cols))


def add_stored_totals(
    totals: DataFrame, stored_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the previously stored net and original costs to each key present in `totals`."""
    updated_costs = (
        (totals[cost] + F.coalesce(stored_totals[cost], F.lit(0)))
        .cast(MONEY_SUM)
        .alias(cost)
        for cost in COSTS
    )
    return totals.join(stored_totals, list(keys), "left").select(*keys, *updated_costs)


def fill_missing_totals(totals: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Return one row per key in `expected_keys`, zero-filling keys missing from `totals`."""
    metric_cols = [name for name in totals.columns if name not in expected_keys.columns]
    return fill_nulls_with_zero(
        expected_keys.join(totals, expected_keys.columns, "left"), metric_cols
    )


def with_formatted_costs(totals: DataFrame) -> DataFrame:
    """Add the net and original costs as formatted display strings."""
    return totals.withColumns(
        {
            "net_text": format_money("net_cost"),
            "original_text": format_money("original_cost"),
        }
    )


def unpivot_costs(
    totals: DataFrame, keys: Sequence[str], labels: Mapping[str, str]
) -> DataFrame:
    """Unpivot cost columns into `cost_type` and `amount`, naming each type from `labels`."""
    value_cols = [F.col(cost).alias(label) for cost, label in labels.items()]
    return totals.unpivot(list(keys), value_cols, "cost_type", "amount")


def grand_totals(
    ledger: DataFrame, categories: Sequence[str] = OVERVIEW_CATEGORIES
) -> DataFrame:
    """Return the overall cost totals, including undated expenses, and the category count."""
    totals = with_formatted_costs(aggregate_costs(ledger).select(*COSTS))
    return totals.withColumn("category_count", F.lit(len(categories)).cast("bigint"))


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate costs per month, rounded to cents, with sort positions by date and by label."""
    monthly_df = aggregate_costs(filter_dated_rows(ledger), "expense_month").select(
        "expense_month",
        month_label("expense_month").alias("month_label"),
        *(round_cents(cost).alias(cost) for cost in COSTS),
    )
    # Unpartitioned windows are safe here because there is only one row per calendar month.
    sort_cols = {"date_position": "expense_month", "label_position": "month_label"}
    return monthly_df.withColumns(
        {
            name: F.row_number().over(Window.orderBy(sort_col)).cast("bigint")
            for name, sort_col in sort_cols.items()
        }
    )


def aggregate_category_costs(ledger: DataFrame) -> DataFrame:
    """Aggregate costs per month and category, excluding rows where either is null."""
    categorized_df = filter_dated_rows(ledger).filter(F.col("category").isNotNull())
    return aggregate_costs(categorized_df, "expense_month", "category").drop(
        "expense_count"
    )


def pivot_category_costs(
    ledger: DataFrame, categories: Sequence[str] = OVERVIEW_CATEGORIES
) -> DataFrame:
    """Pivot costs into a `net` and an `original` row per month, with a column per category."""
    labels = {"net_cost": "net", "original_cost": "original"}
    pivot_cols = (
        total(F.when(F.col("category") == name, F.col("amount"))).alias(name)
        for name in categories
    )
    return (
        unpivot_costs(
            aggregate_category_costs(ledger), ["expense_month", "category"], labels
        )
        .groupBy("expense_month", "cost_type")
        .agg(month_label("expense_month").alias("month_label"), *pivot_cols)
    )


def reconcile_category_matrix(
    ledger: DataFrame, categories: Sequence[str] = OVERVIEW_CATEGORIES
) -> DataFrame:
    """Aggregate the full ledger by the reason each expense is in or out of the overview matrix."""
    conditions = {
        "undated": F.col("expense_month").isNull(),
        "no_category": F.col("category").isNull(),
        "shown": F.col("category").isin(*categories),
        "unlisted_category": F.lit(True),
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    expected_keys = ledger.sparkSession.range(1).select(
        F.explode(F.lit(list(conditions))).alias("reason")
    )
    return fill_missing_totals(
        aggregate_costs(ledger.withColumn("reason", reason), "reason"), expected_keys
    )
