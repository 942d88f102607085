"""Clean raw invoice lines and aggregate them into spend per key and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import (
    is_invoice_time,
    month_start,
    parse_invoice_month,
    parse_invoice_time,
)
from spendloom.functions.numbers import total
from spendloom.functions.text import is_null_or_empty
from spendloom.operators.columns import (
    require_no_violations,
    require_columns,
    with_column_no_pushdown,
)
from spendloom.schemas import CUSTOMER, MONEY_SUM, MONTH, TARGET

AMOUNT_COLUMNS = ("invoice_date", "quantity", "unit_price")
REQUIRED_COLUMNS = (CUSTOMER, *AMOUNT_COLUMNS)


def _line_total() -> Column:
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)


def _has_invalid_date() -> Column:
    return ~is_null_or_empty(F.col("invoice_date")) & ~is_invoice_time(
        F.col("invoice_date")
    )


def _is_valid_line() -> Column:
    return F.col(CUSTOMER).isNotNull() & is_invoice_time(F.col("invoice_date"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a customer and a valid date, and derive their timestamp, month and total."""
    return (
        require_columns(lines, ["invoice_no", "stock_code", *REQUIRED_COLUMNS])
        .filter(_is_valid_line())
        .withColumn("invoice_time", parse_invoice_time(F.col("invoice_date")))
        .select(
            "invoice_no",
            "stock_code",
            CUSTOMER,
            "invoice_time",
            month_start("invoice_time").alias(MONTH),
            _line_total().alias("line_total"),
        )
    )


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `clean_lines`, with the first applicable `reason`."""
    reason = (
        F.when(is_null_or_empty(F.col("invoice_date")), "missing date")
        .when(_has_invalid_date(), "unreadable date")
        .otherwise("no customer")
    )
    rejected_df = require_columns(lines, REQUIRED_COLUMNS).filter(~_is_valid_line())
    return rejected_df.withColumn("reason", reason)


def require_valid_dates(lines: DataFrame) -> None:
    """Raise an error listing the invalid values if any non-empty date cannot be parsed."""
    invalid_df = require_columns(lines, REQUIRED_COLUMNS).filter(_has_invalid_date())
    require_no_violations(invalid_df.select("invoice_date"), "Unreadable invoice dates")


def load_quality(lines: DataFrame) -> DataFrame:
    """Count data quality issues per daily load. A line counts toward every check it fails."""
    require_columns(lines, [*REQUIRED_COLUMNS, "loaded_on"])
    has_valid_date = F.col("is_dated")
    missing_date = is_null_or_empty(F.col("invoice_date"))
    missing_customer = F.col(CUSTOMER).isNull()
    missing_amount = F.col("quantity").isNull() | F.col("unit_price").isNull()
    return (
        lines.withColumn("is_dated", is_invoice_time(F.col("invoice_date")))
        .groupBy("loaded_on")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(missing_date).alias("missing_date_count"),
            F.count_if(~missing_date & ~has_valid_date).alias("bad_date_count"),
            F.count_if(missing_customer).alias("no_customer_count"),
            F.count_if(missing_amount).alias("no_amount_count"),
            F.count_if(has_valid_date & ~missing_customer).alias("usable_count"),
        )
        .withColumn("passes_strict", F.col("bad_date_count") == 0)
    )


def monthly_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate exact spend (`target`) and `line_count` per key and month, in batch or streaming.

    Lines with a null key or no parseable date are dropped. Returns and duplicates are included,
    and a line with a null amount contributes 0. `keys` defaults to the customer column.
    """
    keys = keys or (CUSTOMER,)
    require_columns(lines, [*keys, *AMOUNT_COLUMNS])
    for key in keys:
        lines = lines.filter(F.col(key).isNotNull())
    return (
        with_column_no_pushdown(
            lines, MONTH, parse_invoice_month(F.col("invoice_date"))
        )
        .filter(F.col(MONTH).isNotNull())
        .groupBy(*keys, MONTH)
        .agg(total(_line_total()).alias(TARGET), F.count("*").alias("line_count"))
    )


def monthly_series(lines: DataFrame, *keys: str) -> DataFrame:
    """Build the input time series for features and models: key, month and exact `target`."""
    return monthly_totals(lines, *keys).drop("line_count")
