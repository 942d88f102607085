"""Number parsing, aggregation and formatting.

Monetary amounts stay decimal until the last step, so sums do not depend on row order. Strings are
validated with a regex before casting, because casts trim whitespace, accept more formats, and are
slow when they fail.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.text import is_full_match
from spendloom.schemas import MONEY

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return value.isNotNull() & (F.abs(value) <= sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning null if malformed or out of range."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text).try_cast("bigint")


def parse_money(text: Column) -> Column:
    """Parse a plain decimal rounded to four places, returning null if malformed or out of range."""
    return F.when(is_full_match(text, r"[+-]?(?:\d+\.?\d*|\.\d+)"), text).try_cast(
        MONEY
    )


def parse_id(text: Column) -> Column:
    """Parse a numeric ID, stripping the trailing `.0` left by tools that store IDs as floats."""
    digits = F.when(
        is_full_match(text, r"\d+(?:\.0)?"), F.substring_index(text, ".", 1)
    )
    return digits.try_cast("bigint")


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def round_cents(amount: Column | str) -> Column:
    """Round a decimal amount to two places using half-even rounding."""
    return F.bround(amount, 2)


def format_money(amount: Column | str) -> Column:
    """Format a decimal amount as currency, e.g. `$1234.50` or `$-3.00`."""
    return F.concat(F.lit("$"), round_cents(amount).cast("string"))
