"""Helpers for validating, selecting and naming columns."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StringType


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return `df`, or raise a ValueError listing the missing required columns."""
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return df


def require_non_empty(df: DataFrame, name: str) -> DataFrame:
    """Return `df`, or raise a ValueError if it is empty."""
    if df.isEmpty():
        raise ValueError(f"{name} is empty")
    return df


def require_no_violations(
    violations: DataFrame, message: str, max_examples: int = 10
) -> None:
    """Raise a ValueError with example values if the single-column `violations` has any rows."""
    if (
        examples := violations.distinct()
        .orderBy(*violations.columns)
        .take(max_examples)
    ):
        raise ValueError(f"{message}: {', '.join(repr(row[0]) for row in examples)}")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    fields = (field for field in df.schema if isinstance(field.dataType, NumericType))
    return [field.name for field in fields if field.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    fields = (field for field in df.schema if isinstance(field.dataType, StringType))
    return [field.name for field in fields if field.name not in exclude]


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return df.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply as a report's last step so that sums stay exact."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into every pushed filter. Wrapping it in
    `explode` prevents this, as a filter is not pushed below the generator that produces its input.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def kept(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`, and drop that column."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection `reason`."""
    return validated_df.filter(F.col("reason").isNotNull())


def collect_pivot_values(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct, non-null values of a single-column DataFrame for a pivot."""
    return sorted(df.toDF("value").dropna().distinct().toArrow()["value"].to_pylist())


def deduplicate_column_names(
    candidates: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Sanitize column names and add `_2`, `_3`, ... to duplicates, ignoring case as Spark does."""
    used = {name.casefold() for name in reserved}
    names = []
    for base in (re.sub(r"\W", "_", name) for name in candidates):
        name, suffix = base, 1
        while name.casefold() in used:
            suffix += 1
            name = f"{base}_{suffix}"
        used.add(name.casefold())
        names.append(name)
    return names
