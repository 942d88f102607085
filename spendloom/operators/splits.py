"""Train/test splits and minimum-history checks for model eligibility."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.series import compute_history_lengths
from spendloom.schemas import CUSTOMER, MONTH

SEED = 42
TEST_FRACTION = Decimal("0.2")

# Minimum history required for each type of per-customer model.
FOREST_MIN_MONTHS = 10
BOOSTING_MIN_ROWS = 12
LINEAR_MIN_MONTHS = 20

NOT_ENOUGH_DATA = "not_enough_data"

# Maps a key's row count to its training set size. The earliest rows are used for training.
TimeSplit = Callable[[Column], Column]


def head_split(n_rows: Column) -> Column:
    """Return the training set size that covers the earliest 80% of rows, rounded down."""
    return F.floor(n_rows * F.lit(1 - TEST_FRACTION)).cast("bigint")


def tail_split(n_rows: Column) -> Column:
    """Return the training set size after holding out the latest 20% (rounded down, minimum 1)."""
    return n_rows - F.greatest(
        F.floor(n_rows * F.lit(TEST_FRACTION)).cast("bigint"), F.lit(1)
    )


def no_split(n_rows: Column) -> Column:
    """Use all rows for training."""
    return n_rows


def with_row_numbers(df: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Add a 1-based `row_no` per key in month order, and the key's row count as `n_rows`."""
    month_window = Window.partitionBy(key).orderBy(MONTH)
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "row_no": F.row_number().over(month_window).cast("bigint"),
            "n_rows": F.count("*").over(full_window),
        }
    )


def is_time_test(split: TimeSplit) -> Column:
    """Return whether a row numbered by `with_row_numbers` belongs to the test set."""
    return F.col("row_no") > split(F.col("n_rows"))


def is_random_test(key: str = CUSTOMER, seed: int = SEED) -> Column:
    """Flag a pseudorandom sample of about 20% of the rows as the test set.

    Sampling uses a hash of the seed, key and month. It is independent of row order and
    partitioning, so task retries and later runs select the same rows.
    """
    n_buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), key, MONTH), F.lit(n_buckets)) < int(
        n_buckets * TEST_FRACTION
    )


def insufficient_months(n_rows: Column) -> Column:
    """Build the status message for a key with too little history for boosting."""
    return F.concat(F.lit("insufficient_months("), n_rows.cast("string"), F.lit(")"))


def compute_eligibility(series: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Check whether each key has enough history for the forest, linear and boosting models."""
    observed_months = F.col("observed_months")
    month_span = F.col("calendar_rows")

    def build_status(is_eligible: Column, ineligible_reason: Column | str) -> Column:
        return F.when(is_eligible, "eligible").otherwise(ineligible_reason)

    return compute_history_lengths(series, key).withColumns(
        {
            "forest_status": build_status(
                observed_months >= FOREST_MIN_MONTHS, NOT_ENOUGH_DATA
            ),
            "linear_status": build_status(
                observed_months >= LINEAR_MIN_MONTHS, NOT_ENOUGH_DATA
            ),
            "boosting_status": build_status(
                month_span >= BOOSTING_MIN_ROWS, insufficient_months(month_span)
            ),
        }
    )


def select_first_eligible(
    series: DataFrame, count: int, key: str = CUSTOMER
) -> DataFrame:
    """Return the `count` smallest keys with enough history for boosting, numbered by `pick_no`."""
    eligible_df = compute_history_lengths(series, key).filter(
        F.col("calendar_rows") >= BOOSTING_MIN_ROWS
    )
    row_number = F.row_number().over(Window.orderBy(key)).cast("bigint")
    return (
        eligible_df.orderBy(key)
        .limit(count)
        .select(key, row_number.alias("pick_no"), "calendar_rows")
    )
