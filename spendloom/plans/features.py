"""Jobs for feature engineering, train/test splits and per-customer model eligibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators import encoding, splits
from spendloom.operators.columns import (
    cast_decimals_to_double,
    fill_nulls_with_zero,
    numeric_columns,
)
from spendloom.operators.features import (
    build_calendar_features,
    build_observed_features,
)
from spendloom.operators.series import compute_history_lengths
from spendloom.plans.ingest import (
    ingest_into_workspace,
    get_latest_snapshot,
    preprocess_latest,
    publish_series,
)
from spendloom.plans.spend import NEW_LOAD_FROM, load_series, update_series
from spendloom.schemas import CUSTOMER, MONTH, TARGET
from spendloom.sources.inputs import resolve_input_path, load
from spendloom.sources.workspace import Workspace

__all__ = [
    "calendar_features",
    "customer_eligibility",
    "customer_label_codes",
    "delivered_files_to_features",
    "encode_line_features",
    "feature_table_refresh",
    "first_eligible_customers",
    "observed_features",
    "past_only_profile_features",
    "random_holdout_split",
    "time_holdout_split",
]

TRIAL_CUSTOMERS = 100


def publish_features(workspace: Workspace, label: str | None = None) -> DataFrame:
    """Rebuild the feature table and its CSV export from series `label` (default: the latest)."""
    commit = workspace.features.replace(
        build_observed_features(workspace.series.read(label)), label
    )
    features = workspace.features.read(commit.label)
    workspace.export("features", features.orderBy(CUSTOMER, MONTH), label=commit.label)
    return features


def update_features(workspace: Workspace) -> None:
    """Apply pending series commits to the feature table, recomputing only affected customers."""
    series_table = workspace.running_series
    feature_table = workspace.features
    for commit in feature_table.lacks(series_table):
        series = series_table.read(commit.label)
        if commit.kind == "replace":
            feature_table.replace(build_observed_features(series), commit.label)
        else:
            affected_customers = series_table.read_commit(commit.label).select(CUSTOMER)
            affected_series = series.join(affected_customers, CUSTOMER, "left_semi")
            feature_table.upsert(build_observed_features(affected_series), commit.label)


def observed_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the random forest feature table: nine features for each month with purchases."""
    workspace = Workspace(spark, out_dir)
    source_path = resolve_input_path(spark, data_dir, "invoice_lines")
    publish_series(workspace, load(spark, data_dir, "invoice_lines"), source_path)
    return publish_features(workspace)


def delivered_files_to_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest delivered files, aggregate the latest delivery and publish its feature table.

    Each step is labelled by delivery, so a rerun only processes new or incomplete work.
    """
    workspace = ingest_into_workspace(spark, data_dir, out_dir)
    latest = get_latest_snapshot(workspace)
    preprocess_latest(workspace)
    return publish_features(workspace, latest.label).withColumn(
        "version", F.lit(latest.version)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boosted models' features: lags and rolling means over gap-filled months."""
    return build_calendar_features(load_series(spark, data_dir))


def past_only_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spend profile per customer-month from prior months only, to avoid target leakage."""
    features = build_observed_features(load_series(spark, data_dir), past_only=True)
    profile_columns = ("avg_target", "max_target", "min_target", "count_records")
    return features.select(CUSTOMER, MONTH, TARGET, *profile_columns)


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_from: str = NEW_LOAD_FROM
) -> DataFrame:
    """Incrementally refresh the feature table with newly loaded lines and flag recomputed rows.

    In a new workspace, the table is first initialized from the lines loaded before `new_from`.
    """
    workspace = Workspace(spark, out_dir)
    update_series(workspace, data_dir, new_from)
    update_features(workspace)
    table = workspace.features
    is_refreshed = F.col("load") == table.newest().label
    return (
        table.read(label_column="load")
        .withColumn("refreshed", is_refreshed)
        .drop("load")
    )


def encode_line_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode invoice lines: one-hot encode country, add an interaction term and zero-fill nulls.

    The stored table has one column per indicator, regardless of cardinality, and a column mapping.
    The returned DataFrame holds the indicators in a single array column.
    """
    lines = load(spark, data_dir, "invoice_lines").select(
        "invoice_no",
        "stock_code",
        F.col("quantity").cast("decimal(20,0)").alias("feature1"),
        F.col("unit_price").alias("feature2"),
        "country",
    )
    features = cast_decimals_to_double(encoding.add_interaction(lines))
    features = fill_nulls_with_zero(features, numeric_columns(features))
    indicators = encoding.indicator_columns(features, "country")
    country = F.col("country")
    workspace = Workspace(spark, out_dir)
    workspace.replace_wide(
        "encoded_lines", features, "country", indicators, country.eqNullSafe
    )

    position = F.array_position(
        F.lit(list(indicators)).cast("array<string>"), country
    ).cast("int")
    return features.withColumn("position", position).select(
        *features.drop("country").columns,
        encoding.flag_array(F.col("position"), len(indicators)).alias("country_flags"),
        F.when(F.col("position") > 0, F.concat(F.lit("country_"), country)).alias(
            "country_column"
        ),
    )


def customer_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the customers in the calendar feature table for use in a global model."""
    history_lengths = compute_history_lengths(load_series(spark, data_dir))
    return encoding.label_codes(history_lengths.filter(F.col("calendar_rows") > 0))


def time_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer's latest months as test rows under the forest and boosting split rules."""
    months = splits.with_row_numbers(load_series(spark, data_dir).drop(TARGET))
    rules = {"is_test_head": splits.head_split, "is_test_tail": splits.tail_split}
    return months.withColumns(
        {name: splits.is_time_test(rule) for name, rule in rules.items()}
    )


def random_holdout_split(
    spark: SparkSession, data_dir: str, *, seed: int = splits.SEED
) -> DataFrame:
    """Flag a reproducible random 20% of customer-months as test rows."""
    series = cast_decimals_to_double(load_series(spark, data_dir))
    return series.withColumn("is_test", splits.is_random_test(seed=seed))


def customer_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which per-customer model types each customer has enough history to train."""
    return splits.compute_eligibility(load_series(spark, data_dir))


def first_eligible_customers(
    spark: SparkSession, data_dir: str, *, count: int = TRIAL_CUSTOMERS
) -> DataFrame:
    """Pick the eligible customers with the smallest ids, for a trial run of the experiment."""
    return splits.select_first_eligible(load_series(spark, data_dir), count)
