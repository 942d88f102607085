"""Jobs that report on the keyword segments of the expense ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators import ledger, segments
from spendloom.operators.columns import cast_decimals_to_double
from spendloom.operators.ledger import DETAIL_COLUMNS
from spendloom.operators.segments import SEGMENT
from spendloom.plans.ledger import load_ledger
from spendloom.session import run_concurrently, checkpoint, materialize
from spendloom.sources.inputs import load
from spendloom.sources.workspace import Workspace

__all__ = [
    "essentials_vs_misc",
    "expense_keyword_report",
    "keyword_rule_audit",
    "segment_detail_export",
    "segment_month_drilldown",
    "segment_monthly_costs",
    "segment_overlap",
    "segment_pattern_report",
    "segment_tagging",
    "segment_title_breakdown",
    "segment_totals",
]

REPORT_SEGMENTS = ("car", "named_person", "gym_report", "car_insurance")
DETAIL_SEGMENTS = ("car", "named_person", "gym_dashboard")
ESSENTIALS = "rent_utilities"
MISCELLANEOUS = "miscellaneous"


def export_details(workspace: Workspace, name: str, df: DataFrame) -> None:
    """Export expenses sorted by date and partitioned by segment."""
    # Sort by source partition ID too, so a skewed date can be split across several tasks.
    df = df.withColumn("origin", F.spark_partition_id())
    sorted_df = df.orderBy(SEGMENT, F.asc_nulls_last("expense_date"), "origin")
    workspace.export(name, sorted_df.select(SEGMENT, *DETAIL_COLUMNS), [SEGMENT])


def sort_by_net_cost(title_totals: DataFrame) -> DataFrame:
    """Sort title totals by segment, then by descending net cost."""
    return title_totals.orderBy(SEGMENT, F.desc("net_cost"), "expense_title")


def _load_segment_rows(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ()
) -> DataFrame:
    rules = load(spark, data_dir, "segment_rules")
    selected_rules = segments.filter_rules(rules, names) if names else rules
    return segments.explode_by_segment(load_ledger(spark, data_dir), selected_rules)


def segment_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every expense with all the segments whose keywords it contains."""
    rules = load(spark, data_dir, "segment_rules")
    return segments.tag_segments(load(spark, data_dir, "expenses"), rules)


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net and original cost per configured segment, with and without undated expenses."""
    rules = load(spark, data_dir, "segment_rules")
    segment_df = segments.explode_by_segment(load_ledger(spark, data_dir), rules)
    return cast_decimals_to_double(segments.aggregate_segment_totals(segment_df, rules))


def segment_monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's monthly costs in long format for charting."""
    monthly_costs = segments.aggregate_monthly_costs(
        _load_segment_rows(spark, data_dir)
    )
    labels = {"net_cost": "My Net Cost", "original_cost": "Original Cost"}
    return cast_decimals_to_double(
        ledger.unpivot_costs(monthly_costs, [SEGMENT, "expense_month"], labels)
    )


def segment_title_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the expense titles within each segment by net cost."""
    return cast_decimals_to_double(
        segments.rank_titles_by_cost(_load_segment_rows(spark, data_dir))
    )


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend shared by each pair of segments, which a combined total double-counts."""
    return cast_decimals_to_double(
        segments.compute_segment_overlaps(segment_tagging(spark, data_dir))
    )


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules with no matches or with partial-word matches, such as `car` in `gift card`."""
    rules = load(spark, data_dir, "segment_rules")
    return cast_decimals_to_double(
        segments.summarize_rule_matches(load_ledger(spark, data_dir), rules)
    )


def segment_month_drilldown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = "Mar 2025",
) -> DataFrame:
    """Export and return each segment's expenses for `month`. Pass `All` to include every month."""
    month_df = ledger.filter_by_month(load_ledger(spark, data_dir), month)
    segment_df = segments.explode_by_segment(
        month_df, load(spark, data_dir, "segment_rules")
    )
    segment_df = materialize(segment_df.select(SEGMENT, *DETAIL_COLUMNS))
    export_details(Workspace(spark, out_dir), "month_drilldown", segment_df)
    return segment_df


def segment_detail_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    names: Sequence[str] = DETAIL_SEGMENTS,
) -> DataFrame:
    """Export the given segments' expenses sorted by date, with overall and monthly totals."""
    workspace = Workspace(spark, out_dir)
    segment_df = materialize(
        _load_segment_rows(spark, data_dir, names).drop("category")
    )
    reports = {
        "segment_details/totals": segments.roll_up_to_segments(
            ledger.aggregate_costs(segment_df, SEGMENT), names
        ),
        "segment_details/monthly": segments.aggregate_monthly_costs(segment_df).orderBy(
            SEGMENT, "expense_month"
        ),
    }
    ranked_df, *_ = run_concurrently(
        spark,
        lambda: segments.rank_expenses_by_date(segment_df),
        lambda: export_details(workspace, "segment_details/expenses", segment_df),
        lambda: workspace.export_all(reports),
    )
    return ranked_df


def expense_keyword_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    names: Sequence[str] = REPORT_SEGMENTS,
    strict: bool = False,
) -> DataFrame:
    """Report the given segments' costs, with their expenses and a combined total.

    Dates not in `M/d/yyyy` format are reported separately, or raise an error if `strict` is set.
    """
    date_checks = ledger.validate_date_formats(load(spark, data_dir, "expenses"))
    if strict:
        ledger.require_valid_dates(date_checks)
    invalid_dates = date_checks.filter(~F.col("is_valid")).select(
        "date_text", "row_count"
    )
    workspace = Workspace(spark, out_dir)
    segment_df = materialize(_load_segment_rows(spark, data_dir, names))
    expenses = segment_df.select(SEGMENT, *DETAIL_COLUMNS).drop("expense_date")
    summary, *_ = run_concurrently(
        spark,
        lambda: checkpoint(segments.build_combined_summary(segment_df, names)),
        lambda: workspace.export("keywords/expenses", expenses, [SEGMENT]),
        lambda: workspace.export("keywords/invalid_dates", invalid_dates),
    )
    workspace.export("keywords/summary", summary)
    return cast_decimals_to_double(summary)


def essentials_vs_misc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    essentials: str = ESSENTIALS,
    misc: str = MISCELLANEOUS,
) -> DataFrame:
    """Compare rent and utilities with miscellaneous spending, month by month."""
    names = (essentials, misc)
    segment_df = materialize(
        _load_segment_rows(spark, data_dir, names).drop("description")
    )
    monthly_costs = checkpoint(segments.aggregate_monthly_costs(segment_df))
    comparison = segments.pivot_monthly_costs(
        monthly_costs, essentials=essentials, misc=misc
    )
    Workspace(spark, out_dir).export_all(
        {
            "comparison/monthly": comparison.orderBy("expense_month"),
            "comparison/totals": segments.roll_up_to_segments(monthly_costs, names),
            "comparison/titles": sort_by_net_cost(
                segments.aggregate_title_costs(segment_df)
            ),
        }
    )
    return cast_decimals_to_double(comparison)


def segment_pattern_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Report monthly costs per segment, with support for whole-word and pattern matching rules.

    `rules` defaults to the `segment_rules` table. A rule without a `mode` is matched literally.
    """
    if rules is None:
        rules = load(spark, data_dir, "segment_rules")
    segment_df = segments.explode_by_segment(load_ledger(spark, data_dir), rules)
    monthly_costs = checkpoint(segments.aggregate_monthly_costs(segment_df))
    Workspace(spark, out_dir).export(
        "patterns/monthly", monthly_costs.orderBy(SEGMENT, "expense_month")
    )
    return cast_decimals_to_double(monthly_costs)
