"""Test ledger and segment reports on a small dataset whose results can be verified by hand."""

import pytest

from spendloom.operators import segments as segment_ops
from spendloom.operators.ledger import OVERVIEW_CATEGORIES
from spendloom.plans import ledger, segments, segments_sql
from tests.builders import make_expense, month, read_report, read_stored_rows
from tests.compare import assert_matches_sql, assert_same_rows

EXPENSES = [
    make_expense("4/1/2025", "Gym", "annual fee", "Gym", 40, 40),
    make_expense("1/5/2025", "Rent", "January rent", "RENT", 600, 1200),
    make_expense("2/2/2025", "Shopping", 'gift card, "big"\n茶', "misc", 20, 20),
    make_expense("junk", "Petrol", "car fuel", "petrol", 30, 30),
    make_expense("2025-01-09", "Premium", "CAR insurance", "insurance", 50, 100),
    make_expense("2/7/2025", "Fitness", None, "gym", 15, 15),
    make_expense("4/3/2025", "Books", "novel", "other misc", 10, 10),
    make_expense(None, None, None, None, None, None),
]
RULES = [
    ("car", "description", "Car"),
    ("gym_report", "expense_title", "gym"),
    ("car_insurance", "expense_title", "premium"),
    ("rent_utilities", "expense_title", "rent"),
    ("rent_utilities", "description", "rent"),
    ("rent_utilities", "description", "insurance"),
    ("miscellaneous", "expense_title", "shopping"),
    ("miscellaneous", "expense_title", "petrol"),
    ("unused", "description", "(.*"),
]


@pytest.fixture
def data_dir(inputs):
    return inputs.add(expenses=EXPENSES, segment_rules=RULES)


def test_undated_rows_are_in_grand_totals_but_not_monthly_totals(spark, data_dir):
    expected_totals = [(765.0, 1415.0, "$765.00", "$1415.00", 12)]
    assert_same_rows(ledger.ledger_totals(spark, data_dir), expected_totals)
    expected_monthly = [
        (month(1), "Jan 2025", 650.0, 1300.0, 1, 3),
        (month(2), "Feb 2025", 35.0, 35.0, 2, 2),
        (month(4), "Apr 2025", 50.0, 50.0, 3, 1),
    ]
    assert_same_rows(ledger.ledger_monthly_totals(spark, data_dir), expected_monthly)


def test_empty_ledger_returns_zero_totals(spark, inputs):
    inputs.add(expenses=[], segment_rules=[])
    assert_same_rows(
        ledger.ledger_totals(spark, inputs.path), [(0.0, 0.0, "$0.00", "$0.00", 12)]
    )
    reconciliation_df = ledger.category_matrix_reconciliation(spark, inputs.path)
    assert_same_rows(reconciliation_df.drop("reason"), [(0, 0.0, 0.0)] * 4)
    summary_df = segments.expense_keyword_report(spark, inputs.path)
    assert_same_rows(summary_df.select("net_text"), [("$0.00",)] * 5)


def test_category_matrices_are_exported_in_date_order(spark, data_dir, workspace):
    pivot_df = ledger.expense_category_pivot(
        spark, data_dir, workspace.root, month="Jan 2025"
    )
    assert_same_rows(
        pivot_df.select("cost_type", "rent"), [("net", 600.0), ("original", 1200.0)]
    )
    net, original = (
        read_report(workspace, f"category_matrix_{cost}")
        for cost in ("net", "original")
    )
    assert list(net[0]) == ["month_label", *OVERVIEW_CATEGORIES]
    nonzero_cells = [
        (row.pop("month_label"), {k: v for k, v in row.items() if float(v)})
        for row in net
    ]
    assert nonzero_cells == [
        ("Jan 2025", {"Rent": "600.0000", "Insurance": "50.0000"}),
        ("Feb 2025", {"Gym": "15.0000", "Misc": "20.0000"}),
        ("Apr 2025", {"Gym": "40.0000"}),
    ]
    assert original[0]["Rent"] == "1200.0000"


@pytest.mark.parametrize(
    "job", [ledger.ledger_strict_dates, segments.expense_keyword_report]
)
def test_strict_mode_error_lists_invalid_dates(spark, data_dir, job):
    with pytest.raises(ValueError, match="'2025-01-09', 'junk'"):
        job(spark, data_dir, strict=True)


def test_combined_total_double_counts_overlapping_segments(spark, data_dir, workspace):
    segments.expense_keyword_report(spark, data_dir, workspace.root)
    summary = {
        r["segment_name"]: r["net_text"]
        for r in read_report(workspace, "keywords/summary")
    }
    assert summary == {
        "car": "$100.00",
        "named_person": "$0.00",
        "gym_report": "$40.00",
        "car_insurance": "$50.00",
        "total_combined": "$190.00",
    }
    assert len(read_report(workspace, "keywords/expenses", "segment_name=car")) == 3
    invalid_dates = {
        row["date_text"] for row in read_report(workspace, "keywords/invalid_dates")
    }
    assert invalid_dates == {"2025-01-09", "junk"}


def test_comparison_zero_fills_missing_months_and_sums_only_dated_rows(
    spark, data_dir, workspace
):
    expected = [(month(1), 650.0, 1300.0, 0.0, 0.0), (month(2), 0.0, 0.0, 20.0, 20.0)]
    assert_same_rows(
        segments.essentials_vs_misc(spark, data_dir, workspace.root), expected
    )
    totals = {
        r["segment_name"]: r["net_cost"]
        for r in read_report(workspace, "comparison/totals")
    }
    assert totals == {"rent_utilities": "650.0000", "miscellaneous": "20.0000"}
    titles = [
        row["expense_title"] for row in read_report(workspace, "comparison/titles")
    ]
    assert titles == ["Petrol", "Shopping", "Rent", "Premium"]


def test_detail_export_sorts_by_date_and_preserves_text(spark, data_dir, workspace):
    segments.segment_detail_export(spark, data_dir, workspace.root)
    rows = read_report(workspace, "segment_details/expenses", "segment_name=car")
    assert [(row["expense_date"], row["description"]) for row in rows] == [
        ("2025-01-09", "CAR insurance"),
        ("2025-02-02", 'gift card, "big"\n茶'),
        ("", "car fuel"),
    ]


@pytest.mark.parametrize(
    ("label", "count"), [("All", 9), ("Feb 2025", 2), ("Feb 2024", 0), ("?", 0)]
)
def test_drilldown_filters_by_month(spark, data_dir, workspace, label, count):
    drilldown_df = segments.segment_month_drilldown(
        spark, data_dir, workspace.root, month=label
    )
    assert (
        drilldown_df.count() == len(read_report(workspace, "month_drilldown")) == count
    )


def test_join_based_tagging_of_large_rule_set_matches_sql(
    spark, tiny_sample, inputs, monkeypatch
):
    monkeypatch.setattr(segment_ops, "MAX_INLINE_RULES", 3)
    inputs.add(
        **{
            name: read_stored_rows(tiny_sample, name)
            for name in ("expenses", "segment_rules")
        }
    )
    inputs.add(
        expenses=[
            make_expense(None, "é" * n + "electricity", "", "", 1, 1)
            for n in range(420)
        ]
    )
    tagged_df = segments.segment_tagging(spark, inputs.path)
    assert_matches_sql(tagged_df, segments_sql.SEGMENT_TAGGING, inputs.path)


def test_audit_distinguishes_whole_word_from_substring_matches(spark, data_dir):
    audit = {
        row.keyword: row[3:]
        for row in segments.keyword_rule_audit(spark, data_dir).collect()
    }
    assert audit["Car"] == (3, 100, 1, 20)
    assert audit["(.*"] == (0, 0, 0, 0)


def test_rule_with_unknown_field_raises(spark, inputs):
    inputs.add(expenses=EXPENSES, segment_rules=[("car", "notes", "car")])
    with pytest.raises(ValueError, match="notes"):
        segments.segment_tagging(spark, inputs.path)
