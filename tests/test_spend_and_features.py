"""Test the monthly spend series, feature tables and holdout splits against hand-computed rows."""

import math
from collections import Counter
from datetime import date

import pytest

from spendloom.operators import invoices
from spendloom.plans import features, features_sql, spend, spend_sql
from spendloom.sources.inputs import load
from tests.builders import (
    Inputs,
    history,
    line,
    month,
    read_report,
    crash_before_publish,
    read_stored_rows,
)
from tests.compare import assert_matches_sql, assert_same_rows

INVOICE_LINES = [
    line(1, "1/5/2011 8:26", 2, 5),
    line(1, "2/1/2011 0:00", 3, 10),
    line(1, "2/28/2011 23:59", -1, 10),
    line(1, "2011-04-10 12:00:00", 4, 10),
    line(1, "05/02/2011 09:15", 3, 10),
    line(1, "05/02/2011 09:15", 3, 10),
    line(2, "1/20/2011 10:00", 1, 7),
    line(2, "junk", 1, 99),
    line(2, "", 1, 99),
    line(None, "1/20/2011 10:00", 1, 99),
    line(3, "3/3/2011 10:00", None, 5),
]
LATE_LOAD_DATE = date(2025, 11, 16)
LATE_INVOICE_LINES = [
    line(1, "3/1/2011 0:00", 1, 8, loaded=LATE_LOAD_DATE),
    line(1, "1/5/2011 8:26", None, 5, loaded=LATE_LOAD_DATE),
    line(2, "junk", loaded=LATE_LOAD_DATE),
    line(4, "1/1/2012 0:00", loaded=LATE_LOAD_DATE),
]
JAN, FEB, MAR, APR, MAY = (month(number, 2011) for number in range(1, 6))


def test_observed_features_skip_missing_months(spark, inputs, workspace):
    features_df = features.observed_features(
        spark, inputs.add(invoice_lines=INVOICE_LINES), workspace.root
    )
    expected = [
        (1, JAN, 10, 5, 52, 1, 32.5, 60, 10, 4, 0, 0),
        (1, FEB, 20, 1, 5, 2, 32.5, 60, 10, 4, 10, 0),
        (1, APR, 40, 4, 13, 4, 32.5, 60, 10, 4, 20, 0),
        (1, MAY, 60, 6, 17, 5, 32.5, 60, 10, 4, 40, 70 / 3),
        (2, JAN, 7, 5, 52, 1, 7, 7, 7, 1, 0, 0),
        (3, MAR, 0, 1, 9, 3, 0, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(features_df, expected)
    exported_keys = [
        (row["customer_id"], row["invoice_month"])
        for row in read_report(workspace, "features")
    ]
    assert exported_keys == [
        (str(customer_id), str(invoice_month))
        for customer_id, invoice_month, *_ in expected
    ]


def test_publish_features_requires_published_series(workspace):
    with pytest.raises(FileNotFoundError, match="series"):
        features.publish_features(workspace)


def test_calendar_features_fill_missing_months_with_zero(spark, inputs):
    expected = [
        (1, FEB, 20, 10, None, None, 10, 10, 2),
        (1, MAR, 0, 20, 10, None, 15, 15, 3),
        (1, APR, 40, 0, 20, 10, 10, 10, 4),
        (1, MAY, 60, 40, 0, 20, 20, 17.5, 5),
    ]
    assert_same_rows(
        features.calendar_features(spark, inputs.add(invoice_lines=INVOICE_LINES)),
        expected,
    )


def test_monthly_spend_preserves_precision_for_extreme_amounts(spark, inputs):
    amounts = [
        (2**63 - 1, "99999999.9999"),
        (1, "0.0001"),
        (1 - 2**63, "99999999.9999"),
    ]
    inputs.add(invoice_lines=[line(1, "1/5/2011 8:26", *amount) for amount in amounts])
    assert spend.monthly_spend(spark, inputs.path).first().target == 0.0001


def test_clean_and_rejected_lines_account_for_all_input_rows(spark, inputs, workspace):
    clean_df = spend.clean_invoice_lines(
        spark, inputs.add(invoice_lines=INVOICE_LINES), workspace.root
    )
    reasons = ("unreadable date", "missing date", "no customer")
    expected_rejects = [
        (*row, reason) for row, reason in zip(INVOICE_LINES[7:], reasons)
    ]
    assert_same_rows(workspace.rejects("invoice_lines").read(), expected_rejects)
    assert clean_df.count() == len(INVOICE_LINES) - len(expected_rejects)


def test_quality_gate_raises_on_invalid_input(spark, inputs):
    with pytest.raises(ValueError, match="empty"):
        spend.invoice_quality_gate(spark, inputs.add(invoice_lines=[]))
    with pytest.raises(ValueError, match="'junk'$"):
        spend.invoice_quality_gate(
            spark, inputs.add(invoice_lines=INVOICE_LINES), strict=True
        )
    missing_columns_df = load(spark, inputs.path, "invoice_lines").drop(
        "quantity", "customer_id"
    )
    for operator in (
        invoices.monthly_series,
        invoices.clean_lines,
        invoices.load_quality,
    ):
        with pytest.raises(ValueError, match="customer_id, quantity"):
            operator(missing_columns_df)


@pytest.mark.parametrize(
    ("job", "sql", "last_write"),
    [
        (
            spend.monthly_spend_merge,
            spend_sql.MONTHLY_SPEND_MERGE,
            "running/commit=00000002",
        ),
        (
            features.feature_table_refresh,
            features_sql.FEATURE_TABLE_REFRESH,
            "res/commit=00000002",
        ),
    ],
    ids=["series", "features"],
)
def test_incremental_merge_is_idempotent_after_crash(
    spark, inputs, workspace, job, sql, last_write
):
    inputs.add(invoice_lines=INVOICE_LINES + LATE_INVOICE_LINES)
    with crash_before_publish(last_write):
        job(spark, inputs.path, workspace.root)
    for _ in range(2):
        assert_matches_sql(job(spark, inputs.path, workspace.root), sql, inputs.path)
    [_, merge_commit] = workspace.running_series.commits()
    assert workspace.running_series.read_commit(merge_commit.label).count() == 3


def test_incremental_refresh_does_not_require_earlier_input(
    spark, inputs, workspace, tmp_path
):
    inputs.add(invoice_lines=INVOICE_LINES + LATE_INVOICE_LINES)
    spend.monthly_spend_merge(spark, inputs.path, workspace.root)
    new_lines = [line(2, "1/2/2011 0:00", 1, 5, loaded=date(2025, 11, 17))]
    incremental_dir = Inputs(tmp_path / "next").add(invoice_lines=new_lines)
    features_df = features.feature_table_refresh(spark, incremental_dir, workspace.root)
    full_input_dir = inputs.add(invoice_lines=new_lines)
    assert_matches_sql(
        features_df.drop("refreshed"), features_sql.OBSERVED_FEATURES, full_input_dir
    )
    assert_same_rows(
        features_df.filter("refreshed").select("customer_id", "target"), [(2, 12.0)]
    )


def test_head_and_tail_time_splits_round_test_size_differently(spark, inputs):
    test_sizes = {
        1: (1, 1),
        4: (1, 1),
        10: (2, 2),
        11: (3, 2),
        12: (3, 2),
        15: (3, 3),
        35: (7, 7),
    }
    inputs.add(
        invoice_lines=[
            row for n_rows in test_sizes for row in history(n_rows, [1] * n_rows)
        ]
    )
    for row in features.time_holdout_split(spark, inputs.path).collect():
        expected = tuple(
            row.n_rows - row.row_no < test_size for test_size in test_sizes[row.n_rows]
        )
        assert (row.is_test_head, row.is_test_tail) == expected


def test_random_split_is_unbiased_and_independent_of_row_order(spark, sample, inputs):
    rows = features.random_holdout_split(spark, sample).collect()
    test_counts = Counter(row.invoice_month for row in rows if row.is_test)
    assert abs(test_counts.total() - len(rows) / 5) <= 2 * math.sqrt(len(rows))
    for invoice_month, row_count in Counter(row.invoice_month for row in rows).items():
        assert abs(test_counts[invoice_month] - row_count / 5) <= 2 * math.sqrt(
            row_count
        )

    reversed_lines = read_stored_rows(sample, "invoice_lines")[::-1]
    for offset in range(3):
        inputs.add(invoice_lines=reversed_lines[offset::3])
    assert_same_rows(features.random_holdout_split(spark, inputs.path), rows)
    assert set(features.random_holdout_split(spark, sample, seed=7).collect()) != set(
        rows
    )


def test_one_hot_encoding_is_case_sensitive(spark, inputs, workspace):
    countries = ["A", "B", "b", "B ", "c.`d`", None]
    inputs.add(invoice_lines=[line(1, "", None, 2, country=name) for name in countries])
    encoded_df = features.encode_line_features(spark, inputs.path, workspace.root)
    assert_matches_sql(encoded_df, features_sql.ENCODE_LINE_FEATURES, inputs.path)
    column_by_category = {
        row["value"]: row["column_name"]
        for row in read_report(workspace, "encoded_lines_legend")
    }
    assert list(column_by_category) == ["B", "B ", "b", "c.`d`"]
    stored_rows = workspace.table("encoded_lines").read().collect()
    assert [
        sum(row[name] for row in stored_rows) for name in column_by_category.values()
    ] == [1, 1, 1, 1]


def test_one_hot_columns_are_split_across_tables_above_column_limit(
    spark, inputs, workspace, monkeypatch
):
    monkeypatch.setattr("spendloom.sources.workspace.COLUMNS_PER_GROUP", 3)
    inputs.add(
        invoice_lines=[line(1, "", product=name, country=name) for name in "abcdefgh"]
    )
    encoded_df = features.encode_line_features(spark, inputs.path, workspace.root)
    assert_matches_sql(encoded_df, features_sql.ENCODE_LINE_FEATURES, inputs.path)
    legend = read_report(workspace, "encoded_lines_legend")
    table_names = {entry["table_name"] for entry in legend}
    rows_by_table = {
        name: workspace.table(name).read().collect() for name in table_names
    }
    stock_codes = {row.row_no: row.stock_code for row in rows_by_table["encoded_lines"]}
    assert len(rows_by_table) == 3 and [entry["value"] for entry in legend] == list(
        "bcdefgh"
    )
    for entry in legend:
        flagged_row_nos = [
            row.row_no
            for row in rows_by_table[entry["table_name"]]
            if row[entry["column_name"]]
        ]
        assert [stock_codes[row_no] for row_no in flagged_row_nos] == [entry["value"]]
