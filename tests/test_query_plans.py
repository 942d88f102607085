"""Check physical plans for regressions in shuffle count, column pruning and predicate pushdown."""

import re

import pytest

from spendloom.cli import jobs


def get_query_plan(spark, data_dir, job_name, capsys):
    jobs()[job_name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("segment_tagging", 0),
        ("monthly_spend", 1),
        ("invoice_quality_gate", 1),
        ("month_category_totals", 1),
        ("segment_monthly_costs", 1),
        ("prediction_spread_approx", 1),
        ("calendar_features", 2),
        ("past_only_profile_features", 2),
    ],
)
def test_reports_run_in_jvm_with_expected_shuffle_count(
    spark, tiny_sample, capsys, name, shuffles
):
    plan = get_query_plan(spark, tiny_sample, name, capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_monthly_spend_uses_column_pruning_and_predicate_pushdown(
    spark, tiny_sample, capsys
):
    plan = get_query_plan(spark, tiny_sample, "monthly_spend", capsys)
    scanned_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert scanned_columns == ["quantity", "invoice_date", "unit_price", "customer_id"]
    assert "IsNotNull(customer_id)" in re.search("PushedFilters: .*", plan)[0]


def test_prediction_statistics_prune_features_column(spark, tiny_sample, capsys):
    plan = get_query_plan(spark, tiny_sample, "prediction_spread_approx", capsys)
    assert "features" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize("name", ["invoice_csv_scan", "invoice_column_types"])
def test_invoice_file_content_is_scanned_once(spark, tiny_sample, capsys, name):
    assert (
        len(
            re.findall(
                "ReadSchema: .*content",
                get_query_plan(spark, tiny_sample, name, capsys),
            )
        )
        == 1
    )
