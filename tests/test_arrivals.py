"""Test that late-arriving files are ingested exactly once, without reprocessing earlier files."""

from datetime import date, datetime
from pathlib import Path

import pytest
from spendloom.plans import features, logs, logs_sql, spend
from spendloom.streaming import final_tables_sql
from spendloom.streaming.monitoring import stream_drift
from spendloom.streaming.scoring import stream_scoring_model_rollout
from tests.builders import (
    make_leaf,
    make_log_record,
    make_metadata_file,
    month,
    make_request,
    crash_before_publish,
)
from tests.compare import assert_matches_sql, assert_same_rows

TODAY = date(2025, 11, 20)
JANUARY, FEBRUARY, AUGUST = (datetime(2025, number, 9) for number in (1, 2, 8))


def test_daily_log_appends_exactly_once_after_crash_and_late_data(
    spark, inputs, workspace
):
    inputs.add(prediction_log=[make_log_record(JANUARY, 1, 5)] * 3)
    with crash_before_publish("workspace/daily_log"):
        logs.prediction_log_append(spark, inputs.path, workspace.root)
    for rows in (
        [make_log_record(FEBRUARY, 1, 5)],
        [make_log_record(JANUARY, 1, 5)],
        [],
    ):
        summary_df = logs.prediction_log_append(
            spark, inputs.add(prediction_log=rows), workspace.root
        )
        assert_matches_sql(summary_df, logs_sql.PREDICTION_LOG_APPEND, inputs.path)
    assert sorted(row.record_count for row in summary_df.collect()) == [1, 4]


def test_csv_exports_are_ingested_once_and_rejected_if_modified(
    spark, inputs, workspace
):
    folder = Path(inputs.path, "invoice_lines.csv")
    folder.mkdir()
    template = "CustomerID,InvoiceDate,Quantity,UnitPrice,Description\n7,1/5/2025 8:00,1,10,{}\n"
    for total, name, description in (
        (10, "a é.csv", "plain"),
        (20, "b.csv", '"two\nlines"'),
    ):
        (folder / name).write_text(template.format(description))
        assert (
            spend.monthly_spend_merge(spark, inputs.path, workspace.root).first().target
            == total
        )
    (folder / "b.csv").write_text(template.format("rewritten at greater length"))
    with pytest.raises(ValueError, match="changed after.*b.csv"):
        spend.monthly_spend_merge(spark, inputs.path, workspace.root)


def test_drift_includes_late_rows_for_already_checked_month(spark, inputs, workspace):
    stream_drift(
        spark,
        inputs.add(prediction_log=[make_log_record(JANUARY, 1, 10)]),
        workspace.root,
    )
    inputs.add(
        prediction_log=[
            make_log_record(JANUARY, 1, 1000),
            make_log_record(FEBRUARY, 1, 10),
        ]
    )
    drift_df = stream_drift(spark, inputs.path, workspace.root)
    assert_matches_sql(drift_df, final_tables_sql.STREAM_DRIFT, inputs.path)

    inputs.add(prediction_log=[make_log_record(JANUARY, 1, 980, late=4)])
    drift_df = stream_drift(spark, inputs.path, workspace.root).filter(
        "column_name != 'customer_id'"
    )
    assert sorted(row[:4] for row in drift_df.collect()) == [
        (month(1), "prediction", None, 505),
        (month(2), "feat_late", None, 4),
        (month(2), "prediction", 505, 500),
    ]


def test_scores_requests_arriving_after_model_rollout(spark, inputs, workspace):
    inputs.add(
        global_trees=[(0, [make_leaf(1)])],
        customer_models=[(7, "p", [[make_leaf(5)]])],
        artifact_files=[make_metadata_file(7, "p")],
    )
    for first_id in (1, 3):
        inputs.add(
            score_requests=[
                make_request(first_id, 7, JANUARY),
                make_request(first_id + 1, 7, AUGUST),
            ]
        )
        predictions_df = stream_scoring_model_rollout(
            spark, inputs.path, workspace.root
        )
    assert_same_rows(
        predictions_df.select("request_id", "prediction"),
        [(1, 1), (2, 5), (3, 1), (4, 5)],
    )
