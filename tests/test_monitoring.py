"""Test prediction logging and monitoring. Malformed records are synthetic."""

import json
import math
from datetime import datetime
from pathlib import Path

import pytest

from spendloom.operators.drift import DriftRule
from spendloom.plans import logs, logs_sql, monitoring, monitoring_sql
from spendloom.schemas import OBSERVED_FEATURES
from tests.builders import make_log_record, list_published_files, read_published_lines
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query

JAN, FEB, APR = (
    datetime(2025, month_num, 5, 8, 0, 0, 123_456) for month_num in (1, 2, 4)
)


def make_predictions(customer_id, *values):
    return [make_log_record(JAN, customer_id, value) for value in values]


def test_first_run_writes_history_and_baseline_without_alerts(spark, inputs, workspace):
    known_customer = dict(
        zip(OBSERVED_FEATURES, (2, 45, 11, 410, 700, 100, 240, 400, 390))
    )
    new_customer = dict(zip(OBSERVED_FEATURES, (5, 45, 11, 130, 230, 10, 25, 118, 110)))
    high, low = 913.9276499999995, 136.3825262968273
    log = [
        make_log_record(JAN, 12437, high, "customer_12437_model", **known_customer),
        make_log_record(JAN, 9999, low, **new_customer),
    ]
    stats_df = monitoring.monitor_predictions(
        spark, inputs.add(prediction_log=log), workspace.root
    )
    expected = [
        (12437, "customer_12437_model", high, None, high, high, 1, False, False),
        (9999, "global_model", low, None, low, low, 1, False, False),
    ]
    assert_same_rows(stats_df, expected)
    columns = [
        "customer_id",
        "prediction",
        *(f"feat_{name}" for name in OBSERVED_FEATURES),
    ]
    means = [11218, 525.1550881484134, 3.5, 45, 11, 270, 465, 55, 132.5, 259, 250]
    assert_same_rows(workspace.baseline.read(), zip(columns, means))
    output_dirs = {path.name for path in Path(workspace.root, "monitoring").iterdir()}
    assert output_dirs == {"history", "baseline"}


def test_second_run_detects_drift_from_previous_run(spark, inputs, workspace):
    for prediction in (100, 9000):
        inputs.add(prediction_log=make_predictions(1, prediction))
        monitoring.monitor_predictions(spark, inputs.path, workspace.root)
    assert len(workspace.table("monitoring/history").commits()) == 2
    assert len(read_published_lines(workspace, "monitoring/alerts")) == 2
    [drift_record] = map(
        json.loads, read_published_lines(workspace, "monitoring/drift")
    )
    expected = ["prediction", 100, 4550, pytest.approx(44.5), "DRIFT DETECTED"]
    assert list(drift_record.values()) == expected


def test_empty_log_writes_no_output(spark, inputs, workspace):
    for job in (monitoring.monitor_predictions, monitoring.prediction_alerts):
        assert job(spark, inputs.add(prediction_log=[]), workspace.root).collect() == []
    assert not Path(workspace.root).exists()


def test_alert_thresholds_are_exclusive(spark, inputs, workspace):
    log = make_predictions(1, 2500, 3000, 3500) + make_predictions(2, 0, math.nan, None)
    log += (
        make_predictions(3, -1)
        + make_predictions(4, 2500, 3001, 3502)
        + make_predictions(None, -1)
    )
    alerts_df = monitoring.prediction_alerts(
        spark, inputs.add(prediction_log=log), workspace.root
    )
    expected = [
        (3, "suspicious_mean", -1, "Suspicious mean prediction for customer 3: -1.0"),
        (
            4,
            "high_volatility",
            501,
            "High prediction volatility for customer 4 (std=501.0)",
        ),
        (
            4,
            "suspicious_mean",
            3001,
            "Suspicious mean prediction for customer 4: 3001.0",
        ),
    ]
    assert_same_rows(alerts_df, expected)
    assert set(read_published_lines(workspace, "monitoring/alerts")) == {
        row[3] for row in expected
    }


@pytest.mark.parametrize(
    ("rule", "drifted"),
    [(DriftRule(), "ac"), (DriftRule(absolute=True, ignore=("feat_a",)), "cdf")],
)
def test_drift_denominator_is_signed_unless_absolute(spark, inputs, rule, drifted):
    baseline = {
        "a": 100,
        "b": 100,
        "c": 0,
        "d": -100,
        "e": math.nan,
        "f": -1e-5,
        "gone": 1,
    }
    inputs.add(
        prediction_log=[
            make_log_record(JAN, None, None, a=140, b=130, c=1, d=-200, e=5, f=1, new=1)
        ],
        drift_baseline=[(f"feat_{name}", mean) for name, mean in baseline.items()],
    )
    drift_df = monitoring.drift_report(spark, inputs.path, rule=rule).select(
        "column_name", "drifted"
    )
    assert_same_rows(drift_df, [(f"feat_{name}", name in drifted) for name in "abcdef"])


@pytest.fixture
def sparse_log(inputs):
    """Build a log with no valid value in February's record and large, near-equal April values."""
    log = [
        make_log_record(JAN, 1, None, "b", x=1),
        make_log_record(JAN, 1, 0.1, "a"),
        make_log_record(FEB, None, None, x="?"),
    ]
    log += [
        make_log_record(APR, 1, 0.1, x=9, X=1, customer_id=5),
        (APR, 1, '{"x": 1', 0.1, "c"),
    ]
    log += [make_log_record(ts, 2**62, 1e9 + n) for n, ts in enumerate((JAN, APR, APR))]
    return inputs.add(prediction_log=log)


def test_daily_drift_forward_fills_means_across_runs_without_values(
    spark, sparse_log, workspace
):
    drift_df = monitoring.drift_across_runs(spark, sparse_log, workspace.root)
    assert_matches_sql(drift_df, monitoring_sql.DRIFT_ACROSS_RUNS, sparse_log)
    report_files = list_published_files(workspace, "monitoring/daily_drift")
    assert {file.parent.name for file in report_files} == {"run_date=2025-04-05"}


def test_monthly_rerun_overwrites_only_that_month(spark, inputs, sparse_log, workspace):
    history_df = monitoring.monitor_run_history(spark, sparse_log, workspace.root)
    assert_matches_sql(history_df, monitoring_sql.MONITOR_RUN_HISTORY, sparse_log)
    inputs.add(prediction_log=make_predictions(1, 0.1))
    rerun_df = monitoring.monitor_run_history(
        spark, sparse_log, workspace.root, only_month="2025-02-01"
    )
    assert [
        row.num_samples for row in sorted(rerun_df.collect()) if row.customer_id == 1
    ] == [2, 3, 4]


def test_appends_accumulate_and_are_idempotent_per_label(spark, sparse_log, workspace):
    first_df = logs.prediction_log_append(spark, sparse_log, workspace.root)
    assert_matches_sql(first_df, logs_sql.PREDICTION_LOG_APPEND, sparse_log)
    assert_same_rows(
        logs.prediction_log_append(spark, sparse_log, workspace.root),
        first_df.collect(),
    )
    second_df = logs.prediction_log_append(
        spark, sparse_log, workspace.root, label="late"
    )
    assert [row.record_count for row in sorted(second_df.collect())] == [6, 2, 8]
    assert (
        len({file.parent.name for file in list_published_files(workspace, "daily_log")})
        == 3
    )


def test_flatten_avoids_feature_column_name_collisions(spark, sparse_log, workspace):
    flat_df = logs.flatten_prediction_features(spark, sparse_log, workspace.root)
    assert_matches_sql(flat_df, logs_sql.FLATTEN_PREDICTION_FEATURES, sparse_log)
    stored_df = (
        workspace.table("flat_log").read().select("feat_X", "feat_x_2").dropna("all")
    )
    assert_same_rows(stored_df, [(None, 1.0), (1.0, 9.0)])


def test_flatten_splits_features_across_tables_above_column_limit(
    spark, sparse_log, workspace, monkeypatch
):
    monkeypatch.setattr(
        "spendloom.sources.workspace.COLUMNS_PER_GROUP", len(OBSERVED_FEATURES)
    )
    flat_df = logs.flatten_prediction_features(spark, sparse_log, workspace.root)
    assert_matches_sql(flat_df, logs_sql.FLATTEN_PREDICTION_FEATURES, sparse_log)
    joined_df = (
        workspace.table("flat_log")
        .read()
        .join(workspace.table("flat_log_2").read(), "row_no")
    )
    assert joined_df.count() == flat_df.count()
    assert_same_rows(
        joined_df.select("feat_X", "feat_x_2").dropna("all"), [(None, 1.0), (1.0, 9.0)]
    )


def test_malformed_prediction_files_are_quarantined(spark, inputs, workspace):
    assert (
        logs.prediction_file_scan(spark, inputs.add(artifact_files=[])).collect() == []
    )
    record = {"timestamp": JAN.isoformat(), "model_used": "m"}
    payloads = {
        "whole.json": record
        | {"customer_id": 2**63 - 1, "features": {"b": "text", "a": 1}},
        "odd.json": record | {"customer_id": 7.5, "prediction": "1", "features": [1]},
        "undated.json": record | {"timestamp": "yesterday"},
        "nameless.json": record | {"model_used": 5},
        "list.json": [record],
        "other.JSON": record,
    }
    files = [
        (f"predictions/{name}", JAN, json.dumps(payload))
        for name, payload in payloads.items()
    ]
    scanned_df = logs.prediction_file_scan(
        spark, inputs.add(artifact_files=files), workspace.root
    )
    expected = [
        ("predictions/whole.json", JAN, 2**63 - 1, None, "m", ["a", "b"]),
        ("predictions/odd.json", JAN, None, None, "m", []),
    ]
    assert_same_rows(scanned_df, expected)
    reasons = zip(["no readable timestamp", "no model name", "not a JSON object"])
    assert_same_rows(
        workspace.rejects("prediction_files").read().select("reason"), reasons
    )


def test_approx_distinct_counts_and_quantiles_are_within_tolerance(spark, sample):
    exact_sql = f"""
        SELECT log_month, model_kind, count(DISTINCT customer_id), list(prediction)
        FROM ({logs_sql.LOG}) WHERE prediction IS NOT NULL GROUP BY ALL
    """
    groups = {
        row[:2]: row[2:] for row in run_duckdb_query(exact_sql, sample).fetchall()
    }
    for row in logs.prediction_spread_approx(spark, sample).collect():
        customer_count, values = groups.pop(row[:2])
        assert row.n_predictions == len(values)
        assert row.approx_customers == pytest.approx(customer_count, rel=0.03)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95)):
            assert sum(value < estimate for value in values) <= (
                quantile + 0.002
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.002
            ) * len(values)
    assert not groups
