"""Test each job's boundary conditions against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from spendloom.plans import features, monitoring, registry, segments, spend
from tests.builders import (
    make_expense,
    history,
    make_leaf,
    make_log_record,
    month,
    make_request,
)
from tests.compare import assert_same_rows

BASE_TIMESTAMP = datetime(2025, 3, 1, 8)


@pytest.fixture
def stored_models(inputs):
    """Create inputs where every customer spends 10 a month and the global model predicts 12.

    Customer 1's model is more accurate than the global model, customer 2's ties with it,
    and customer 3 is one month short of the required history.
    """
    month_counts = {1: 13, 2: 10, 3: 9, 4: 10}
    return inputs.add(
        invoice_lines=[
            line
            for c, count in month_counts.items()
            for line in history(c, [10] * count)
        ],
        global_trees=[(0, [make_leaf(12)])],
        customer_models=[
            (c, "p", [[make_leaf(value)]]) for c, value in {1: 11, 2: 8, 3: 10}.items()
        ],
        score_requests=[make_request(c or 0, c) for c in (1, 2, 3, 4, None)],
    )


def test_degradation_threshold_is_exclusive_and_mape_is_null_for_zero_actual(
    spark, inputs
):
    predictions_by_month = {1: [110], 2: [2, 16], 3: [80, math.nan], 4: [7]}
    inputs.add(
        invoice_lines=history(1, [100, 0, 100]),
        prediction_log=[
            make_log_record(datetime(2020, month_number, 5), 1, prediction)
            for month_number, predictions in predictions_by_month.items()
            for prediction in predictions
        ],
    )
    expected = [
        (month(1, 2020), "global", 1, 100, 10, 10, None, False),
        (month(2, 2020), "global", 2, 130, 9, None, 100, False),
        (month(3, 2020), "global", 1, 400, 20, 20, 130, True),
    ]
    assert_same_rows(monitoring.accuracy_monitor(spark, inputs.path), expected)
    alerts_df = monitoring.model_degradation_alerts(spark, inputs.path)
    assert_same_rows(alerts_df, [(1, "global_model", month(3, 2020), 1, 400, 120)])


def test_run_metrics_count_only_first_attempt_per_customer(spark, inputs):
    attempts = [
        (c, mse, "trained") for c, mse in enumerate((0.5, 999.5, 1000, 2000, math.nan))
    ]
    attempts += [
        (0, 9e9, "trained"),
        (7, None, "error:x"),
        (8, None, "not_enough_data"),
    ]
    rows = [(index, *attempt, BASE_TIMESTAMP) for index, attempt in enumerate(attempts)]
    inputs.add(training_metrics=[*rows, (99, 0, 5.0, "Trained", datetime(2025, 3, 2))])
    assert sorted(registry.training_run_summary(spark, inputs.path).collect()) == [
        (BASE_TIMESTAMP.date(), 5, 1, 1, 1000, 999.75),
        (date(2025, 3, 2), 0, 1, 0, None, None),
    ]
    assert sorted(registry.error_distribution(spark, inputs.path).collect()) == [
        (BASE_TIMESTAMP.date(), 0, 1, 0.25, 0.5, 0.5),
        (BASE_TIMESTAMP.date(), 3, 1, 0.25, 999.5, 999.5),
        (BASE_TIMESTAMP.date(), 4, 2, 0.5, 1000, 2000),
    ]


def test_eligibility_at_threshold_boundaries(spark, inputs):
    lines = [
        line for count in (9, 10, 12, 19, 20) for line in history(count, [1] * count)
    ]
    inputs.add(invoice_lines=lines + history(2, [1, *[None] * 11, 1]))
    eligible = "eligible"
    ineligible = "not_enough_data"
    assert sorted(features.customer_eligibility(spark, inputs.path).collect()) == [
        (2, 2, 12, ineligible, ineligible, eligible),
        (9, 9, 8, ineligible, ineligible, "insufficient_months(8)"),
        (10, 10, 9, eligible, ineligible, "insufficient_months(9)"),
        (12, 12, 11, eligible, ineligible, "insufficient_months(11)"),
        (19, 19, 18, eligible, ineligible, eligible),
        (20, 20, 19, eligible, eligible, eligible),
    ]


def test_profiles_include_zero_spend_months_and_exclude_missing_months(spark, inputs):
    inputs.add(invoice_lines=history(1, [-6, None, 0, 21]))
    assert spend.customer_spend_profile(spark, inputs.path).collect() == [
        (1, 5, 21, -6, 3)
    ]
    assert sorted(
        features.past_only_profile_features(spark, inputs.path).collect()
    ) == [
        (1, month(1, 2020), -6, 0, 0, 0, 0),
        (1, month(3, 2020), 0, -6, -6, -6, 1),
        (1, month(4, 2020), 21, -3, 0, -6, 2),
    ]


def test_segments_handle_refund_invalid_date_and_empty_segment(spark, inputs):
    inputs.add(
        segment_rules=[
            (name, "description", name) for name in ("car", "gym", "tax", "boat")
        ],
        expenses=[
            make_expense("1/5/2025", "gym", "CAR tax, car", None, 10, 20),
            make_expense("2025-01-31", None, "scarf", None, -10, None),
            make_expense("2/30/2025", None, "car gym tax", None, 1, 2),
        ],
    )
    assert sorted(segments.segment_totals(spark, inputs.path).collect()) == [
        ("boat", 0, 0, 0, 0, 0),
        ("car", 3, 1, 22, 0, 20),
        ("gym", 1, 1, 2, 0, 0),
        ("tax", 2, 11, 22, 10, 20),
    ]
    assert sorted(segments.segment_overlap(spark, inputs.path).collect()) == [
        ("car", "gym", 1, 1, 2),
        ("car", "tax", 2, 11, 22),
        ("gym", "tax", 1, 1, 2),
    ]
    assert sorted(segments.segment_monthly_costs(spark, inputs.path).collect()) == [
        ("car", month(1), "My Net Cost", 0),
        ("car", month(1), "Original Cost", 20),
        ("tax", month(1), "My Net Cost", 10),
        ("tax", month(1), "Original Cost", 20),
    ]


def test_duplicate_json_key_uses_last_value(spark, inputs):
    # The last three files intentionally contain malformed JSON.
    duplicate_key_json = '{"mse": 1, "other": [], "mse": 2.5}'
    payloads = [
        duplicate_key_json,
        duplicate_key_json[:-1],
        f"{duplicate_key_json} {{}}",
        duplicate_key_json.replace('"', "'"),
    ]
    files = [
        (f"experiment/customers/{n}/metrics.json", BASE_TIMESTAMP, payload)
        for n, payload in enumerate(payloads)
    ]
    registry_df = registry.experiment_registry(spark, inputs.add(artifact_files=files))
    assert registry_df.select("folder", "mse").collect() == [("0", 2.5)]
