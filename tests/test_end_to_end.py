"""Test running and resuming the end-to-end forecasting pipeline."""

import pytest
from spendloom.plans.end_to_end import spend_forecast_end_to_end
from tests.builders import history


def test_stage_requires_upstream_output(spark, inputs, workspace):
    def run_stages(*stages):
        spend_forecast_end_to_end(spark, inputs.path, workspace.root, stages=stages)

    inputs.add(invoice_lines=history(1, [3, 4]))
    with pytest.raises(ValueError, match="Unknown stages"):
        run_stages("deploy")
    with pytest.raises(FileNotFoundError, match="series"):
        run_stages("snapshot", "build_features")
    run_stages("roll_up", "build_features")
    assert workspace.features.read().count() == 2
