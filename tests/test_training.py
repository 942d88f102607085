"""Test training jobs: holdout accuracy, model persistence, failure isolation and retraining."""

import json
import statistics
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from spendloom.models.packing import unpack_model_column
from spendloom.schemas import OBSERVED_FEATURES
from tests.builders import (
    make_df,
    month,
    list_published_files,
)


def predict_least_squares(rows):
    feature_cols = ("day_of_week", "week_of_year", "month", "lag_1", "rolling_3_mean")
    x = np.array([[1, *(row[name] for name in feature_cols)] for row in rows], float)
    return x @ np.linalg.lstsq(x, [row["target"] for row in rows])[0]


def test_forests_are_written_in_small_row_groups(spark, workspace):
    # Put skipped customers first: by default, their tiny rows would make the Parquet writer
    # defer its next row group size check past the large rows.
    blobs = [None] * 500 + [
        np.random.default_rng(seed).bytes(100_000) for seed in range(200)
    ]
    models_df = make_df(spark, enumerate(blobs), "customer_id bigint, trees binary")
    workspace.forests.save_customers(models_df.coalesce(1), OBSERVED_FEATURES)
    [parquet_file] = list_published_files(workspace, "models/forests/customers")
    assert pq.read_metadata(parquet_file).num_row_groups >= 3
