"""Test that models have a small storage, shuffle and task memory footprint."""

import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendloom.models import packing
from spendloom.operators import registry
from spendloom.schemas import CALENDAR_FEATURES, INPUT_SCHEMAS, OBSERVED_FEATURES, TREES
from tests.builders import make_df, make_leaf, month, make_stump

FEATURES = ["größe", "b", "c"]


def generate_random_history(size, seed=0):
    rng = np.random.default_rng(seed)
    return rng.integers(-5, 5, (size, 3)).astype(float), rng.normal(size=size)


@pytest.mark.parametrize(("asking", "max_keys"), [(3, 100), (20, 100), (20, 0)])
def test_active_models_are_filtered_by_key(spark, monkeypatch, asking, max_keys):
    monkeypatch.setattr(registry, "MAX_BROADCAST_KEYS", max_keys)
    model_rows = [(n, "here") for n in (*range(12), 1, None)] + [(1, "old"), (2, None)]
    models_df = make_df(spark, model_rows, "customer_id bigint, model_path string")
    status = F.when(F.col("customer_id") == 0, "model_missing").otherwise("active")
    registry_df = models_df.filter("model_path IS DISTINCT FROM 'old'").withColumn(
        "status", status
    )
    active_df = registry.get_active_models_for_customers(
        spark.range(asking).toDF("customer_id"), models_df, registry_df
    )
    assert sorted(active_df.collect()) == [
        (n, "here") for n in (1, *range(1, min(asking, 12)))
    ]


def test_model_packing_round_trips_in_bounded_batches(spark, monkeypatch):
    rows = [
        (n, [make_stump("b", n, -n, n), [make_leaf(n)]][: n % 3] if n % 7 else None)
        for n in range(300)
    ]
    models_df = make_df(spark, rows, f"id bigint, trees {TREES}").coalesce(1)
    unpacked_df = models_df.withColumn(
        "trees", packing.unpack_model_column(packing.pack_model_column("trees"))
    )
    assert unpacked_df.collect() == models_df.collect()

    def encode_batch_size(batch):
        return pa.array([(len(batch) - batch.null_count).to_bytes(2)] * len(batch))

    monkeypatch.setattr(packing, "_pack_models", encode_batch_size)
    batch_sizes = [
        int.from_bytes(size)
        for (size,) in models_df.select(packing.pack_model_column("trees")).collect()
    ]
    assert max(batch_sizes) == packing.MODELS_AT_ONCE


@pytest.fixture
def model_shuffles(spark, capsys):
    """Yield a function that counts the shuffles of model data in a DataFrame's physical plan.

    Automatic broadcast joins are disabled to simulate tables too large to broadcast.
    """

    def count_shuffles(df):
        df.explain("formatted")
        return len(
            re.findall(r"\) Exchange\nInput .*\btrees#", capsys.readouterr().out)
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield count_shuffles
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def store_single_leaf_models(spark, store, features):
    models_df = make_df(
        spark, [(1, [[make_leaf(1)]])], f"customer_id bigint, trees {TREES}"
    )
    models_df = models_df.withColumn("trees", packing.pack_model_column("trees"))
    store.save_customers(models_df, features, replace_all=True)
    store.save_global(
        make_df(spark, [(0, [make_leaf(2)])], INPUT_SCHEMAS["global_trees"]), features
    )
    return store.customers.read()
