"""Test model registries, the model store and training records. Malformed files are synthetic."""

import math
from datetime import datetime

import pytest

from spendloom.models.inspection import describe_models
from spendloom.models.packing import pack_model_column
from spendloom.operators.training_runs import training_records
from spendloom.plans import registry, registry_sql
from spendloom.schemas import INPUT_SCHEMAS, TREES
from tests.builders import (
    make_df,
    make_leaf,
    make_metadata_file,
    read_report,
    read_stored_rows,
    make_stump,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query

MONDAY = datetime(2025, 6, 2, 3)
TUESDAY = datetime(2025, 6, 3, 3)
METRICS = [
    (5, 1, 4.0, "trained", MONDAY),
    (1, 1, None, "error:worker lost", TUESDAY),
    (6, 2, 9.0, "trained", MONDAY),
    (2, 2, math.nan, "trained", TUESDAY),
    (3, 2, 7.0, "trained", TUESDAY),
]


def test_registry_uses_latest_valid_folder(spark, inputs, workspace):
    files = [
        make_metadata_file("1", "old"),
        make_metadata_file("1.0", "new", modified=MONDAY),
        make_metadata_file("2", "elsewhere"),
        make_metadata_file("3_old", "any"),
        ("local/customer/4/metadata.json", MONDAY, '{"model_path": "cut'),
        (
            "local/customer/5/metadata.json",
            MONDAY,
            '{"model_path": 5, "features_used": "month"}',
        ),
        ("local/customer/6/notes.txt", MONDAY, "{}"),
    ]
    models = [
        (1, "new", [[make_leaf(1)]]),
        (2, "here", [[make_leaf(1)]]),
        (5, "5", [[make_leaf(1)]]),
    ]
    inputs.add(artifact_files=files, customer_models=models)
    expected = [
        (1, "new", ["month", "lag_1"], "active", None, "unknown"),
        (2, "elsewhere", ["month", "lag_1"], "model_missing", None, "unknown"),
        (5, None, None, "model_missing", None, "unknown"),
    ]
    assert_same_rows(
        registry.build_model_registry(spark, inputs.path, workspace.root), expected
    )
    skipped = {
        row["folder"] for row in read_report(workspace, "registry/skipped_folders")
    }
    assert skipped == {"3_old", "4", "6"}
    assert read_report(workspace, "registry/counts") == [
        {"registered": "3", "model_missing": "2"}
    ]


@pytest.mark.parametrize("max_pending", [1, 16])
def test_upsert_handles_duplicate_and_out_of_order_runs(
    spark, workspace, monkeypatch, max_pending
):
    monkeypatch.setattr("spendloom.sources.store.MAX_PENDING_UPSERTS", max_pending)
    for run_time in (TUESDAY, MONDAY, TUESDAY):
        run_df = make_df(
            spark,
            (m for m in METRICS if m[4] == run_time),
            INPUT_SCHEMAS["training_metrics"],
        )
        registry.record_training_run(workspace, run_df)
    expected = [
        (1, "error:worker lost", TUESDAY, MONDAY, 4.0),
        (2, "trained", TUESDAY, TUESDAY, None),
    ]
    assert_same_rows(training_records(workspace.training_records.read()), expected)


def test_error_bucket_boundaries_are_exact_powers_of_ten(spark, inputs):
    powers = [10.0**n for n in range(0, 20)]
    errors = [
        0.0,
        -1.0,
        math.inf,
        *powers,
        *(math.nextafter(power, 0) for power in powers),
    ]
    inputs.add(
        training_metrics=[
            (n, n, mse, "trained", MONDAY) for n, mse in enumerate(errors)
        ]
    )
    buckets_df = registry.error_distribution(spark, inputs.path)
    assert_matches_sql(buckets_df, registry_sql.ERROR_DISTRIBUTION, inputs.path)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, sample):
    exact_sql = f"""
        SELECT run_date, list(mse ORDER BY mse) FROM ({registry_sql.RUN_ATTEMPTS})
        WHERE mse IS NOT NULL GROUP BY run_date
    """
    errors_by_run = dict(run_duckdb_query(exact_sql, sample).fetchall())
    for run_date, count, *estimates in registry.error_quantiles_approx(
        spark, sample
    ).collect():
        errors = errors_by_run.pop(run_date)
        assert count == len(errors)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                abs(errors.index(estimate) + 1 - quantile * count) <= 1 + 0.001 * count
            )
    assert not errors_by_run


def test_model_store_round_trip_preserves_trees(spark, tiny_sample, workspace):
    registry.model_store_roundtrip(spark, tiny_sample, workspace.root)
    customer_id, _, customer_trees = read_stored_rows(tiny_sample, "customer_models")[0]
    global_trees = [
        nodes for _, nodes in sorted(read_stored_rows(tiny_sample, "global_trees"))
    ]
    for name, expected in (
        (f"customer_{customer_id}_model", customer_trees),
        ("global_model", global_trees),
    ):
        loaded = workspace.forests.load(name).toArrow().sort_by("tree_no")
        assert loaded["nodes"].to_pylist() == expected


def test_save_overwrites_only_matching_model(spark, workspace):
    store = workspace.forests
    schema = f"customer_id bigint, trees {TREES}"
    # Nodes are out of topological order: the root's children come after its grandchildren.
    root, inner = (make_stump(name, 0, 0, 0)[0] for name in ("month", "lag_1"))
    unordered_tree = [
        root | {"left_node": 4, "right_node": 3},
        make_leaf(-1),
        make_leaf(2),
        make_leaf(3),
        inner,
    ]
    for rows in (
        [(1, [[make_leaf(1)]] * 3), (2, [[make_leaf(2)]])],
        [(1, [unordered_tree])],
    ):
        models_df = make_df(spark, rows, schema).withColumn(
            "trees", pack_model_column("trees")
        )
        store.save_customers(models_df, ["month", "lag_1"])
    expected = [
        ("customer_1_model", 1, 5, 2, ["lag_1", "month"], -1.0, 3.0),
        ("customer_2_model", 1, 1, 0, [], 2.0, 2.0),
    ]
    assert_same_rows(describe_models(store.load_all()), expected)
    for missing_model in ("customer_3_model", "global_model"):
        with pytest.raises(FileNotFoundError, match=missing_model):
            store.load(missing_model)
