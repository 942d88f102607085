"""Test the FTRL optimiser against its formulas and the language classifier on held-out data."""

import math
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendloom.llm import jobs
from spendloom.llm.ftrl import Ftrl, fit_temperature, softmax
from spendloom.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    add_clashing_columns,
    filter_rows_with_ids,
)

# Synthetic languages. The first two differ only in letter order.
SYLLABLES_BY_LANGUAGE = {
    "aa": ("kat", "mol", "sip"),
    "bb": ("tak", "lom", "pis"),
    "cc": ("да", "нет", "語"),
}
SMALL_TRAINING_CONFIG = TrainingConfig(
    bucket_bits=14, max_examples=90, shard_examples=40
)


def make_labelled_row(seed: int, language: str) -> tuple[int, str, str]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 3)))
        for _ in range(12)
    )
    return seed, " ".join(words), language


LABELLED_ROWS = [
    make_labelled_row(n, "cc" if n < 4 else "bb" if n < 60 else "aa")
    for n in range(900)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *LABELLED_ROWS,
        *EDGE_CASE_ROWS,
        LABELLED_ROWS[0],
        (950, None, "xx"),
        (951, "42!", "yy"),
    ]
    return fit_language_model(
        add_clashing_columns(documents(spark, rows)), SMALL_TRAINING_CONFIG
    )


def test_ftrl_single_update_matches_formula():
    optimiser = Ftrl(rate=0.5, smoothing=1, l1=0.1, l2=2)
    example = np.array([0, 2]), np.float32([1, 0.1]), np.array([0, 2]), np.array([1])
    state = Ftrl.start(3, 2)
    optimiser.learn(state, *example)
    weights = optimiser.weights(state)
    expected_weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2)
    assert (
        np.allclose(weights[0], [-expected_weight, expected_weight])
        and not weights[1:].any()
    )


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5_000, 1))).sum(axis=1)
    assert math.isclose(fit_temperature(logits * 4, labels), 4, rel_tol=0.1)


def test_rare_language_is_learned_despite_max_examples_limit(spark, model):
    rows = [
        make_labelled_row(2_000 + n, language)
        for n, language in enumerate([*SYLLABLES_BY_LANGUAGE] * 20)
    ]
    noisy_rows = [
        (doc_id, text.upper().replace(" ", "!! ")) for doc_id, text, _ in rows
    ]
    predictions = identify_languages(documents(spark, noisy_rows), model).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]
    assert (
        model.languages == tuple(SYLLABLES_BY_LANGUAGE)
        and len(model.weights) < len(model.idf) / 10
    )


def test_only_rows_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1009, "12 ² _ \u0301 😀")]
    predictions = identify_languages(
        add_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(
        row[0] for row in filter_rows_with_ids(rows)
    )
    undetermined = sorted(
        row for row in predictions if row.lang_pred not in SYLLABLES_BY_LANGUAGE
    )
    assert undetermined == [(doc_id, "und", 0.0) for doc_id in (1001, 1002, 1003, 1009)]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_model_is_independent_of_partitioning(spark):
    model_a, model_b = (
        fit_language_model(
            documents(spark, LABELLED_ROWS[:99], n), SMALL_TRAINING_CONFIG
        )
        for n in (1, 5)
    )
    assert np.allclose(model_a.weights, model_b.weights, atol=1e-5)
    assert model_a.temperature == model_b.temperature


def test_filter_keeps_matching_languages_and_preserves_schema(spark, model):
    rows = [
        make_labelled_row(1, "aa"),
        make_labelled_row(2, "bb"),
        (3, "?!"),
        (4, None),
        (5, "ξξξ"),
    ]
    docs = add_clashing_columns(documents(spark, rows))
    assert filter_by_language(docs, model).dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        1,
        2,
    ]
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=("bb",)).collect()
    ] == [2]


def test_filter_evaluates_each_row_in_one_scan_without_shuffle(
    spark, model, tmp_path, capsys
):
    rows = [
        make_labelled_row(1, "aa"),
        make_labelled_row(1, "aa"),
        (1, "?!"),
        (None, make_labelled_row(2, "bb")[1]),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    filtered_df = filter_by_language(spark.read.parquet(str(tmp_path / "docs")), model)
    assert [row[:3] for row in filtered_df.collect()] == rows[:2]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert filter_by_language(documents(spark, []), model).collect() == []


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []), SMALL_TRAINING_CONFIG)
    docs = documents(spark, [(1, "words"), (2, "123")])
    assert sorted(identify_languages(docs, empty_model).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]


def test_held_out_accuracy_on_sample_data(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    labels_by_id = dict(zip(docs["doc_id"], docs["lang"]))
    predictions = jobs.language_predictions(spark, sample).collect()
    expected_split = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels_by_id
    }
    assert {row.doc_id: row.held_out for row in predictions} == expected_split
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == labels_by_id[row.doc_id] for row in held_out])
    assert accuracy > 0.97
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.03
