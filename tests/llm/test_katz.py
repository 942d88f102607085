"""Tests for the Katz back-off model against a recursive, dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendloom.llm import jobs
from spendloom.llm.katz import (
    NUM_PASSES,
    MASS_SCALE,
    KatzConfig,
    KatzModel,
    fit_and_score,
    fit_katz,
    good_turing_discount,
    score_katz,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    add_clashing_columns,
    filter_rows_with_ids,
    split_words,
)

START, END, UNKNOWN = "< s >", "< /s >", "< unk >"


class ReferenceKatzModel:
    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for offset in range(settings.order):
                self.after[context[offset:]][word] += 1
        count_of_counts = Counter(
            (len(c), n)
            for c, word_counts in self.after.items()
            for n in word_counts.values()
        )
        self.masses = [
            good_turing_discount([count_of_counts[context_len, n] for n in range(7)])
            for context_len in range(4)
        ]
        self.stored, self.backoff = cache(self.stored), cache(self.backoff)

    def events(self, text):
        context_len = self.settings.order - 1
        tokens = (START,) * context_len + (*split_words(text, lower=True), END)
        return [
            (tokens[i : i + context_len], word)
            for i, word in enumerate(tokens[context_len:])
        ]

    def stored(self, context):
        counts = self.after[context]
        min_count = self.settings.min_count if context else 1
        masses = self.masses[len(context)]
        discounted_counts = {
            word: masses[n] / MASS_SCALE if n <= 5 else n
            for word, n in counts.items()
            if n >= min_count
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        return {word: mass / total for word, mass in discounted_counts.items()}

    def backoff(self, context):
        stored_probs = self.stored(context)
        lower_order_mass = (
            sum(self.chance(context[1:], word) for word in stored_probs)
            if context
            else 0
        )
        return (1 - sum(stored_probs.values())) / (1 - lower_order_mass)

    def chance(self, context, word):
        if word in self.stored(context):
            return self.stored(context)[word]
        return self.backoff(context) * (
            self.chance(context[1:], word) if context else 1
        )

    def scores(self, rows):
        unigram_counts = self.after[()]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        for doc_id, text in filter_rows_with_ids(rows):
            ngrams = self.events(text)
            yield (
                *(
                    doc_id,
                    len(ngrams),
                    sum(word in unigram_counts for _, word in ngrams),
                ),
                sum(
                    math.log10((unigram_counts[word] + 1) / smoothed_total)
                    for _, word in ngrams
                ),
                sum(math.log10(self.chance(*ngram)) for ngram in ngrams),
            )


def generate_zipf_rows(doc_ids):
    rng = random.Random(doc_ids[0])
    return [
        (
            doc_id,
            " ".join(
                f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40))
            ),
        )
        for doc_id in doc_ids
    ]


def test_good_turing_discounts():
    assert [
        mass / MASS_SCALE for mass in good_turing_discount([0, 100, 30, 10])
    ] == pytest.approx([0, (0.6 - 0.3) / 0.7, (1 - 0.6) / 0.7], abs=1 / MASS_SCALE)
    assert (
        good_turing_discount([0, 0, 4, 0])
        == good_turing_discount([0, 1, 9, 9])
        == [0, MASS_SCALE, 2 * MASS_SCALE]
    )


def test_mass_does_not_overflow_for_uint32_counts():
    model = KatzModel(
        "", KatzConfig(order=1), 1, 0, discounted=([0, 5, 2 * MASS_SCALE - 1],)
    )
    masses = model.mass(1, np.array([0, 1, 2, 3, 2**31], np.uint32))
    assert masses.tolist() == [
        0,
        5,
        2 * MASS_SCALE - 1,
        3 * MASS_SCALE,
        2**31 * MASS_SCALE,
    ]


@pytest.mark.parametrize(
    ("order", "min_count", "fan_out"), [(1, 2, 99), (2, 2, 2), (4, 1, 99)]
)
def test_scores_match_normalized_reference_model(
    spark, tmp_path, monkeypatch, order, min_count, fan_out
):
    monkeypatch.setattr("spendloom.llm.count_tables.FAN_OUT", fan_out)
    config = KatzConfig(
        order, min_count=min_count, chunk_bytes=8_000, shard_tokens=1_000
    )
    train_rows = [
        *generate_zipf_rows(range(300)),
        *[(300, "always the same")] * 9,
        (301, None),
        (None, "x"),
    ]
    eval_rows = [
        *train_rows,
        *generate_zipf_rows(range(400, 500)),
        *EDGE_CASE_ROWS,
        (600, "always the other"),
    ]
    reference_model = ReferenceKatzModel(
        [text for _, text in filter_rows_with_ids(train_rows)], config
    )
    vocabulary = [*reference_model.after[()], UNKNOWN]
    for context, _ in reference_model.events("always the same w1 w1 w2 new w1"):
        assert math.fsum(
            reference_model.chance(context, word) for word in vocabulary
        ) == pytest.approx(1)

    model_path = str(tmp_path / "model")
    model = fit_katz(
        add_clashing_columns(documents(spark, train_rows)), model_path, config
    )
    assert KatzModel.load(spark, model_path) == model
    scores_df = score_katz(add_clashing_columns(documents(spark, eval_rows)), model)
    assert_same_rows(scores_df, reference_model.scores(eval_rows))


def test_singleton_ngrams_are_kept_by_default(spark, tmp_path):
    rows = [(1, "a b c d"), (2, "d c b a")]
    docs_df = documents(spark, rows)
    scores = sorted(
        fit_and_score(docs_df, docs_df["doc_id"] == 1, str(tmp_path / "model"))[
            1
        ].collect()
    )
    assert_same_rows(
        scores, ReferenceKatzModel(["a b c d"], KatzConfig(min_count=1)).scores(rows)
    )
    assert scores[0].score > scores[1].score + 1


def test_large_model_is_built_in_multiple_passes_and_matches_reference(spark, tmp_path):
    rows = generate_zipf_rows(range(300))
    config = KatzConfig(chunk_bytes=8_000, shard_tokens=1_000)
    docs_df = documents(spark, rows)
    _, scores_df = fit_and_score(
        docs_df, docs_df["doc_id"] < 250, str(tmp_path / "model"), config
    )
    assert_same_rows(
        scores_df,
        ReferenceKatzModel([text for _, text in rows[:250]], config).scores(rows),
    )
    write_ids = {
        file.name.split("-")[2] for file in tmp_path.glob("model/grams/2/part-*")
    }
    assert len(write_ids) == NUM_PASSES


def test_chunks_are_split_evenly_across_scoring_passes(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, "one two three") for doc_id in range(24)]
    ).coalesce(1)
    config = KatzConfig(order=1, chunk_bytes=1, shard_tokens=20)
    _, scores_df = fit_and_score(
        docs_df, docs_df["doc_id"] >= 0, str(tmp_path / "model"), config
    )
    file_names = scores_df.select("_metadata.file_name").collect()
    assert (
        list(Counter(name.split("-")[2] for (name,) in file_names).values())
        == [6] * NUM_PASSES
    )


def test_handles_empty_inputs(spark, tmp_path):
    docs_df = documents(spark, [(1, "two words")])
    config = KatzConfig(order=2)
    model, scores_df = fit_and_score(
        docs_df, docs_df["lang"] == "en", str(tmp_path / "untaught"), config
    )
    assert scores_df.collect() == [(1, 3, 0, 0, 0)]
    assert score_katz(documents(spark, []), model).collect() == []
    assert fit_katz(documents(spark, []), str(tmp_path / "empty"), config).words == 0


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, tiny_sample):
    docs = pq.read_table(f"{tiny_sample}/documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"]))
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], KatzConfig()
    )
    total_tokens = reference_model.after[()].total()
    scores = jobs.katz_scores(spark, tiny_sample).collect()
    assert_same_rows(
        scores,
        [
            (r[0], r[0] in held_out_ids, *r[1:3], total_tokens, *r[3:])
            for r in reference_model.scores(rows)
        ],
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
