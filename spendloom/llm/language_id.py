"""Language identification using multinomial logistic regression on TF-IDF character n-grams."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import lengths_to_offsets, get_run_offsets
from spendloom.llm.batches import (
    rebatch_by_size,
    map_batches,
    map_groups,
    sanitize_utf8,
    select_texts,
)
from spendloom.llm.ftrl import Ftrl, fit_temperature, softmax
from spendloom.llm.scratch import ScratchSpace
from spendloom.llm.words import SPACE, to_code_points, normalise_characters, padded

UNDETERMINED = "und"
# Caps the size of the weight matrix (languages x hash buckets), which is sent to every task.
MAX_WEIGHTS = 1 << 26
_LETTER = r"\p{L}"
_CHUNK_BYTES = 1 << 18
_CALIBRATION = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the language classifier.

    longest_gram, bucket_bits: n-grams up to this length are hashed to `2 ** bucket_bits` features.
    max_examples: maximum number of labelled documents to train on. They are sampled evenly
        across languages; document frequencies are computed from all labelled documents.
    calibrate_every: every nth example of each language is held out for temperature scaling.
    shard_examples: training examples per task. Shard states are averaged after each epoch.
    """

    longest_gram: int = 4
    bucket_bits: int = 18
    max_examples: int = 20_000
    calibrate_every: int = 5
    shard_examples: int = 2_000
    epochs: int = 3
    optimiser: Ftrl = Ftrl()


def _count_ngrams(
    texts: pa.Array, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram buckets, their counts, and the per-text offsets.

    Letters are lower-cased, and each run of other characters is collapsed to one space.
    """
    codes, offsets = to_code_points(padded(texts, " ", " "))
    codes = normalise_characters(codes, "LM")
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    codes = codes[keep_mask]
    lengths = np.add.reduceat(keep_mask, offsets[:-1])

    bits = config.bucket_bits
    key_type = np.promote_types(np.uint32, np.min_scalar_type(len(texts) << bits))
    text_keys = np.arange(len(texts) + 1, dtype=key_type) << bits
    key_prefixes = np.repeat(text_keys[:-1], lengths)
    ends = lengths_to_offsets(lengths)[1:]
    keys = np.empty((config.longest_gram, len(codes)), key_type)
    hashes = np.zeros_like(codes)
    for shift, row in enumerate(keys):
        hashes = ((hashes ^ hashes >> 15) + np.roll(codes, -shift)) * 0x9E3779B1
        np.bitwise_or(key_prefixes, hashes >> (32 - bits), out=row)
        for from_end in range(1, shift + 1):
            row[(ends - from_end)[lengths >= from_end]] = text_keys[-1]
    keys = keys.ravel()
    keys.sort()
    run_offsets = get_run_offsets(keys[: np.searchsorted(keys, text_keys[-1])])
    distinct_keys = keys[run_offsets[:-1]]
    buckets = (distinct_keys & ((1 << bits) - 1)).astype(np.int32)
    return buckets, np.diff(run_offsets), np.searchsorted(distinct_keys, text_keys)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier with sparse weights: all-zero buckets share row 0 of `weights`."""

    training: TrainingConfig
    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def with_weights(self, dense_weights: np.ndarray) -> "LanguageModel":
        """Return a copy of the model that uses the given (bucket, language) weight matrix."""
        is_nonzero = dense_weights.any(axis=1)
        weights = np.vstack(
            [np.zeros_like(dense_weights[:1]), dense_weights[is_nonzero]]
        )
        rows = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
        return replace(self, weight_rows=rows, weights=weights)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised, sublinear TF-IDF vectors as buckets, values and offsets."""
        buckets, counts, offsets = _count_ngrams(texts, self.training)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(buckets)
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        return buckets, values / np.repeat(norms, np.diff(offsets)), offsets

    def logits(
        self, buckets: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the uncalibrated per-language scores for each feature vector."""
        rows = self.weight_rows.take(buckets)
        return np.array(
            [
                values[a:b] @ self.weights.take(rows[a:b], axis=0)
                for a, b in pairwise(offsets)
            ],
            np.float64,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability; see `identify_languages`."""
        labels = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.languages and has_letter.any():
            logits = self.logits(*self.features(texts.filter(has_letter)))
            probs = softmax(logits / self.temperature)
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return np.array([*self.languages, UNDETERMINED], object)[labels], scores


def _inverse_document_frequencies(
    labelled_df: DataFrame, num_docs: int, config: TrainingConfig
):
    num_buckets = 1 << config.bucket_bits

    def count_doc_freqs(batches):
        totals = np.zeros(num_buckets, np.int64)
        for chunk in rebatch_by_size(batches, size=_CHUNK_BYTES):
            np.add.at(totals, _count_ngrams(chunk["text"], config)[0], 1)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_df = map_batches(
        labelled_df.select("text"), count_doc_freqs, "bucket long, docs long"
    )
    buckets, doc_freqs = (
        c.to_numpy() for c in partial_df.groupBy("bucket").sum("docs").toArrow().columns
    )
    return (
        np.log((1 + num_docs) / (1 + np.bincount(buckets, doc_freqs, num_buckets))) + 1
    ).astype(np.float32)


def _sample_labels(
    labels_df: DataFrame, class_sizes: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample up to `max_examples` labels and assign each a language index and a `shard`."""
    class_size = F.map_from_arrays(
        F.lit(list(class_sizes)), F.lit(list(class_sizes.values()))
    )[F.col("lang")]
    # A uniform hash scaled by the class size approximates the row's rank within its language.
    rank = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") * class_size
    sample = (
        labels_df.orderBy(rank, "doc_id", "lang").limit(config.max_examples).toArrow()
    )
    num_shards = math.ceil(len(sample) / config.shard_examples)
    seen_counts = Counter()
    num_train = 0
    shard_ids = []
    for language in sample["lang"].to_pylist():
        seen_counts[language] += 1
        is_train = seen_counts[language] % config.calibrate_every != 0
        shard_ids.append(num_train % num_shards if is_train else _CALIBRATION)
        num_train += is_train
    label_ids = pc.index_in(sample["lang"], pa.array(class_sizes, sample["lang"].type))
    sample = sample.append_column("label", label_ids).append_column(
        "shard", pa.array(shard_ids)
    )
    return labels_df.sparkSession.createDataFrame(sample)


def _build_examples(labelled_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Join the sampled labels to their texts and add `turn`, a deterministic shuffle key."""
    return (
        labelled_df.join(F.broadcast(sample_df), ["doc_id", "lang"])
        .groupBy("shard", F.xxhash64("lang", "doc_id").alias("turn"), "label")
        .agg(F.min("text").alias("text"))
    )


def _vectorize_examples(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[tuple]:
    """Yield examples and their features in chunks, as features are several times the text size."""
    for chunk in rebatch_by_size(batches, size=_CHUNK_BYTES):
        yield chunk, model.features(chunk["text"])


def _train_epoch(
    examples_df: DataFrame, state: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Train each shard for one epoch starting from `state`, and average the resulting states."""

    def train_shard(shard):
        local_state = state.copy()
        for chunk, features in _vectorize_examples(
            shard.sort_by("turn").to_batches(), model
        ):
            model.training.optimiser.learn(
                local_state, *features, chunk["label"].to_numpy()
            )
        delta = (local_state - state).ravel()
        yield [np.flatnonzero(delta)], [delta[delta != 0]]

    schema = "places array<int>, changes array<float>"
    updates = map_groups(examples_df, ["shard"], train_shard, schema).toArrow()
    averaged = state.flatten()
    for indices, deltas in zip(updates["places"], updates["changes"]):
        averaged[indices.values.to_numpy()] += deltas.values.to_numpy() / len(updates)
    return averaged.reshape(state.shape)


def _calibrate_model(model: LanguageModel, examples_df: DataFrame) -> LanguageModel:
    def compute_logits(batches):
        for chunk, features in _vectorize_examples(batches, model):
            yield chunk["turn"], chunk["label"], list(model.logits(*features))

    schema = "turn long, label int, logits array<double>"
    scored = map_batches(examples_df, compute_logits, schema).toArrow().sort_by("turn")
    if not len(scored):
        return model
    logits = np.array(scored["logits"].to_pylist())
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the documents that have a `lang` label and at least one letter.

    If there are none, the model has no languages. Duplicate rows each count towards document
    frequencies, but are deduplicated into one training example.
    """
    labelled_df = select_texts(docs, F.col("lang").cast("string").alias("lang"))
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    num_buckets = 1 << config.bucket_bits
    with ScratchSpace() as scratch:
        labels_df = scratch.store(labelled_df.groupBy("doc_id", "lang").count())
        language_counts_df = labels_df.groupBy("lang").agg(F.count("*"), F.sum("count"))
        totals = sorted(
            language_counts_df.limit(MAX_WEIGHTS // num_buckets + 1).collect()
        )
        if len(totals) * num_buckets > MAX_WEIGHTS:
            raise ValueError(f"Too many languages for {config.bucket_bits} bucket bits")
        class_sizes = {language: num_ids for language, num_ids, _ in totals}
        idf = _inverse_document_frequencies(
            labelled_df, sum(num_rows for *_, num_rows in totals), config
        )
        zero_weights = np.zeros(num_buckets, np.int32), np.zeros(
            (1, len(class_sizes)), np.float32
        )
        model = LanguageModel(config, tuple(class_sizes), idf, *zero_weights)
        if not class_sizes:
            return model

        sample_df = _sample_labels(labels_df.drop("count"), class_sizes, config)
        examples_df = scratch.store(_build_examples(labelled_df, sample_df))
        is_train = F.col("shard") != _CALIBRATION
        state = Ftrl.start(num_buckets, len(class_sizes))
        for _ in range(config.epochs):
            state = _train_epoch(examples_df.filter(is_train), state, model)
        model = model.with_weights(config.optimiser.weights(state))
        return _calibrate_model(model, examples_df.filter(~is_train))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred`, and its probability `score`.

    Ties are broken by language name. Texts with no letters get `und` and a score of 0, as do all
    texts if the model has no languages.
    """

    def predict(batches):
        for chunk in rebatch_by_size(batches, size=_CHUNK_BYTES):
            yield chunk["doc_id"], *model.predict(chunk["text"])

    return map_batches(
        select_texts(docs), predict, "doc_id long, lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: any) with at least `min_score`.

    Rows with a null id are dropped. The rest are classified independently during the scan, so
    there is no shuffle regardless of how many are filtered out. A model with no languages only
    rejects texts with no letters.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        masks = [np.zeros(0, bool)]
        for chunk in rebatch_by_size(
            [pa.record_batch({"text": texts})], size=_CHUNK_BYTES
        ):
            predicted, scores = model.predict(chunk["text"])
            masks.append(
                np.isin(predicted, languages or model.languages) & (scores >= min_score)
            )
        return pa.array(np.concatenate(masks))

    return docs.filter(is_accepted(sanitize_utf8("text")))
