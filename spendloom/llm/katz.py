"""A word-level Katz back-off language model with sharded tables that scale with the corpus.

A model is a directory of Parquet tables, each partitioned into shards (see `count_tables`):

- `vocabulary/` maps a 64-bit hash of each word to an id. Frequent words get small ids.
- `grams/N/` holds the n-grams of length N with their count and the two masses that determine their
  back-off weight as a context: the discounted counts of all stored continuations, and the
  discounted counts of the same words after the lower-order context. The highest-order n-grams
  are never contexts, so they have no masses.
- `summary/` holds the totals and the Good-Turing discounts. It is written last.

Masses are fixed-point multiples of `1 / MASS_SCALE`, so sums are order-independent and every
context's probabilities add up to exactly 1. The model is never broadcast: each chunk of text looks
up its distinct n-grams in the shards, then evaluates the back-off recursion for each token.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.arrays import is_run_start, lengths_to_offsets
from spendloom.llm.batches import (
    MEGABYTE,
    rebatch_by_size,
    iter_rows,
    map_batches,
    map_cogroups,
    map_groups,
    select_texts,
)
from spendloom.llm.count_tables import (
    BLOCKS,
    QUESTIONS,
    LookupResult,
    GroupedRows,
    Route,
    ShardRange,
    merge_counts,
    apply_in_slices,
    create_empty_shards,
    lookup_keys,
    downcast_to_32_bits,
    pack,
    shares,
    count_by_key,
    unpack_block,
    unpack_blocks,
)
from spendloom.llm.scratch import ScratchSpace, write_parts, write_table
from spendloom.llm.words import TokenizedTexts
from spendloom.session import new_scratch_folder

MASS_SCALE = 1 << 12
UNKNOWN, START, FIRST_WORD = 0, 1, 2
_END_HASH = 0
# The largest shuffles are several times the size of the text, so they run in up to this many passes.
NUM_PASSES = 4


@dataclass(frozen=True)
class KatzConfig:
    """Configuration for fitting a Katz model.

    order: the maximum n-gram length.
    reliable_count: counts above this threshold are not discounted.
    min_count: multi-word n-grams below this count are pruned, and their mass goes to the back-off.
        They still count towards all totals. The default keeps every n-gram.
    chunk_bytes, shard_tokens: the bytes of text a task holds at once, and the tokens per shard.
    """

    order: int = 3
    reliable_count: int = 5
    min_count: int = 1
    chunk_bytes: int = 6 * MEGABYTE
    shard_tokens: int = 2_000_000


def good_turing_discount(counts_of_counts: list[int]) -> list[int]:
    """Compute Katz's discounted mass for counts 0 to k from the counts of counts 0 to k + 1.

    A count is left undiscounted if its estimate is not between 0 and the count itself, which can
    happen in very small corpora.
    """
    freqs = counts_of_counts
    limit = len(counts_of_counts) - 1
    correction = limit * freqs[limit] / freqs[1] if freqs[1] else 1
    masses = [count * MASS_SCALE for count in range(limit)]
    for count in range(1, limit):
        if freqs[count] and correction < 1:
            turing_estimate = (count + 1) * freqs[count + 1] / freqs[count]
            mass = round(
                MASS_SCALE * (turing_estimate - count * correction) / (1 - correction)
            )
            if 0 < mass < masses[count]:
                masses[count] = mass
    return masses


def _context_mass(
    count: np.ndarray | int, seen_mass: np.ndarray | int
) -> np.ndarray | int:
    """Return a context's total mass, adding one count for unseen words if none was discounted."""
    return MASS_SCALE * (count + (seen_mass == MASS_SCALE * count))


@dataclass(frozen=True)
class KatzModel:
    """Metadata of a saved model. `discounted[n - 1]` holds the masses for low n-gram counts."""

    path: str
    settings: KatzConfig
    shards: int
    tokens: int
    words: int = 0
    word_mass: int = 0
    discounted: tuple[list[int], ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model saved by `fit_katz`."""
        fields = json.loads(spark.read.parquet(f"{path}/summary").first()[0])
        restored = {
            "settings": KatzConfig(**fields["settings"]),
            "discounted": (*fields["discounted"],),
        }
        return cls(**{**fields, **restored, "path": path})

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the shards of one of the model's tables."""
        return spark.read.schema(BLOCKS).parquet(f"{self.path}/{name}")

    def route(self, num_tokens: int) -> Route:
        """Return the route that shuffles the n-grams of `num_tokens` tokens to the model's shards."""
        return Route(self.shards, num_tokens // self.settings.shard_tokens + 1)

    def passes(self, num_tokens: int) -> int:
        """Return the number of shuffle passes for `num_tokens` tokens."""
        return min(NUM_PASSES, self.route(num_tokens).tasks)

    def shares(self, length: int, num_tokens: int) -> list[ShardRange]:
        """Return each pass's shard range for n-grams of `length`. Unigrams fit in a single pass."""
        return shares(self.shards, self.passes(num_tokens) if length > 1 else 1)

    def mass(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the fixed-point discounted counts for n-grams of the given length."""
        discounts = [
            count * MASS_SCALE - mass
            for count, mass in enumerate(self.discounted[length - 1])
        ]
        counts = counts.astype(np.int64, copy=False)
        return counts * MASS_SCALE - np.take([*discounts, 0], counts, mode="clip")

    def probabilities(self, grams: list[np.ndarray]) -> np.ndarray:
        """Compute the probability of each token but the first from the stored n-grams ending at it.

        A stored n-gram gets its discounted count divided by its context's mass. Any other backs off
        to the lower-order probability, times the weight that normalises the context to 1. All
        unknown words are treated as one event, which gets the mass discounted from the unigrams.
        """
        counts = grams[0][0, 1:]
        total = _context_mass(self.tokens, self.word_mass)
        probs = (
            np.where(counts > 0, self.mass(1, counts), total - self.word_mass) / total
        )
        for length in range(2, len(grams) + 1):
            counts = grams[length - 1][0, 1:]
            context_counts, seen_mass, lower_order_mass = grams[length - 2][:, :-1]
            lower_order_total = total
            total = _context_mass(context_counts, seen_mass)
            backoff = (1 - seen_mass / total) / (
                1 - lower_order_mass / lower_order_total
            )
            probs = np.where(
                counts > 0, self.mass(length, counts) / total, backoff * probs
            )
        return probs


def _tokenize_chunks(
    docs: DataFrame, config: KatzConfig, is_training: Column | bool
) -> DataFrame:
    """Tokenize documents into chunks, each with its distinct `words` and `tokens` indexing them.

    The `docs` column packs each document's id, token count and training flag.
    """

    def tokenize_batches(batches):
        for chunk in rebatch_by_size(batches, size=config.chunk_bytes):
            words = TokenizedTexts(pc.ascii_lower(chunk["text"]))
            hashes = np.insert(words.hashes(), words.offsets[1:], _END_HASH)
            groups, sizes = GroupedRows(hashes.view(np.int64)[None]), words.counts + 1
            doc_metadata = np.array(
                [chunk["doc_id"], sizes, chunk["is_learned"]], np.int64
            )
            blocks = map(pack, (doc_metadata, groups.keys(), groups.of_rows()))
            yield [[value] for value in (sizes.sum(), sizes @ doc_metadata[2], *blocks)]

    training_flag = F.when(F.lit(is_training), 1).otherwise(0).alias("is_learned")
    schema = "n_tokens long, n_learned long, docs binary, words binary, tokens binary"
    chunks = map_batches(select_texts(docs, training_flag), tokenize_batches, schema)
    return chunks.withColumn("asker", F.monotonically_increasing_id())


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _get_training_tokens(chunk: pa.StructScalar, starts: int) -> np.ndarray:
    """Return the training documents' tokens. `starts` is the number of `START`s per document."""
    _, sizes, is_training = unpack_block(chunk["docs"])
    return unpack_block(chunk["tokens"])[0][np.repeat(is_training > 0, sizes + starts)]


def _build_vocabulary(chunks: DataFrame, route: Route) -> DataFrame:
    def count_words(batches):
        for chunk in iter_rows(batches):
            words = unpack_block(chunk["words"])[0]
            counts = np.bincount(
                _get_training_tokens(chunk, starts=0), minlength=len(words)
            )
            yield route.deal(np.stack([words, counts]).compress(counts, axis=1), 1)

    def assign_ids(shard: int, totals: np.ndarray) -> tuple:
        words, counts = totals.astype(np.int64, copy=False)
        ranks = np.empty_like(counts)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(ranks))
        return shard, pack(np.stack([words, FIRST_WORD + ranks * route.shards + shard]))

    empty_shards = create_empty_shards(chunks.sparkSession, route.shards, 2)
    return merge_counts(
        empty_shards, map_batches(chunks, count_words, BLOCKS), 1, route, assign_ids
    )


def _encode_chunks(
    chunks: DataFrame, model: KatzModel, scratch: ScratchSpace
) -> DataFrame:
    """Materialise the chunks with word ids as `tokens`, prefixing each document with `START`."""
    route = model.route(_sum_column(chunks, "n_tokens"))
    passthrough_cols = ("asker", "n_tokens", "docs")

    def build_requests(batches):
        for chunk in iter_rows(batches):
            yield route.ask(chunk["asker"].as_py(), unpack_block(chunk["words"]))

    def encode_chunk(chunk, responses):
        ids = LookupResult(responses).to(unpack_block(chunk["tokens"][0])[0])[0]
        tokens = np.insert(
            ids, lengths_to_offsets(unpack_block(chunk["docs"][0])[1])[:-1], START
        )
        yield *(chunk[name].to_pylist() for name in passthrough_cols), [pack(tokens)]

    requests = map_batches(chunks.select("asker", "words"), build_requests, QUESTIONS)
    responses = lookup_keys(
        requests, model.table(chunks.sparkSession, "vocabulary"), route
    )
    schema = "asker long, n_tokens long, docs binary, tokens binary"
    chunk_tokens = chunks.select(*passthrough_cols, "tokens")
    encoded = scratch.store(
        map_cogroups(chunk_tokens, responses, ["asker"], encode_chunk, schema)
    )
    scratch.release(chunks)
    return encoded


def _extract_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padded with `START` at document boundaries."""
    grams = np.empty((length, len(tokens)), tokens.dtype)
    grams[-1] = tokens
    starts = np.flatnonzero(tokens == START)
    for position in reversed(range(length - 1)):
        grams[position, 1:] = grams[position + 1, :-1]
        grams[position, starts] = START
    return grams


def _count_ngrams(corpus: DataFrame, length: int, model: KatzModel) -> DataFrame:
    """Count n-grams into shards with no masses yet. `saw` holds each shard's counts of counts."""
    min_count = model.settings.min_count if length > 1 else 1
    count_cap = model.settings.reliable_count + 2
    num_masses = 2 if length < model.settings.order else 0
    route = model.route(model.tokens)

    def count_batches(batches):
        for chunk in iter_rows(batches):
            yield route.deal(
                count_by_key(
                    _extract_ngrams(_get_training_tokens(chunk, starts=1), length)
                ),
                length,
            )

    def prune(shard: int, rows: np.ndarray) -> tuple:
        counts = rows[length][rows[length - 1] != START]
        filtered = (
            rows.compress(rows[length] >= min_count, axis=1) if min_count > 1 else rows
        )
        padded = np.pad(filtered, ((0, num_masses), (0, 0))) if num_masses else filtered
        return (
            shard,
            pack(padded),
            np.bincount(np.minimum(counts, count_cap), minlength=count_cap + 1),
        )

    empty_shards = create_empty_shards(corpus.sparkSession, model.shards, length + 1)
    partial_counts = map_batches(corpus, count_batches, BLOCKS)
    return merge_counts(
        empty_shards, partial_counts, length, route, prune, f"{BLOCKS}, saw array<long>"
    )


def _with_discounts(model: KatzModel, count_tables: list[DataFrame]) -> KatzModel:
    bins = range(model.settings.reliable_count + 3)
    histograms = [
        table.agg(*(F.sum(F.col("saw")[n]) for n in bins)).first()
        for table in count_tables
    ]
    discounted = tuple(good_turing_discount(list(row[:-1])) for row in histograms)
    unseen_mass = sum(
        histograms[0][count] * (count * MASS_SCALE - mass)
        for count, mass in enumerate(discounted[0])
    )
    word_mass = model.tokens * MASS_SCALE - unseen_mass
    return replace(
        model, words=sum(histograms[0]), word_mass=word_mass, discounted=discounted
    )


def _filter_repeated_ngrams(grams: DataFrame, length: int) -> DataFrame:
    """Return the counts of the n-grams that occur more than once."""

    def drop_singletons(batches):
        for shard in iter_rows(batches):
            rows = unpack_block(shard["block"])[: length + 1]
            yield [shard["shard"].as_py()], [
                pack(rows.compress(rows[length] > 1, axis=1))
            ]

    return map_batches(grams, drop_singletons, BLOCKS)


def _with_masses(
    grams: DataFrame,
    repeated: DataFrame,
    longer: DataFrame,
    length: int,
    model: KatzModel,
    share: ShardRange,
) -> DataFrame:
    """Add back-off masses to the n-grams in shard range `share` from their `longer` continuations."""
    route = model.route(model.tokens)

    def select_continuations(batches):
        for shard in iter_rows(batches):
            rows = share.of_rows(unpack_block(shard["block"])[: length + 2], length)
            sorted_by_suffix = GroupedRows(rows[1 : length + 1]).in_order(rows)
            yield [shard["shard"].as_py()], [pack(sorted_by_suffix)]

    def is_new_suffix(rows: np.ndarray) -> np.ndarray:
        return reduce(np.logical_or, map(is_run_start, rows[1 : length + 1]))

    def build_requests(shard):
        rows = unpack_block(shard["block"][0])
        suffixes = rows[1 : length + 1].compress(is_new_suffix(rows), axis=1)
        yield route.ask(shard["asker"][0].as_py(), suffixes)

    def compute_partial_masses(shard, responses):
        if len(responses):
            rows = unpack_block(shard["block"][0])
            suffix_indices = is_new_suffix(rows).cumsum() - 1
            # Every suffix occurs in the corpus, so one missing from `repeated` has a count of 1.
            suffix_counts = np.maximum(LookupResult(responses).to(suffix_indices)[0], 1)
            seen_mass = model.mass(length + 1, rows[-1])
            lower_order_mass = model.mass(length, suffix_counts)
            masses = np.stack(
                [downcast_to_32_bits(seen_mass), downcast_to_32_bits(lower_order_mass)]
            )
            # `START` is counted only so that it can be a context. It is never a continuation.
            masses *= rows[length] != START
            sums = GroupedRows(rows[:length]).sums(masses)
            yield route.deal(np.insert(sums, length, 0, axis=0), length)

    # Both steps reuse this shuffle, so the shard range is filtered and sorted only once.
    continuations = map_batches(
        longer, select_continuations, "asker long, block binary"
    ).repartition("asker")
    responses = lookup_keys(
        map_groups(continuations, ["asker"], build_requests, QUESTIONS), repeated, route
    )
    masses = map_cogroups(
        continuations, responses, ["asker"], compute_partial_masses, BLOCKS
    )
    return merge_counts(share.of_blocks(grams), masses, length, route)


def _fit(
    chunks: DataFrame, path: str, config: KatzConfig, scratch: ScratchSpace
) -> tuple[KatzModel, DataFrame]:
    """Fit and save a model. Also return the encoded corpus, which replaces the released `chunks`."""
    spark = chunks.sparkSession
    num_tokens = _sum_column(chunks, "n_learned")
    num_shards = max(
        num_tokens // config.shard_tokens + 1, spark.sparkContext.defaultParallelism
    )
    model = KatzModel(path, config, num_shards, num_tokens)
    write_table(
        _build_vocabulary(chunks, model.route(num_tokens)), f"{path}/vocabulary"
    )
    corpus = _encode_chunks(chunks, model, scratch)

    *lengths, max_length = range(1, config.order + 1)
    counts = [scratch.store(_count_ngrams(corpus, length, model)) for length in lengths]
    counts.append(
        write_table(
            _count_ngrams(corpus, max_length, model), f"{path}/grams/{max_length}"
        )
    )
    model = _with_discounts(model, counts)
    for length, contexts, longer in zip(lengths, counts, counts[1:]):
        repeated = scratch.store(_filter_repeated_ngrams(contexts, length))
        add_masses = partial(_with_masses, contexts, repeated, longer, length, model)
        write_parts(
            map(add_masses, model.shares(length, num_tokens)), f"{path}/grams/{length}"
        )
        scratch.release(contexts, repeated)
    summary = pa.table({"model": [json.dumps(asdict(model))]})
    write_table(spark.createDataFrame(summary), f"{path}/summary")
    return model, corpus


def _lookup_ngrams(
    corpus: DataFrame, length: int, model: KatzModel, route: Route, share: ShardRange
) -> DataFrame:
    def build_requests(batches):
        for chunk in iter_rows(batches):
            grams = share.of_rows(
                _extract_ngrams(unpack_block(chunk["tokens"])[0], length), length
            )
            distinct_grams = (
                GroupedRows(grams).keys() if length > 1 else count_by_key(grams)[:1]
            )
            yield route.ask(chunk["asker"].as_py(), distinct_grams)

    requests = map_batches(corpus.select("asker", "tokens"), build_requests, QUESTIONS)
    table = share.of_blocks(model.table(corpus.sparkSession, f"grams/{length}"))
    # On a multi-hop route, two passes may return responses for the same range. Offset the shard id
    # to keep them in order.
    sort_key = F.col("shard") + share.first * model.shards
    return lookup_keys(requests, table, route).withColumns(
        {"shard": sort_key, "length": F.lit(length)}
    )


def _score_chunk(
    chunk: pa.Table, responses: pa.Table, model: KatzModel
) -> Iterator[tuple]:
    tokens = unpack_block(chunk["tokens"][0])[0]
    lengths = range(1, model.settings.order + 1)
    results = [
        LookupResult(responses.filter(pc.equal(responses["length"], n)))
        for n in lengths
    ]
    ngram_indices = [
        GroupedRows(_extract_ngrams(tokens, length)).of_rows() for length in lengths
    ]

    def score_tokens(token_slice: slice) -> np.ndarray:
        with_context = slice(token_slice.start, token_slice.stop + 1)
        grams = [
            result.to(indices[with_context])
            for result, indices in zip(results, ngram_indices)
        ]
        counts = grams[0][0, 1:]
        base_score = np.log10((counts + 1) / (model.tokens + model.words + 1))
        metrics = np.stack(
            [counts > 0, base_score, np.log10(model.probabilities(grams))]
        )
        return np.where(tokens[with_context][1:] == START, 0, metrics)

    doc_ids, n_tokens, _ = unpack_block(chunk["docs"][0]).astype(np.int64)
    metrics = apply_in_slices(len(tokens) - 1, score_tokens)
    n_known, base_score, score = np.add.reduceat(
        metrics, lengths_to_offsets(n_tokens + 1)[:-1], axis=1
    )
    yield doc_ids, n_tokens, n_known.astype(np.int64), base_score, score


def _assign_pass(num_passes: int) -> Column:
    """Assign chunks to passes round-robin. `asker` is a partition id, then a 33-bit chunk index."""
    partition_id = F.shiftright("asker", 33)
    chunk_index = F.col("asker") % (1 << 33)
    return (partition_id + chunk_index) % num_passes


def _score_corpus(
    corpus: DataFrame, model: KatzModel, scratch: ScratchSpace
) -> DataFrame:
    num_tokens = _sum_column(corpus, "n_tokens")
    route = model.route(num_tokens)
    num_passes = model.passes(num_tokens)
    ngram_responses = [
        scratch.store(_lookup_ngrams(corpus, length, model, route, share))
        for length in range(model.settings.order, 1, -1)
        for share in model.shares(length, num_tokens)
    ]
    [unigram_shards] = model.shares(1, num_tokens)

    def score_pass(pass_index: int) -> DataFrame:
        is_in_pass = _assign_pass(num_passes) == pass_index
        chunks = corpus.filter(is_in_pass)
        # The unigram table is smaller than its responses for all chunks, so query it on each pass.
        unigram_responses = _lookup_ngrams(
            chunks, 1, model, model.route(num_tokens // num_passes), unigram_shards
        )
        return map_cogroups(
            chunks,
            reduce(
                DataFrame.union,
                (df.filter(is_in_pass) for df in ngram_responses),
                unigram_responses,
            ),
            ["asker"],
            lambda chunk, responses: _score_chunk(chunk, responses, model),
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )

    return write_parts(
        map(score_pass, range(num_passes)), new_scratch_folder(corpus.sparkSession)
    )


def fit_katz(
    docs: DataFrame, path: str, config: KatzConfig = KatzConfig()
) -> KatzModel:
    """Count the n-grams of all documents, and save a model to the new directory `path`.

    Text is split on ASCII whitespace with A-Z lower-cased, and an end token is appended. Null or
    empty text yields only the end token. Duplicate rows are counted each time. A model fitted on no
    documents has an empty vocabulary, and treats every token as unknown with probability 1.
    """
    with ScratchSpace() as scratch:
        return _fit(
            scratch.store(_tokenize_chunks(docs, config, True)), path, config, scratch
        )[0]


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score the full text of every document, whether or not it was in the training data.

    Returns one row per input row with `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens),
    `score` (the log10 probability of the text, always finite) and `base_score` (the same under an
    add-one smoothed unigram baseline). Null or empty text is scored as just the end token.
    """
    with ScratchSpace() as scratch:
        chunks = scratch.store(_tokenize_chunks(docs, model.settings, False))
        return _score_corpus(_encode_chunks(chunks, model, scratch), model, scratch)


def fit_and_score(
    docs: DataFrame, is_training: Column, path: str, config: KatzConfig = KatzConfig()
) -> tuple[KatzModel, DataFrame]:
    """Run `fit_katz` on rows matching `is_training` and `score_katz` on all, reading `docs` once."""
    with ScratchSpace() as scratch:
        chunks = scratch.store(_tokenize_chunks(docs, config, is_training))
        model, corpus = _fit(chunks, path, config, scratch)
        return model, _score_corpus(corpus, model, scratch)
