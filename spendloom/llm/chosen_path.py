"""Chosen Path set similarity join (CPSJoin; Christiani, Pagh and Sivertsen, 2018).

Each tree node samples `1 / threshold` MinHash tokens on average. For each sampled token, it routes
a document to the child keyed by the document's value for that token. A similar pair is therefore
expected to collide in at least one child, while dissimilar pairs are pruned level by level.

The join returns edges with the same connected components as the full set of similar pairs,
without enumerating those pairs:

1. Expand all trees a few levels within each task. Most documents have no collisions at that point
   and need no further work.
2. Compare each remaining document with its hub, the most central document it shares a node with.
   This labels even a very large near-duplicate cluster in one pass and resolves the nodes that
   contain only that cluster.
3. Split the remaining nodes until they are small or splitting no longer shrinks them, then compare
   their documents exhaustively in tiles of bounded size.

Every comparison is prefiltered on MinHash tokens. Text is joined to a tile only for the candidates
that pass, which are then verified exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import joins
from spendloom.llm.arrays import (
    from_binary,
    from_lists,
    mix,
    get_parent_indices,
    expand_spans,
)
from spendloom.llm.batches import rebatch_by_size, map_batches, rebatch_by_key
from spendloom.llm.joins import salted_join
from spendloom.llm.scratch import ScratchSpace
from spendloom.llm.shingles import cluster_similar_sets, compute_shingle_sets
from spendloom.session import get_parallelism

LEVELS_PER_PASS = 4
# A document adds one unit of load per this many shingles, so size limits also bound tile memory.
SHINGLES_PER_LOAD = 2048
# A node that retains more than this fraction of its parent's documents is too homogeneous to split.
STALL_RATIO = 0.4
# The prefilter rejects a pair only if its token agreement is this many standard errors below the
# threshold.
PREFILTER_MARGIN = 5


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path join.

    shingle_words: number of words per shingle.
    threshold: minimum Jaccard similarity for two shingle sets to match.
    recall, depth: trees are added until a pair exactly at the threshold shares a node at `depth`
        with probability `recall`. Most pairs are compared much earlier, with far higher recall.
    leaf_size: maximum number of documents to compare without splitting a node further.
    tokens: number of MinHash tokens per document for nodes to sample from.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    depth: int = 12
    leaf_size: int = 256
    tokens: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < recall < 1 and shingle_words > 0"
            )

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        min_children, extra_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(self.depth):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**min_children * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall, 1 - survival_prob))
            if survival_prob < 1
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens for a pair to pass the prefilter."""
        std_error = math.sqrt(self.tokens * self.threshold * (1 - self.threshold))
        return max(
            math.floor(self.tokens * self.threshold - PREFILTER_MARGIN * std_error), 0
        )

    def roots(self) -> list[int]:
        """Return the root node ID of each tree."""
        tree_seeds = np.arange(1, self.trees + 1, dtype=np.uint64) + (self.seed << 32)
        return mix(tree_seeds).view(np.int64).tolist()

    def descend(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route `rows` of `tokens` to their child nodes. Sampling depends only on the node ID."""
        jitter = (nodes >> 40) / (1 << 24)
        num_children = (1 / self.threshold + jitter).astype(np.int64)
        samples = mix(
            np.repeat(nodes, num_children)
            + expand_spans(1, num_children).view(np.uint64)
        )
        rows = np.repeat(rows, num_children)
        return mix(samples + tokens[rows, samples % self.tokens]), rows


def _expand_paths(paths: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Return one row per `node` that a document reaches from its `nodes` in one pass."""
    passthrough_cols = [
        name for name in paths.columns if name not in ("nodes", "tokens")
    ]

    def expand_batches(batches):
        for chunk in rebatch_by_size(batches, "tokens"):
            tokens = from_binary(chunk["tokens"], np.uint16)[0].reshape(len(chunk), -1)
            nodes, offsets = from_lists(chunk["nodes"])
            nodes, rows = nodes.view(np.uint64), get_parent_indices(np.diff(offsets))
            for _ in range(LEVELS_PER_PASS):
                nodes, rows = settings.descend(nodes, rows, tokens)
            yield nodes.view(np.int64), *(
                chunk[name].take(rows) for name in passthrough_cols
            )

    return map_batches(
        paths,
        expand_batches,
        ", ".join(f"{name} long" for name in ("node", *passthrough_cols)),
    )


def _find_colliding_docs(
    sketches: DataFrame, settings: ChosenPathConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return documents that share `nodes` after one pass. `weight` is those nodes' total size."""
    load = F.ceil(F.col("n_shingles") / SHINGLES_PER_LOAD).alias("load")
    roots = F.lit(settings.roots()).cast("array<long>").alias("nodes")
    members = _expand_paths(sketches.select("doc_id", load, "tokens", roots), settings)
    shared_nodes = scratch.store(
        members.groupBy("node")
        .agg(F.count("*").alias("docs"), F.sum("load").alias("size"))
        .filter(F.col("docs") > 1)
    )
    return scratch.store(
        salted_join(members, shared_nodes, "node", F.col("docs"))
        .groupBy("doc_id")
        .agg(
            F.collect_set("node").alias("nodes"),
            F.sum("size").alias("weight"),
            F.max("load").alias("load"),
        )
        .join(sketches.select("doc_id", "tokens"), "doc_id")
    )


def _assign_hubs(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each document's `weight` and `hub`.

    `hub` is a struct of the weight and ID of the highest-weight document across its nodes.
    """
    members = docs.select("doc_id", "weight", F.explode("nodes").alias("node"))
    max_weight_doc = F.max(F.struct("weight", "doc_id")).alias("hub")
    hubs = scratch.store(
        members.groupBy("node").agg(max_weight_doc, F.count("*").alias("docs"))
    )
    return scratch.store(
        salted_join(members, hubs, "node", F.col("docs"))
        .groupBy("doc_id", "weight")
        .agg(F.max("hub").alias("hub"))
    )


def _build_hub_tiles(hubs: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Build tiles that each hold one hub and a hash bucket of its documents.

    The hub's weight is an upper bound on its document count, so it sets the number of buckets.
    """
    num_buckets = F.ceil(F.col("hub.weight") / (4 * settings.leaf_size))
    tile = F.xxhash64("hub.doc_id", F.pmod(F.xxhash64("doc_id"), num_buckets)).alias(
        "tile"
    )
    doc_and_hub = F.inline(F.array(F.struct("weight", "doc_id"), "hub"))
    return (
        hubs.select(tile, doc_and_hub).distinct().withColumn("label", F.col("doc_id"))
    )


def _summarize_group_labels(members: DataFrame, key: str, **extra_aggs) -> DataFrame:
    """Summarize each group that has more than one label.

    Returns the document count (`docs`), the largest label (`main`) and the total size of the other
    labels (`others`). `extra_aggs` maps additional columns to their aggregate functions.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in extra_aggs.items()]
    return (
        members.groupBy(key, "label")
        .agg(F.sum("load").alias("size"), F.count("*").alias("docs"), *agg_exprs)
        .groupBy(key)
        .agg(
            F.max(F.struct("size", "docs", "label")).alias("main"),
            (F.sum("size") - F.max("size")).alias("others"),
            F.sum("docs").alias("docs"),
            *agg_exprs,
        )
        .filter(F.col("others") > 0)
    )


def _node_pool_key(settings: ChosenPathConfig) -> Column:
    """Return the key of a node's comparison pool, or null if the node must be split further.

    The same documents collide in many nodes. Those nodes share a key to avoid duplicate work.
    """
    is_small = F.col("others") <= settings.leaf_size
    is_mostly_one_label = (F.col("main.docs") > 1) & (
        F.col("main.size") >= F.col("others")
    )
    has_stalled = F.col("others") > STALL_RATIO * F.col("parent_others")
    return (
        F.when(is_small & is_mostly_one_label, F.xxhash64(F.lit("label"), "main.label"))
        .when(is_small, F.col("membership"))
        .when(has_stalled, F.xxhash64(F.lit("hub"), "hub"))
    )


def _assign_pools(
    members: DataFrame,
    docs: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Split unresolved nodes until each has a `pool`. Terminates as sizes shrink geometrically."""
    members = members.withColumn("parent_others", F.lit(None).cast("long"))
    pools = []
    while True:
        hashed_members = members.withColumn("membership", F.xxhash64("doc_id", "load"))
        node_stats = _summarize_group_labels(
            hashed_members, "node", membership=F.bit_xor, hub=F.min, parent_others=F.max
        )
        pool = _node_pool_key(settings).alias("pool")
        nodes = scratch.store(node_stats.select("node", "docs", "others", pool))
        leaves = nodes.filter("pool IS NOT NULL")
        oversized_nodes = nodes.filter("pool IS NULL")
        leaf_members = salted_join(members, leaves, "node", F.col("docs"))
        pools.append(leaf_members.select("pool", "doc_id", "load", "label"))
        if oversized_nodes.isEmpty():
            return scratch.store(reduce(DataFrame.union, pools).distinct())
        paths = salted_join(members, oversized_nodes, "node", F.col("docs")).select(
            *("doc_id", "load", "label", "hub"),
            F.col("others").alias("parent_others"),
            F.array("node").alias("nodes"),
        )
        paths = paths.join(docs.select("doc_id", "tokens"), "doc_id")
        members = scratch.store(_expand_paths(paths, settings))


def _build_pool_tiles(
    pools: DataFrame, settings: ChosenPathConfig, scratch: ScratchSpace
) -> DataFrame:
    """Split pools into blocks and build a tile for each pair of blocks whose labels may differ."""
    pool_stats = scratch.store(_summarize_group_labels(pools, "pool"))
    num_mixed_blocks = F.ceil(F.col("others") / settings.leaf_size)
    num_main_blocks = F.ceil(F.col("main.size") / settings.leaf_size)
    is_main = F.col("label") == F.col("main.label")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        is_main, num_mixed_blocks + F.pmod(doc_hash, num_main_blocks)
    ).otherwise(F.pmod(doc_hash, num_mixed_blocks))
    partners = F.sequence(
        F.lit(0),
        F.when(is_main, num_mixed_blocks).otherwise(num_mixed_blocks + num_main_blocks)
        - 1,
    )
    tile = F.xxhash64(
        "pool", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        salted_join(pools, pool_stats, "pool", F.col("docs"))
        .select("*", block.alias("block"), F.explode(partners).alias("partner"))
        .filter(F.col("block") != F.col("partner"))
        .select(
            tile.alias("tile"), "doc_id", "label", F.lit(0).cast("long").alias("weight")
        )
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], output_cols: str
) -> DataFrame:
    """Apply `func` to each tile, sorted by descending weight. It returns integer `output_cols`."""

    def process_batches(batches):
        for results in batched(map(func, rebatch_by_key(batches, "tile")), 1_000):
            yield np.hstack(results)

    sorted_tiles = tiles.repartition(
        get_parallelism(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", F.desc("weight"), F.desc("doc_id"))
    return map_batches(
        sorted_tiles,
        process_batches,
        ", ".join(f"{name} long" for name in output_cols.split()),
    )


def _prefilter_tiles(
    tiles: DataFrame, docs: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Reduce tiles to candidate groups whose MinHash tokens allow a match between two labels."""
    min_matches = settings.least_agreement
    position_bits = np.arange(settings.tokens) << 16
    # Jaccard similarity of two rows with `min_matches` equal tokens, as sets of (position, token).
    threshold = Fraction(min_matches, 2 * settings.tokens - min_matches)

    def find_candidate_groups(tile: pa.RecordBatch) -> np.ndarray:
        rows = np.array([tile[name] for name in ("doc_id", "label", "weight")])
        tokens, offsets = from_binary(tile["tokens"], np.uint16)
        positional_tokens = (tokens.reshape(len(tile), -1) + position_bits).ravel()
        roots = cluster_similar_sets(positional_tokens, offsets, rows[1], threshold)
        # Derive the group ID from its members, so a group found in several tiles is deduplicated.
        group_ids = np.zeros(len(tile), np.uint64)
        np.add.at(group_ids, roots, mix(~rows[0].view(np.uint64)))
        is_mixed = np.bincount(roots, rows[1] != rows[1][roots])[roots] > 0
        return np.vstack([group_ids[roots].view(np.int64), rows])[:, is_mixed]

    tiles_with_tokens = salted_join(
        tiles, docs.select("doc_id", "tokens", "uses"), "doc_id", F.col("uses")
    )
    return _map_tiles(
        tiles_with_tokens, find_candidate_groups, "tile doc_id label weight"
    ).distinct()


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Verify candidates on their full shingle sets.

    Links each `label` to a `root`, the highest-weight label it is connected to within a tile.
    """
    threshold = Fraction(str(settings.threshold))

    def verify_tile(tile: pa.RecordBatch) -> np.ndarray:
        labels = tile["label"].to_numpy()
        weights = tile["weight"].to_numpy()
        roots = cluster_similar_sets(
            *compute_shingle_sets(tile["text"], settings.shingle_words),
            labels,
            threshold,
        )
        return np.stack([labels, labels[roots], weights[roots]])[
            :, labels != labels[roots]
        ]

    tiles_with_text = salted_join(tiles, texts, "doc_id", F.col("uses"))
    return _map_tiles(tiles_with_text, verify_tile, "label root root_weight")


def find_spanning_edges(
    texts: DataFrame,
    sketches: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges that together span every cluster of similar documents.

    `sketches` holds the `doc_id`, `n_shingles` and MinHash `tokens` of the documents to join.
    """
    tile_count = F.col("weight") / settings.leaf_size
    docs = _find_colliding_docs(sketches, settings, scratch).withColumn(
        "uses", tile_count
    )
    texts = joins.split_by_bloom_filter(texts, docs)[1].join(
        docs.select("doc_id", "uses"), "doc_id"
    )
    # A row with a duplicate ID may have blank text, and therefore no shingle set to compare.
    texts = scratch.store(
        texts.filter(F.col("text").rlike(r"[^ \x09-\x0D]")).distinct()
    )

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            scratch.store(_prefilter_tiles(tiles, docs, settings)), texts, settings
        )

    hubs = _assign_hubs(docs, scratch)
    hub_edges = scratch.store(find_tile_edges(_build_hub_tiles(hubs, settings)))
    labels = hub_edges.groupBy(F.col("label").alias("doc_id")).agg(
        F.max(F.struct("root_weight", "root"))["root"].alias("root")
    )
    members = (
        docs.join(hubs.select("doc_id", F.col("hub.doc_id").alias("hub")), "doc_id")
        .join(labels, "doc_id", "left")
        .select(
            "doc_id",
            "load",
            "hub",
            F.coalesce("root", "doc_id").alias("label"),
            "nodes",
        )
    )
    members = (
        scratch.store(members).withColumn("node", F.explode("nodes")).drop("nodes")
    )
    tiles = _build_pool_tiles(
        _assign_pools(members, docs, settings, scratch), settings, scratch
    )
    return hub_edges.union(find_tile_edges(tiles)).select("label", "root")
