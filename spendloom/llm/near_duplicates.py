"""Clustering and deduplication of exact and near-duplicate documents."""

from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm import joins
from spendloom.llm.arrays import to_binary
from spendloom.llm.batches import rebatch_by_size, map_batches, select_texts
from spendloom.llm.chosen_path import ChosenPathConfig, find_spanning_edges
from spendloom.llm.components import connected_components
from spendloom.llm.scratch import ScratchSpace, write_table
from spendloom.llm.shingles import compute_minhash_signatures, compute_shingle_sets


def _compute_sketches(texts_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    def sketch_batches(batches):
        for chunk in rebatch_by_size(batches):
            shingles, offsets = compute_shingle_sets(
                chunk["text"], config.shingle_words
            )
            signatures = compute_minhash_signatures(shingles, offsets, config.tokens)
            yield (
                chunk["doc_id"],
                np.diff(offsets),
                [
                    xxhash.xxh3_128_digest(shingles[a:b])
                    for a, b in pairwise(offsets.tolist())
                ],
                to_binary(signatures.ravel(), np.arange(len(offsets)) * config.tokens),
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, tokens binary"
    return map_batches(texts_df, sketch_batches, schema)


def find_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster documents with similar word shingle sets into connected components.

    Text is split on ASCII whitespace, with A-Z lower-cased. Identical sets are deduplicated first,
    and one representative of each enters a chosen-path similarity join, which verifies every edge
    against the full sets. A text with too few words is a single shingle; a text with no words
    matches nothing.

    Returns for each row `doc_id`, `n_shingles`, `component_id` (the smallest id in its component)
    and `kept` (whether that is its own id). Rows with the same id always share a component.
    """
    texts_df = select_texts(docs)
    with ScratchSpace() as scratch:
        sketches_df = scratch.store(_compute_sketches(texts_df, config))
        distinct_df = scratch.store(
            sketches_df.filter("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles", "tokens")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        canonical_df = distinct_df.filter("copies > 1").withColumnRenamed(
            "doc_id", "original"
        )
        duplicates_df = joins.salted_join(
            sketches_df.select("doc_id", "fingerprint"),
            canonical_df,
            "fingerprint",
            F.col("copies"),
        )
        edges_df = find_spanning_edges(texts_df, distinct_df, config, scratch)
        components_df = connected_components(
            edges_df.union(duplicates_df.select("doc_id", "original")), scratch
        )
        return write_table(
            sketches_df.join(components_df, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                components_df["component_id"].isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row of `docs` for each group: the one with the smallest id.

    Of several rows with that id, one with the greatest text stays.
    """
    id_counts_df = find_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    affected_df = write_table(id_counts_df.filter("NOT kept OR count > 1"))
    unaffected_df = joins.anti_join(docs, affected_df)
    duplicate_ids_df = affected_df.filter("kept")
    if duplicate_ids_df.isEmpty():
        return unaffected_df
    candidates_df = select_texts(
        joins.semi_join(docs, duplicate_ids_df), F.struct("*").alias("row")
    )
    deduplicated_df = candidates_df.groupBy("doc_id").agg(
        F.max_by("row", "text").alias("row")
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))
