"""Salted joins for skewed keys, and Bloom filter joins that avoid shuffling most of a corpus."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.skew import MAX_HOT_KEYS
from spendloom.session import get_parallelism

ROWS_PER_SALT = 500
IDS_PER_BLOOM_SLOT = 4
MAX_BLOOM_SLOTS = 1 << 21


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, match_count: Column
) -> DataFrame:
    """Inner join that salts hot keys to spread their rows across tasks.

    `match_count` is evaluated on `lookup` and estimates how many rows of `df` have each key. Only
    the `MAX_HOT_KEYS` most frequent keys are salted, which bounds the broadcast size.
    """
    max_salts = F.lit(4 * get_parallelism(df.sparkSession))
    salts_needed = F.least(F.ceil(F.col("matches") / ROWS_PER_SALT), max_salts)
    hot_keys = F.broadcast(
        lookup.select(key, match_count.alias("matches"))
        .filter(F.col("matches") > ROWS_PER_SALT)
        .orderBy(F.desc("matches"), key)
        .limit(MAX_HOT_KEYS)
        .groupBy(key)
        .agg(F.max(salts_needed).alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = lookup.join(hot_keys, key, "left").withColumn("salt", all_salts)
    return (
        salted.drop("salts").join(replicated.drop("salts"), [key, "salt"]).drop("salt")
    )


def _bloom_slot_and_mask(doc_id: Column, num_slots: int) -> tuple[Column, Column]:
    digest = F.xxhash64(doc_id.cast("long"))
    positions = (F.shiftrightunsigned(digest, shift) % 64 for shift in (46, 52, 58))
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return F.pmod(digest, F.lit(num_slots)), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


def split_by_bloom_filter(
    docs: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into definite non-matches and candidate matches against `ids_df` on `doc_id`.

    `ids_df` should be materialised. Only the candidates need to be shuffled to join with it. The
    split uses a broadcast Bloom filter of at most `MAX_BLOOM_SLOTS` 64-bit words; if `ids_df`
    exceeds that capacity, every row is a candidate.
    """
    num_slots = ids_df.count() // IDS_PER_BLOOM_SLOT + 1
    if num_slots > MAX_BLOOM_SLOTS:
        return docs.filter(F.lit(False)), docs
    slot, mask = _bloom_slot_and_mask(F.col("doc_id"), num_slots)
    bloom = F.broadcast(
        ids_df.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("bits"))
    )
    might_contain = (bloom["slot"] == slot) & (bloom["bits"].bitwiseAND(mask) == mask)
    return docs.join(bloom, might_contain, "left_anti"), docs.join(
        bloom, might_contain, "left_semi"
    )


def semi_join(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in the materialised table `ids_df`."""
    _, candidates = split_by_bloom_filter(docs, ids_df)
    return candidates.join(
        ids_df, candidates["doc_id"] == ids_df["doc_id"], "left_semi"
    )


def anti_join(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is non-null and not in the materialised `ids_df`."""
    unmatched, candidates = split_by_bloom_filter(
        docs.filter(F.col("doc_id").isNotNull()), ids_df
    )
    return unmatched.union(
        candidates.join(ids_df, candidates["doc_id"] == ids_df["doc_id"], "left_anti")
    )
