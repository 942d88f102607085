"""Mitigate data skew by salting hot keys to distribute their rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.session import get_parallelism

SHARD = "_shard"
MAX_HOT_KEYS = 10_000
ROWS_PER_JOIN_SHARD = 100_000


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    rows_per_shard: int,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `SHARD` salt column to both DataFrames so they can be joined on `keys` and `SHARD`.

    A key with more than `rows_per_shard` rows is split across several shards, and its lookup rows
    are replicated to each. Only the `MAX_HOT_KEYS` most frequent keys are salted, which limits the
    broadcast size; any other key accounts for less than 0.01% of the rows and stays in shard 0.
    Passing `key_counts`, with a precomputed `count` per key, avoids an extra scan of `df`.
    """
    join_key = F.struct(*keys)
    if key_counts is None:
        key_counts = df.groupBy(*keys).count()
    # Shards are hash-partitioned, so several are needed per task to balance the load.
    max_shards = 4 * get_parallelism(df.sparkSession)
    shards_per_key = F.least(F.ceil(F.col("count") / rows_per_shard), F.lit(max_shards))
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > rows_per_shard)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(join_key.alias("_hot_key"), shards_per_key.alias("_shards"))
    )
    n_shards = F.coalesce("_shards", F.lit(1))
    # Include the input partition ID in the hash so that exact duplicate rows are split too.
    shard_id = F.pmod(F.xxhash64(salt_by, F.spark_partition_id()), n_shards)
    salt = F.when(n_shards > 1, shard_id).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), n_shards - 1))
    return tuple(
        table.join(hot_keys, join_key == F.col("_hot_key"), "left").select(
            *table.columns, shard.alias(SHARD)
        )
        for table, shard in ((df, salt), (lookup_df, all_salts))
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, salting hot keys to distribute them across tasks.

    `key_counts` holds the row `count` for each key in `df`.
    """
    salt_by = F.struct(*df.columns).cast("string")
    salted_df, replicated_df = salt_hot_keys(
        df, lookup_df, keys, salt_by, ROWS_PER_JOIN_SHARD, key_counts
    )
    return salted_df.join(replicated_df, [*keys, SHARD], how).drop(SHARD)
