"""Test that ranks, medians and joins stay exact when a third of the rows share a value or key."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from spendloom.operators import segments, skew
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE partition coalescing so small tables span several partitions like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def groups():
    rng = random.Random(3)
    return {
        size: [
            5.0 if n % 3 == 0 else float(rng.randrange(-40, 40)) for n in range(size)
        ]
        for size in (1, 2, 3, 4, 50, 301)
    }


@pytest.fixture
def rows(spark, groups):
    pairs = [(group, value) for group, values in groups.items() for value in values]
    return make_df(spark, pairs, "grp bigint, value double")


def test_skewed_null_dates_tie_for_last_rank(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_JOIN_SHARD", 10)
    rank_by_date = {date(2025, 1, 1): 1, date(2025, 1, 2): 31, None: 32}
    days = [day for day, count in zip(rank_by_date, (30, 1, 60)) for _ in range(count)]
    records = [("car", day, str(i)) for i, day in enumerate(days)]
    expenses_df = make_df(
        spark, records, "segment_name string, expense_date date, expense_title string"
    )
    null_columns = dict.fromkeys(
        ("description", "my_net_cost", "original_cost"), F.lit(None)
    )
    ranked_df = segments.rank_expenses_by_date(expenses_df.withColumns(null_columns))
    expected = [(title, rank_by_date[day]) for _, day, title in records]
    assert_same_rows(ranked_df.select("expense_title", "date_rank"), expected)


@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_salting_distributes_hot_keys_and_preserves_join_matches(
    spark, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    keys = [1] * 400 + [None] * 300 + [2] * 200 + list(range(3, 300))
    skewed_df = make_df(spark, enumerate(keys), "id bigint, key bigint")
    lookup_df = make_df(spark, zip(range(200)), "key bigint")
    skewed_df, lookup_df = skew.salt_hot_keys(
        skewed_df, lookup_df, ["key"], "id", rows_per_shard=100
    )
    shard_sizes = Counter(
        row[skew.SHARD] for row in skewed_df.collect() if row.key == 1
    )
    assert len(shard_sizes) == 4 and max(shard_sizes.values()) < 150
    joined_df = skewed_df.join(lookup_df, ["key", skew.SHARD]).select("id", "key")
    assert_same_rows(
        joined_df, [pair for pair in enumerate(keys) if pair[1] in range(200)]
    )
