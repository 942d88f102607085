"""Assign ledger expenses to segments using keyword rules.

A rule is a row of `segment_name`, `field_name` and `keyword`. By default it matches if the keyword
is a case-insensitive substring of that field. An optional `mode` changes this: `word` requires
that no letter or digit is adjacent to the keyword, and `pattern` treats it as a Java regex.
Segments can overlap: an expense counts toward every segment it matches.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import total
from spendloom.operators import ledger as ledger_ops
from spendloom.operators.columns import require_no_violations, fill_nulls_with_zero
from spendloom.operators.ledger import COSTS, DETAIL_COLUMNS
from spendloom.operators.ranking import with_descending_rank
from spendloom.operators.skew import skew_join
from spendloom.session import materialize

SEGMENT = "segment_name"
SEARCH_FIELDS = ("expense_title", "description")
LITERAL = "literal"
WORD = "word"
PATTERN = "pattern"
MAX_INLINE_RULES = 500
_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def filter_rules(rules: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the rules for the named segments."""
    return rules.filter(F.col(SEGMENT).isin(*names))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _matches(text: Column, keyword: str, mode: str) -> Column:
    if mode == PATTERN:
        return text.rlike(f"(?iu){keyword}")
    if mode == WORD:
        boundary = f"[^{_WORD_CHARACTERS}]"
        word_pattern = rf"(?:^|{boundary}){re.escape(keyword)}(?:{boundary}|\z)"
        return text.contains(keyword) & text.rlike(word_pattern)
    return text.contains(keyword)


def _tag_inline(expenses: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Tag expenses by compiling the rules into a single expression, which avoids a shuffle."""
    lowercase_cols = {field: F.col(f"_{field}") for field in SEARCH_FIELDS}
    conditions = defaultdict(list)
    for segment, field, keyword, mode, *_ in rules:
        conditions[segment].append(_matches(lowercase_cols[field], keyword, mode))
    empty_array = F.array().cast("array<string>")
    tags = (
        F.when(_any_of(conditions[name]), F.lit([name])).otherwise(empty_array)
        for name in sorted(conditions)
    )
    return expenses.withColumns(
        {f"_{field}": F.lower(field) for field in SEARCH_FIELDS}
    ).select(*expenses.columns, F.concat(empty_array, *tags).alias("segments"))


def _explode_substrings(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode `text` into one `keyword` row per substring of each of the given `lengths`.

    The `neighbours` column holds the characters immediately before and after the substring.
    """
    # Seeking to a position is slow in a long string, so split it into overlapping chunks first.
    stride, one = 200, F.lit(1)
    offsets = F.sequence(F.lit(0), F.length("text"), F.lit(stride))
    padded_text = F.concat(F.lit(" "), "text")
    chunk = F.substr(padded_text, F.col("offset") + 1, F.lit(stride + max(lengths) + 1))
    last_start = F.least(F.length("text") - F.col("length"), F.lit(stride))
    prev_pos = F.col("before")
    start_pos = F.col("before") + 1
    adjacent_chars = (
        F.substr("text", pos, one) for pos in (prev_pos, start_pos + F.col("length"))
    )
    return (
        texts.withColumn("offset", F.explode(offsets))
        .withColumn("text", chunk)
        .withColumn("length", F.explode(F.lit(list(lengths))))
        .filter(last_start >= 1)
        .withColumn("before", F.explode(F.sequence(one, last_start)))
        .select(
            *texts.drop("text").columns,
            F.substr("text", start_pos, "length").alias("keyword"),
            F.concat(*adjacent_chars).alias("neighbours"),
        )
    )


def _match_keyword_rules(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Match literal and word rules with an equi-join on all substrings of each keyword length."""
    lengths = rules.agg(F.collect_set(F.length("keyword"))).first()[0] or [1]
    lowercase_df = texts.select(
        "_texts", *(F.lower(field).alias(field) for field in SEARCH_FIELDS)
    )
    unpivoted_df = lowercase_df.unpivot(
        "_texts", list(SEARCH_FIELDS), "field_name", "text"
    )
    is_inside_word = F.col("neighbours").rlike(f"[{_WORD_CHARACTERS}]")
    return (
        _explode_substrings(unpivoted_df, lengths)
        .join(rules, ["field_name", "keyword"])
        .filter((F.col("mode") == LITERAL) | ~is_inside_word)
        .select("_texts", SEGMENT)
    )


def _match_pattern_rules(texts: DataFrame, rules: DataFrame) -> Iterator[DataFrame]:
    """Match pattern rules in batches of `MAX_INLINE_RULES` to limit the query plan size."""
    for batch in batched(rules.toLocalIterator(), MAX_INLINE_RULES):
        yield materialize(
            _tag_inline(texts, batch).select(
                "_texts", _explode_segments().alias(SEGMENT)
            )
        )


def _tag_by_join(expenses: DataFrame, rules: DataFrame) -> DataFrame:
    """Match any number of rules against the deduplicated texts, then join the tags back."""
    keyed_df = expenses.withColumn(
        "_texts", F.sha2(F.to_json(F.struct(*SEARCH_FIELDS)), 256)
    )
    texts = materialize(keyed_df.groupBy("_texts", *SEARCH_FIELDS).count())
    is_pattern = F.col("mode") == PATTERN
    matches = reduce(
        DataFrame.union,
        _match_pattern_rules(texts, rules.filter(is_pattern)),
        _match_keyword_rules(texts, rules.filter(~is_pattern)),
    )
    tags = matches.groupBy("_texts").agg(
        F.sort_array(F.collect_set(SEGMENT)).alias("segments")
    )
    tagged_df = skew_join(keyed_df, materialize(tags), ["_texts"], texts, "left")
    return tagged_df.select(
        *expenses.columns, F.coalesce("segments", F.array()).alias("segments")
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Normalize `mode` and `keyword`, and add a `fault` error message for each invalid rule."""
    mode = (
        F.coalesce("mode", F.lit(LITERAL))
        if "mode" in rules.columns
        else F.lit(LITERAL)
    )
    compiled_regex = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("keyword")
    )
    error = (
        F.when(
            ~F.coalesce(F.col("field_name").isin(*SEARCH_FIELDS), F.lit(False)),
            "unknown field",
        )
        .when(~mode.isin(LITERAL, WORD, PATTERN), "unknown mode")
        .when(F.col(SEGMENT).isNull() | F.col("keyword").isNull(), "incomplete")
        .when((mode == PATTERN) & compiled_regex.isNull(), "invalid pattern")
    )
    rule_description = F.concat_ws(", ", SEGMENT, "field_name", "keyword", mode)
    return rules.select(
        SEGMENT,
        "field_name",
        F.when(mode == PATTERN, F.col("keyword"))
        .otherwise(F.lower("keyword"))
        .alias("keyword"),
        mode.alias("mode"),
        F.concat(error, F.lit(" in ("), rule_description, F.lit(")")).alias("fault"),
    )


def tag_segments(expenses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `segments`, the sorted names of all segments that an expense matches.

    Up to `MAX_INLINE_RULES` rules are inlined into the query plan. For larger rule sets, keywords
    are matched with a join and patterns in batches. Raises an error identifying any rule that is
    incomplete or has an unknown field, an unknown mode or an invalid pattern.
    """
    rules = _validate_rules(rules)
    collected_rules = rules.limit(MAX_INLINE_RULES + 1).collect()
    can_inline = len(collected_rules) <= MAX_INLINE_RULES
    if not can_inline or any(rule.fault for rule in collected_rules):
        error_message = f"Faulty rules (they can search {' and '.join(SEARCH_FIELDS)})"
        require_no_violations(rules.select("fault").dropna(), error_message)
    return (
        _tag_inline(expenses, collected_rules)
        if can_inline
        else _tag_by_join(expenses, rules)
    )


def _explode_segments() -> Column:
    # Exploding a bare column makes the optimizer infer a filter that re-evaluates every rule.
    return F.explode(F.concat("segments"))


def explode_by_segment(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per expense and matching segment."""
    return (
        tag_segments(ledger, rules)
        .withColumn(SEGMENT, _explode_segments())
        .drop("segments")
    )


def aggregate_monthly_costs(df: DataFrame) -> DataFrame:
    """Aggregate `expense_count`, `net_cost` and `original_cost` per segment and month."""
    return ledger_ops.aggregate_costs(
        ledger_ops.filter_dated_rows(df), SEGMENT, "expense_month"
    )


def aggregate_segment_totals(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate totals for every configured segment, over all expenses and over dated ones only."""
    is_dated = F.col("expense_month").isNotNull()
    subtotals = ledger_ops.aggregate_costs(
        df.withColumn("is_dated", is_dated), SEGMENT, "is_dated"
    )
    totals = subtotals.groupBy(SEGMENT).agg(
        *(F.sum(name).alias(name) for name in ("expense_count", *COSTS)),
        *(
            total(F.when(F.col("is_dated"), F.col(cost))).alias(f"dated_{cost}")
            for cost in COSTS
        ),
    )
    return ledger_ops.fill_missing_totals(totals, rules.select(SEGMENT).distinct())


def roll_up_to_segments(totals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Roll up cost totals to one row per named segment, zero-filling empty segments."""
    expected_keys = totals.sparkSession.range(1).select(
        F.explode(F.lit(list(names))).alias(SEGMENT)
    )
    return ledger_ops.fill_missing_totals(
        ledger_ops.roll_up_totals(totals, SEGMENT), expected_keys
    )


def build_combined_summary(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return costs per named segment and a `total_combined` row, which double-counts overlaps."""
    totals = roll_up_to_segments(ledger_ops.aggregate_costs(df, SEGMENT), names)
    summary = totals.rollup(SEGMENT).agg(*(F.sum(cost).alias(cost) for cost in COSTS))
    return ledger_ops.with_formatted_costs(summary.fillna("total_combined", [SEGMENT]))


def pivot_monthly_costs(monthly_df: DataFrame, **segments: str) -> DataFrame:
    """Pivot monthly costs to `<prefix>_net` and `<prefix>_original` for each `prefix=segment`."""
    pivot_cols = (
        total(F.when(F.col(SEGMENT) == segment, F.col(f"{cost_type}_cost"))).alias(
            f"{prefix}_{cost_type}"
        )
        for prefix, segment in segments.items()
        for cost_type in ("net", "original")
    )
    filtered_df = monthly_df.filter(F.col(SEGMENT).isin(*segments.values()))
    return filtered_df.groupBy("expense_month").agg(*pivot_cols)


def aggregate_title_costs(df: DataFrame) -> DataFrame:
    """Aggregate costs per segment and title, excluding expenses with a null title."""
    titled_df = df.filter(F.col("expense_title").isNotNull())
    return ledger_ops.aggregate_costs(titled_df, SEGMENT, "expense_title").drop(
        "expense_count"
    )


def rank_titles_by_cost(df: DataFrame) -> DataFrame:
    """Return `aggregate_title_costs` with a per-segment `cost_rank`, by descending net cost."""
    return with_descending_rank(
        materialize(aggregate_title_costs(df)), "net_cost", [SEGMENT], "cost_rank"
    )


def rank_expenses_by_date(df: DataFrame) -> DataFrame:
    """Return each segment's expenses with a `date_rank`. Null dates rank last; ties share a rank.

    Ranks come from a running sum of daily counts, so no task has to sort an entire segment.
    """
    date_window = Window.partitionBy(SEGMENT).orderBy(
        F.col("expense_date").asc_nulls_last()
    )
    join_key = F.struct(SEGMENT, "expense_date")
    rank = F.sum("count").over(date_window) - F.col("count") + 1
    daily_counts = df.groupBy(SEGMENT, "expense_date").count()
    ranks = materialize(
        daily_counts.select(join_key.alias("_day"), "count", rank.alias("date_rank"))
    )
    details = df.select(*DETAIL_COLUMNS, SEGMENT, join_key.alias("_day"))
    return skew_join(details, ranks, ["_day"], ranks).select(
        SEGMENT, "date_rank", *DETAIL_COLUMNS
    )


def compute_segment_overlaps(tagged_df: DataFrame) -> DataFrame:
    """Compute the expense count and costs shared by each pair of segments.

    Expenses are pre-aggregated by tag set, so pairs are generated once per set, not per row.
    """
    pairs = (
        ledger_ops.aggregate_costs(tagged_df, "segments")
        .withColumn("segment_a", _explode_segments())
        .withColumn(
            "segment_b",
            F.explode(F.filter("segments", lambda b: b > F.col("segment_a"))),
        )
    )
    return ledger_ops.roll_up_totals(pairs, "segment_a", "segment_b")


def _mark_word_boundaries(text: str) -> Column:
    """Wrap each word in control characters so that substring searches match only whole words."""
    return F.regexp_replace(F.lower(text), r"[\p{L}\p{M}\p{N}]+", "\x02$0\x03")


def summarize_rule_matches(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's expense count and net cost, overall and for partial-word matches only."""
    rule_cols = [SEGMENT, "field_name", "keyword"]
    keyed_rules = (
        rules.select(*rule_cols)
        .distinct()
        .withColumn("rule", F.to_json(F.struct(*rule_cols)))
    )
    rule_segments = keyed_rules.withColumn(SEGMENT, F.col("rule"))

    def aggregate_matches(
        expenses: DataFrame, keyword_rules: DataFrame, prefix: str
    ) -> DataFrame:
        totals = ledger_ops.aggregate_costs(
            explode_by_segment(expenses, keyword_rules), SEGMENT
        )
        return totals.drop("original_cost").toDF(
            "rule", f"{prefix}_count", f"{prefix}_cost"
        )

    delimited_df = ledger.withColumns(
        {field: _mark_word_boundaries(field) for field in SEARCH_FIELDS}
    )
    word_totals = aggregate_matches(
        delimited_df,
        rule_segments.withColumn("keyword", _mark_word_boundaries("keyword")),
        "whole",
    )
    match_totals = aggregate_matches(ledger, rule_segments, "any").join(
        word_totals, "rule", "left"
    )
    return fill_nulls_with_zero(
        keyed_rules.join(match_totals, "rule", "left"), match_totals.columns[1:]
    ).select(
        *rule_cols,
        F.col("any_count").alias("expense_count"),
        F.col("any_cost").alias("net_cost"),
        (F.col("any_count") - F.col("whole_count")).alias("inside_word_count"),
        (F.col("any_cost") - F.col("whole_cost")).alias("inside_word_net_cost"),
    )
