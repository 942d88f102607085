"""Recognises licence notices by their sentences, with built-in expressions and no shuffle."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import select_texts
from spendloom.llm.license_catalogue import (
    CATEGORIES,
    CUES,
    KEYWORDS,
    RULES,
    SENTENCES,
    LicenseRule,
)

UNKNOWN = "UNKNOWN"
# A single line break does not end a sentence, since notices are usually wrapped.
_SENTENCE_END = r"(?<!\bv)[.!?](?=\s)|\n[ \t\r#*/;-]*\n"
# Rewritings that give the spellings of a lower-case sentence one form, in order.
_NORMALISATION = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\b|(?<=gpl))v\.? ?(?=\d)", " version "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^a-z0-9.]+", " "),
)


def _apply_replacements(text: Column, rewritings) -> Column:
    return reduce(
        lambda column, step: F.regexp_replace(column, *step), rewritings, text
    )


def _contains_any(text: Column, parts: Sequence[str]) -> Column:
    return reduce(
        or_, (text.contains(part) for part in dict.fromkeys(parts)), F.lit(False)
    )


def _match_sentence_ids(
    sentence: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """The known sentences in one stretch of text, in order; else `UNKNOWN` if it has a keyword."""
    normalised = F.trim(_apply_replacements(sentence, _NORMALISATION))
    markers = [(pattern, f"<{name}>") for name, pattern in patterns.items()]
    unmatched = F.when(_contains_any(sentence, keywords), f"<{UNKNOWN}>").otherwise("")
    marked = _apply_replacements(normalised, [*markers, ("^[^<]*$", unmatched)])
    return F.regexp_extract_all(marked, F.lit("<([^>]+)>"))


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """The numbers, from 1, of the rules that claim parts of a sequence of identifiers."""

    def pattern(rule: LicenseRule) -> str:
        steps = (
            step.replace("+", "><").partition("?") for step in rule.sentences.split()
        )
        return "".join(
            f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in steps
        )

    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    claimed = _apply_replacements(
        sequence, [(pattern(rule), f"[{n}]") for n, rule in enumerate(rules, 1)]
    )
    return F.regexp_extract_all(claimed, F.lit(r"\[(\d+)\]")).cast("array<int>")


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Name the licences that each whole text states.

    Sentences are normalised and mapped to upper-case identifiers, and the ordered `rules` are
    matched against the sequence of those. Returns for each row:

    - `doc_id`, and its `sentence_ids` in order, with `UNKNOWN` for an unrecognised sentence that
      has one of the `keywords`;
    - `licenses`: the distinct licences, in order of appearance;
    - `category`: that of the most restrictive licence. It is `unknown` if there are legal
      sentences but no rule fits, and `none` if there are none, as in a null or empty text.
    """

    def may_be_legal(text: Column) -> Column:
        # The cues hold only for the catalogue's patterns. With any other, all text is examined.
        has_cues = set(sentences.values()) <= set(SENTENCES.values())
        return _contains_any(text, (*CUES, *keywords)) if has_cues else F.lit(True)

    def of_rules(values: list) -> Column:
        return F.transform("rules", lambda number: F.element_at(F.lit(values), number))

    text = F.col("text")
    has_sentences = F.size("sentence_ids") > 0
    legal = F.filter(F.split(text, _SENTENCE_END), may_be_legal)
    identified = F.flatten(
        F.transform(legal, lambda one: _match_sentence_ids(one, sentences, keywords))
    )
    matched = _match_rules(F.col("sentence_ids"), rules)
    strictest = F.array_max(
        of_rules([CATEGORIES.index(rule.category) for rule in rules])
    )
    fallback = F.when(has_sentences, "unknown").otherwise("none")
    return (
        select_texts(docs)
        .withColumn("text", F.lower(text))
        .withColumn(
            "sentence_ids", F.when(may_be_legal(text), identified).otherwise(F.array())
        )
        .withColumn("rules", F.when(has_sentences, matched).otherwise(F.array()))
        .select(
            "doc_id",
            F.array_distinct(of_rules([rule.license for rule in rules])).alias(
                "licenses"
            ),
            F.coalesce(F.get(F.lit(list(CATEGORIES)), strictest), fallback).alias(
                "category"
            ),
            "sentence_ids",
        )
    )
