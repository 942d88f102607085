"""Test literal, whole-word and regex matching of segment rules, and rule validation."""

import random
import re

import pytest

from spendloom.operators import segments, skew
from tests.builders import make_df
from tests.compare import assert_same_rows

RULES_SCHEMA = "segment_name string, field_name string, keyword string, mode string"
EXPECTED_TAGS = {
    "Car-wash": ["any", "word"],
    "gift card, then a CAR": ["any", "word"],
    "écar car2 𐐀car": ["any"],
    "_car²": ["any", "word"],
    "c++ (book)": ["plus"],
    "FUEL": ["fuel"],
    "x\nfuel": [],
    "fuel7": [],
    None: [],
}


@pytest.fixture(params=[segments.MAX_INLINE_RULES, 2], autouse=True)
def inline_limit(request, monkeypatch):
    monkeypatch.setattr(segments, "MAX_INLINE_RULES", request.param)


def tag(spark, rules):
    rows = [(title, None) for title in EXPECTED_TAGS]
    expenses_df = make_df(spark, rows, "expense_title string, description string")
    return segments.tag_segments(expenses_df, make_df(spark, rules, RULES_SCHEMA))


def test_each_match_mode_assigns_expected_tags(spark):
    rules = [
        ("any", "car", None),
        ("word", "CAR", "word"),
        ("plus", "c++ (book)", "word"),
    ]
    rules.append(("fuel", r"^Fuel(\D|$)", "pattern"))
    tagged_df = tag(
        spark, [(name, "expense_title", keyword, mode) for name, keyword, mode in rules]
    )
    assert {
        row.expense_title: row.segments for row in tagged_df.collect()
    } == EXPECTED_TAGS


def test_all_modes_match_brute_force_on_long_and_skewed_titles(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_JOIN_SHARD", 10)
    rng = random.Random(5)
    titles = ["".join(rng.choices("abé -", k=rng.randrange(12))) for _ in range(100)]
    titles += [
        f"{'x' * n}{a}ab{b}"
        for n in range(195, 204)
        for a in "x-"
        for b in ("x", "-", "")
    ]
    titles += ["ab"] * 80 + ["untagged"] * 80
    regex_templates = {"literal": "{}", "word": r"(?<!\w){}(?!\w)", "pattern": "{}"}
    rule_specs = [
        (mode, keyword)
        for mode in ("literal", "word")
        for keyword in ("ab", "é", "a-b", " a")
    ]
    rule_specs += [
        ("pattern", pattern) for pattern in ("^a+b", "é.é", "b$", "x{200}", "a ?-")
    ]
    rules = [
        (f"{mode} {keyword}", "expense_title", keyword, mode)
        for mode, keyword in rule_specs
    ]

    def get_expected_tags(title):
        return sorted(
            name
            for name, _, kw, mode in rules
            if re.search(regex_templates[mode].format(kw), title)
        )

    expenses_df = make_df(
        spark, zip(titles, titles), "expense_title string, description string"
    )
    tagged_df = segments.tag_segments(
        expenses_df, make_df(spark, rules, RULES_SCHEMA)
    ).drop("description")
    assert_same_rows(tagged_df, [(title, get_expected_tags(title)) for title in titles])


@pytest.mark.parametrize(
    ("last", "fault"),
    [
        (("title", "x", None), "unknown field"),
        (("description", "x", "fuzzy"), "unknown mode"),
        (("description", "(x", "pattern"), "invalid pattern"),
    ],
)
def test_validation_error_identifies_invalid_last_rule(spark, last, fault):
    valid_rules = [("fine", "description", f"({i}", None) for i in range(20)]
    with pytest.raises(ValueError, match=rf"{fault} in \(faulty"):
        tag(spark, [*valid_rules, ("faulty", *last)])
