"""Test the glob automaton against equivalent regular expressions, and URL rule precedence."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from spendloom.llm import url_filter
from spendloom.llm.jobs import SITE_RULES
from spendloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
)


def as_regex(glob):
    host, slash, path = (glob if glob.startswith("*") else f".{glob}").partition("/")
    host = re.escape(host).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
    return re.compile(
        host + slash + re.escape(path).replace(r"\*", ".*").replace(r"\?", ".")
    )


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, host int, rule int"
    )
    result_df = apply_url_rules(pages_df, rules, **options).select(
        "host", "path", "rule", "verdict"
    )
    return [tuple(row) for row in result_df.collect()]


@pytest.mark.parametrize("seed", range(5))
def test_random_globs_spanning_multiple_state_words_match_regex(seed):
    rng = random.Random(seed)
    globs = ["".join(rng.choices("abé./*?", k=rng.randint(4, 9))) for _ in range(60)]
    globs.append("a" * 150 + "*b")
    urls = [
        "." + "".join(rng.choices("abé./", k=rng.randrange(9))) for _ in range(9_000)
    ]
    urls += ["." + "a" * length + "b" for length in (149, 150, 400)]
    patterns = [*map(as_regex, globs), re.compile(".*")]
    expected = [
        next(n for n, p in enumerate(patterns) if p.fullmatch(url)) for url in urls
    ]
    assert len(set(expected)) > 20
    assert GlobAutomaton(globs).first_match(pa.array(urls)).tolist() == expected


def test_applies_site_rules_to_raw_urls(spark):
    cases = {
        "HTTP://A.Example.ORG/es/X?q#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        "x://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://a.net/b.com/de/": ("a.net", "/b.com/de/", None, ALLOW),
        "x://a.net?u=x://b.com/de/": ("a.net", "", None, ALLOW),
        "x://É.com/de/"
        + "y" * 20_000: ("É.com", "/de/" + "y" * 20_000, "com/de/", BLOCK),
        "a.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert (
        run_url_filter(spark, [*cases] * 2, SITE_RULES, as_written=True)
        == [*cases.values()] * 2
    )


def test_splitting_rules_across_automata_does_not_change_results(spark, monkeypatch):
    hosts = ("example.org", "a.org", "a.com", "a.net")
    paths = ("", "/es/", "/en/1", "/de/", "/fr/")
    urls = [None, *(f"x://{host}{path}" for host in hosts for path in paths)] * 2
    expected = run_url_filter(spark, urls, SITE_RULES)
    assert {row[2] for row in expected} == {None, *(rule.name for rule in SITE_RULES)}
    monkeypatch.setattr(url_filter, "MAX_STATES", 25)
    assert Counter(run_url_filter(spark, urls, SITE_RULES)) == Counter(expected)


def test_canonicalizes_obfuscated_urls_before_matching(spark):
    # These are dummy credentials.
    urls = ["x://user:secret@A.com.:8080//./de/", "x://a.org", None]
    assert run_url_filter(spark, urls, SITE_RULES, default=BLOCK) == [
        ("a.com", "/de/", "com/de/", BLOCK),
        ("a.org", "/", "org/", ALLOW),
        ("", "", None, BLOCK),
    ]


def test_handles_ties_escapes_and_empty_inputs(spark):
    rules = [
        UrlRule(ALLOW, "a.b/c*"),
        UrlRule(BLOCK, "A.b/*d"),
        UrlRule.for_site(BLOCK, "z", "/*"),
    ]
    results = run_url_filter(
        spark, ["x://a.b/cd", "x://a.b/c", "x://z/*", "x://z/a"], rules
    )
    assert [row[2] for row in results] == ["A.b/*d", "a.b/c*", "z/*", None]
    assert run_url_filter(spark, ["x://a/"], []) == [("a", "/", None, ALLOW)]
    assert run_url_filter(spark, [], rules) == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "*")
