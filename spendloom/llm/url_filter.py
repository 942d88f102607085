"""Allows or blocks URLs using glob rules, matched simultaneously by a bit-parallel automaton."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import from_binary
from spendloom.llm.scratch import write_table

ALLOW, BLOCK = "allow", "block"
# Limits the size of the bitmasks sent to every task, which take 64 bytes per rule character.
MAX_STATES = 1 << 20
_WORDS_AT_ONCE = 1 << 16
_SYMBOL = re.compile(r"\\.|.", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose host and path match a glob, e.g. `*.example.*/ads/*`.

    `*` matches any run of characters and `?` matches one; before the glob's first `/` they only
    match within the host. A leading `*.` also matches the bare domain. A backslash escapes the
    next character.
    """

    verdict: str
    glob: str
    name: str | None = None

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str = "/") -> "UrlRule":
        """Create a rule matching the `path` prefix on a host and its subdomains."""
        if not path.startswith("/"):
            raise ValueError(f"A path starts with '/', unlike {path!r}")
        site = host + path
        escaped_site = re.sub(r"[*?\\]", r"\\\g<0>", site)
        return cls(verdict, f"*.{escaped_site}*", site)

    def precedence(self) -> tuple:
        """Return a sort key: most literal characters first, with block rules winning ties."""
        num_literals = sum(
            symbol not in ("*", "?") for symbol in _SYMBOL.findall(self.glob)
        )
        return -num_literals, self.verdict != BLOCK, self.glob


def _max_states(glob: str) -> int:
    return len(glob.encode()) + 2


class GlobAutomaton:
    """A Shift-And automaton with one state bit per glob character, packed into 64-bit words.

    For each input byte, an active bit shifts up if `advance` allows it, and stays set if a wildcard
    follows it. Each glob's start state has no incoming transition, so matches never carry over into
    the next glob. Inputs consist of a leading dot, the host and the path.
    """

    def __init__(self, globs: Sequence[str]):
        max_states = sum(map(_max_states, globs))
        if max_states > MAX_STATES:
            raise ValueError(f"One automaton holds at most {MAX_STATES} states")
        num_words = max_states // 64 + 1
        self.advance, self.stay = np.zeros((2, 256, num_words), np.uint64)
        self.initial, self.final = np.zeros((2, num_words), np.uint64)
        self.final_states = []
        for glob in globs:
            self._add(glob if glob.startswith("*") else f".{glob}")

    def _add(self, glob: str) -> None:
        state = self.final_states[-1] + 1 if self.final_states else 0

        def set_state_bit(masks: np.ndarray, on_bytes=...) -> None:
            masks[on_bytes, state // 64] |= np.uint64(1 << state % 64)

        all_bytes = np.arange(256)
        is_continuation_byte = all_bytes >> 6 == 0b10
        wildcard_mask = all_bytes != ord("/")
        set_state_bit(self.initial)
        for symbol in _SYMBOL.findall(glob):
            if symbol == "*":
                set_state_bit(self.stay, wildcard_mask)
            elif symbol == "?":
                state += 1
                set_state_bit(self.advance, wildcard_mask & ~is_continuation_byte)
                set_state_bit(self.stay, is_continuation_byte)
            else:
                literal = symbol[-1].encode()
                for byte in literal if wildcard_mask.all() else literal.lower():
                    state += 1
                    set_state_bit(self.advance, byte)
                wildcard_mask |= literal == b"/"
        set_state_bit(self.final)
        self.final_states.append(state)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each input's accepting state bits. Inputs must be sorted by descending length."""
        states = np.tile(self.initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, num_active in enumerate(active_counts):
            current = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            states[:num_active] = (shifted & self.advance[byte]) | (
                current & self.stay[byte]
            )
        return states & self.final

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first glob fully matching each URL, or the glob count if none."""
        data, offsets = from_binary(urls)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        matches = np.empty(len(urls), np.int64)
        batch_size = max(_WORDS_AT_ONCE // len(self.final), 1)
        for start in range(0, len(urls), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = self._run(data, offsets[rows], lengths[rows])
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            glob_indices = np.searchsorted(self.final_states, lowest_set_bit)
            matches[rows] = np.where(bits == 0, len(self.final_states), glob_indices)
        return matches


def parse_host_and_path(url: Column, as_written: bool = False) -> tuple[Column, Column]:
    """Extract the host (A-Z lowercased) and path after the first `://`, up to a query or fragment.

    Both are empty if the URL is null or has no `://`. Unless `as_written` is set, they are also
    canonicalized to prevent rule evasion: credentials, the port, trailing dots in the host, repeated
    slashes and `/./` segments are removed, and an empty path becomes `/`.
    """
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    if as_written:
        return host, path
    host = F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\z", "")
    absolute_path = F.when(url.contains("://"), F.concat(F.lit("/"), path)).otherwise(
        ""
    )
    return F.rtrim(host, F.lit(".")), F.regexp_replace(absolute_path, r"/\.?(?=/)", "")


def _batch_rules(rules: Sequence[UrlRule]) -> Iterator[list[UrlRule]]:
    """Yield the rules in precedence order, in batches that each fit in one automaton."""
    batch, num_states = [], 0
    for rule in sorted(rules, key=UrlRule.precedence):
        if batch and num_states + _max_states(rule.glob) > MAX_STATES:
            yield batch
            batch, num_states = [], 0
        batch.append(rule)
        num_states += _max_states(rule.glob)
    yield batch


def _match_remaining_pages(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str
) -> DataFrame:
    """Assign the first matching rule to each page whose `rule` is still null."""
    automaton = GlobAutomaton([rule.glob for rule in rules])
    names = [rule.name or rule.glob for rule in rules] + [None]
    verdicts = [rule.verdict for rule in rules] + [UrlRule(default, "*").verdict]

    @F.arrow_udf("rule string, verdict string")
    def match_rules_udf(urls: pa.Array) -> pa.Array:
        columns = [pa.array(names, pa.string()), pa.array(verdicts)]
        decisions = pa.StructArray.from_arrays(columns, ["rule", "verdict"])
        return decisions.take(automaton.first_match(urls))

    is_unmatched = F.col("rule").isNull()
    decision = match_rules_udf(
        F.when(is_unmatched, F.concat(F.lit("."), "host", "path")).otherwise("")
    )
    return pages_df.withColumns(
        {
            key: F.when(is_unmatched, decision[key]).otherwise(F.col(key))
            for key in ("rule", "verdict")
        }
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    as_written: bool = False,
) -> DataFrame:
    """Add the canonical `host` and `path` of each `url`, the matching `rule` and its `verdict`.

    The longest matching rule applies, and block rules win ties. If none matches, `rule` is null and
    the verdict is `default`. Rows are evaluated independently, regardless of nulls or duplicates,
    and input columns with those four names are replaced. For `as_written`, see `parse_host_and_path`.

    Rule sets exceeding `MAX_STATES` are applied in multiple passes. Pages are materialized between
    passes so that a task never holds more than one automaton.
    """
    host, path = parse_host_and_path(F.col("url"), as_written)
    null_columns = dict.fromkeys(("rule", "verdict"), F.lit(None).cast("string"))
    result_df = pages_df.withColumns({"host": host, "path": path, **null_columns})
    for batch_index, rule_batch in enumerate(_batch_rules(rules)):
        result_df = _match_remaining_pages(
            write_table(result_df) if batch_index else result_df, rule_batch, default
        )
    return result_df
