"""DuckDB reference queries for the `segments` jobs."""

from spendloom.plans.ledger_sql import COST_SUMS, FORMATTED_COSTS, LEDGER

_TAGGED = f"""
SELECT *, (
    SELECT coalesce(list_sort(list(DISTINCT segment_name)), []) FROM segment_rules
    WHERE contains(
        lower(if(field_name = 'description', l.description, l.expense_title)), lower(keyword)
    )
) AS segments
FROM ({LEDGER}) l
"""

_SEGMENT_ROWS = f"SELECT *, unnest(segments) AS segment_name FROM ({_TAGGED})"

SEGMENT_MONTHS = f"""
SELECT segment_name, expense_month, {COST_SUMS}
FROM ({_SEGMENT_ROWS}) WHERE expense_month IS NOT NULL GROUP BY ALL
"""

SEGMENT_TAGGING = f"""
SELECT expense_date, expense_title, description, categories, my_net_cost, original_cost, segments
FROM ({_TAGGED})
"""

SEGMENT_TOTALS = f"""
SELECT segment_name, count(net) AS expense_count, {COST_SUMS},
       CAST(sum(if(expense_day IS NULL, 0, net)) AS DOUBLE) AS dated_net_cost,
       CAST(sum(if(expense_day IS NULL, 0, original)) AS DOUBLE) AS dated_original_cost
FROM (SELECT DISTINCT segment_name FROM segment_rules) LEFT JOIN ({_SEGMENT_ROWS}) USING (segment_name)
GROUP BY segment_name
"""

SEGMENT_MONTHLY_COSTS = f"""
SELECT segment_name, expense_month, unnest(['My Net Cost', 'Original Cost']) AS cost_type,
       unnest([net_cost, original_cost]) AS amount
FROM ({SEGMENT_MONTHS})
"""

SEGMENT_TITLE_BREAKDOWN = f"""
SELECT segment_name, expense_title, {COST_SUMS},
       rank() OVER (PARTITION BY segment_name ORDER BY sum(net) DESC) AS cost_rank
FROM ({_SEGMENT_ROWS}) WHERE expense_title IS NOT NULL GROUP BY segment_name, expense_title
"""

SEGMENT_OVERLAP = f"""
SELECT segment_name AS segment_a, segment_b, count(*) AS expense_count, {COST_SUMS}
FROM (SELECT *, unnest(segments) AS segment_b FROM ({_SEGMENT_ROWS}))
WHERE segment_name < segment_b GROUP BY ALL
"""

_DETAILS = "expense_day AS expense_date, expense_title, description, my_net_cost, original_cost"

SEGMENT_MONTH_DRILLDOWN = f"""
SELECT segment_name, {_DETAILS} FROM ({_SEGMENT_ROWS}) WHERE month_label = 'Mar 2025'
"""

SEGMENT_DETAIL_EXPORT = f"""
SELECT segment_name,
       rank() OVER (PARTITION BY segment_name ORDER BY expense_day NULLS LAST) AS date_rank,
       {_DETAILS}
FROM ({_SEGMENT_ROWS}) WHERE segment_name IN ('car', 'named_person', 'gym_dashboard')
"""

EXPENSE_KEYWORD_REPORT = f"""
SELECT coalesce(name, 'total_combined') AS segment_name, {COST_SUMS}, {FORMATTED_COSTS}
FROM (VALUES ('car'), ('named_person'), ('gym_report'), ('car_insurance')) listed(name)
LEFT JOIN ({_SEGMENT_ROWS}) m ON m.segment_name = name
GROUP BY ROLLUP (name)
"""

ESSENTIALS_VS_MISC = f"""
WITH months AS ({SEGMENT_MONTHS})
SELECT expense_month,
       coalesce(e.net_cost, 0) AS essentials_net,
       coalesce(e.original_cost, 0) AS essentials_original,
       coalesce(m.net_cost, 0) AS misc_net,
       coalesce(m.original_cost, 0) AS misc_original
FROM (FROM months WHERE segment_name = 'rent_utilities') e
FULL JOIN (FROM months WHERE segment_name = 'miscellaneous') m USING (expense_month)
"""


def _pad_words(text_expr: str) -> str:
    """Build a SQL expression that pads each word in `text_expr` with spaces on both sides."""
    return rf"' ' || regexp_replace({text_expr}, '[^\pL\pM\pN]', ' \0 ', 'g') || ' '"


KEYWORD_RULE_AUDIT = f"""
WITH hits AS (
    SELECT r.*, net, lower(if(field_name = 'description', description, expense_title)) AS text,
           NOT contains({_pad_words("text")}, {_pad_words("lower(keyword)")}) AS inside_word
    FROM segment_rules r JOIN ({LEDGER})
    ON contains(lower(if(field_name = 'description', description, expense_title)), lower(keyword))
)
SELECT segment_name, field_name, keyword, count(net) AS expense_count,
       CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_cost,
       count(*) FILTER (inside_word) AS inside_word_count,
       CAST(sum(if(inside_word, net, 0)) AS DOUBLE) AS inside_word_net_cost
FROM segment_rules LEFT JOIN hits USING (segment_name, field_name, keyword) GROUP BY ALL
"""

# Only covers rules without a mode, which are matched literally.
SEGMENT_PATTERN_REPORT = f"""
SELECT segment_name, expense_month, count(*) AS expense_count, {COST_SUMS}
FROM ({_SEGMENT_ROWS}) WHERE expense_month IS NOT NULL GROUP BY ALL
"""
