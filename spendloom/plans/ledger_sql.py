"""DuckDB reference queries for the `ledger` jobs."""

from spendloom.operators.ledger import OVERVIEW_CATEGORIES

_PARSED_SLASH_DATE = r"""CASE WHEN regexp_full_match(expense_date, '\d{1,2}/\d{1,2}/\d{4}')
    THEN CAST(try_strptime(expense_date, '%m/%d/%Y') AS DATE) END"""
_PARSED_ISO_DATE = r"""CASE WHEN regexp_full_match(expense_date, '\d{4}-\d\d-\d\d')
    THEN CAST(try_strptime(expense_date, '%Y-%m-%d') AS DATE) END"""

LEDGER = f"""
SELECT *, coalesce({_PARSED_SLASH_DATE}, {_PARSED_ISO_DATE}) AS expense_day,
       CAST(date_trunc('month', expense_day) AS DATE) AS expense_month,
       strftime(expense_day, '%b %Y') AS month_label,
       upper(categories[1]) || lower(categories[2:]) AS category,
       coalesce(my_net_cost, 0) AS net, coalesce(original_cost, 0) AS original
FROM expenses
"""

COST_SUMS = """CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_cost,
       CAST(coalesce(sum(original), 0) AS DOUBLE) AS original_cost"""

# Rounds a column's sum to cents using half-even (banker's) rounding: ties go to the even cent.
_CENTS = """CAST(coalesce(CASE WHEN abs(sum({0})) % 0.01 = 0.005
    THEN 2 * round(sum({0}) * 0.5, 2) ELSE round(sum({0}), 2) END, 0) AS DECIMAL(38, 2))"""

FORMATTED_COSTS = f"""'$' || {_CENTS.format("net")} AS net_text,
       '$' || {_CENTS.format("original")} AS original_text"""

LEDGER_NORMALIZE = f"""
SELECT strftime(expense_day, '%Y-%m-%d') AS date_text, expense_month, month_label, expense_title,
       description, category, my_net_cost, original_cost
FROM ({LEDGER})
"""

LEDGER_STRICT_DATES = f"""
SELECT expense_date AS date_text, {_PARSED_SLASH_DATE} AS parsed_date,
       parsed_date IS NOT NULL AS is_valid, count(*) AS row_count
FROM expenses WHERE expense_date <> '' GROUP BY expense_date
"""

LEDGER_TOTALS = f"""
SELECT {COST_SUMS}, {FORMATTED_COSTS}, CAST(12 AS BIGINT) AS category_count FROM ({LEDGER})
"""

LEDGER_MONTHLY_TOTALS = f"""
SELECT expense_month, month_label,
       CAST({_CENTS.format("net")} AS DOUBLE) AS net_cost,
       CAST({_CENTS.format("original")} AS DOUBLE) AS original_cost,
       row_number() OVER (ORDER BY expense_month) AS date_position,
       row_number() OVER (ORDER BY month_label) AS label_position
FROM ({LEDGER}) WHERE expense_month IS NOT NULL GROUP BY expense_month, month_label
"""

MONTH_CATEGORY_TOTALS = f"""
SELECT expense_month, category, {COST_SUMS}
FROM ({LEDGER}) WHERE expense_month IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

_CATEGORY_CELLS = ", ".join(
    f"CAST(sum(if(category = '{name}', amount, 0)) AS DOUBLE) AS {name.lower().replace('/', '_')}"
    for name in OVERVIEW_CATEGORIES
)

EXPENSE_CATEGORY_PIVOT = f"""
SELECT expense_month, cost_type, month_label, {_CATEGORY_CELLS}
FROM (
    SELECT *, 'net' AS cost_type, net AS amount FROM ({LEDGER})
    UNION ALL SELECT *, 'original', original FROM ({LEDGER})
)
WHERE expense_month IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

CATEGORY_MATRIX_RECONCILIATION = f"""
SELECT reason, count(net) AS expense_count, {COST_SUMS}
FROM (VALUES ('undated'), ('no_category'), ('unlisted_category'), ('shown')) reasons(reason)
LEFT JOIN ({LEDGER}) ON reason = CASE
    WHEN expense_day IS NULL THEN 'undated'
    WHEN category IS NULL THEN 'no_category'
    WHEN category NOT IN {OVERVIEW_CATEGORIES} THEN 'unlisted_category'
    ELSE 'shown' END
GROUP BY reason
"""
