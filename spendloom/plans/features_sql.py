"""DuckDB reference queries for the `features` jobs."""

from spendloom.plans.spend_sql import (
    EXACT_SERIES,
    FILL_MONTH_GAPS,
    IS_NEW_LOAD,
    VALID_LINES,
)

OBSERVED_FEATURES = f"""
SELECT customer_id, invoice_month, CAST(s.target AS DOUBLE) AS target,
       isodow(invoice_month) - 1 AS day_of_week,
       weekofyear(invoice_month) AS week_of_year,
       month(invoice_month) AS month,
       avg(s.target) OVER whole AS avg_target,
       CAST(max(s.target) OVER whole AS DOUBLE) AS max_target,
       CAST(min(s.target) OVER whole AS DOUBLE) AS min_target,
       count(*) OVER whole AS count_records,
       CAST(coalesce(lag(s.target) OVER recent, 0) AS DOUBLE) AS lag_1,
       CASE WHEN count(*) OVER recent = 3 THEN avg(s.target) OVER recent ELSE 0 END
           AS rolling_3_mean
FROM ({EXACT_SERIES}) s
WINDOW whole AS (PARTITION BY customer_id),
       recent AS (
           PARTITION BY customer_id ORDER BY invoice_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
       )
"""

CALENDAR_FEATURES = f"""
SELECT customer_id, invoice_month, target,
       lag(target, 1) OVER history AS lag_1,
       lag(target, 2) OVER history AS lag_2,
       lag(target, 3) OVER history AS lag_3,
       avg(target) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_mean_3,
       avg(target) OVER (history ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS roll_mean_6,
       month(invoice_month) AS month
FROM ({FILL_MONTH_GAPS})
WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_month)
QUALIFY lag_1 IS NOT NULL
"""

PAST_ONLY_PROFILE_FEATURES = f"""
WITH series AS ({EXACT_SERIES})
SELECT this.customer_id, this.invoice_month, CAST(this.target AS DOUBLE) AS target,
       coalesce(avg(past.target), 0) AS avg_target,
       CAST(coalesce(max(past.target), 0) AS DOUBLE) AS max_target,
       CAST(coalesce(min(past.target), 0) AS DOUBLE) AS min_target,
       count(past.target) AS count_records
FROM series this LEFT JOIN series past
    ON past.customer_id = this.customer_id AND past.invoice_month < this.invoice_month
GROUP BY this.customer_id, this.invoice_month, this.target
"""

FEATURE_TABLE_REFRESH = f"""
SELECT *, customer_id IN (SELECT customer_id FROM ({VALID_LINES}) WHERE {IS_NEW_LOAD}) AS refreshed
FROM ({OBSERVED_FEATURES})
"""

ENCODE_LINE_FEATURES = """
WITH known AS (
    SELECT *, (
        SELECT list_sort(list(DISTINCT country))[2:] FROM invoice_lines WHERE country IS NOT NULL
    ) AS levels
    FROM invoice_lines
)
SELECT invoice_no, stock_code,
       CAST(coalesce(quantity, 0) AS DOUBLE) AS feature1,
       CAST(coalesce(unit_price, 0) AS DOUBLE) AS feature2,
       feature1 * feature2 AS feat1_x_feat2,
       [level IS NOT DISTINCT FROM country FOR level IN levels] AS country_flags,
       CASE WHEN list_contains(levels, country) THEN 'country_' || country END AS country_column
FROM known
"""

_HISTORY_LENGTHS = f"""
SELECT customer_id, count(DISTINCT invoice_month) AS observed_months,
       date_diff('month', min(invoice_month), max(invoice_month)) AS calendar_rows
FROM ({VALID_LINES}) GROUP BY customer_id
"""

CUSTOMER_LABEL_CODES = f"""
SELECT customer_id, row_number() OVER (ORDER BY CAST(customer_id AS VARCHAR)) - 1 AS cust_enc
FROM ({_HISTORY_LENGTHS}) WHERE observed_months >= 2
"""

TIME_HOLDOUT_SPLIT = f"""
SELECT customer_id, invoice_month,
       row_number() OVER (PARTITION BY customer_id ORDER BY invoice_month) AS row_no,
       count(*) OVER (PARTITION BY customer_id) AS n_rows,
       row_no > n_rows * 4 // 5 AS is_test_head,
       row_no > n_rows - greatest(1, n_rows // 5) AS is_test_tail
FROM ({EXACT_SERIES})
"""

CUSTOMER_ELIGIBILITY = f"""
SELECT *,
       if(observed_months >= 10, 'eligible', 'not_enough_data') AS forest_status,
       if(observed_months >= 20, 'eligible', 'not_enough_data') AS linear_status,
       if(calendar_rows >= 12, 'eligible', 'insufficient_months(' || calendar_rows || ')')
           AS boosting_status
FROM ({_HISTORY_LENGTHS})
"""

FIRST_ELIGIBLE_CUSTOMERS = f"""
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS pick_no, calendar_rows
FROM ({_HISTORY_LENGTHS}) WHERE calendar_rows >= 12 QUALIFY pick_no <= 100
"""
