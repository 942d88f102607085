"""DuckDB reference queries for the `spend` jobs, over views named after the input tables."""

PARSED_LINES = r"""
SELECT *, CAST(date_trunc('month', invoice_time) AS DATE) AS invoice_month,
       CAST(quantity AS DECIMAL(20, 0)) * unit_price AS line_total
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d')
            THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
        END AS invoice_time
    FROM invoice_lines
)
"""

VALID_LINES = f"""
SELECT * FROM ({PARSED_LINES}) WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL
"""

EXACT_SERIES = f"""
SELECT customer_id, invoice_month, coalesce(sum(line_total), 0) AS target
FROM ({VALID_LINES}) GROUP BY ALL
"""

IS_NEW_LOAD = "loaded_on >= DATE '2025-11-16'"

CLEAN_INVOICE_LINES = f"""
SELECT invoice_no, stock_code, customer_id, invoice_time, invoice_month,
       CAST(line_total AS DECIMAL(38, 4)) AS line_total
FROM ({VALID_LINES})
"""

INVOICE_QUALITY_GATE = f"""
SELECT loaded_on, count(*) AS line_count,
       count(*) FILTER (coalesce(invoice_date, '') = '') AS missing_date_count,
       count(*) FILTER (invoice_date <> '' AND invoice_time IS NULL) AS bad_date_count,
       count(*) FILTER (customer_id IS NULL) AS no_customer_count,
       count(*) FILTER (line_total IS NULL) AS no_amount_count,
       count(*) FILTER (customer_id IS NOT NULL AND invoice_time IS NOT NULL) AS usable_count,
       bad_date_count = 0 AS passes_strict
FROM ({PARSED_LINES}) GROUP BY loaded_on
"""

MONTHLY_SPEND = f"""
SELECT customer_id, invoice_month, CAST(target AS DOUBLE) AS target FROM ({EXACT_SERIES})
"""

MONTHLY_SPEND_MERGE = f"""
SELECT customer_id, invoice_month,
       CAST(sum(coalesce(line_total, 0)) FILTER (NOT {IS_NEW_LOAD}) AS DOUBLE) AS old_target,
       CAST(sum(coalesce(line_total, 0)) AS DOUBLE) AS target,
       CASE WHEN bool_and({IS_NEW_LOAD}) THEN 'inserted'
            WHEN bool_or({IS_NEW_LOAD}) THEN 'updated' ELSE 'kept' END AS merge_action
FROM ({VALID_LINES}) GROUP BY customer_id, invoice_month
"""

CUSTOMER_SPEND_PROFILE = f"""
SELECT customer_id, avg(target) AS avg_target, max(target) AS max_target,
       min(target) AS min_target, count(*) AS count_records
FROM ({MONTHLY_SPEND}) GROUP BY customer_id
"""

FILL_MONTH_GAPS = f"""
WITH series AS ({MONTHLY_SPEND}),
calendar AS (
    SELECT customer_id, CAST(unnest(
        generate_series(min(invoice_month), max(invoice_month), INTERVAL 1 MONTH)
    ) AS DATE) AS invoice_month
    FROM series GROUP BY customer_id
)
SELECT customer_id, invoice_month, coalesce(series.target, 0) AS target,
       series.target IS NULL AS is_filled
FROM calendar LEFT JOIN series USING (customer_id, invoice_month)
"""
