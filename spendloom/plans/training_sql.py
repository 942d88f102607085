"""DuckDB SQL reference queries for the `training` jobs that have a closed-form result."""

from spendloom.plans.spend_sql import MONTHLY_SPEND

APPLY_PER_CUSTOMER = f"""
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_rows,
           greatest(1, n_rows // 5) AS n_test,
           row_number() OVER (PARTITION BY customer_id ORDER BY invoice_month DESC) <= n_test
               AS is_test
    FROM ({MONTHLY_SPEND})
),
predicted AS (
    SELECT *, avg(target) FILTER (NOT is_test) OVER (PARTITION BY customer_id) AS prediction
    FROM numbered
)
SELECT customer_id, n_rows, n_test, n_rows > 1 AS trained, prediction,
       avg((target - prediction) ** 2) AS mse,
       CASE WHEN n_rows = 1 THEN 'error:no training rows' END AS reason
FROM predicted WHERE is_test GROUP BY customer_id, n_rows, n_test, prediction
"""

WALK_FORWARD_BACKTEST = f"""
WITH lagged AS (
    SELECT *, lag(target, 1, 0) OVER (PARTITION BY customer_id ORDER BY invoice_month) AS previous
    FROM ({MONTHLY_SPEND})
)
SELECT this.customer_id, this.invoice_month, count(*) AS n_train, this.target,
       CASE WHEN min(past.previous) = max(past.previous) THEN avg(past.target)
            ELSE regr_intercept(past.target, past.previous)
                 + regr_slope(past.target, past.previous) * this.previous END AS prediction
FROM lagged this JOIN lagged past
    ON past.customer_id = this.customer_id AND past.invoice_month < this.invoice_month
GROUP BY this.customer_id, this.invoice_month, this.target, this.previous
HAVING count(*) >= 20
"""
