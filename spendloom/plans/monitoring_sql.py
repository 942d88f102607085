"""DuckDB reference queries for the `monitoring` jobs."""

from spendloom.plans.logs_sql import FEATURE_VALUES, LOG
from spendloom.plans.spend_sql import MONTHLY_SPEND

STATISTICS = """first(model_used ORDER BY logged_at, model_used) AS model_type,
       avg(prediction) AS mean_prediction, stddev_samp(prediction) AS std_prediction,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       count(*) AS num_samples"""

ALERT_FLAGS = """coalesce(std_prediction > 500, false) AS high_volatility,
       coalesce(mean_prediction > 3000 OR mean_prediction < 0, false) AS suspicious_mean"""

MONITOR_PREDICTIONS = f"""
SELECT customer_id, {STATISTICS}, {ALERT_FLAGS}
FROM ({LOG}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MONITOR_RUN_HISTORY = f"""
WITH log AS ({LOG})
SELECT run_month, customer_id, {STATISTICS}
FROM (SELECT DISTINCT log_month AS run_month FROM log) JOIN log ON log_month <= run_month
WHERE customer_id IS NOT NULL GROUP BY run_month, customer_id
"""

_VALUES = f"""
SELECT * FROM (
    {FEATURE_VALUES}
    UNION ALL SELECT log_date, log_month, 'customer_id', customer_id FROM ({LOG})
    UNION ALL SELECT log_date, log_month, 'prediction', prediction FROM ({LOG})
) WHERE number IS NOT NULL
"""

LOG_COLUMN_MEANS = f"""
SELECT column_name, avg(number) AS mean_value, count(*) AS value_count
FROM ({_VALUES}) GROUP BY column_name
"""

_DRIFT = """abs(current_mean - previous_mean) / nullif(previous_mean + 0.00001, 0) AS drift_score,
       coalesce(drift_score > 0.30, false) AS drifted"""

DRIFT_REPORT = f"""
SELECT *, {_DRIFT} FROM (
    SELECT column_name, if(isfinite(previous_mean), previous_mean, NULL) AS previous_mean,
           mean_value AS current_mean
    FROM ({LOG_COLUMN_MEANS}) JOIN drift_baseline USING (column_name)
)
"""


def build_cumulative_drift_sql(period_col: str, run_col: str) -> str:
    """Build SQL that checks cumulative means for drift per `period_col`, aliased as `run_col`."""
    return f"""
    WITH sums AS (
        SELECT {period_col}, column_name, sum(number) AS total, count(*) AS n
        FROM ({_VALUES}) GROUP BY ALL
    ),
    means AS (
        SELECT {run_col}, column_name, sum(total ORDER BY {period_col}) / sum(n) AS current_mean
        FROM (SELECT DISTINCT {period_col} AS {run_col} FROM ({LOG})) JOIN sums ON {period_col} <= {run_col}
        GROUP BY ALL
    )
    SELECT *, {_DRIFT} FROM (
        SELECT {run_col}, column_name,
               lag(current_mean) OVER (PARTITION BY column_name ORDER BY {run_col}) AS previous_mean,
               current_mean
        FROM means
    )
    """


DRIFT_ACROSS_RUNS = build_cumulative_drift_sql("log_date", "run_date")

_ERRORS = f"""
SELECT log.*, target AS actual, prediction - target AS miss
FROM ({LOG}) log JOIN ({MONTHLY_SPEND}) spend
    ON log.customer_id = spend.customer_id AND log_month = invoice_month
WHERE prediction IS NOT NULL
"""

ACCURACY_MONITOR = f"""
SELECT *, lag(mse) OVER (PARTITION BY model_kind ORDER BY log_month) AS previous_mse,
       coalesce(mse > 1.3 * previous_mse, false) AS degraded
FROM (
    SELECT log_month, model_kind, count(*) AS n_predictions, avg(miss * miss) AS mse,
           avg(abs(miss)) AS mae, avg(100 * abs(miss / actual)) FILTER (actual <> 0) AS mape
    FROM ({_ERRORS}) GROUP BY ALL
)
"""

MODEL_DEGRADATION_ALERTS = f"""
WITH errors AS ({_ERRORS}),
months AS (
    SELECT customer_id, model_used, log_month, count(*) AS n_predictions, avg(miss * miss) AS mse
    FROM errors GROUP BY ALL
)
SELECT months.*, avg(miss * miss) AS past_mse
FROM months JOIN errors USING (customer_id, model_used)
WHERE errors.log_month < months.log_month GROUP BY ALL HAVING mse > 1.3 * past_mse
"""
