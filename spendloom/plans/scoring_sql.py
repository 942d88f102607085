"""DuckDB reference queries for the `scoring` jobs."""

from spendloom.plans import features_sql
from spendloom.plans.registry_sql import NODES, REGISTERED
from spendloom.plans.spend_sql import MONTHLY_SPEND
from spendloom.schemas import OBSERVED_FEATURES

_VECTOR = f"CAST([{', '.join(OBSERVED_FEATURES)}] AS DOUBLE[])"
_OWN_MODEL = "'customer_' || customer_id || '_model'"


def _build_prediction_sql(input_sql: str) -> str:
    """Build SQL that adds each row's `prediction` from `model_used`. `row_key` must be unique."""
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED ({NODES}), inputs AS MATERIALIZED ({input_sql}),
    walk AS (
        SELECT row_key, {_VECTOR} AS x, nodes.*
        FROM inputs JOIN nodes ON model_name = model_used AND node_no = 0
        UNION ALL
        SELECT row_key, x, nodes.* FROM (
            SELECT row_key, x, model_name, tree_no,
                   if(x[list_position({list(OBSERVED_FEATURES)}, feature)] <= threshold,
                      left_node, right_node) AS node_no
            FROM walk WHERE feature IS NOT NULL
        ) JOIN nodes USING (model_name, tree_no, node_no)
    )
    SELECT inputs.*, prediction FROM inputs
    JOIN (SELECT row_key, avg(leaf_value) AS prediction FROM walk GROUP BY row_key) USING (row_key)
    """


_REQUESTS = f"""
SELECT *, len([v FOR v IN {_VECTOR} IF isfinite(v)]) = {len(OBSERVED_FEATURES)} AS complete
FROM (SELECT DISTINCT request_id, requested_at, customer_id, features.* FROM score_requests)
"""


def build_scoring_sql(routing_predicate: str) -> str:
    """Build SQL to score complete requests, using the customer model where the predicate holds."""
    routed_sql = f"""
    SELECT *, request_id AS row_key, if({routing_predicate}, {_OWN_MODEL}, 'global_model') AS model_used
    FROM ({_REQUESTS}) WHERE complete
    """
    columns = "request_id, requested_at, customer_id, model_used, prediction"
    return f"SELECT {columns} FROM ({_build_prediction_sql(routed_sql)})"


IS_ACTIVE = (
    f"customer_id IN (SELECT customer_id FROM ({REGISTERED}) WHERE status = 'active')"
)

ROUTED_SCORING = build_scoring_sql(IS_ACTIVE)

ROUTING_COVERAGE = f"""
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS request_month,
       CASE WHEN NOT complete THEN 'rejected' WHEN status = 'active' THEN 'own_model'
            ELSE coalesce(status, 'unregistered') END AS route,
       count(*) AS request_count, count(DISTINCT customer_id) AS customer_count
FROM ({_REQUESTS}) LEFT JOIN ({REGISTERED}) USING (customer_id) GROUP BY ALL
"""

_HOLDOUT_ROWS = f"""
SELECT *, (customer_id, invoice_month, model_used) AS row_key FROM (
    SELECT *, unnest([{_OWN_MODEL}, 'global_model']) AS model_used FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_rows
        FROM ({features_sql.OBSERVED_FEATURES}) SEMI JOIN customer_models USING (customer_id)
        QUALIFY n_rows >= 10
            AND row_number() OVER (PARTITION BY customer_id ORDER BY invoice_month)
                > n_rows * 4 // 5
    )
)
"""

STORED_MODEL_HOLDOUT_ERRORS = f"""
SELECT customer_id, count(DISTINCT invoice_month) AS n_test,
       avg((target - prediction) ** 2) FILTER (model_used <> 'global_model') AS local_mse,
       avg((target - prediction) ** 2) FILTER (model_used = 'global_model') AS global_mse,
       if(local_mse < global_mse, 'local', 'global') AS winner
FROM ({_build_prediction_sql(_HOLDOUT_ROWS)}) GROUP BY customer_id
"""

PERSONAL_MODEL_GAIN = f"""
SELECT (observed_months + 11) // 12 AS history_years, count(*) AS customer_count,
       count(*) FILTER (winner = 'local') AS local_wins,
       weighted_avg(local_mse, n_test) AS local_mse, weighted_avg(global_mse, n_test) AS global_mse
FROM ({STORED_MODEL_HOLDOUT_ERRORS}) JOIN ({features_sql.CUSTOMER_ELIGIBILITY}) USING (customer_id)
GROUP BY history_years
"""

BEST_MODEL_SCORING = build_scoring_sql(f"""customer_id IN (
        SELECT customer_id FROM ({STORED_MODEL_HOLDOUT_ERRORS}) WHERE winner = 'local'
    )""")

_NEXT_MONTH_FEATURES = f"""
WITH series AS ({MONTHLY_SPEND})
SELECT *, customer_id AS row_key, isodow(forecast_month) - 1 AS day_of_week,
       weekofyear(forecast_month) AS week_of_year, month(forecast_month) AS month,
       list_avg(targets) AS avg_target, list_max(targets) AS max_target,
       list_min(targets) AS min_target, len(targets) AS count_records, targets[1] AS lag_1,
       if(len(targets) < 3, 0, list_avg(targets[:3])) AS rolling_3_mean,
       if(customer_id IN (SELECT customer_id FROM customer_models), {_OWN_MODEL}, 'global_model')
           AS model_used
FROM (
    SELECT customer_id, list(target ORDER BY invoice_month DESC) AS targets,
           CAST((SELECT max(invoice_month) FROM series) + INTERVAL 1 MONTH AS DATE)
               AS forecast_month
    FROM series GROUP BY customer_id
)
"""

NEXT_MONTH_FORECAST = f"""
SELECT customer_id, forecast_month, model_used, prediction FROM ({_build_prediction_sql(_NEXT_MONTH_FEATURES)})
"""
