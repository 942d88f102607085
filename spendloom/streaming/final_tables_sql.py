"""DuckDB SQL equivalents of each streaming job's final table, computed over the full input."""

from spendloom.plans import monitoring_sql, scoring_sql, segments_sql
from spendloom.plans.spend_sql import VALID_LINES

STREAM_SCORING = scoring_sql.ROUTED_SCORING

STREAM_SCORING_MODEL_ROLLOUT = scoring_sql.build_scoring_sql(
    f"requested_at >= TIMESTAMP '2025-07-01' AND {scoring_sql.IS_ACTIVE}"
)

STREAM_SCORE_AND_MONITOR = f"""
SELECT customer_id, {monitoring_sql.STATISTICS}, {monitoring_sql.ALERT_FLAGS}
FROM (SELECT *, requested_at AS logged_at FROM ({STREAM_SCORING}))
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_PREDICTION_STATS = monitoring_sql.MONITOR_PREDICTIONS

STREAM_DRIFT = monitoring_sql.build_cumulative_drift_sql("log_month", "batch_month")

STREAM_MONTHLY_SPEND = f"""
SELECT customer_id, invoice_month, CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS target,
       count(*) AS line_count
FROM ({VALID_LINES}) GROUP BY ALL
"""

STREAM_SEGMENT_MONTHLY = segments_sql.SEGMENT_MONTHS
