"""DuckDB reference queries for the `logs` jobs."""

from spendloom.schemas import OBSERVED_FEATURES

# SQL templates that extract a typed value from JSON.
JSON_OBJECT = """CASE WHEN json_valid({0}) THEN
    CASE WHEN json_type({0}) = 'OBJECT' THEN CAST({0} AS JSON) END END"""
JSON_NUMBER = """CASE WHEN json_type({0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END"""
JSON_TEXT = (
    "CASE WHEN json_type({0}) = 'VARCHAR' THEN json_extract_string({0}, '$') END"
)
JSON_TIME = r"""CASE
    WHEN regexp_full_match(CAST({0} AS VARCHAR), '"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"')
    THEN TRY_CAST(json_extract_string({0}, '$') AS TIMESTAMP) END"""

JSON_FILES = f"""
SELECT *, {JSON_OBJECT.format("content")} AS doc FROM artifact_files WHERE doc IS NOT NULL
"""

LOG = f"""
SELECT logged_at, customer_id, model_used, if(isfinite(prediction), prediction, NULL) AS prediction,
       {JSON_OBJECT.format("features")} AS doc,
       CAST(logged_at AS DATE) AS log_date,
       CAST(date_trunc('month', logged_at) AS DATE) AS log_month,
       if(model_used = 'global_model', 'global', 'customer') AS model_kind
FROM prediction_log
"""

FEATURE_VALUES = f"""
SELECT log_date, log_month, 'feat_' || entry.key AS column_name,
       {JSON_NUMBER.format("entry.value")} AS number
FROM (SELECT *, unnest(map_entries(CAST(doc AS MAP(VARCHAR, JSON)))) AS entry FROM ({LOG}))
"""

PREDICTION_FILE_SCAN = f"""
SELECT file_path, {JSON_TIME.format("(doc -> 'timestamp')")} AS logged_at,
       CASE WHEN {JSON_NUMBER.format("(doc -> 'customer_id')")} % 1 = 0
            THEN TRY_CAST(doc -> 'customer_id' AS BIGINT) END AS customer_id,
       {JSON_NUMBER.format("(doc -> 'prediction')")} AS prediction,
       {JSON_TEXT.format("(doc -> 'model_used')")} AS model_used,
       coalesce(list_sort(json_keys(doc, '$.features')), []) AS feature_names
FROM ({JSON_FILES})
WHERE file_path LIKE 'predictions/%.json' AND logged_at IS NOT NULL AND model_used IS NOT NULL
"""

PREDICTION_LOG_APPEND = f"""
WITH entries AS (SELECT log_date, count(number) AS n FROM ({FEATURE_VALUES}) GROUP BY log_date)
SELECT log_date, count(*) AS record_count, coalesce(any_value(n), 0) AS feature_value_count,
       count(DISTINCT customer_id) AS customer_count, avg(prediction) AS mean_prediction,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM ({LOG}) LEFT JOIN entries USING (log_date) GROUP BY log_date
"""

_FEATURE_COLUMNS = ", ".join(
    JSON_NUMBER.format(f"(doc -> '{name}')") + f" AS feat_{name}"
    for name in OBSERVED_FEATURES
)

FLATTEN_PREDICTION_FEATURES = f"""
SELECT logged_at, customer_id, prediction, model_used, {_FEATURE_COLUMNS},
       coalesce(list_sort([k FOR k IN json_keys(doc) IF k NOT IN {OBSERVED_FEATURES}]), [])
           AS other_features
FROM ({LOG})
"""
