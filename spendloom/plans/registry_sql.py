"""DuckDB reference queries for the `registry` jobs."""

from spendloom.plans.logs_sql import JSON_FILES, JSON_NUMBER, JSON_TEXT, JSON_TIME

_FOLDER_FILES = rf"""
SELECT *, split_part(file_path, '/', 3) AS folder,
       TRY_CAST(regexp_extract(folder, '^(\d+)(\.0)?$', 1) AS BIGINT) AS customer_id
FROM ({JSON_FILES})
"""

REGISTERED = f"""
SELECT entry.*, if(entry.model_path = stored.model_path, 'active', 'model_missing') AS status
FROM (
    SELECT customer_id, {JSON_TEXT.format("(doc -> 'model_path')")} AS model_path,
           CASE WHEN json_type(doc, '$.features_used') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(doc, '$.features_used[*]'))
                THEN json_extract_string(doc, '$.features_used[*]') END AS features_used
    FROM ({_FOLDER_FILES})
    WHERE file_path = 'local/customer/' || folder || '/metadata.json' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY modified_at DESC, file_path DESC
    ) = 1
) entry LEFT JOIN customer_models stored USING (customer_id)
"""

_METRICS = (
    "SELECT * REPLACE (if(isfinite(mse), mse, NULL) AS mse) FROM training_metrics"
)

BUILD_MODEL_REGISTRY = f"""
SELECT entry.*, mse, coalesce(attempt.status, 'unknown') AS training_status
FROM ({REGISTERED}) entry LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM ({_METRICS}) ORDER BY metric_id
) attempt USING (customer_id)
"""

EXPERIMENT_REGISTRY = f"""
SELECT folder, customer_id, 'experiment/customers/' || folder || '/model.txt' AS model_path,
       {JSON_NUMBER.format("(doc -> 'mse')")} AS mse,
       {JSON_TIME.format("(doc -> 'trained_at')")} AS trained_at
FROM ({_FOLDER_FILES}) WHERE file_path = 'experiment/customers/' || folder || '/metrics.json'
"""

REGISTRY_UPSERT = f"""
SELECT customer_id, attempt.status AS last_status, attempt.trained_at AS last_attempt_at,
       success.trained_at AS last_trained_at, success.mse
FROM (
    SELECT DISTINCT ON (customer_id) * FROM ({_METRICS}) ORDER BY trained_at DESC, metric_id
) attempt LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM ({_METRICS}) WHERE status = 'trained'
    ORDER BY trained_at DESC, metric_id
) success USING (customer_id)
"""

MODEL_STORE_AUDIT = f"""
SELECT customer_id, status IS NOT NULL AS is_registered, stored.model_path IS NOT NULL AS has_model,
       trained.customer_id IS NOT NULL AS was_trained,
       CASE WHEN status = 'active' THEN 'ok'
            WHEN is_registered AND has_model THEN 'wrong_path'
            WHEN is_registered THEN 'model_missing'
            WHEN has_model THEN 'unregistered_model' ELSE 'never_stored' END AS finding
FROM ({REGISTERED}) FULL JOIN customer_models stored USING (customer_id)
FULL JOIN (
    SELECT DISTINCT customer_id FROM training_metrics WHERE status = 'trained'
) trained USING (customer_id)
"""

NODES = """
SELECT model_name, tree_no, generate_subscripts(nodes, 1) - 1 AS node_no,
       unnest(nodes, recursive := true)
FROM (
    SELECT 'global_model' AS model_name, tree_no, nodes FROM global_trees
    UNION ALL
    SELECT 'customer_' || customer_id || '_model', generate_subscripts(trees, 1), unnest(trees)
    FROM customer_models
)
"""

MODEL_STORE_ROUNDTRIP = f"""
WITH RECURSIVE nodes AS MATERIALIZED ({NODES}),
walk AS (
    SELECT *, CAST(0 AS BIGINT) AS depth FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT nodes.*, depth + 1
    FROM (SELECT model_name, tree_no, depth, unnest([left_node, right_node]) AS node_no FROM walk)
    JOIN nodes USING (model_name, tree_no, node_no)
)
SELECT model_name, count(DISTINCT tree_no) AS tree_count, count(*) AS node_count,
       max(depth) AS max_depth, list_sort(list_distinct(list(feature))) AS split_features,
       min(leaf_value) AS min_leaf, max(leaf_value) AS max_leaf
FROM walk GROUP BY model_name
"""

RUN_ATTEMPTS = f"""
SELECT CAST(trained_at AS DATE) AS run_date, status, if(status = 'trained', mse, NULL) AS mse
FROM ({_METRICS})
QUALIFY row_number() OVER (PARTITION BY run_date, customer_id ORDER BY metric_id) = 1
"""

TRAINING_RUN_SUMMARY = f"""
SELECT run_date, count(*) FILTER (status = 'trained') AS trained_count,
       count(*) FILTER (status <> 'trained' AND status NOT LIKE 'error:%') AS skipped_count,
       count(*) FILTER (status LIKE 'error:%') AS failed_count,
       avg(mse) AS mse_mean, median(mse) AS mse_median
FROM ({RUN_ATTEMPTS}) GROUP BY run_date
"""

ERROR_DISTRIBUTION = f"""
SELECT run_date, if(mse < 1, 0, length(printf('%.0f', floor(mse)))) AS bucket,
       count(*) AS model_count, count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS share,
       min(mse) AS min_mse, max(mse) AS max_mse
FROM ({RUN_ATTEMPTS}) WHERE mse IS NOT NULL GROUP BY run_date, bucket
"""
