"""Column names and schemas shared across modules."""

CUSTOMER = "customer_id"
MONTH = "invoice_month"
TARGET = "target"

OBSERVED_FEATURES = (
    "day_of_week",
    "week_of_year",
    "month",
    "avg_target",
    "max_target",
    "min_target",
    "count_records",
    "lag_1",
    "rolling_3_mean",
)
CALENDAR_FEATURES = ("lag_1", "lag_2", "lag_3", "roll_mean_3", "roll_mean_6", "month")

MONEY = "decimal(18,4)"
MONEY_SUM = "decimal(38,4)"

SERIES_SCHEMA = f"customer_id bigint, invoice_month date, target {MONEY_SUM}"
STATS_SCHEMA = (
    "customer_id bigint, model_type string, mean_prediction double, std_prediction double,"
    " min_prediction double, max_prediction double, num_samples bigint"
)

# A tree is an array of nodes with the root first; children are referenced by array index. Leaf
# nodes set only `leaf_value`, and split nodes set the other four fields.
NODE = "struct<feature:string,threshold:double,left_node:int,right_node:int,leaf_value:double>"
TREES = f"array<array<{NODE}>>"

_REQUEST_FEATURES = ",".join(f"{name}:double" for name in OBSERVED_FEATURES)

INPUT_SCHEMAS = {
    "invoice_lines": (
        "invoice_no string, stock_code string, description string, quantity bigint,"
        f" invoice_date string, unit_price {MONEY}, customer_id bigint, country string,"
        " loaded_on date"
    ),
    "invoice_files": "file_path string, delivered_at timestamp_ntz, content string",
    "expenses": (
        "expense_date string, expense_title string, description string, categories string,"
        f" my_net_cost {MONEY}, original_cost {MONEY}"
    ),
    "expense_workbooks": "file_path string, content binary",
    "segment_rules": "segment_name string, field_name string, keyword string",
    "artifact_files": "file_path string, modified_at timestamp_ntz, content string",
    "customer_models": f"customer_id bigint, model_path string, trees {TREES}",
    "global_trees": f"tree_no bigint, nodes array<{NODE}>",
    "training_metrics": (
        "metric_id bigint, customer_id bigint, mse double, status string, trained_at timestamp_ntz"
    ),
    "score_requests": (
        "request_id bigint, requested_at timestamp_ntz, customer_id bigint,"
        f" features struct<{_REQUEST_FEATURES}>"
    ),
    "prediction_log": (
        "logged_at timestamp_ntz, customer_id bigint, features string, prediction double,"
        " model_used string"
    ),
    "drift_baseline": "column_name string, previous_mean double",
}
