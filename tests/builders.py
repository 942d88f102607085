"""Test helpers for building small input tables and reading published reports without Spark."""

import csv
import json
import math
import random
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom import folders
from spendloom.schemas import INPUT_SCHEMAS, OBSERVED_FEATURES
from spendloom.sources.workspace import Workspace


def _make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(rows, schema), schema)


class Inputs:
    """An input data directory. Each `add` call appends one Parquet file to each given table."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.path = str(folder)

    def add(self, **tables: Iterable[tuple]) -> str:
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                _make_arrow_table(rows, INPUT_SCHEMAS[name]), table_dir / "_arriving"
            )
            (table_dir / "_arriving").rename(part_file)
        return self.path


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.0001"))


def month(month_number: int, year: int = 2025) -> date:
    """Return the first day of a month. Month numbers above 12 roll over into later years."""
    return date(year + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)


def line(
    customer_id,
    invoice_date,
    quantity=1,
    price=1,
    *,
    loaded=month(1),
    product="A",
    country=None,
):
    return (
        "1",
        product,
        None,
        quantity,
        invoice_date,
        money(price),
        customer_id,
        country,
        loaded,
    )


def history(customer_id, targets, *, first=1, loaded=month(1)) -> list[tuple]:
    """Build one invoice line per month, counting months from 2020 and skipping None targets."""
    return [
        line(
            customer_id,
            f"{month(month_number, 2020)} 09:00:00",
            1,
            target,
            loaded=loaded,
        )
        for month_number, target in enumerate(targets, first)
        if target is not None
    ]


def make_expense(expense_date, title, description, category, net_cost, original_cost):
    return (
        expense_date,
        title,
        description,
        category,
        money(net_cost),
        money(original_cost),
    )


def make_leaf(value: float) -> dict:
    return {"leaf_value": value}


def make_stump(
    feature: str, threshold: float, left_value: float, right_value: float
) -> list[dict]:
    split = {
        "feature": feature,
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
    }
    return [split, make_leaf(left_value), make_leaf(right_value)]


def make_request(
    request_id, customer_id, requested_at=datetime(2025, 3, 9, 2, 30), **features
):
    return (
        request_id,
        requested_at,
        customer_id,
        dict.fromkeys(OBSERVED_FEATURES, 1.0) | features,
    )


def make_metadata_file(folder, model_path, modified=datetime(2025, 1, 1)):
    content = json.dumps(
        {"model_path": model_path, "features_used": ["month", "lag_1"]}
    )
    return f"local/customer/{folder}/metadata.json", modified, content


def make_log_record(
    logged_at, customer_id, prediction, model="global_model", **features
):
    return logged_at, customer_id, json.dumps(features), prediction, model


def list_published_files(
    workspace: Workspace, table_name: str, folder: str = ""
) -> list[Path]:
    """Return the sorted data files of a table's latest commit."""
    return sorted(
        Path(workspace.table(table_name).commits()[-1].path, folder).rglob("part-*")
    )


def read_report(workspace: Workspace, report_name: str, folder: str = "") -> list[dict]:
    rows = []
    for path in list_published_files(workspace, f"reports/{report_name}", folder):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_published_lines(workspace: Workspace, table_name: str) -> list[str]:
    return [
        text
        for path in list_published_files(workspace, table_name)
        for text in path.read_text().splitlines()
    ]


@contextmanager
def _crash_at_publish(path_part: str, *, published: bool) -> Iterator[None]:
    original_publish = folders.reveal

    def publish_or_crash(spark, staged, target):
        if published or path_part not in target:
            original_publish(spark, staged, target)
        if path_part in target:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(folders, "reveal", publish_or_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def crash_before_publish(path_part: str) -> AbstractContextManager:
    """Inject and expect a crash just before publishing a directory whose path contains `path_part`."""
    return _crash_at_publish(path_part, published=False)


def crash_after_publish(path_part: str) -> AbstractContextManager:
    """Like `crash_before_publish`, but crash just after the directory is published."""
    return _crash_at_publish(path_part, published=True)


# Tables that allow duplicate rows, mapped to (row id column or None, non-nullable columns).
_REPEATABLE_TABLES = {
    "invoice_lines": (None, ["loaded_on"]),
    "expenses": (None, []),
    "prediction_log": (None, ["logged_at", "model_used"]),
    "score_requests": ("request_id", ["requested_at"]),
    "training_metrics": ("metric_id", ["customer_id", "status", "trained_at"]),
}


def copy_with_edge_case_rows(source_dir: str, target: Inputs) -> str:
    """Copy a data directory, adding synthetic dirty rows that skew a third of the data to one customer."""
    rng = random.Random(11)
    skewed_customer_id = read_stored_rows(source_dir, "customer_models")[0][0]
    for name in INPUT_SCHEMAS:
        target.add(**{name: read_stored_rows(source_dir, name)})
    for name, (id_col, non_nullable_cols) in _REPEATABLE_TABLES.items():
        records = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()[::2]
        for index, record in enumerate(records):
            record.update(
                {"customer_id": skewed_customer_id} if "customer_id" in record else {}
            )
            for column, value in record.items():
                if column not in non_nullable_cols and rng.random() < 0.08:
                    edge_values = (
                        [None, math.nan, -math.inf]
                        if isinstance(value, float)
                        else [None]
                    )
                    record[column] = rng.choice(edge_values)
            record.update({id_col: -index - 1} if id_col else {})
        target.add(**{name: [tuple(record.values()) for record in records]})
    return target.path
