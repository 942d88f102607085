"""Test the CLI on raw input files."""

import json
from pathlib import Path

import pytest

from spendloom import cli
from spendloom.sources.inputs import load
from tests.builders import month
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, inputs, tmp_path):
    def run_job(job, files, *options):
        for name, text in files.items():
            path = Path(inputs.path, name)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text, encoding="utf-8")
        cli.main([job, inputs.path, "--save", str(tmp_path / job), *options])
        return spark.read.parquet(str(tmp_path / job))

    return run_job


def test_reads_invoice_export_and_rejects_missing_columns(run):
    text = "Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
    text += '"a\n""b""",2,1/5/2025 8:00,1.5,7.0'
    assert_same_rows(
        run("monthly_spend", {"invoice_lines.csv": text}), [(7, month(1), 3.0)]
    )
    with pytest.raises(SystemExit, match="Missing required columns: Quantity"):
        run("fill_month_gaps", {"invoice_lines.csv": text.replace("Quantity", "Qty")})


def test_export_without_multiline_fields_is_split_into_partitions(spark, inputs):
    records = f'7,1/5/2025 8:00,2,1.5,"{"long, " * 200}"\n' * 8000
    text = f"CustomerID,InvoiceDate,Quantity,UnitPrice,Description\n{records}"
    Path(inputs.path, "invoice_lines.csv").write_text(text)
    lines_df = load(spark, inputs.path, "invoice_lines")
    assert lines_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        lines_df.groupBy("customer_id", "quantity").count(), [(7, 2, 8000)]
    )


def test_expense_report_reads_csv_inputs_and_accepts_options(run, workspace):
    files = {
        "expenses.csv": "Date,Expense Title,Description,Categories,My Net Cost,Original Cost\n"
        "1/5/2025,Vet,cat food,Pets,4.5,9\n",
        "segment_rules.csv": "segment_name,field_name,keyword\npets,description,cat\n",
    }
    summary_df = run(
        "expense_keyword_report", files, "--out-dir", workspace.root, "--names", "pets"
    )
    expected = [("pets", "$4.50"), ("total_combined", "$4.50")]
    assert_same_rows(summary_df.select("segment_name", "net_text"), expected)


def test_ingests_directory_of_invoice_files(run, workspace):
    texts = {"good é.csv": "a,b\n1,2", "header.csv": "a,b", "zero.csv": ""}
    files = {f"invoice_files/day 1/{name}": text for name, text in texts.items()}
    status_df = run("ingest_invoice_files", files, "--out-dir", workspace.root)
    expected = zip((f"day 1/{name}" for name in texts), ["accepted", "empty", "empty"])
    assert_same_rows(status_df.select("file_path", "status"), expected)
    assert status_df.select("version").distinct().count() == 1


def test_builds_experiment_registry_from_artifact_directory(run, workspace):
    files = {
        "artifact_files/experiment/customers/7.0/metrics.json": json.dumps({"mse": 2.5})
    }
    registry_df = run("experiment_registry", files, "--out-dir", workspace.root)
    assert_same_rows(
        registry_df, [("7.0", 7, "experiment/customers/7.0/model.txt", 2.5, None)]
    )


def test_computes_column_means_from_prediction_files(run, workspace):
    record = {
        "timestamp": "2025-01-05T08:00:00",
        "model_used": "m",
        "features": {"lag_1": 4},
    }
    files = {"artifact_files/predictions/a.json": json.dumps(record, indent=4)}
    means_df = run("log_column_means", files, "--out-dir", workspace.root)
    assert_same_rows(means_df, [("feat_lag_1", 4.0, 1)])


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in cli.jobs() if f"`{name}`" not in job_docs] == []
    assert "monthly_spend" in cli.build_parser().format_help()
