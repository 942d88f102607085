"""Test reading on-disk CSV files of varying size and quoting. The malformed files are synthetic."""

import csv
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendloom.plans import ingest, spend
from spendloom.sources import csv_blocks
from spendloom.sources.inputs import load
from tests.compare import assert_same_rows
from tests.test_invoice_files import (
    EDGE_CASE_CONTENTS,
    generate_fuzzed_contents,
    parse_invoice_file,
    parse_typed_records,
)

HEADER = "CustomerID,InvoiceDate,Quantity,UnitPrice,Description\n"
RECORD_TEMPLATE = "7,1/5/2025 8:00,2,1.5,{}\n"


def write(folder: Path, texts: dict[str, str]) -> None:
    folder.mkdir(parents=True)
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())


@pytest.mark.parametrize(
    "notes", [['"open'], ['"open', "plain", '"open again'], ['"a"b']]
)
def test_malformed_quoting_raises_error_with_file_name(spark, inputs, notes):
    valid_csv = HEADER + RECORD_TEMPLATE.format('"two\nlines"')
    malformed_csv = HEADER + "".join(
        map(RECORD_TEMPLATE.format, [*notes, *["plain"] * 1000])
    )
    write(
        Path(inputs.path, "invoice_lines.csv"),
        {"good.csv": valid_csv, "bad.csv": malformed_csv},
    )
    with pytest.raises(ValueError, match=r"Broken quoting in: '[^']*/bad.csv'$"):
        spend.invoice_quality_gate(spark, inputs.path)


def test_single_line_export_stays_splittable_alongside_multiline_export(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 8)
    descriptions = ['5" nail', '"one\n""two""\nthree"']
    texts = {"clean.csv": HEADER + RECORD_TEMPLATE.format("x" * 1500) * 8000}
    texts["notes.csv"] = HEADER + "".join(map(RECORD_TEMPLATE.format, descriptions))
    write(Path(inputs.path, "invoice_lines.csv"), texts)
    lines_df = load(spark, inputs.path, "invoice_lines").withColumn(
        "task", F.spark_partition_id()
    )
    actual_df = lines_df.groupBy("description").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    expected = [
        ("x" * 1500, 8000, True),
        ('5" nail', 1, False),
        ('one\n"two"\nthree', 1, False),
    ]
    assert_same_rows(actual_df, expected)


def test_reads_all_multiline_exports_when_max_named_files_is_exceeded(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr("spendloom.sources.inputs.MAX_NAMED_FILES", 1)
    descriptions = ["plain", *(f"line\n{number}" for number in range(4))]
    folder = Path(inputs.path, "invoice_lines.csv")
    write(
        folder,
        {
            f"{n}.csv": HEADER + RECORD_TEMPLATE.format(f'"{text}"')
            for n, text in enumerate(descriptions)
        },
    )
    assert_same_rows(
        load(spark, inputs.path, "invoice_lines").select("description"),
        zip(descriptions),
    )
    (folder / "bad.csv").write_text(HEADER + RECORD_TEMPLATE.format('"open'))
    with pytest.raises(ValueError, match=r"Broken quoting in: '[^']*/bad.csv'$"):
        load(spark, inputs.path, "invoice_lines")


def test_large_files_are_stored_and_read_in_chunks(
    spark, inputs, workspace, monkeypatch
):
    monkeypatch.setattr("spendloom.sources.inputs.LARGE_FILE_BYTES", 8)
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 45)
    csv.field_size_limit(10**7)
    large_csv = HEADER + RECORD_TEMPLATE.format('"a\r\n""b"",\n\nc"') * 300
    contents = [
        *EDGE_CASE_CONTENTS[1:],
        *generate_fuzzed_contents(120),
        large_csv,
        large_csv[:-2],
    ]
    texts = {f"{number}.csv": text for number, text in enumerate(contents)}
    write(Path(inputs.path, "invoice_files", "day"), texts)
    texts = {f"day/{name}": text for name, text in texts.items()}

    parse_results = {path: parse_invoice_file(text) for path, text in texts.items()}
    assert_same_rows(
        ingest.ingest_invoice_files(spark, inputs.path, workspace.root).drop("version"),
        [
            (p, status, rows and len(rows), columns)
            for p, (status, columns, rows) in parse_results.items()
        ],
    )
    parts = (
        workspace.deliveries.read()
        .dropna(subset="content")
        .orderBy("part_no")
        .collect()
    )
    for path in (
        path for path, result in parse_results.items() if result[0] == "accepted"
    ):
        assert (
            "".join(part.content for part in parts if part.file_path == path)
            == texts[path]
        )
    assert parts[-1].part_no > 10
    expected = [
        (path, number, *record.values())
        for path, text in texts.items()
        for number, record in enumerate(parse_typed_records(text), 1)
    ]
    assert_same_rows(
        ingest.invoice_csv_scan(spark, inputs.path, workspace.root), expected
    )


def test_single_empty_file_is_versioned_by_modification_time(spark, inputs):
    folder = Path(inputs.path, "invoice_files")
    write(folder, {"a+b%20.csv": ""})
    os.utime(folder / "a+b%20.csv", (10**9, 10**9))
    status_df = ingest.ingest_invoice_files(spark, inputs.path)
    assert status_df.collect() == [
        ("a+b%20.csv", "20010909_014640", "empty", None, None)
    ]
