"""Test invoice CSV ingestion against Python's csv module. Malformed files are synthetic."""

import csv
import io
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from spendloom.plans import features, ingest
from spendloom.sources.invoice_csv import INVOICE_HEADERS, REQUIRED_HEADERS
from spendloom.streaming.totals import stream_file_ingest
from tests.builders import (
    Inputs,
    money,
    month,
    read_published_lines,
    crash_before_publish,
    read_stored_rows,
)
from tests.compare import assert_same_rows

HEADER = "CustomerID,InvoiceDate,Quantity,UnitPrice\n"
MARCH, APRIL, MAY = (datetime(2025, month_num, 9, 2, 30) for month_num in (3, 4, 5))

EDGE_CASE_CONTENTS = [
    None,
    "",
    "\ufeff",
    HEADER,
    "\ufeff\r\n\n"
    + HEADER.replace("\n", "\r\n")
    + "\r\n7.0,1/5/2025 8:00,+2,1.23456\r\n",
    '\ufeff"CustomerID",InvoiceDate,Quantity,UnitPrice,Description\n1,,,,"a,""b""\r\n\nc\\"',
    HEADER.replace("\n", ",Quantity\n")
    + "guest,junk,1,free,2\n7\n7\n"
    + "9" * 20
    + ',"", 1,1 ',
    HEADER + '1,2,3,"left open\n',
    HEADER + '1,2,3,"closed"early\n',
    HEADER + "1,2,3,4,5\n",
    "Customer ID,InvoiceDate,Qty,UnitPrice\n1,2,3,4\n",
    HEADER.replace("\n", ",Description\n")
    + '1,,,,"'
    + 'long ""note"", ' * 20_000
    + '"',
]


def generate_fuzzed_contents(count=300):
    choices = random.Random(1).choices
    tokens = ["1", "a", "2.5", ",", ",", '"', '""', '"x,y"', "\n", "\n", "\r\n", " "]
    return [HEADER * (n % 2) + "".join(choices(tokens, k=n % 14)) for n in range(count)]


def parse_invoice_file(content):
    """Parse CSV content and return its status, header and data records."""
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    try:
        header, *records = [
            record for record in csv.reader(buffer, strict=True) if record
        ] or [[]]
    except csv.Error:
        return "unreadable", None, None
    if any(len(record) > len(header) for record in records):
        return "unreadable", None, None
    padded = [record + [""] * (len(header) - len(record)) for record in records]
    return ("accepted", header, padded) if records else ("empty", None, None)


def parse_typed_records(content):
    _, header, records = parse_invoice_file(content)
    for record in records if set(REQUIRED_HEADERS) <= set(header or ()) else ():
        raw_fields = {name: record[header.index(name)] for name in header}
        row = {
            column: raw_fields.get(name) or None
            for name, column in INVOICE_HEADERS.items()
        }
        for column, pattern, convert in (
            ("quantity", r"([+-]?\d{1,18})", int),
            ("customer_id", r"(\d{1,18})(?:\.0)?", int),
            ("unit_price", r"([+-]?\d{1,14}(?:\.\d+)?)", money),
        ):
            match = re.fullmatch(pattern, row[column] or "")
            row[column] = match and convert(match[1])
        yield row


def compute_expected_series(files, delivered_at):
    totals = Counter()
    for _, _, content in (file for file in files if file[1] == delivered_at):
        for row in parse_typed_records(content):
            for date_format in ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
                try:
                    invoice_date = datetime.strptime(
                        row["invoice_date"] or "", date_format
                    ).date()
                except ValueError:
                    continue
                amount = (row["quantity"] or 0) * (row["unit_price"] or 0)
                totals[row["customer_id"], invoice_date.replace(day=1)] += amount
    return {key: float(total) for key, total in totals.items() if key[0] is not None}


def format_timestamp(timestamp):
    return timestamp.strftime("%Y%m%d_%H%M%S")


@pytest.fixture(scope="module")
def files(sample):
    csv.field_size_limit(10**7)
    edge_cases = enumerate(EDGE_CASE_CONTENTS + generate_fuzzed_contents())
    return read_stored_rows(sample, "invoice_files") + [
        (f"odd/{n}", MARCH, text) for n, text in edge_cases
    ]


@pytest.fixture(scope="module")
def data_dir(spark, files, tmp_path_factory):
    return Inputs(tmp_path_factory.mktemp("deliveries") / "inputs").add(
        invoice_files=files
    )


def test_ingest_validates_and_stores_every_file(spark, data_dir, files, workspace):
    parsed_files = [
        (path, format_timestamp(ts), content, *parse_invoice_file(content))
        for path, ts, content in files
    ]
    assert_same_rows(
        ingest.ingest_invoice_files(spark, data_dir, workspace.root),
        [
            (p, version, s, rows and len(rows), header)
            for p, version, _, s, header, rows in parsed_files
        ],
    )
    accepted = [parsed[:3] for parsed in parsed_files if parsed[3] == "accepted"]
    stored_df = (
        workspace.deliveries.read().select("file_path", "version", "content").dropna()
    )
    assert_same_rows(stored_df, accepted)
    assert workspace.manifest.read().dropna().count() == len(accepted)
    assert workspace.rejects("invoice_files").read().dropna().count() == len(
        files
    ) - len(accepted)


def test_scan_aligns_columns_by_name(spark, data_dir, files, workspace):
    expected = [
        (path, row_number, *record.values())
        for path, _, content in files
        for row_number, record in enumerate(parse_typed_records(content), 1)
    ]
    assert_same_rows(ingest.invoice_csv_scan(spark, data_dir, workspace.root), expected)
    reasons = {
        row.reason for row in workspace.rejects("unusable_files").read().collect()
    }
    assert {
        "missing columns: CustomerID, Quantity",
        "broken quoting",
        "no data records",
    } <= reasons


def test_infers_column_types(spark, data_dir, files):
    digits = r"[+-]?\d+"
    patterns = {
        "empty": "",
        "integer": digits,
        "decimal": rf"{digits}(\.\d+)?",
        "text": "(?s).*",
    }
    expected = []
    for path, _, content in files:
        _, header, records = parse_invoice_file(content)
        for position, (name, *fields) in enumerate(
            zip(header, *records) if records else (), 1
        ):
            values = [field for field in fields if field]
            dtype = next(
                k
                for k, p in patterns.items()
                if all(re.fullmatch(p, v) for v in values)
            )
            is_numeric = dtype in ("integer", "decimal")
            expected.append((path, position, name, dtype, is_numeric, fields.count("")))
    assert_same_rows(ingest.invoice_column_types(spark, data_dir), expected)


def test_snapshot_versions_series_and_spend_changes(spark, data_dir, files):
    *_, previous, latest = timestamps = sorted({ts for _, ts, _ in files})
    versions = []
    for ts in timestamps:
        accepted = [
            p
            for p in (parse_invoice_file(c) for _, t, c in files if t == ts)
            if p[0] == "accepted"
        ]
        columns = sorted({name for _, header, _ in accepted for name in header})
        row_count = sum(len(records) for *_, records in accepted)
        versions.append(
            (ts, format_timestamp(ts), len(accepted), row_count, columns, ts == latest)
        )
    assert_same_rows(ingest.snapshot_versions(spark, data_dir), versions)

    old = compute_expected_series(files, previous)
    new = compute_expected_series(files, latest)
    series = [(*key, target, format_timestamp(latest)) for key, target in new.items()]
    assert_same_rows(ingest.preprocess_latest_snapshot(spark, data_dir), series)

    change_types = {
        (True, True): "changed",
        (True, False): "removed",
        (False, True): "added",
    }
    changed_keys = [key for key in old | new if old.get(key) != new.get(key)]
    changes = [
        (*k, change_types[k in old, k in new], old.get(k), new.get(k))
        for k in changed_keys
    ]
    assert_same_rows(ingest.snapshot_spend_changes(spark, data_dir), changes)


def test_streaming_ingest_counts_each_file_exactly_once(
    spark, files, inputs, workspace
):
    stream_file_ingest(spark, inputs.add(invoice_files=files[::2]), workspace.root)
    with crash_before_publish("manifest"):
        stream_file_ingest(spark, inputs.add(invoice_files=files[1::2]), workspace.root)
    expected = []
    for ts in {ts for _, ts, _ in files}:
        parsed_files = [
            parse_invoice_file(content) for _, t, content in files if t == ts
        ]
        counts = Counter(status for status, *_ in parsed_files)
        by_status = (counts[status] for status in ("accepted", "empty", "unreadable"))
        expected.append(
            (
                ts,
                format_timestamp(ts),
                *by_status,
                sum(len(p[2] or ()) for p in parsed_files),
            )
        )
    assert_same_rows(stream_file_ingest(spark, inputs.path, workspace.root), expected)
    assert workspace.manifest.read().count() == sum(row[2] for row in expected)


def test_ingest_is_idempotent_after_crash(spark, inputs, workspace):
    inputs.add(invoice_files=[("a", MARCH, HEADER + "1"), ("b", MARCH, None)])
    with crash_before_publish("manifest"):
        ingest.ingest_invoice_files(spark, inputs.path, workspace.root)
    for _ in range(2):
        assert (
            ingest.ingest_invoice_files(spark, inputs.path, workspace.root).count() == 2
        )
    assert len(workspace.deliveries.commits()) == 1
    assert_same_rows(
        workspace.manifest.read().select("source_path", "row_count"), [("a", 1)]
    )


def test_latest_snapshot_skips_fully_rejected_delivery(spark, inputs, workspace):
    records = "10,2/1/2025 0:00,1,3\n9,1/5/2025 8:00,2,5\n9,1/6/2025 8:00,,5\n"
    inputs.add(invoice_files=[("a", MARCH, HEADER + records), ("b", MAY, HEADER)])
    added = [(9, month(1), "added", None, 10.0), (10, month(2), "added", None, 3.0)]
    assert_same_rows(ingest.snapshot_spend_changes(spark, inputs.path), added)
    ingest.preprocess_latest_snapshot(spark, inputs.path, workspace.root)
    assert read_published_lines(workspace, "series/versions") == [
        "customer_id,invoice_month,target",
        "9,2025-01-01,10.0000",
        "10,2025-02-01,3.0000",
    ]

    inputs.add(invoice_files=[("c", APRIL, HEADER + "9,1/5/2025 8:00,1,1")])
    latest_df = ingest.preprocess_latest_snapshot(spark, inputs.path, workspace.root)
    assert_same_rows(latest_df, [(9, month(1), 1.0, format_timestamp(APRIL))])
    assert workspace.series.read(workspace.series.commits()[0].label).count() == 2


def test_missing_sources_raise_file_not_found(spark, inputs, workspace):
    with pytest.raises(FileNotFoundError, match="invoice_files"):
        ingest.ingest_invoice_files(spark, inputs.path)
    with pytest.raises(FileNotFoundError, match="accepted"):
        ingest.preprocess_latest(workspace)


def test_features_use_latest_delivery_regardless_of_arrival_order(
    spark, inputs, workspace
):
    job = features.delivered_files_to_features
    january_csv, march_csv = (
        f"{HEADER}7,{month_num}/5/2025 8:00,1,10\n" for month_num in (1, 3)
    )
    with crash_before_publish("workspace/features"):
        job(spark, inputs.add(invoice_files=[("a", MAY, january_csv)]), workspace.root)
    job(
        spark,
        inputs.add(invoice_files=[("b", MAY, january_csv), ("c", MAY, march_csv)]),
        workspace.root,
    )
    inputs.add(
        invoice_files=[("old", MARCH, march_csv), ("broken", MAY, f'{march_csv}"')]
    )
    assert sorted(job(spark, inputs.path, workspace.root).collect()) == [
        (7, month(1), 20, 2, 1, 1, 15, 20, 10, 2, 0, 0, format_timestamp(MAY)),
        (7, month(3), 10, 5, 9, 3, 15, 20, 10, 2, 20, 0, format_timestamp(MAY)),
    ]
    assert (
        workspace.deliveries.read().count() == 5
        and len(workspace.features.commits()) == 1
    )
