"""Validate and parse a table of delivered CSV files, with one file per row in `content`.

If the table has a zero-based `part_no` column, a file may instead span several rows, split at
record boundaries. Parts after the first store the file's header text in the `header` column.

Spark's CSV reader assumes one header for all files and tolerates malformed quoting. Deliveries
need per-file validation and columns matched by name, so records are parsed with regular
expressions in the JVM. Possessive quantifiers keep matching linear and avoid stack overflows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_id,
    parse_integer,
    parse_money,
)
from spendloom.functions.text import is_full_match
from spendloom.operators.columns import with_column_no_pushdown
from spendloom.session import materialize

# Maps invoice export headers to column names.
INVOICE_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
REQUIRED_HEADERS = ["CustomerID", "InvoiceDate", "Quantity", "UnitPrice"]

ACCEPTED = "accepted"
EMPTY = "empty"
UNREADABLE = "unreadable"

_QUOTED = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?:{_QUOTED}|(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+)'
_FILE_START = r"(?:\A\uFEFF?+(?:\r?\n)*+)?+"
_RECORD_END = r"(?:(?:\r?\n)++|\z)"
_NEXT_RECORD = rf"\G{_FILE_START}(?!\z)({FIELD}(?:,{FIELD})*+){_RECORD_END}"


def _is_well_formed(content: Column, max_delimiters: Column | str = "") -> Column:
    """Check that `content` is valid CSV, optionally limiting the delimiters per record."""
    prefix = rf"\A{_FILE_START}(?:{FIELD}(?:,{FIELD}){{0,"
    suffix = rf"}}+{_RECORD_END})*+\z"
    return F.rlike(
        content, F.concat_ws("", F.lit(prefix), F.lit(max_delimiters), F.lit(suffix))
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_QUOTED}|[^,]*+),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def extract_header(content: Column) -> Column:
    """Return the text that precedes a file's first data record."""
    return F.regexp_extract(content, _NEXT_RECORD, 0)


def _content_with_header() -> Column:
    """Return `content` with `header` prepended if set, so each part parses as a standalone file."""
    return F.coalesce(F.concat("header", "content"), "content")


def get_first_row_per_file(inspected_files: DataFrame) -> DataFrame:
    """Return the first row of each file, which holds the validation result for the whole file."""
    return inspected_files.filter(F.coalesce("part_no", F.lit(0)) == 0)


def _inspect_rows(files: DataFrame) -> DataFrame:
    content = _content_with_header()
    header = F.col("_header")
    empty_reason = "no data records"
    malformed_reason = F.when(
        _is_well_formed(content), "a record has more fields than the header"
    )
    reason = (
        F.when(content.isNull(), empty_reason)
        .when(
            ~_is_well_formed(content, F.size(header) - 1),
            malformed_reason.otherwise("broken quoting"),
        )
        .when(~content.rlike(rf"\A{_NEXT_RECORD}(?!\z)"), empty_reason)
    )
    is_accepted = F.col("reason").isNull()
    status = F.when(is_accepted, ACCEPTED).when(F.col("reason") == empty_reason, EMPTY)
    row_count = F.regexp_count(content, F.lit(_NEXT_RECORD)) - 1
    files_with_header = files.withColumn(
        "_header", _split_fields(F.regexp_extract(content, _NEXT_RECORD, 1))
    )
    return with_column_no_pushdown(files_with_header, "reason", reason).select(
        *files.columns,
        status.otherwise(UNREADABLE).alias("status"),
        "reason",
        F.when(is_accepted, row_count).cast("bigint").alias("row_count"),
        F.when(is_accepted, header).alias("column_names"),
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's `status`, plus `reason` if rejected or `row_count` and `column_names` if not.

    A file is unreadable if its quoting is malformed or a record has more fields than the header,
    and empty if it has no data records. Short records and unknown column names are accepted. Each
    part gets its file's validation result and `records_before`, the record count of earlier parts.
    """
    if "part_no" not in files.columns:
        zero = F.lit(0).cast("bigint")
        null_header = F.lit(None).cast("string")
        part_defaults = {"part_no": zero, "header": null_header, "records_before": zero}
        return _inspect_rows(files.withColumns(part_defaults))

    files = files.fillna(0, "part_no")
    file_window = Window.partitionBy("file_path")
    severity = F.array_position(F.lit([EMPTY, ACCEPTED, UNREADABLE]), F.col("status"))
    file_result = F.max(F.struct(severity, "status", "reason", "column_names")).over(
        file_window
    )
    preceding_window = file_window.orderBy("part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    validation_results = _inspect_rows(files).select(
        *("file_path", "part_no"),
        F.coalesce(F.sum("row_count").over(preceding_window), F.lit(0)).alias(
            "records_before"
        ),
        *(
            file_result[name].alias(name)
            for name in ("status", "reason", "column_names")
        ),
        F.when(
            file_result["status"] == ACCEPTED, F.sum("row_count").over(file_window)
        ).alias("row_count"),
    )
    return files.join(materialize(validation_results), ["file_path", "part_no"])


def _missing_headers() -> Column:
    return F.array_except(F.lit(REQUIRED_HEADERS), F.col("column_names"))


def unusable_files(inspected_files: DataFrame) -> DataFrame:
    """Return the files that failed validation or are missing required columns (status `refused`)."""
    missing_columns_reason = F.concat(
        F.lit("missing columns: "), F.array_join(_missing_headers(), ", ")
    )
    is_accepted = F.col("status") == ACCEPTED
    return (
        get_first_row_per_file(inspected_files)
        .filter(~is_accepted | (F.size(_missing_headers()) > 0))
        .select(
            "file_path",
            F.when(is_accepted, "refused").otherwise(F.col("status")).alias("status"),
            F.coalesce("reason", missing_columns_reason).alias("reason"),
        )
    )


def _explode_data_records(
    accepted_files: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Explode files into one row per data record, with one-based `record_no` and unquoted `fields`."""
    raw_records = F.posexplode(
        F.regexp_extract_all(_content_with_header(), F.lit(_NEXT_RECORD))
    )
    records = accepted_files.select(
        *passthrough_cols, "records_before", raw_records.alias("number", "record")
    )
    records = with_column_no_pushdown(
        records.filter("number > 0"), "fields", _split_fields(F.col("record"))
    )
    record_no = (F.col("records_before") + F.col("number")).alias("record_no")
    return records.select(*passthrough_cols, record_no, "fields")


def cast_invoice_fields(lines: DataFrame) -> DataFrame:
    """Parse the numeric columns of invoice lines from strings. Malformed numbers become null."""
    return lines.withColumns(
        {
            "quantity": parse_integer(F.col("quantity")),
            "unit_price": parse_money(F.col("unit_price")),
            "customer_id": parse_id(F.col("customer_id")),
        }
    )


def parse_invoice_records(
    inspected_files: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Parse usable files into typed invoice lines by header name, keeping `passthrough_cols`."""
    positions = [
        F.array_position("column_names", name).cast("int") - 1
        for name in INVOICE_HEADERS
    ]
    usable_files = inspected_files.filter(
        (F.col("status") == ACCEPTED) & (F.size(_missing_headers()) == 0)
    )
    usable_files = usable_files.withColumn("positions", F.array(*positions))
    string_columns = (
        F.nullif(F.get("fields", F.col("positions")[index]), F.lit("")).alias(name)
        for index, name in enumerate(INVOICE_HEADERS.values())
    )
    records = _explode_data_records(
        usable_files, *passthrough_cols, "file_path", "positions"
    )
    return cast_invoice_fields(
        records.select(*passthrough_cols, "file_path", "record_no", *string_columns)
    )


def infer_column_types(inspected_files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each accepted file."""
    type_names = ["empty", "integer", "decimal", "text"]
    value = F.get("fields", F.col("position"))
    type_rank = (
        F.when(value.isNull() | (value == ""), 0)
        .when(is_full_match(value, INTEGER_PATTERN), 1)
        .when(is_full_match(value, DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    accepted_files = inspected_files.filter(F.col("status") == ACCEPTED)
    return (
        _explode_data_records(accepted_files, "file_path", "column_names")
        .select("*", F.posexplode("column_names").alias("position", "column_name"))
        .withColumns(
            {"column_no": (F.col("position") + 1).cast("bigint"), "width": type_rank}
        )
        .groupBy("file_path", "column_no", "column_name")
        .agg(
            F.get(F.lit(type_names), F.max("width")).alias("inferred_type"),
            F.max("width").isin(1, 2).alias("is_numeric"),
            F.count_if(F.col("width") == 0).alias("missing_count"),
        )
    )
