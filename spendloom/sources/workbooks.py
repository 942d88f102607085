"""Read the ledger sheet from multiple .xlsx workbooks into one DataFrame.

Spark has no built-in Excel data source, so each task unzips the files in its partition and returns
raw cell values. Dates and amounts are then parsed with Spark expressions.
"""

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import parse_date
from spendloom.operators.columns import kept, filter_rejected
from spendloom.schemas import MONEY

# The ledger's sheet name, and the mapping from its headers to output column names.
LEDGER_SHEET = "spending25"
LEDGER_HEADERS = {
    "Date": "expense_date",
    "Expense Title": "expense_title",
    "Description": "description",
    "Categories": "categories",
    "My Net Cost": "my_net_cost",
    "Original Cost": "original_cost",
}

# Excel serial dates count days from this epoch. The bounds cover the years 1 to 9999.
_EXCEL_EPOCH = "1899-12-30"
_FIRST_DAY, _LAST_DAY = -693_593, 2_958_465

_CELL_SCHEMA = "file_path string, reason string, sheet_row bigint, texts array<string>, numbers array<string>"
_CELL_ARROW_TYPES = {
    "file_path": pa.string(),
    "reason": pa.string(),
    "sheet_row": pa.int64(),
    "texts": pa.list_(pa.string()),
    "numbers": pa.list_(pa.string()),
}
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Cell = tuple[str | None, str | None]


class InvalidWorkbookError(Exception):
    """Raised when a workbook is empty or is missing the ledger sheet or its required columns."""


def _concat_text_runs(item: ElementTree.Element) -> str:
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _read_cell(cell: ElementTree.Element, shared_strings: list[str]) -> Cell | None:
    """Return a cell as (text, number), or None if empty. Errors and booleans give (None, None)."""
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        value = "".join(map(_concat_text_runs, cell.findall("{*}is")))
    elif cell_type == "s" and value:
        value = shared_strings[int(value)]
    if not value:
        return None
    if cell_type == "d":
        return value.partition("T")[0], None
    return value if cell_type in ("s", "str", "inlineStr") else None, (
        value if cell_type == "n" else None
    )


def _parse_column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


def _iter_sheet_rows(
    content: bytes, sheet: str
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield (row number, non-empty cells by column number) for each row of the named sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    part_paths, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part_path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
        part_paths[rel.get("Id")] = part_path
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _concat_text_runs(item)
                for item in ElementTree.fromstring(archive.read(part_path))
            ]
    entries = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )
    rel_ids = [
        value
        for entry in entries
        for name, value in entry.items()
        if entry.get("name") == sheet and name.endswith("}id")
    ]
    if not rel_ids:
        raise InvalidWorkbookError(f"no sheet named {sheet}")

    row_number = 0
    for _, element in ElementTree.iterparse(archive.open(part_paths[rel_ids[0]])):
        if not element.tag.endswith("}row"):
            continue
        row_number = int(element.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in element:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if value := _read_cell(cell, shared_strings):
                cells[column] = value
        element.clear()
        yield row_number, cells


def _iter_ledger_rows(content: bytes | None, sheet: str) -> Iterator[dict]:
    if not content:
        raise InvalidWorkbookError("no content")
    rows = _iter_sheet_rows(content, sheet)
    header_row_number, header = next(rows, (0, {}))
    columns = {
        text: column
        for column, (text, _) in reversed(header.items())
        if header_row_number == 1
    }
    if missing := [name for name in LEDGER_HEADERS if name not in columns]:
        raise InvalidWorkbookError(f"missing columns: {', '.join(missing)}")
    for row_number, cells in rows:
        ledger_cells = [cells.get(columns[name]) for name in LEDGER_HEADERS]
        if any(ledger_cells):
            texts, numbers = zip(*(cell or (None, None) for cell in ledger_cells))
            yield {"sheet_row": row_number, "texts": texts, "numbers": numbers}


def _parse_workbook(path: str, content: bytes | None, sheet: str) -> pa.RecordBatch:
    def to_record_batch(rows: Iterable[dict]) -> pa.RecordBatch:
        records = [{"file_path": path, **row} for row in rows]
        return pa.RecordBatch.from_pylist(records, pa.schema(_CELL_ARROW_TYPES))

    try:
        return to_record_batch(_iter_ledger_rows(content, sheet))
    except InvalidWorkbookError as exc:
        return to_record_batch([{"reason": str(exc)}])
    except _CORRUPT_FILE_ERRORS as exc:
        return to_record_batch([{"reason": f"damaged file: {exc}"}])


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch], sheet: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["content"]):
            yield _parse_workbook(path.as_py(), content.as_py(), sheet)


def read_cells(workbooks_df: DataFrame, sheet: str = LEDGER_SHEET) -> DataFrame:
    """Return one row of raw cells per ledger entry, and one `reason` row per invalid workbook."""
    files_df = workbooks_df.select("file_path", "content")
    return files_df.mapInArrow(
        partial(_parse_workbook_batches, sheet=sheet), _CELL_SCHEMA
    )


def get_invalid_workbooks(cells_df: DataFrame) -> DataFrame:
    """Return the path and rejection reason of each workbook that could not be parsed."""
    return filter_rejected(cells_df).select("file_path", "reason")


def _parse_serial_date(serial_number: Column) -> Column:
    days = serial_number.try_cast("double")
    is_in_range = (days >= _FIRST_DAY) & (days < _LAST_DAY + 1)
    return F.when(
        is_in_range, F.date_add(F.lit(_EXCEL_EPOCH), F.floor(days).cast("int"))
    )


def _get_cell(array_column: str, name: str) -> Column:
    return F.col(array_column)[list(LEDGER_HEADERS.values()).index(name)]


def _text_and_cost_columns() -> list[Column]:
    text_columns = ("expense_title", "description", "categories")
    cost_columns = ("my_net_cost", "original_cost")
    return [
        *(_get_cell("texts", name).alias(name) for name in text_columns),
        *(
            _get_cell("numbers", name).try_cast(MONEY).alias(name)
            for name in cost_columns
        ),
    ]


def parse_ledger_entries(cells_df: DataFrame) -> DataFrame:
    """Return typed ledger entries. Text in cost columns and numbers in text columns become null."""
    expense_date = F.coalesce(
        _parse_serial_date(_get_cell("numbers", "expense_date")),
        parse_date(_get_cell("texts", "expense_date")),
    )
    return kept(cells_df).select(
        "file_path",
        "sheet_row",
        expense_date.alias("expense_date"),
        *_text_and_cost_columns(),
    )


def to_expenses(cells_df: DataFrame) -> DataFrame:
    """Convert cells to the `expenses` schema, with string dates. Invalid workbooks fail the job."""
    serial_date = F.date_format(
        _parse_serial_date(_get_cell("numbers", "expense_date")), "M/d/yyyy"
    )
    date_text = F.coalesce(serial_date, _get_cell("texts", "expense_date"))
    validity_check = F.assert_true(
        F.col("reason").isNull(), F.concat_ws(": ", "file_path", "reason")
    )
    valid_df = cells_df.filter(validity_check.isNull())
    return valid_df.select(date_text.alias("expense_date"), *_text_and_cost_columns())
