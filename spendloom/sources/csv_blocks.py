"""Track quote state in CSV files of any size, with no task holding more than a block of lines.

Whether a line break ends a record depends on all preceding text. Each block therefore computes
its end state for every possible start state, and only these small transition tables are combined
per file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.sources.invoice_csv import FIELD, extract_header

BLOCK_BYTES = 1024 * 1024
BETWEEN_RECORDS, IN_QUOTES, BROKEN = range(3)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_SEPARATOR = r"(?:,|\r?\n)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` as one row per line: source `file` and newline-terminated `text`."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.concat("value", F.lit("\n")).alias("text"),
    )


def quote_state_after(text: Column) -> Column:
    """Return the quote state at the end of `text`, assuming it starts at a record boundary."""
    fields_pattern = rf"\A\uFEFF?+(?:{FIELD}{_SEPARATOR})*+"
    return (
        F.when(
            ~text.contains('"') | text.rlike(rf"{fields_pattern}\z"), BETWEEN_RECORDS
        )
        .when(text.rlike(rf'{fields_pattern}"{_QUOTED_TEXT}\z'), IN_QUOTES)
        .otherwise(BROKEN)
    )


def _concat_ordered_text(order: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "text")))["text"], ""
    )


def group_into_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate lines into blocks of `text`, with `place` as the sort key within each `file`."""
    numbered_lines = lines.withColumns(
        {
            "split": F.col("_metadata.file_block_start"),
            "line_no": F.monotonically_increasing_id(),
        }
    )
    line_bytes = F.octet_length("text")
    offset = (
        F.sum(line_bytes).over(Window.partitionBy("file", "split").orderBy("line_no"))
        - line_bytes
    )
    return (
        numbered_lines.withColumn("block_no", F.floor(offset / BLOCK_BYTES))
        .groupBy("file", "split", "block_no")
        .agg(_concat_ordered_text("line_no").alias("text"))
        .select("file", F.struct("split", "block_no").alias("place"), "text")
    )


def compute_quote_states(blocks: DataFrame) -> DataFrame:
    """Return each block's `start` state and whether its file's quoting is valid (`is_sound`)."""
    text = F.col("text")
    end_states = F.array(
        quote_state_after(text),
        quote_state_after(F.concat(F.lit('"'), text)),
        F.lit(BROKEN),
    )
    states = F.aggregate(
        "blocks.ends",
        F.array(F.lit(BETWEEN_RECORDS)).cast("array<int>"),
        lambda acc, transitions: F.array_append(
            acc, transitions[F.element_at(acc, -1)]
        ),
    )
    return (
        blocks.groupBy("file")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", end_states.alias("ends")))
            ).alias("blocks")
        )
        .select("file", "blocks", states.alias("states"))
        .select("file", "states", F.posexplode("blocks.place").alias("number", "place"))
        .select(
            *("file", "place", F.get("states", "number").alias("start")),
            (F.element_at("states", -1) == BETWEEN_RECORDS).alias("is_sound"),
        )
    )


def split_into_parts(blocks: DataFrame) -> DataFrame:
    """Split files at record boundaries into rows of `file`, zero-based `part_no` and `content`.

    `blocks` must be materialized. Parts after the first include their file's `header`. Every part
    has an `is_last` flag and `file_bytes`, the total size of the file's parts. A file with
    malformed quoting is split at every block, and at least one of its parts is also malformed.
    """
    is_part_start = (F.col("start") == BETWEEN_RECORDS) | ~F.col("is_sound")
    file_window = Window.partitionBy("file")
    part_count = F.count_if(is_part_start)
    block_sizes = blocks.select("file", "place", F.octet_length("text").alias("size"))
    part_columns = {
        "part_no": part_count.over(file_window.orderBy("place")) - 1,
        "is_last": part_count.over(file_window.orderBy("place"))
        == part_count.over(file_window),
        "file_bytes": F.sum("size").over(file_window),
    }
    assignments = (
        compute_quote_states(blocks)
        .join(block_sizes, ["file", "place"])
        .withColumns(part_columns)
    )
    assigned_blocks = blocks.join(assignments, ["file", "place"])
    parts = assigned_blocks.groupBy("file", *part_columns).agg(
        _concat_ordered_text("place").alias("content")
    )
    headers = parts.filter("part_no = 0").select(
        "file", extract_header(F.col("content")).alias("header")
    )
    header = F.when(F.col("part_no") > 0, F.col("header"))
    return parts.join(headers, "file").withColumn("header", header)
