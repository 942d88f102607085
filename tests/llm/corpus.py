"""Small synthetic corpora for tests."""

import os
import random
import re
import string
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "ids",
        "n_tokens",
        "score",
        "kept",
        "marks",
        "shard",
        "slot",
        "bits",
        "row",
        "document",
    ),
    *(
        "count",
        "label",
        "weight",
        "pool",
        "cut",
        "n_removed",
        "rules",
        "item_id",
        "salt",
        "a.b",
    ),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_random_words(
    seed: int, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` tuples."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row), n_chars=len(row[1] or "") or None)
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(num_partitions)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (-(2**63), "the smallest id"),
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c "),
    (1004, "nul\x00byte no\u00a0break ÉCOLE 日本語 😀 <|endoftext|>  it's\n\n done."),
    (1005, "x" * 70_000),
    (1006, " ".join(generate_random_words(1006, 30_000, vocabulary=500))),
    (1007, "again " * 3_000),
    (1008, "a row that comes twice"),
    (1008, "a row that comes twice"),
    (None, "a row without an id"),
    (2**63 - 1, "the largest id"),
]


def filter_rows_with_ids(rows) -> list[tuple]:
    """Return the rows with a non-null id, since operators ignore all others."""
    return [row for row in rows if row[0] is not None]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode the full text directly with the `tokenizers` library and append `eos_id`."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
