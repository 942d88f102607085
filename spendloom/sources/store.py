"""Versioned tables stored as plain Spark directories, with atomic commits and full history.

Each write adds one directory, `commit=<number>-<kind>-<label>`, through an atomic rename, so
readers never see a partial write. A write whose label is already committed is a no-op, which makes
reruns and replayed micro-batches idempotent. A table supports only one writer at a time. A write
first claims its commit number in `_claims`, so a reader that finds no new claim can reuse its
cached commit list instead of listing the table again.
"""

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendloom import folders

logger = logging.getLogger(__name__)

MAX_PENDING_UPSERTS = 16

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": False, "timestampNTZFormat": _TIME_FORMAT},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _TIME_FORMAT,
    },
}

# Parquet options for rows that contain an entire model or file. Spark reads thousands of rows per
# batch, but never across row groups, so small row groups bound the reader's memory usage.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 16,
}

_COMMIT = "commit"
_COMMIT_NAME = r"(\d{8})-(replace|append|upsert|compact)-([\w.-]+)"


class Commit(NamedTuple):
    """Metadata for a completed write."""

    number: int
    kind: str
    label: str
    path: str


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer can prune."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


class Table:
    """A versioned table stored as a directory of commits.

    `key` lists the columns that `upsert` matches on. Each key's latest rows are kept, unless
    `merge` is given to combine all its rows into one. `schema` is required to read a non-Parquet
    table, or a partitioned one that may be empty. `options` extend the file format's defaults. Rows
    that fail the SQL predicate `live_if` are stored, but only visible through `read_commit`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        *,
        schema: str | None = None,
        key: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
        live_if: str = "true",
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = StructType.fromDDL(schema) if schema else None
        self.key = list(key)
        self.merge = merge
        self.partition_by = list(partition_by)
        self.options = {**FORMAT_OPTIONS[file_format], **(options or {})}
        self.live_if = live_if
        self._written_schemas: dict[str, StructType] = {}
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits except compactions, oldest first."""
        return [commit for commit in self._folders() if commit.kind != "compact"]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has(self, label: str | None) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def newest(self) -> Commit:
        """Return the latest commit. Raises `FileNotFoundError` if there is none."""
        return self._commits_until(None)[-1]

    def lacks(self, upstream: "Table") -> list[Commit]:
        """Return the `upstream` commits whose labels are not yet committed to this table."""
        committed_labels = {commit.label for commit in self.commits()}
        return [
            commit
            for commit in upstream.commits()
            if commit.label not in committed_labels
        ]

    def replace(self, df: DataFrame, label: str | None = None) -> Commit:
        """Overwrite the table with `df`. Earlier versions remain readable by label."""
        return self._commit(df, "replace", label)

    def append(self, df: DataFrame, label: str | None = None) -> Commit:
        """Append `df` to the table."""
        return self._commit(df, "append", label)

    def upsert(self, df: DataFrame, label: str | None = None) -> Commit:
        """Upsert `df` by key, writing only the incoming rows.

        Pending upserts are merged on read. Every `MAX_PENDING_UPSERTS` upserts, they are compacted
        into a new snapshot if their total size has reached half that of the base snapshot, or
        their count has reached `MAX_PENDING_UPSERTS` squared.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert on")
        if self._needs_compacting() and not self.has(label):
            self._commit(self.read(), "compact", None)
        return self._commit(df, "upsert", label)

    def read(
        self, as_of: str | None = None, *, label_column: str | None = None
    ) -> DataFrame:
        """Read the latest version of the table, or the version at the commit labelled `as_of`.

        Raises `FileNotFoundError` if there is no such version. `label_column` adds a column with
        the label of each row's source commit.
        """
        commits = _get_active_commits(self._commits_until(as_of))
        df = self._scan(commits).filter(self.live_if)
        upserts = [commit for commit in commits[1:] if commit.kind == "upsert"]
        if upserts:
            df = self.merge(df) if self.merge else self._without_superseded(df, upserts)
        if label_column:
            df = df.withColumn(label_column, F.split(_COMMIT, "-", 3)[2])
        return df.drop(_COMMIT)

    def read_or_empty(self, *, label_column: str | None = None) -> DataFrame:
        """Read the table, or an empty DataFrame with the declared schema if it has no commits."""
        if self.exists():
            return self.read(label_column=label_column)
        empty_df = empty_dataframe(self.spark, self.schema)
        return (
            empty_df.withColumn(label_column, F.lit("")) if label_column else empty_df
        )

    def read_commit(self, label: str) -> DataFrame:
        """Read only the rows written by the commit with this label."""
        return self.read_commits(self._commits_until(label)[-1:])

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read only the rows written by the given commits (at least one)."""
        return self._scan(commits).drop(_COMMIT)

    def _needs_compacting(self) -> bool:
        commits = _get_active_commits(self._folders())
        num_intervals, remainder = divmod(len(commits) - 1, MAX_PENDING_UPSERTS)
        if num_intervals < 1 or remainder:
            return False
        base_size, *pending_sizes = (
            folders.get_total_bytes(self.spark, commit.path) for commit in commits
        )
        return (
            num_intervals >= MAX_PENDING_UPSERTS or 2 * sum(pending_sizes) >= base_size
        )

    def _without_superseded(
        self, df: DataFrame, upserts: Sequence[Commit]
    ) -> DataFrame:
        changes_df = self._scan(upserts).filter(self.live_if)
        latest_commit_df = changes_df.groupBy(*self.key).agg(
            F.max(_COMMIT).alias("_newest")
        )
        if self.key == self.partition_by:
            # Partition keys have low cardinality and many rows each, so broadcast the lookup.
            latest_commit_df = F.broadcast(latest_commit_df)
        return (
            df.join(latest_commit_df, self.key, "left")
            .filter(F.col("_newest").isNull() | (F.col(_COMMIT) >= F.col("_newest")))
            .select(*df.columns)
        )

    def _claim(self, commits: Sequence[Commit]) -> str:
        return f"{self.path}/_claims/{commits[-1].number + 1 if commits else 1}"

    def _folders(self) -> list[Commit]:
        commits = self._known
        if not commits or folders.exists(self.spark, self._claim(commits)):
            names = folders.list_names(self.spark, self.path)
            matches = (
                re.fullmatch(f"{_COMMIT}={_COMMIT_NAME}", name) for name in names
            )
            commits = [
                Commit(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}")
                for m in matches
                if m
            ]
            self._known = commits
        return list(commits)

    def _commits_until(self, label: str | None) -> list[Commit]:
        commits = self._folders()
        while commits and (
            commits[-1].kind == "compact" or label not in (None, commits[-1].label)
        ):
            commits.pop()
        if not commits:
            requested_version = f"version '{label}'" if label else "version"
            raise FileNotFoundError(
                f"No {requested_version} has been published at {self.path}"
            )
        return commits

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> Commit:
        label = label or uuid.uuid4().hex[:12]
        commits = self._folders()
        for commit in commits:
            if commit.label == label:
                logger.info("Already published: %s", commit.path)
                return commit
        number = commits[-1].number + 1 if commits else 1
        name = f"{number:08d}-{kind}-{label}"
        if not re.fullmatch(_COMMIT_NAME, name, re.ASCII):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        path = f"{self.path}/{_COMMIT}={name}"
        writer = df.write.format(self.file_format).options(**self.options)
        folders.create_directory(self.spark, self._claim(commits))
        folders.write_atomically(
            self.spark, writer.partitionBy(*self.partition_by), path
        )
        commit = Commit(number, kind, label, path)
        self._written_schemas, self._known = {path: df.schema}, [*commits, commit]
        logger.info("Published %s", path)
        return commit

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(**self.options)
        schema = self.schema or self._written_schemas.get(commits[-1].path)
        if schema:
            reader = reader.schema(
                StructType([*schema, StructField(_COMMIT, StringType())])
            )
        return reader.load([commit.path for commit in commits], basePath=self.path)


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the latest full snapshot, if any, and all subsequent commits."""
    snapshot_indices = [
        i for i, commit in enumerate(commits) if commit.kind in ("replace", "compact")
    ]
    return commits[max(snapshot_indices, default=0) :]
