"""Directory operations on the Hadoop-compatible file system that Spark is configured to use."""

import hashlib
import posixpath
import uuid
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    """Look up a Java class by qualified name. Cached because a lookup takes several JVM calls."""
    return getattr(jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as reported by file scans."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM: this takes one Py4J call instead of three per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    listing = (
        _get_java_class(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
    )
    return sorted(map(posixpath.basename, listing.splitlines()))


def get_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the URIs in a scan's file index as a `value` column, without leaving the JVM."""
    spark = scan_df.sparkSession
    uris = (
        _get_java_class(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toSeq()
    )
    encoder = _get_java_class(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the inputs' paths, modification times, file counts and sizes."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        summary = fs.getContentSummary(hadoop_path)
        metadata = (
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
        digest.update(f"{status.getPath().toString()} {metadata}".encode())
    return digest.hexdigest()[:12]


class TemporaryDirectory:
    """A new, randomly named directory that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/spendloom-{uuid.uuid4().hex}"
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        if self._file_system.exists(self._made):
            raise FileExistsError(f"{self.path} already exists")
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def make_staging_path(parent: str) -> str:
    """Return a unique path under `parent`, prefixed with `_` so that Spark's readers skip it."""
    return f"{parent}/_staging-{uuid.uuid4().hex}"


def reveal(spark: SparkSession, staged: str, target: str) -> None:
    """Publish a completed staging directory by renaming it to `target`, which must not exist."""
    fs, source = _get_fs_and_path(spark, staged)
    _, destination = _get_fs_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Could not publish {target}")


def write_atomically(spark: SparkSession, writer: DataFrameWriter, target: str) -> None:
    """Write to a staging directory, then rename it so that readers never see partial output."""
    staging_path = make_staging_path(posixpath.dirname(target))
    writer.save(staging_path)
    reveal(spark, staging_path, target)
