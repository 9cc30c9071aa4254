"""File utilities for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark silently skips files modified more than a week before the newest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Process a backlog in micro-batches of about this size.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, location: str, content: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(content.encode())
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def delete_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Use only on paths written by the current run."""
    fs, path = _get_fs_and_path(spark, location)
    fs.delete(path, True)


def build_file_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Build a stream reader for files of any age, passing ``options`` to Spark's file source."""
    limit_options = {} if "maxFilesPerTrigger" in options else _BATCH_LIMIT_OPTIONS
    return spark.readStream.options(**_MAX_FILE_AGE_OPTIONS | limit_options | options)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
