"""File operations missing from Spark's readers and writers, for local and shared storage."""

import os
import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession


def find_files(spark: SparkSession, directory: str, pattern: str) -> Iterator[str]:
    """Yield the relative paths under ``directory`` that match the glob ``pattern``."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    file_system, glob = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    for status in file_system.globStatus(glob) or []:
        yield "/".join(status.getPath().toString().split("/")[-depth:])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_arrow_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for Python workers, which can't use Hadoop's API."""
    if not re.match(r"\w+:/", directory):
        return fs.LocalFileSystem(), os.path.abspath(directory)
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", directory))
    return file_system, path.rstrip("/")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
