"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import os
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(
    spark: SparkSession, path: str, text: str = "", overwrite: bool = False
) -> None:
    """Write a small text file, failing if it already exists unless `overwrite` is set."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_file(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file if `path` does not exist, and return whether it was created.

    Exactly one concurrent caller succeeds on local disk and on file systems with atomic rename,
    such as HDFS. Object stores that implement rename as a copy do not provide this guarantee.
    """
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    create_file(spark, temp_path, text)
    (fs, source), (_, target) = _get_fs_and_path(spark, temp_path), _get_fs_and_path(
        spark, path
    )
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(target) and fs.rename(source, target)
        # A local rename would silently overwrite an existing target, whereas a hard link fails.
        os.link(*(fs.makeQualified(p).toUri().getPath() for p in (source, target)))
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(source, False)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file, such as a table spec, into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
