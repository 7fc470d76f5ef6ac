"""Helpers for small files, such as fitted state and commit markers, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> list[dict]:
    """Return sizes and modification times to detect new or rewritten data under ``path``, which may be a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = []
    for status in fs.globStatus(hadoop_path) or []:
        summary = fs.getContentSummary(status.getPath())
        entries.append(
            {
                "path": status.getPath().toString(),
                "modified": status.getModificationTime(),
                "files": summary.getFileCount(),
                "bytes": summary.getLength(),
            }
        )
    return entries


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, creating missing parent folders. The destination must not exist."""
    fs, target_path = _get_fs_and_path(spark, new_path)
    if fs.exists(target_path):
        raise FileExistsError(new_path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, path)[1], target_path):
        raise OSError(f"Could not move {path} to {new_path}")


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Use only on folders that the caller named and wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a UTF-8 file, creating missing parent folders.

    The text is written to a temporary file that is then renamed, so readers never see
    a partial write. Raises ``FileExistsError`` if the file exists and ``replace`` is False.
    """
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(path)
    target_exists = fs.exists(target_path)
    if target_exists and not replace:
        raise FileExistsError(path)

    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(
        target_path.getParent(), f".{target_path.getName()}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    if target_exists:
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, options
        )
    else:
        move(spark, temp_path.toString(), path)
