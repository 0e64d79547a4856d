"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme. The path must exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getPath().toString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted names of non-hidden entries, or an empty list if the directory is missing."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a file atomically. Raise ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = get_fs_and_path(
        spark, f"{fs.makeQualified(hadoop_path).getParent()}/.{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, which may be on another file system."""
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *get_fs_and_path(spark, source),
        *get_fs_and_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file's contents. Raise ``ValueError`` if its size exceeds ``max_bytes``."""
    if (size := file_size(spark, path)) > max_bytes:
        raise ValueError(f"{path} has {size} bytes; at most {max_bytes} can be loaded")
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
