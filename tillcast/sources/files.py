"""Helpers for small files (markers, manifests and JSON documents) on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tillcast.errors import MissingDataError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: dict[str, str]) -> None:
    """Raise a single error listing all missing paths. The keys label the paths in the message."""
    missing = [
        f"{name} ({path})" for name, path in paths.items() if not exists(spark, path)
    ]
    if missing:
        raise MissingDataError(f"Not found: {', '.join(missing)}")


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI that resolves the same way on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in a folder that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, re.sub(r"([*?\[\]{}\\])", r"\\\1", folder) + f"/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file. A missing file reads as an empty string, like a file left by an interrupted write."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document, overwriting any existing file. Dates are serialized as ``yyyy-MM-dd``."""
    write_text(spark, path, json.dumps(document, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document, returning an empty dict if the file is missing or empty."""
    return json.loads(read_text(spark, path) or "{}")


def create_temporary_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a unique folder that is deleted on application exit. Return its path and an early cleanup callback."""
    path = posixpath.join(parent, f"tillcast-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path, delete_on_exit(spark, path)


def delete_on_exit(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Register a folder for deletion on application exit and return a callback that deletes it immediately.

    Only use this for folders that the application has just created.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return cleanup


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
