"""Utilities for marker files and directory replacement, using the Hadoop file system Spark resolves for each path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a full URI that tasks can open with PyArrow, mapping Hadoop's s3a scheme to s3."""
    return (
        resolve_path(spark, path)[1]
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, qualified_path = resolve_path(spark, path)
    return file_system.exists(qualified_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths that match a glob ``pattern``."""
    file_system, qualified_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(qualified_path) or []
    ]


@contextmanager
def replacing(spark: SparkSession, target: str, holds: str = "part-*") -> Iterator[str]:
    """Yield a staging directory and move it to ``target`` when the ``with`` block succeeds.

    A failed write leaves ``target`` unchanged. The previous version is never deleted: it is moved to the sibling
    ``_replaced`` directory, where it can be restored or expired. To guard against mistyped paths, ``FileExistsError``
    is raised if the target contains non-hidden files that do not match the ``holds`` glob.
    """
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        expected_files = (
            file_system.globStatus(
                resolve_path(spark, f"{target}/{{{holds},_*,.*}}")[1]
            )
            or []
        )
        if file_system.isFile(target_path) or len(
            file_system.listStatus(target_path)
        ) > len(expected_files):
            raise FileExistsError(
                f"{target} holds something other than an earlier result, and is not replaced"
            )

    parent = target_path.getParent().toString()
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    _, staging_path = resolve_path(spark, f"{parent}/_drafts/{version}")
    _, backup_path = resolve_path(
        spark, f"{parent}/_replaced/{target_path.getName()}-{version}"
    )
    try:
        yield staging_path.toString()
    except BaseException:
        file_system.delete(staging_path, True)
        raise
    if file_system.exists(target_path):
        file_system.mkdirs(backup_path.getParent())
        if not file_system.rename(target_path, backup_path):
            raise OSError(
                f"{target} could not be moved aside; its new version is at {staging_path}"
            )
    if not file_system.rename(staging_path, target_path):
        raise OSError(
            f"{staging_path} could not be moved to {target}; any earlier version is at {backup_path}"
        )


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes. ``uri`` is percent-encoded, as returned by ``DataFrame.inputFiles``."""
    file_system, path = resolve_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, qualified_path = resolve_path(spark, path)
    if not file_system.exists(qualified_path):
        return None
    stream = file_system.open(qualified_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, qualified_path = resolve_path(spark, path)
    stream = file_system.create(qualified_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
