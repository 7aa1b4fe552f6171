"""Small-file utilities for any file system Spark is configured to use: HDFS, an object store or local disk."""

import json
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at ``location``."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names directly under ``directory`` in arbitrary order, or nothing if it does not exist."""
    fs, path = resolve_path(spark, directory)
    if fs.exists(path):
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def paths_overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Whether two locations are the same, or one lies inside the other."""
    resolved = (resolve_path(spark, location) for location in (first_path, second_path))
    first_uri, second_uri = (
        f"{fs.makeQualified(path)}".rstrip("/") + "/" for fs, path in resolved
    )
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)


def read_last_json(spark: SparkSession, directory: str) -> dict[str, Any] | None:
    """Parse the small JSON file whose name sorts last in ``directory``, or return None if there is none."""
    if not (
        names := [
            name for name in list_names(spark, directory) if name.endswith(".json")
        ]
    ):
        return None
    fs, path = resolve_path(spark, f"{directory}/{max(names)}")
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, path = resolve_path(spark, location)
    _, temp_path = resolve_path(spark, f"{path.getParent()}/.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")
