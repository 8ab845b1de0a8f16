"""File system helpers for the sinks, supporting any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstide.operators.selection import create_empty_df


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the default file system and working directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path doesn't exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer values of the ``column=n`` partition directories under ``path``, in ascending order."""
    name_parts = (name.partition("=") for name in list_directory(spark, path))
    return sorted(int(value) for prefix, _, value in name_parts if prefix == column)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system, creating any missing parents of the target."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def working_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it when the context exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty staging directory that is renamed to ``path`` on success. Until then ``path`` is unchanged.

    The previous contents are backed up in a sibling ``_replaced`` directory, which Spark's readers ignore.
    """
    parent, _, name = path.rpartition("/")
    with working_folder(spark, f"{parent}/_staging", "new") as staging_path:
        yield staging_path
        backup_path = f"{parent}/_replaced/{name}-{uuid.uuid4().hex}"
        if exists(spark, path):
            move(spark, path, backup_path)
        try:
            move(spark, staging_path, path)
        finally:
            if not exists(spark, path) and exists(spark, backup_path):
                move(spark, backup_path, path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
