"""Helpers for resolving paths the way Spark does, on any Hadoop file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, *parts: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a single path or a parent and child pair."""
    path = spark._jvm.org.apache.hadoop.fs.Path(*parts)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the immediate subfolders of `root`, or an empty list if it does not exist."""
    filesystem, path = locate(spark, root)
    statuses = filesystem.listStatus(path) if filesystem.exists(path) else []
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a Spark path to the equivalent `pyarrow.fs` URI."""
    filesystem, path = locate(spark, location)
    return (
        filesystem.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def qualify_path(spark: SparkSession, folder: str, location: str) -> str:
    """Return the fully qualified path, resolving a relative `location` against `folder`."""
    filesystem, path = locate(spark, folder, location)
    return filesystem.makeQualified(path).toString()
