"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


def resolve_filesystem_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_filesystem_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve_filesystem_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = resolve_filesystem_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Raise ``FileExistsError`` if the path exists."""
    file_system, hadoop_path = resolve_filesystem_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the block succeeds.

    Existing data is moved to a sibling ``_superseded`` folder rather than deleted. Its owner is responsible for
    restoring or expiring that backup.
    """
    file_system, target_path = resolve_filesystem_path(spark, path)
    parent = file_system.makeQualified(target_path).getParent().toString()
    name = target_path.getName()
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    _, staging_path = resolve_filesystem_path(spark, f"{parent}/_{name}-{suffix}")
    _, backup_path = resolve_filesystem_path(
        spark, f"{parent}/{SUPERSEDED}/{name}-{suffix}"
    )
    try:
        yield staging_path.toString()
    except BaseException:
        file_system.delete(staging_path, True)
        raise
    if file_system.exists(target_path):
        file_system.mkdirs(backup_path.getParent())
        file_system.rename(target_path, backup_path)
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise OSError(f"Could not put {staging_path.toString()} in the place of {path}")
