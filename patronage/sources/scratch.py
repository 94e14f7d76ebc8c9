"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from patronage.sources.files import resolve_filesystem_path, create_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark chooses broadcast joins by file size, and dictionary encoding would understate the in-memory size.
_MATERIALIZE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/patronage-{uuid4().hex}"
    create_temp_folder(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return (
        f"{_get_session_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once into a scratch table and return that table.

    This cuts lineage in a way that survives the loss of any executor. It also tells the optimizer the true
    size of the rows: as one side of a join they are broadcast only if they are small, and otherwise pass
    through a plain shuffle, in which adaptive execution can split the other side's hot keys.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**_MATERIALIZE_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """:func:`materialize` a DataFrame and compute the given aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again. Raise ``ValueError`` for any other DataFrame."""
    for df in dfs:
        if df not in _materialized_paths:
            raise ValueError("Only a scratch table of this run can be discarded.")
        file_system, hadoop_path = resolve_filesystem_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        file_system.delete(hadoop_path, True)
