"""Read and write Parquet tables: raw exports, feeds and job results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from patronage.schemas import FEED_SCHEMAS, RAW_SCHEMAS
from patronage.sources.files import replacing
from patronage.sources.parallel import for_each_at_once
from patronage.sources.scratch import new_scratch_path

# Stored tables consist mostly of high-cardinality IDs, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"


def read_raw(
    spark: SparkSession, data_dir: str, table: str, *, as_stored: bool = False
) -> DataFrame:
    """Read ``raw_<table>.parquet`` with its declared schema, or infer the schema if ``as_stored`` is set."""
    reader = spark.read if as_stored else spark.read.schema(RAW_SCHEMAS[table])
    return reader.parquet(f"{data_dir}/raw_{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read an entire change feed or log."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{data_dir}/{feed}.parquet")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a scratch path for callers that only need the returned rows."""
    return output_dir or new_scratch_path(spark, "output")


def replace_table(
    df: DataFrame, path: str, *, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. A failed write leaves the existing table intact."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(
            staging_path, partitionBy=partition_by, compression=COMPRESSION
        )
    return _read_with_matching_schema(df, path)


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite each table at ``<folder>/<name>`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return for_each_at_once(
        spark, tables, lambda name: replace_table(tables[name], f"{folder}/{name}")
    )


def replace_partitions(df: DataFrame, path: str, *, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and read back the whole table."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return _read_with_matching_schema(df, path)


def _read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )
