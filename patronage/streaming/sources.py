"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.times import to_wall_clock
from patronage.schemas import FEED_SCHEMAS, RAW_SCHEMAS

# Uploaded files are named <received time in epoch microseconds>_<upload id>_<original file name>.
_LANDED_FILE_PATTERN = r"^(-?[0-9]+)_(-?[0-9]+)_(.*)$"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Stream a change feed or raw table from a directory of Parquet files."""
    reader = spark.readStream.schema((FEED_SCHEMAS | RAW_SCHEMAS)[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def stream_uploads(spark: SparkSession, input_dir: str, target_table: str) -> DataFrame:
    """Stream CSV files from a table's landing directory as upload log rows.

    Files that do not match the upload naming pattern are skipped.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(input_dir)
    )
    received_micros, upload_id, file_name = (
        F.regexp_extract(
            F.substring_index("path", "/", -1), _LANDED_FILE_PATTERN, group
        )
        for group in (1, 2, 3)
    )
    return files.select(
        upload_id.try_cast("long").alias("upload_id"),
        file_name.alias("file_name"),
        F.lit(target_table).alias("target_table"),
        to_wall_clock(F.timestamp_micros(received_micros.try_cast("long"))).alias(
            "received_at"
        ),
        F.col("content").cast("string"),
    ).dropna(subset="upload_id")
