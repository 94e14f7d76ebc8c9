"""Read and write CSV files with a header so that strings round-trip unchanged."""

import csv
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from patronage.cleaning.tables import standardize_column_names
from patronage.functions.missing import NULL_TOKENS, nullify_missing
from patronage.operators.groups import union_all
from patronage.schemas import RAW_SCHEMAS
from patronage.sources.csv_records import CsvLines
from patronage.sources.files import replacing

# RFC 4180 escapes a quote by doubling it, whereas Spark defaults to a backslash.
_QUOTE_OPTIONS = {"escape": '"'}
_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    **_QUOTE_OPTIONS,
}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty field as null unless nullValue is set to another string.
_NULL_SENTINEL = "\0null\0"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files permissively.

    All schema columns are required and are matched by standardized header name; values that cannot be cast
    become null. Extra columns remain strings. Large files are split across tasks, and the files in a folder
    may differ in column order and line endings.

    Without a schema, Spark infers the types. Each file is then read in one task, and all must have the same header.
    """
    if schema is None:
        inferred_df = spark.read.csv(path, inferSchema=True, **_READ_OPTIONS)
        return nullify_missing(standardize_column_names(inferred_df), null_tokens)
    dfs = [standardize_column_names(df) for df in _read_strings_by_header(spark, path)]
    missing_cols = [
        name
        for name in schema.names
        if not dfs or any(name not in df.columns for df in dfs)
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    combined_df = nullify_missing(union_all(dfs), null_tokens)
    return combined_df.withColumns(
        {
            field.name: combined_df[field.name].try_cast(field.dataType)
            for field in schema
        }
    )


def _read_strings_by_header(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield one DataFrame of string columns per distinct header, covering all files with that header."""
    lines = CsvLines(spark, path)
    headers = lines.headers
    records = lines.records() if lines.has_quoted_breaks else None
    for header in dict.fromkeys(headers.values()):
        column_names = (
            name or f"_c{index}"
            for index, name in enumerate(next(csv.reader([header])))
        )
        schema = StructType([StructField(name, StringType()) for name in column_names])
        if records is None:
            paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
                for file in headers
                if headers[file] == header
            ]
            yield spark.read.csv(
                path if len(paths) == len(headers) else paths,
                schema,
                header=True,
                **_QUOTE_OPTIONS,
            )
        else:
            matching_records = records.filter(F.col("header") == header)
            yield matching_records.select(
                F.inline(F.array(F.from_csv("text", schema.toDDL(), _QUOTE_OPTIONS)))
            )


def read_export(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the shop's export ``<table>.csv`` as a raw table."""
    return read_csv(spark, f"{input_dir}/{table}.csv", RAW_SCHEMAS[table])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files. Nulls are written as empty fields and empty strings as ``""``."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.csv(staging_path, **_WRITE_OPTIONS)


def read_csv_strict(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly, failing on any value that does not match the schema."""
    return spark.read.csv(
        path,
        schema,
        mode="FAILFAST",
        nullValue=_NULL_SENTINEL,
        dateFormat="yyyy-MM-dd",
        **_READ_OPTIONS,
    )
