"""Helpers for embedding small values and tables in a query plan as literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def nested_literal(value: Sequence | dict, data_type: DataType | str) -> Column:
    """Encode nested lists and dicts of numbers and strings as a single literal, regardless of their size."""
    return F.from_json(F.lit(json.dumps(value)), data_type, _JSON_OPTIONS)


def collect_nested(df: DataFrame) -> list[dict]:
    """Collect a DataFrame of bounded size as dicts whose values round-trip through :func:`nested_literal`."""
    return [
        json.loads(row_json)
        for (row_json,) in df.select(F.to_json(F.struct("*"), _JSON_OPTIONS)).collect()
    ]


def collect_as_literal(scalar_df: DataFrame) -> Column:
    """Eagerly collect a one-row, one-column DataFrame as a literal. A scalar subquery would rerun on every action."""
    (row,) = collect_nested(scalar_df)
    return nested_literal(row, scalar_df.schema)[scalar_df.columns[0]]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = nested_literal(
        [dict(zip(row_type.names, row, strict=True)) for row in rows],
        ArrayType(row_type),
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
