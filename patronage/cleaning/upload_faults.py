"""Validation of uploaded files: column type mismatches, malformed records and unparsable values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.cleaning.uploads import matches_header_width
from patronage.functions.csv_text import parse_as
from patronage.functions.literals import create_literal_df
from patronage.functions.missing import NULL_TOKENS
from patronage.schemas import (
    DECLARED_SCHEMAS,
    INTEGER,
    NUMBER,
    TEXT,
    TIME,
    TYPED_SCHEMAS,
)


def _explode_declared_values(
    records: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Explode well-formed records into one row per non-missing value in a declared column."""
    expected_types = create_literal_df(
        records.sparkSession,
        [
            (table, field.name, field.dataType.simpleString())
            for table in schemas
            for field in schemas[table]
        ],
        "table_name string, column_name string, expected_data_type string",
    )
    values = records.filter(matches_header_width()).select(
        "*", F.posexplode("fields").alias("index", "raw_value")
    )
    return (
        values.filter(~F.col("raw_value").isin(*NULL_TOKENS))
        .withColumn("column_name", F.get("columns", F.col("index")))
        .join(F.broadcast(expected_types), ["table_name", "column_name"])
    )


def _parses_as(data_type) -> Column:
    return parse_as(F.col("raw_value"), data_type).isNotNull()


def find_type_mismatches(
    records: DataFrame, schemas: Mapping[str, StructType] = DECLARED_SCHEMAS
) -> DataFrame:
    """Return the columns of each upload whose narrowest inferred type differs from the declared type."""
    inferred_type = F.coalesce(
        *(
            F.when(F.bool_and(_parses_as(data_type)), data_type.simpleString())
            for data_type in (INTEGER, NUMBER, TIME)
        ),
        F.lit(TEXT.simpleString()),
    )
    return (
        _explode_declared_values(records, schemas)
        .groupBy("upload_id", "table_name", "column_name", "expected_data_type")
        .agg(inferred_type.alias("actual_data_type"))
        .filter(F.col("actual_data_type") != F.col("expected_data_type"))
        .select(
            "upload_id",
            "table_name",
            "column_name",
            "actual_data_type",
            "expected_data_type",
        )
    )


def find_record_errors(records: DataFrame) -> DataFrame:
    """Return one row per field count mismatch and per unparsable value, with the record's header and fields."""
    field_count_error = F.when(
        F.size("fields") < F.size("columns"), "too_few_fields"
    ).otherwise("too_many_fields")
    malformed = records.filter(~matches_header_width()).withColumn(
        "reason", field_count_error
    )

    parse_error = F.coalesce(
        *(
            F.when(
                (F.col("expected_data_type") == data_type.simpleString())
                & ~_parses_as(data_type),
                reason,
            )
            for data_type, reason in (
                (INTEGER, "bad_number"),
                (NUMBER, "bad_number"),
                (TIME, "bad_time"),
            )
        )
    )
    unparsable = (
        _explode_declared_values(records, TYPED_SCHEMAS)
        .withColumn("reason", parse_error)
        .dropna(subset="reason")
    )

    return unparsable.unionByName(malformed, allowMissingColumns=True).select(
        "upload_id",
        "table_name",
        "record_number",
        "column_name",
        "reason",
        "raw_value",
        "columns",
        "fields",
    )
