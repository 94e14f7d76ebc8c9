"""Parsing of RFC 4180 CSV text stored in a string column.

Spark's CSV reader requires files to share a schema, and ``from_csv`` requires the schema in advance.
Each upload has its own header, so records and fields are split with regular expressions instead.
All quantifiers are possessive: matching takes linear time and constant stack space on input of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from patronage.functions.times import parse_time
from patronage.schemas import INTEGER, NUMBER, TIME

_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
# Matches the optional byte-order mark and blank lines before a record.
_BOM_AND_BLANK_LINES_PATTERN = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"


def extract_first_record(content: Column) -> Column:
    """Return the first record of a file, or null if it has none."""
    return F.nullif(
        F.regexp_extract(content, _BOM_AND_BLANK_LINES_PATTERN + _RECORD_PATTERN, 1),
        F.lit(""),
    )


def split_records(content: Column) -> Column:
    """Split a file into records, including the header. A line break inside quotes does not end a record."""
    return F.array_remove(
        F.regexp_extract_all(
            content, F.lit(_BOM_AND_BLANK_LINES_PATTERN + _RECORD_PATTERN), 1
        ),
        "",
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse a field as an integer, number or timestamp. Whitespace padding or a decimal comma yields null."""
    if data_type == INTEGER:
        return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("long"))
    if data_type == NUMBER:
        return F.when(
            text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), text.try_cast("double")
        )
    if data_type == TIME:
        return parse_time(text)
    return text
