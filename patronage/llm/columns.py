"""Text column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. Single spaces need no rewriting and are skipped."""
    return F.regexp_replace(text, r"\s\s+|[\x09-\x0D]", " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )


def is_held_out(id_col: str) -> Column:
    """Return whether a row is in the 20% holdout set excluded from training. The split depends only on the id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0
