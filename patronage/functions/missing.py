"""Normalization of missing-value markers in exported data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that represent a missing value. Matching is exact, so "na" and " NA" are not treated as null.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted because names from file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace strings that match one of the tokens with null."""
    return F.when(~text.isin(*tokens), text)


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other value."""
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. The result is never null."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def nullify_missing(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace null tokens in string columns and NaN in floating-point columns with null."""
    string_exprs = {
        name: null_if_token(named(name), tokens)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    float_exprs = {
        name: null_if_nan(named(name))
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    return df.withColumns(string_exprs | float_exprs)
