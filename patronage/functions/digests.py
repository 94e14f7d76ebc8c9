"""Compact hash digests of wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.missing import named

# Types whose hash covers the entire value. Nested types are excluded because hashing skips the nulls inside them.
HASHABLE_TYPES = (
    "string",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
)


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the columns as two 64-bit halves. Nulls hash equally, and their position matters."""
    hash_inputs = [
        expr for name in columns for expr in (named(name).isNull(), named(name))
    ]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_digest_{seed}")
        for seed in range(2)
    ]
