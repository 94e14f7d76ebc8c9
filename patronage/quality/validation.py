"""Validation checks for type mismatches, duplicate rows, missing values and negative amounts.

Each check takes tables keyed by name and returns one row per finding, so clean data gives an empty result.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.cleaning.tables import translate_categories
from patronage.functions.digests import HASHABLE_TYPES, row_digest
from patronage.functions.literals import create_literal_df
from patronage.functions.missing import named, nullify_missing
from patronage.operators.groups import union_all
from patronage.schemas import DECLARED_SCHEMAS, EXPORTED_TABLES
from patronage.sources.loading import UnreadableTableError, open_tables

NON_NEGATIVE_COLUMNS = {"order_items": ("price", "freight_value")}

_FINDINGS_TYPE = "array<struct<check_name:string,table_name:string,column_name:string,row_count:bigint>>"

Tables = Mapping[str, DataFrame]
# Maps (check name, column name) to the condition under which a row fails the check.
Tests = dict[tuple[str, str | None], Column]


def _count_findings(
    tables: Tables, build_checks: Callable[[str, DataFrame], Tests], *, by_copies: bool
) -> DataFrame:
    """Count the rows that fail each check in a single pass per table. Checks with no failures are omitted.

    With ``by_copies``, also count the rows that have an exact duplicate. Rows are compared by a 128-bit digest,
    so only the digest, any unhashable columns and the check results are shuffled.
    """

    def count_table_findings(table_name: str, table: DataFrame) -> DataFrame:
        checks = build_checks(table_name, table)
        flag_cols = [
            condition.alias(f"_fails_{index}")
            for index, condition in enumerate(checks.values())
        ]
        failure_flags = {
            check_key: F.col(f"_fails_{index}")
            for index, check_key in enumerate(checks)
        }
        flagged_df = table.select(*flag_cols, F.lit(1).alias("_copies"))
        if by_copies:
            hash_cols = [
                name for name, dtype in table.dtypes if dtype in HASHABLE_TYPES
            ]
            other_cols = [
                named(name) for name in table.columns if name not in hash_cols
            ]
            flagged_df = table.groupBy(
                *row_digest(hash_cols), *other_cols, *flag_cols
            ).agg(F.count("*").alias("_copies"))
            failure_flags = {("duplicate", None): F.col("_copies") > 1} | failure_flags
        counts = [
            F.struct(
                F.lit(check),
                F.lit(table_name),
                F.lit(column),
                F.sum(F.when(has_failed, F.col("_copies"))),
            )
            for (check, column), has_failed in failure_flags.items()
        ]
        totals = (flagged_df if counts else flagged_df.limit(0)).agg(
            F.array(*counts).cast(_FINDINGS_TYPE).alias("counts")
        )
        return totals.select(F.inline("counts")).filter("row_count > 0")

    return union_all(
        count_table_findings(name, table) for name, table in tables.items()
    )


def _build_null_checks(_: str, table: DataFrame) -> Tests:
    return {("missing", name): named(name).isNull() for name in table.columns}


def _build_negative_checks(
    table_name: str,
    table: DataFrame,
    columns: Mapping[str, Iterable[str]] = NON_NEGATIVE_COLUMNS,
) -> Tests:
    existing_cols = [
        name for name in columns.get(table_name, ()) if name in table.columns
    ]
    return {
        ("negative", name): named(name).try_cast("double") < 0 for name in existing_cols
    }


def check_types(
    tables: Tables, expected_schemas: Mapping[str, StructType] = DECLARED_SCHEMAS
) -> DataFrame:
    """Return columns whose type differs from the expected schema.

    Missing and undeclared columns are ignored. No rows are read.
    """
    mismatches = []
    for table_name, table in tables.items():
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in expected_schemas.get(table_name, ())
        }
        mismatches += [
            (table_name, name, actual_type, expected_types[name])
            for name, actual_type in table.dtypes
            if expected_types.get(name, actual_type) != actual_type
        ]
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, column_name string, actual_type string, expected_type string"
    return create_literal_df(spark, mismatches, schema)


def check_duplicates(tables: Tables) -> DataFrame:
    """Count the rows that have an exact duplicate in each table. A pair counts as 2, and nulls compare equal."""
    return _count_findings(tables, lambda *_: {}, by_copies=True).select(
        "table_name", "row_count"
    )


def check_missing(tables: Tables) -> DataFrame:
    """Count the nulls in each column, omitting columns that have none."""
    return _count_findings(tables, _build_null_checks, by_copies=False).drop(
        "check_name"
    )


def check_negatives(
    tables: Tables, columns: Mapping[str, Iterable[str]] = NON_NEGATIVE_COLUMNS
) -> DataFrame:
    """Count the negative values in each column that must be non-negative."""
    return _count_findings(
        tables, partial(_build_negative_checks, columns=columns), by_copies=False
    ).drop("check_name")


def load_tables_to_validate(
    read_raw: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    """Load the readable raw tables, translate categories and normalize all missing values to null.

    Missing or unreadable tables are skipped with a warning. Translation is skipped if either the products or
    the lookup table is unavailable.
    """
    tables = open_tables(read_raw, EXPORTED_TABLES, skip_unreadable=True)
    lookup = tables.pop("product_category", None)
    if not tables:
        raise UnreadableTableError("None of the shop's tables could be opened")
    if lookup is not None and "products" in tables:
        tables["products"] = translate_categories(tables["products"], lookup)
    return {name: nullify_missing(table) for name, table in tables.items()}


def validation_report(
    tables: Tables, expected_schemas: Mapping[str, StructType] = DECLARED_SCHEMAS
) -> DataFrame:
    """Run all four checks and return their combined findings. Each table is scanned once."""

    def build_row_checks(table_name: str, table: DataFrame) -> Tests:
        return _build_null_checks(table_name, table) | _build_negative_checks(
            table_name, table
        )

    type_mismatches = check_types(tables, expected_schemas).withColumn(
        "check_name", F.lit("type")
    )
    return union_all(
        [_count_findings(tables, build_row_checks, by_copies=True), type_mismatches]
    )
