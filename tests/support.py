"""Shared test helpers for Spark sessions, test data, DuckDB views and row comparison."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.definitions import load_sql_definitions
from patronage.schemas import FEED_SCHEMAS, RAW_SCHEMAS
from patronage.settings import SESSION_SETTINGS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def create_local_session() -> SparkSession:
    """Create a small local SparkSession in a time zone with DST to expose time zone dependencies."""
    settings = SESSION_SETTINGS | {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Each of the many tiny state stores would otherwise preallocate tens of megabytes of disk.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    spark = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from rows, padding missing trailing fields with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows, padding missing trailing fields with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every raw and feed table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in (RAW_SCHEMAS | FEED_SCHEMAS).items():
        file_name = f"raw_{name}.parquet" if name in RAW_SCHEMAS else f"{name}.parquet"
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), output_dir / file_name
        )
    return str(output_dir)


def write_csv_exports(
    output_dir: Path, tables: Mapping[str, Sequence[Sequence]]
) -> str:
    """Write each table to a single ``<table>.csv`` file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        make_arrow_table(RAW_SCHEMAS[name], rows).to_pandas().to_csv(
            output_dir / f"{name}.csv", index=False
        )
    return str(output_dir)


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Spark never reuses file names, so rewriting a table changes the result."""
    return set(directory.rglob("part-*.parquet"))


def with_injected_failure(df: DataFrame) -> DataFrame:
    """The rows, except that computing them ends in a planted failure."""
    return df.where(
        "assert_true(rand() < 0 - length(uuid()), 'planted failure') IS NULL"
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into a pandas DataFrame."""
    return pd.DataFrame(df.collect(), columns=df.columns)


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    # Parquet statistics omit NaN, so DuckDB's optimizer would wrongly infer that a column contains none.
    connection = duckdb.connect(
        config={"disabled_optimizers": "statistics_propagation"}
    )
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(load_sql_definitions()[name]).df()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_float_reprs,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(
        (tuple("NaN" if value != value else value for value in row) for row in rows),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        _sort_rows(data.collect() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match DuckDB's result for ``sql`` on ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result_df.dtypes
    ]
    assert columns == list(
        zip(expected.columns, map(str, expected.types))
    ), f"{columns} != {expected.description}"
    assert_same_rows(result_df, expected.fetchall())
