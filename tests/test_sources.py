"""Tests for file I/O, versioned tables, scratch storage and databases."""

import csv
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from patronage.settings import session_settings
from patronage.sources import versioned
from patronage.sources.csv_files import read_csv, read_csv_strict, write_csv
from patronage.sources.csv_records import CsvLines
from patronage.sources.files import exists, create_temp_folder
from patronage.sources.parquet import read_raw, replace_table
from patronage.sources.scratch import (
    SHARED_FOLDER_SETTING,
    drop_materialized,
    materialize,
    get_shared_folder,
)
from tests.support import assert_same_rows, with_injected_failure, make_dataframe

# Dummy test credentials; never used to open a connection.
DB_ENV_VARS = {
    "DB_USER": "ann",
    "DB_PASSWORD": "made-up",
    "DB_HOST": "db.invalid",
    "DB_PORT": "5432",
    "DB_NAME": "s",
}

EDGE_CASE_STRINGS = [None, "", " ", " padded ", "NA", '"', 'a,"b"', "back\\slash\\"]
EDGE_CASE_STRINGS += ["two\nlines", "cr\r\nlf", "#1", "são 😀"]
KEY_VALUE_SCHEMA = "key string, value bigint"


def make_fake_cluster_session(conf):
    """Return a stub of a cluster SparkSession with only the attributes the library reads."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_read_csv_matches_columns_by_normalized_header(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_bytes(
        '\N{BYTE ORDER MARK}Unit Price,Note,ZIP\r\n1.5,"a\r\nb",007\r\njunk,N/A, NA\r\n'.encode()
    )
    df = read_csv(spark, str(path), StructType.fromDDL("zip string, unit_price double"))
    assert_same_rows(
        df.select("zip", "unit_price", "note"),
        [("007", 1.5, "a\r\nb"), (" NA", None, None)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("header", ["a,b", '"a","b"'])
def test_read_csv_strips_line_endings_and_skips_empty_lines(
    spark, tmp_path, header, line_end
):
    path = tmp_path / "table.csv"
    path.write_bytes(
        line_end.join([header, '1,"x\ny"', "", "2,", ",", "3,z ", "4,last"]).encode()
    )
    df = read_csv(spark, str(path), StructType.fromDDL("a bigint, b string"))
    assert_same_rows(df, [(1, "x\ny"), (2, None), (None, None), (3, "z "), (4, "last")])


@pytest.mark.parametrize(
    "pieces", [["a", ",", '"', " ", "é"], ["a", ",", '"', "\n", "\r", "\r\n", "\\"]]
)
def test_read_csv_preserves_records_across_input_splits(spark, tmp_path, pieces):
    rng, path = Random(0), tmp_path / "table.csv"
    rows = [
        tuple("".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in "ab")
        for _ in range(600)
    ]
    rows[300:300] = [
        ("a", "b"),
        ("longer than a split", "".join(rng.choices(pieces, k=3000))),
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        assert len(CsvLines(spark, str(path)).splits) > 15
        assert_same_rows(
            read_csv(spark, str(path), StructType.fromDDL("a string, b string")), rows
        )


@pytest.mark.parametrize(
    ("field", "text"),
    [('5" nail', '5" nail'), ('"a\r"', "a\r"), ('"a\nb\r"', "a\nb\r")],
)
def test_read_csv_handles_files_with_different_column_order_and_line_endings(
    spark, tmp_path, field, text
):
    (tmp_path / "one [1] 5%.csv").write_bytes(b'a,b\n1,3" pipe\n')
    (tmp_path / "two.csv").write_bytes(f"a,b\r\n2,{field}\r\n3,a\r\n".encode())
    (tmp_path / "three.csv").write_bytes(b"\nB,A\nz,4")
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("a bigint, b string"))
    assert_same_rows(
        df.select("a", "b"), [(1, '3" pipe'), (2, text), (3, "a"), (4, "z")]
    )


def test_replace_table_keeps_old_data_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    replace_table(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]), path)
    with pytest.raises(Exception, match="planted failure"):
        replace_table(
            with_injected_failure(make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2)])),
            path,
        )
    assert_same_rows(spark.read.parquet(path), [("a", 1)])
    assert_same_rows(
        replace_table(
            spark.read.parquet(path).selectExpr("key", "value + 1 AS value"), path
        ),
        [("a", 2)],
    )
    [archived_path] = (tmp_path / "_superseded").iterdir()
    assert_same_rows(spark.read.parquet(str(archived_path)), [("a", 1)])


def test_read_csv_infers_schema_if_omitted_and_requires_declared_columns(
    spark, tmp_path
):
    path = tmp_path / "table.csv"
    path.write_text("a,b\n1,x\n")
    assert read_csv(spark, str(path)).dtypes == [("a", "int"), ("b", "string")]
    with pytest.raises(ValueError, match="lacks the columns c"):
        read_csv(spark, str(path), StructType.fromDDL("a bigint, c string"))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    df = make_dataframe(
        spark,
        "text string, amount double",
        [(text, 0.1 + 0.2) for text in EDGE_CASE_STRINGS] + [(None, None)],
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv_strict(spark, str(tmp_path), df.schema), df)


def test_failed_write_keeps_previous_version_and_can_be_retried(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="planted failure"):
        table.replace(
            with_injected_failure(make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_same_rows(table.read(), [("b", 2)])


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for version in (0, 1, 1):
        table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", version)]), version)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert_same_rows(table.read(before=1), [("a", 0)])


def test_compaction_preserves_current_and_previous_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    table = versioned.KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        make_dataframe(
            spark, KEY_VALUE_SCHEMA, [("a", 0), ("a", 0), ("b", 0), ("b", 0), (None, 0)]
        )
    )
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, 1)]))
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [(None, 2), (None, 3)]))
    for _ in range(2):
        assert_same_rows(
            table.read(), [("a", 1), ("b", 0), ("b", 0), (None, 2), (None, 3)]
        )
        assert_same_rows(
            table.read(before=2), [("a", 1), ("b", 0), ("b", 0), (None, 1)]
        )
        table.compact()
    assert all("/full-" in path for path in table.read().inputFiles())


def test_appends_are_compacted_and_writer_deletes_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    monkeypatch.setattr(versioned, "ROWS_PER_BUCKET", 2)
    previous_writer, table = (
        versioned.VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
        for _ in range(2)
    )
    rows = [(key, version) for version in range(7) for key in ("a", "b", None)]
    for version in range(7):
        (table if version else previous_writer).append(
            make_dataframe(spark, KEY_VALUE_SCHEMA, rows[3 * version :][:3])
        )
    version_ranges = {
        tuple(map(int, path.name.split("-")[1:])) for path in tmp_path.iterdir()
    }
    assert version_ranges == {(0, 0), (0, 3), (4, 5), (6, 6)}
    assert_same_rows(table.read(), rows)
    assert_same_rows(
        table.lookup(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a",), (None,)])),
        [row for row in rows if row[0] != "b"],
    )


def test_drop_materialized_deletes_only_scratch_tables(spark, tiny_dir):
    materialized_df = materialize(spark.range(3))
    paths = materialized_df.inputFiles()
    drop_materialized(materialized_df)
    assert paths and not any(exists(spark, path) for path in paths)
    with pytest.raises(ValueError, match="scratch table"):
        drop_materialized(read_raw(spark, tiny_dir, "orders"))


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in paths
    )


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_cluster_session({}))


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_folder(spark, str(tmp_path))
