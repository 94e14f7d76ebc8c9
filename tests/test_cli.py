"""End-to-end CLI tests, from loading CSV exports to generating the report."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patronage.catalog import get_all_queries
from patronage.cli import main
from patronage.schemas import RAW_SCHEMAS
from patronage.streaming.catalog import STREAMS
from tests import tiny_shop
from tests.support import make_arrow_table, write_csv_exports


@pytest.fixture
def patronage(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def csv_dir(tmp_path):
    return write_csv_exports(tmp_path / "csv", tiny_shop.TABLES)


def test_list_command_shows_all_queries(patronage):
    assert set(patronage("list").split()) >= set(get_all_queries())


def test_readme_documents_all_queries_and_streams():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [
        name for name in (*get_all_queries(), *STREAMS) if f"`{name}`" not in readme
    ] == []


def test_run_command_writes_result_and_tables_to_output_dir(
    patronage, tiny_dir, tmp_path
):
    assert "2017-11" in patronage(
        "run", "cohort_pivot", tiny_dir, "--output-dir", tmp_path
    )
    assert (tmp_path / "cohort_pivot").is_dir() and (
        tmp_path / "results" / "cohort_pivot"
    ).is_dir()


def test_csv_to_report_end_to_end(patronage, csv_dir, tmp_path):
    assert "shipping_limit_date" in patronage("validate", csv_dir)
    assert "timestamp_ntz" in patronage("load", csv_dir, tmp_path / "tables")
    patronage("export", tmp_path / "tables", tmp_path / "analyses")
    assert "Champions" in patronage(
        "report", tmp_path / "analyses", tmp_path / "report"
    )


def test_refresh_is_resumable_and_stream_reads_its_tables(patronage, csv_dir, tmp_path):
    assert "Still to do" in patronage(
        "refresh", csv_dir, tmp_path / "tables", "--stop-after", "tables"
    )
    assert "2018-04-01" in patronage("refresh", csv_dir, tmp_path / "tables")

    landing_dir = tmp_path / "landing" / "order_items"
    landing_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(RAW_SCHEMAS["order_items"], tiny_shop.TABLES["order_items"]),
        landing_dir / "lines.parquet",
    )
    assert "220.0" in patronage(
        "stream",
        "customer_totals",
        landing_dir.parent,
        tmp_path / "tables",
        tmp_path / "live",
    )
