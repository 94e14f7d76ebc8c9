"""Tests for settings files, SQL queries by table name, and in-place database analysis."""

import pytest

from patronage import Shop
from patronage.cli import main
from patronage.plans import analyst_sql, queries
from patronage.schemas import SHOP_TABLES
from patronage.sources.parquet import replace_table, replace_tables
from tests.support import assert_same_rows, connect_duckdb, make_dataframe


@pytest.mark.parametrize(
    "line",
    [
        "margine = 0.3",
        "margin = 30",
        "incentive = nan",
        "lifts = []",
        "success_rates = 0.1",
        "recent_is_high = 1",
    ],
)
def test_invalid_setting_is_reported_before_writing(spark, tiny_dir, tmp_path, line):
    (tmp_path / "settings.toml").write_text(line)
    with pytest.raises(SystemExit, match=line.split()[0]):
        main(
            [
                "refresh",
                tiny_dir,
                f"{tmp_path}/out",
                "--format",
                "parquet",
                "--settings",
                f"{tmp_path}/settings.toml",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_report_reads_assumptions_from_shared_settings_file(spark, tiny_dir, tmp_path):
    shop = Shop.from_raw(spark, tiny_dir)
    settings_args = ["--settings", str(queries.EXAMPLES / "corrected.toml")]
    replace_tables(
        {table: shop.table(table) for table in SHOP_TABLES}, f"{tmp_path}/tables"
    )
    main(["export", f"{tmp_path}/tables", f"{tmp_path}/exports", *settings_args])
    main(["report", f"{tmp_path}/exports", f"{tmp_path}/report", *settings_args])
    rates_df = spark.read.parquet(f"{tmp_path}/report/winback_roi").select(
        "success_rate"
    )
    assert_same_rows(rates_df, [("2%",), ("5%",), ("12%",)])


def test_temp_view_reflects_table_overwrite(spark, tmp_path):
    session = spark.newSession()
    replace_table(make_dataframe(spark, "id bigint", [(1,)]), f"{tmp_path}/orders")
    assert analyst_sql.register_temp_views(session, str(tmp_path)) == ["orders"]
    assert_same_rows(session.sql("SELECT * FROM orders"), [(1,)])
    replace_table(make_dataframe(spark, "id bigint", [(2,)]), f"{tmp_path}/orders")
    assert_same_rows(session.sql("SELECT * FROM orders"), [(2,)])


def test_sql_command_exports_result_and_reports_unknown_table(spark, tmp_path):
    replace_table(
        make_dataframe(spark, "id bigint", [(1,), (2,)]), f"{tmp_path}/orders"
    )
    query_path = tmp_path / "query.sql"
    query_path.write_text(
        "-- a comment; with a semicolon\nSELECT sum(id) AS total, '{x};' AS note FROM orders; -- done\n"
    )
    main(["sql", str(tmp_path), str(query_path), "--csv", f"{tmp_path}/answer"])
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/answer", header=True).select("total", "note"),
        [("3", "{x};")],
    )
    query_path.write_text("SELECT * FROM refunds")
    with pytest.raises(SystemExit, match="no table `refunds`"):
        main(["sql", str(tmp_path), str(query_path)])
