"""Tests for refresh optimizations: a materialized join shared by all analyses, and hash-based row comparison."""

import re

from patronage import Shop
from patronage.ledger import ShopWithLedger
from patronage.quality.validation import check_duplicates
from patronage.segments import rfm
from tests.support import assert_same_rows, list_parquet_files, make_dataframe


def test_ledger_is_rebuilt_only_when_source_rows_change(spark, tiny_dir, tmp_path):
    def compute_ledger_totals(shop):
        return rfm.buyer_totals(ShopWithLedger(shop.table, str(tmp_path / "ledger")))

    shop = Shop.from_raw(spark, tiny_dir)
    assert_same_rows(compute_ledger_totals(shop), rfm.buyer_totals(shop))
    files_before = list_parquet_files(tmp_path)
    rerun_df = compute_ledger_totals(shop.replacing(orders=shop.orders.repartition(3)))
    assert list_parquet_files(tmp_path) == files_before and all(
        "/ledger/" in path for path in rerun_df.inputFiles()
    )

    repriced_shop = shop.replacing(
        order_items=shop.order_items.replace(100.0, 101.0, "price")
    )
    assert_same_rows(
        compute_ledger_totals(repriced_shop), rfm.buyer_totals(repriced_shop)
    )


def test_detects_duplicates_without_shuffling_string_columns(spark, capsys):
    rows = [("a", None), ("a", None), (None, "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    duplicates_df = check_duplicates(
        {"notes": make_dataframe(spark, "title string, body string", rows)}
    )
    duplicates_df.explain()
    assert not re.search("Exchange .*(title|body)", capsys.readouterr().out)
    assert_same_rows(duplicates_df, [("notes", 2)])
