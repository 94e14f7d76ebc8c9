"""Tests with synthetic amounts that far exceed the 64-bit integer range when converted to cents."""

import pytest

from patronage.catalog import get_all_queries
from tests.support import assert_same_rows, write_tables


def write_tables_with_prices(output_dir, prices):
    return write_tables(
        output_dir,
        {
            "customers": [("c", "u")],
            "orders": [("o", "c", "delivered", "2024-01-01")],
            "order_items": [
                ("o", item_id, "p", "s", None, price, 0.0)
                for item_id, price in enumerate(prices)
            ],
        },
    )


@pytest.mark.parametrize(
    ("query", "prices", "columns", "expected"),
    [
        ("order_lines", [1e16], ["line_value"], [(1e16,)]),
        ("rfm_segments", [9.9e15] * 10, ["monetary"], [(9.9e16,)]),
        ("rfm_base", [1e30, 0.01, -1e30], ["monetary"], [(0.01,)]),
        (
            "price_outliers",
            [5.0, 5.0, 5.0, 1e16, 1e308],
            ["price", "median_price"],
            [(1e16, 5.0), (1e308, 5.0)],
        ),
        (
            "price_outliers",
            [5.0, 1e308, 1e308],
            ["price", "median_price", "direction"],
            [(5.0, 1e308, "low")],
        ),
    ],
)
def test_queries_handle_large_amounts(
    spark, tmp_path, query, prices, columns, expected
):
    assert_same_rows(
        get_all_queries()[query](
            spark, write_tables_with_prices(tmp_path, prices)
        ).select(*columns),
        expected,
    )
