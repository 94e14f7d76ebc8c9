"""Tests that sketch estimates match exact results within their error bounds."""

from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from patronage.sketches import queries
from patronage.sketches.best_sellers import find_best_sellers
from tests.support import (
    connect_duckdb,
    run_reference_sql,
    collect_tuples,
    sample_dir,
    to_pandas,
)

PERSON = "customer_unique_id"
CATEGORY = "product_category_name"


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.1")


@pytest.fixture(scope="module")
def lines(data_dir):
    return run_reference_sql("order_lines", data_dir).dropna(subset=PERSON)


@pytest.fixture(scope="module")
def categorized_lines(data_dir, lines):
    return lines.merge(run_reference_sql("clean_products", data_dir), on="product_id")


def assert_near_quantile(estimate, values, quantile):
    sorted_values = sorted(values)
    rank_tolerance = 0.01 * len(values) + 1
    allowed_values = [
        value
        for rank, value in enumerate(sorted_values, 1)
        if abs(rank - quantile * len(values)) <= rank_tolerance
    ]
    assert estimate in allowed_values


def test_customer_reach_estimates_distinct_buyers_per_period(
    spark, data_dir, categorized_lines
):
    buyers = {}
    for line in categorized_lines.dropna(subset="purchased_at").itertuples():
        ts = line.purchased_at
        for period in (
            f"{ts.year:04}-{ts.month:02}",
            f"{ts.year:04}-Q{ts.quarter}",
            f"{ts.year:04}",
            "all",
        ):
            buyers.setdefault((line.product_category_name, period), set()).add(
                line.customer_unique_id
            )
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(queries.approx_customer_reach(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {key: len(buyer_ids) for key, buyer_ids in buyers.items()}, rel=0.05, abs=2
    )


def test_audience_overlap(spark, data_dir, categorized_lines):
    audiences = categorized_lines.groupby(CATEGORY)[PERSON].agg(set)
    rows = sorted(collect_tuples(queries.approx_audience_overlap(spark, data_dir)))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences.index), 2))
    for category_a, category_b, union_size, intersection_size in rows:
        exact_sizes = len(audiences[category_a] | audiences[category_b]), len(
            audiences[category_a] & audiences[category_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact_sizes, abs=max(0.03 * exact_sizes[0], 2)
        )


def assert_heavy_hitters_match(result_df, exact_counts):
    total = sum(exact_counts.values())
    rows = result_df.collect()
    assert {row.product_id for row in rows} >= {
        product for product, count in exact_counts.items() if count >= 0.001 * total
    }
    for row in rows:
        assert (
            row.total_rows == total and exact_counts[row.product_id] >= 0.0005 * total
        )
        assert abs(row.rows_estimate - exact_counts[row.product_id]) <= 0.0005 * total


def test_best_sellers(spark, data_dir):
    counts_sql = "SELECT product_id, count(*) FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(connect_duckdb(data_dir).sql(counts_sql).fetchall())
    assert_heavy_hitters_match(
        queries.approx_top_products(spark, data_dir), exact_counts
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_product_id = F.when(F.col("id") % 1000 < 20, F.col("id") % 1000)
    lines = spark.range(400_000).select(
        F.coalesce(frequent_product_id, "id").cast("string").alias("product_id")
    )
    exact_counts = {str(i): 1 for i in range(400_000) if i % 1000 >= 20}
    assert_heavy_hitters_match(
        find_best_sellers(lines), exact_counts | {str(i): 400 for i in range(20)}
    )
