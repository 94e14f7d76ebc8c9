"""Scalability tests that inspect Spark's executed query plans."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import Shop
from patronage.baskets.network import CoPurchaseNetwork
from patronage.catalog import get_all_queries
from patronage.cohorts import queries as cohorts
from patronage.definitions import load_sql_definitions
from patronage.operators import joins
from patronage.operators.joins import matching, repeated_join, salted_join
from patronage.sales import sales
from patronage.segments import rfm
from patronage.settings import session_settings
from patronage.sources.scratch import materialize
from tests.support import assert_matches_sql, assert_same_rows, sample_dir

# Simulate large tables: disable automatic broadcast joins and treat a few kilobytes as a large partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def shop(spark):
    return Shop.from_raw(spark, sample_dir("sf0.001"))


@pytest.fixture(scope="module")
def lopsided_shop(spark):
    """Build a skewed shop where one account has a third of the orders and one product has a third of the lines."""

    def make_table(*exprs):
        return materialize(spark.range(20_000, numPartitions=8).selectExpr(*exprs))

    unique_key = "md5(string(id))"
    skewed_key = "md5(string(if(id % 3 = 0, 0, id)))"
    order_exprs = (
        "'delivered' AS order_status",
        "TIMESTAMP_NTZ '2024-01-01' AS order_purchase_timestamp",
    )
    return Shop.of(
        customers=make_table(
            f"{unique_key} AS customer_id", f"{unique_key} AS customer_unique_id"
        ),
        orders=make_table(
            f"{unique_key} AS order_id", f"{skewed_key} AS customer_id", *order_exprs
        ),
        order_items=make_table(
            f"{unique_key} AS order_id",
            f"{skewed_key} AS product_id",
            "1D AS price",
            "0D AS freight_value",
        ),
        products=make_table(
            f"{unique_key} AS product_id", "'alpha' AS product_category_name"
        ),
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("== Initial Plan ==")[0]
    )


def test_only_joins_on_skewed_keys_are_salted(lopsided_shop):
    sales_df = sales(lopsided_shop, "product_category_name")
    assert set(
        re.findall(r"Join\S* \[(\w+)#\d+, _salt", get_executed_plan(sales_df))
    ) == {"customer_id", "product_id"}
    assert tuple(sales_df.selectExpr("count(*)", "sum(cents)").first()) == (
        20_000,
        2_000_000,
    )


@pytest.mark.parametrize("copied_key", ["0", "NULL"])
def test_salted_join_balances_duplicate_rows_without_changing_results(
    spark, copied_key
):
    left_df = materialize(
        spark.range(30_000, numPartitions=8).selectExpr(
            f"if(id % 3 = 0, {copied_key}, id) AS key"
        )
    )
    right_df = spark.range(20_000).selectExpr("int(id DIV 2) AS key", "id AS partner")
    joined_df = salted_join(left_df, right_df, "key", "left")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert (
        matching(left_df, right_df, "key", salted=True).count()
        == left_df.join(right_df, "key", "left_semi").count()
    )


def test_repeated_join_balances_skewed_edges_and_shuffles_them_once(spark):
    edges_df = materialize(
        spark.range(30_000).selectExpr(
            "if(id < 10000, 0, id) AS node", "id AS neighbor"
        )
    )
    nodes_df = spark.range(30_000).selectExpr("id AS node", "id % 7 AS value")
    with repeated_join(edges_df, "node") as join:
        partition_sizes = [
            count
            for _, count in join(nodes_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        plan_above_cache_scan = get_executed_plan(join(nodes_df)).partition(
            "InMemoryTableScan"
        )[0]
        assert_same_rows(join(nodes_df), edges_df.join(nodes_df, "node"))
    assert (
        max(partition_sizes) < 0.15 * sum(partition_sizes)
        and "Exchange" not in plan_above_cache_scan
    )


def test_semi_join_splits_skewed_partitions(lopsided_shop):
    assert "skew=true" in get_executed_plan(
        matching(lopsided_shop.orders, lopsided_shop.orders, "customer_id")
    )


def test_buyer_totals_pushes_down_filter_and_prunes_columns(shop):
    plan = get_executed_plan(rfm.buyer_totals(shop))
    assert "EqualTo(order_status,delivered)" in plan
    assert not re.search(
        "customer_city|order_approved_at|product_id|shipping_limit_date", plan
    )


def test_segment_buyers_plan_is_a_plain_scan(shop, capsys):
    rfm.segment_buyers(shop, rfm.ALL_SCORES).explain()
    assert not re.search("Exchange|Window|Sort|Python", capsys.readouterr().out)


def test_cohort_matrix_avoids_expand_and_single_partition(spark):
    plan = get_executed_plan(cohorts.cohort_matrix(spark, sample_dir("sf0.001")))
    assert "HashAggregate" in plan and not re.search("Expand|SinglePartition", plan)


def test_top_partners_applies_group_limit_before_shuffle(shop):
    assert re.search(
        r"WindowGroupLimit \[product_id.*Partial",
        get_executed_plan(CoPurchaseNetwork(shop).top_partners()),
    )


@pytest.mark.parametrize(
    "name",
    ["order_lines", "rfm_monthly_snapshots", "validated_load"],
)
def test_salting_and_range_partitioning_preserve_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_dir),
        load_sql_definitions()[name],
        awkward_dir,
    )


def test_uploaded_files_are_not_broadcast(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_executed_plan(
            get_all_queries()["csv_scan"](spark, sample_dir("sf0.001"))
        )
    assert re.search(r"\w+Join", plan)[0] == "ShuffledHashJoin"


@pytest.mark.parametrize(
    ("name", "tables"), [("validation_report", 5), ("approx_cohort_retention", 2)]
)
def test_each_table_is_scanned_once(spark, name, tables):
    assert (
        get_executed_plan(get_all_queries()[name](spark, sample_dir("sf0.001"))).count(
            "FileScan"
        )
        == tables
    )
