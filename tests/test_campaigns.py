"""Tests for campaign models against hand-calculated values, and for control group invariants."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from patronage.campaigns import audiences, measurement, queries
from patronage.sources.scratch import materialize
from tests import tiny_shop
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    collect_tuples,
    sample_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def segment_values(spark):
    rows = [
        ("At Risk", 23_711, 265.26),
        ("Potential Loyalists", 9, 64.74),
        ("Guests", 0, 5.0),
        ("Unpriced", 2, None),
    ]
    return make_dataframe(
        spark,
        "rfm_segment string, total_customers bigint, avg_clv_per_customer double",
        rows,
    )


@pytest.fixture(scope="module")
def retention(spark):
    """Return a large cohort with 1% retention, a single retained customer, and a cohort too recent to measure."""
    rows = [
        (0, 1000, 1000, 100.0),
        (1, 1000, 10, 1.0),
        (0, 1, 1, 100.0),
        (1, 1, 1, 100.0),
        (0, 499, 499, 100.0),
    ]
    schema = "cohort_index bigint, total_customers bigint, active_customers bigint, retention_rate double"
    return make_dataframe(spark, schema, rows)


def test_control_group_is_exact_deterministic_unbiased_ten_percent_sample(spark):
    rows = [(f"u{i:05}", "Large" if i >= 19 else "Small") for i in range(6000)] + [
        (None, "Small")
    ]
    customers_df = make_dataframe(
        spark, "customer_unique_id string, rfm_segment string", rows
    )

    def get_control_ids(segments_df, **options):
        control_df = audiences.holdout(materialize(segments_df), **options).filter(
            "campaign_group = 'control'"
        )
        return sorted(int(row.customer_unique_id[1:]) for row in control_df.collect())

    control_ids = get_control_ids(customers_df)
    assert (sum(customer_id < 19 for customer_id in control_ids), len(control_ids)) == (
        1,
        1 + 598,
    )
    assert 240 <= sum(customer_id < 3000 for customer_id in control_ids) <= 360
    assert get_control_ids(customers_df.repartition(5)) == control_ids
    assert (
        len(set(get_control_ids(customers_df, campaign="spring")) & set(control_ids))
        < 100
    )


def test_lift_is_conversion_rate_difference_and_null_without_control_group(spark):
    rows = [("Tested", "contact", i < 29) for i in range(98)]
    rows += [("Tested", "control", i < 4) for i in range(48)] + [
        ("Untested", "contact", True)
    ]
    outcomes_df = make_dataframe(
        spark, "rfm_segment string, campaign_group string, converted boolean", rows
    )
    lift_df = measurement.compute_lift_by_segment(
        outcomes_df.withColumn("campaign", F.lit("spring"))
    )
    tested, untested = sorted(collect_tuples(lift_df.drop("campaign")))
    margin = 1.959964 * (0.3 * 0.7 / 100 + 0.1 * 0.9 / 50) ** 0.5
    assert tested == pytest.approx(
        ("Tested", 98, 29, 48, 4, 29 / 98 - 4 / 48, 0.2 - margin, 0.2 + margin)
    )
    assert untested == ("Untested", 1, 1, 0, 0, None, None, None)


def test_winback_offer_has_significant_lift_on_sample_data(spark):
    lift_df = queries.campaign_lift(spark, sample_dir("sf0.1"))
    assert not lift_df.filter("campaign = 'winback_offer' AND lift_low > 0").isEmpty()


@pytest.mark.parametrize(
    "is_drawn", [True, False], ids=["stored draw", "log of messages"]
)
def test_later_orders_do_not_change_group_or_segment_assignment(
    spark, tmp_path, is_drawn
):
    campaign_start = datetime(2018, 5, 1)
    contact_log = [
        (i, f"u{i}", "spring", ["contact", "control"][i % 2], campaign_start)
        for i in range(1, 10)
    ]
    tables_before = tiny_shop.TABLES | {"campaign_contacts": contact_log}
    later_orders = [
        (f"new{i}", account, "delivered", "2018-05-02")
        for i, account in enumerate(["c04", "c12"] * 5)
    ]
    tables_after = tables_before | {
        "orders": [*tables_before["orders"], *later_orders],
        "order_items": [
            *tables_before["order_items"],
            *((order[0], 1, "p1", "s1", None, 9.0, 1.0) for order in later_orders),
        ],
    }
    data_dirs = [
        write_tables(tmp_path / name, tables)
        for name, tables in (("before", tables_before), ("after", tables_after))
    ]
    assignment = None
    if is_drawn:
        holdout_df = queries.campaign_holdout(
            spark, data_dirs[0], output_dir=str(tmp_path)
        )
        assignment = measurement.build_assignment_from_holdout(
            holdout_df, "spring", str(campaign_start)
        )
    outcomes_before, outcomes_after = (
        measurement.compute_campaign_outcomes(spark, data_dir, assignment).collect()
        for data_dir in data_dirs
    )
    assert outcomes_before
    assert_same_rows(outcomes_after, outcomes_before)


def test_winback_audience_overwrites_previous_export(
    spark, awkward_dir, tiny_dir, tmp_path
):
    for data_dir in (awkward_dir, tiny_dir):
        queries.winback_audience(spark, data_dir, output_dir=str(tmp_path))
    exported_df = spark.read.csv(str(tmp_path / "winback_audience.csv"), header=True)
    assert collect_tuples(
        exported_df, "customer_unique_id", "contact_rank", "favorite_category"
    ) == [("u1", "1", "alpha")]
