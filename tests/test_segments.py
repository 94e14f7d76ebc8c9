"""Tests for customer segmentation against hand-calculated results."""

import pytest

from patronage import Shop
from patronage.segments import rfm
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def shop(spark, tiny_dir):
    return Shop.from_raw(spark, tiny_dir)


@pytest.fixture(scope="module")
def segments(shop):
    return rfm.segment_buyers(shop, rfm.ALL_SCORES)


def test_segment_listing_sorts_buyers_by_descending_score(segments):
    assert collect_tuples(rfm.build_segment_listing(segments)) == [
        ("u2", 147, 1, 44.0, 4, 1, 1, "Potential Loyalists"),
        ("u3", 88, 2, 143.0, 3, 3, 3, "Champions"),
        ("u5", 59, 1, 88.0, 2, 2, 2, "Needs Attention"),
        ("u6", 59, 1, 99.0, 2, 2, 2, "Needs Attention"),
        ("u1", 22, 3, 220.0, 1, 4, 4, "At Risk"),
        ("u4", 12, 1, 11.0, 1, 1, 1, "Hibernating"),
    ]


def test_recent_frequent_buyer_is_champion_when_recency_score_is_inverted(
    shop, segments
):
    inverted_df = rfm.segment_buyers(shop, rfm.ALL_SCORES, recent_is_high=True)
    assert (
        dict(collect_tuples(inverted_df, "customer_unique_id", "rfm_segment"))["u1"]
        == "Champions"
    )
    assert_same_rows(
        rfm.rescore_recent_high(segments).drop("default_segment"), inverted_df
    )


def test_segment_buyers_accepts_custom_tiles_and_rules(shop):
    rules = [
        rfm.SegmentRule("Fresh regulars", (1,), (2,)),
        rfm.SegmentRule("Fresh", (1,), (1, 2)),
    ]
    labels = dict(
        collect_tuples(
            rfm.segment_buyers(shop, tiles=2, rules=rules),
            "customer_unique_id",
            "rfm_segment",
        )
    )
    assert labels == {
        "u1": "Fresh regulars",
        "u4": "Fresh",
        "u5": "Fresh",
        "u2": "Other",
        "u3": "Other",
        "u6": "Other",
    }
