"""Tests for cohort retention against hand-computed results. The three formats handle inactive months differently."""

from datetime import date

import pytest

from patronage import Shop
from patronage.cohorts import queries, retention
from patronage.sources.scratch import materialize
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def long_form(spark, tiny_dir):
    return materialize(retention.cohort_retention(Shop.from_raw(spark, tiny_dir)))


def test_long_format_omits_inactive_months_and_counts_all_order_statuses(
    spark, tiny_dir
):
    assert collect_tuples(queries.cohort_retention(spark, tiny_dir)) == [
        (date(2017, 11, 1), 2, 0, 2, 100.0),
        (date(2017, 11, 1), 2, 1, 1, 50.0),
        (date(2017, 11, 1), 2, 4, 1, 50.0),
        (date(2017, 12, 1), 2, 0, 2, 100.0),
        (date(2017, 12, 1), 2, 1, 1, 50.0),
        (date(2018, 2, 1), 2, 0, 2, 100.0),
        (date(2018, 3, 1), 2, 0, 2, 100.0),
    ]


def test_matrix_fills_inactive_months_with_zero(long_form):
    assert collect_tuples(retention.build_retention_matrix(long_form, months=4)) == [
        ("2017-11", 2, 50.0, 0.0, 0.0, 50.0),
        ("2017-12", 2, 50.0, 0.0, 0.0, 0.0),
        ("2018-02", 2, 0.0, 0.0, 0.0, 0.0),
        ("2018-03", 2, 0.0, 0.0, 0.0, 0.0),
    ]


def test_saved_pivot_has_only_observed_offsets_and_nulls_for_inactive_months(
    spark, tiny_dir, tmp_path
):
    queries.cohort_pivot(spark, tiny_dir, output_dir=str(tmp_path))
    pivot_df = spark.read.parquet(str(tmp_path / "cohort_pivot"))
    assert pivot_df.columns == ["cohort", "0", "1", "4"]
    assert_same_rows(
        pivot_df,
        [
            ("2017-11", 100.0, 50.0, 50.0),
            ("2017-12", 100.0, 50.0, None),
            ("2018-02", 100.0, None, None),
            ("2018-03", 100.0, None, None),
        ],
    )


def test_pivot_accepts_explicit_offsets(long_form):
    assert collect_tuples(retention.pivot_retention(long_form, range(1, 3)))[0] == (
        "2017-11",
        50.0,
        None,
    )
