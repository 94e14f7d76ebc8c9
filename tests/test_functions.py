"""Tests for column expressions, using Python's exact arithmetic and parsers as the reference."""

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from patronage.functions.csv_text import parse_as, split_fields, split_records
from patronage.functions.literals import (
    collect_nested,
    create_literal_df,
    nested_literal,
)
from patronage.functions.missing import nullify_missing
from patronage.functions.money import divide_rounded, percent, to_cents
from patronage.functions.times import (
    calendar_days_between,
    calendar_months_between,
    parse_time,
    to_instant,
    to_wall_clock,
)
from patronage.schemas import INTEGER, NUMBER
from tests.support import make_dataframe, collect_tuples


def evaluate_expression(spark, schema, rows, expression):
    return [
        value
        for (value,) in collect_tuples(
            make_dataframe(spark, schema, rows).select(expression.alias("value"))
        )
    ]


def apply_to_values(spark, data_type, values, column_fn):
    results = evaluate_expression(
        spark, f"x {data_type}", [(value,) for value in values], column_fn(F.col("x"))
    )
    return dict(zip(values, results))


def test_to_cents_rounds_decimal_representation_half_up(spark):
    rng = Random(0)
    amounts = [1.005, -1.005, 2.675, 0.004, 1e15, 1e16, -9.9e31]
    amounts += [round(rng.uniform(-1e4, 1e4), 3) for _ in range(500)]
    expected = {
        amount: int((Decimal(repr(amount)) * 100).to_integral(ROUND_HALF_UP))
        for amount in amounts
    }
    assert apply_to_values(spark, "double", amounts, to_cents) == expected


def test_to_cents_returns_null_for_null_and_non_finite_amounts(spark):
    amounts = [None, float("nan"), float("inf"), -float("inf")]
    assert set(apply_to_values(spark, "double", amounts, to_cents).values()) == {None}


def test_to_cents_raises_on_overflow(spark):
    with pytest.raises(Exception, match="too large"):
        apply_to_values(spark, "double", [-1e300], to_cents)


def test_divide_rounded_is_exact_and_rounds_half_away_from_zero(spark):
    pairs = [
        (5, 2),
        (-5, 2),
        (5, -2),
        (-5, -2),
        (4, 3),
        (1, 0),
        (None, 2),
        (2**63 - 1, 2),
    ]
    quotients = evaluate_expression(
        spark, "a bigint, b bigint", pairs, divide_rounded(F.col("a"), F.col("b"))
    )
    assert quotients == [3, -3, -3, 3, 1, None, None, 2**62]


def test_percent_does_not_overflow_on_large_totals(spark):
    pairs = [(10**18, 8 * 10**18), (1, 800), (0, 0)]
    assert evaluate_expression(
        spark, "a bigint, b bigint", pairs, percent(F.col("a"), F.col("b"))
    ) == [12.5, 0.13, None]


def test_parse_time_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-31T23:59:59": datetime(2024, 1, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        " 2024-01-01",
        "2024-01-01\n",
        "0000-01-01",
        "now",
    ]
    assert apply_to_values(
        spark, "string", [*valid, *invalid], parse_time
    ) == valid | dict.fromkeys(invalid)


def test_parse_time_accepts_custom_format(spark):
    parsed = apply_to_values(
        spark,
        "string",
        ["10/03/2024 02:30", "junk"],
        lambda col: parse_time(col, "dd/MM/yyyy HH:mm"),
    )
    assert parsed == {"10/03/2024 02:30": datetime(2024, 3, 10, 2, 30), "junk": None}


def test_timestamps_in_dst_gaps_and_overlaps_round_trip_through_instants(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    round_tripped = apply_to_values(
        spark, "timestamp_ntz", timestamps, lambda col: to_wall_clock(to_instant(col))
    )
    assert list(round_tripped.values()) == timestamps


def test_calendar_differences_count_boundaries_not_elapsed_time(spark):
    rows = [(datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1))]
    differences = F.array(
        calendar_days_between("a", "b"), calendar_months_between("a", "b")
    )
    assert evaluate_expression(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, differences
    ) == [[1, 1]]


def test_nullify_missing_replaces_only_exact_tokens_and_nan(spark):
    df = make_dataframe(
        spark,
        "`a.b` string, number double",
        [("NA", float("nan")), ("na", 0.0), (" NA", None), ("", 1.0)],
    )
    assert collect_tuples(nullify_missing(df)) == [
        (None, None),
        ("na", 0.0),
        (" NA", None),
        (None, 1.0),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_fields_round_trip(spark, line_end):
    rng = Random(1)
    records = [
        ["".join(rng.choices('ab ,"\\\né', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['long "note",\n' * 50_000, "", "x" * 500_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    content = "\N{BYTE ORDER MARK}" + line_end + buffer.getvalue() + line_end
    fields = F.transform(split_records(F.col("content")), split_fields)
    assert evaluate_expression(spark, "content string", [(content,)], fields) == [
        records
    ]


def test_upload_numbers_are_parsed_strictly(spark):
    raw_values = ["-7", "7.50", "12,50", " 7", "+7", "1e3", ".5", "9" * 20]
    integers = apply_to_values(
        spark, "string", raw_values, lambda col: parse_as(col, INTEGER)
    )
    numbers = apply_to_values(
        spark, "string", raw_values, lambda col: parse_as(col, NUMBER)
    )
    assert integers == dict.fromkeys(raw_values) | {"-7": -7}
    assert numbers == dict.fromkeys(raw_values) | {
        "-7": -7.0,
        "7.50": 7.5,
        "9" * 20: 1e20,
    }


def test_collected_values_round_trip_as_literals(spark):
    row = (
        '"\\\N{GRINNING FACE}\0',
        -(2**63),
        0.1,
        date(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        None,
    )
    df = make_dataframe(
        spark, "a string, b bigint, c double, d date, e timestamp_ntz, f string", [row]
    )
    (collected,) = collect_nested(df)
    assert df.filter(F.struct("*") == nested_literal(collected, df.schema)).count() == 1


def test_create_literal_df_supports_empty_input(spark):
    assert collect_tuples(
        create_literal_df(spark, [("a", None)], "name string, size bigint")
    ) == [("a", None)]
    assert create_literal_df(spark, [], "name string, size bigint").dtypes == [
        ("name", "string"),
        ("size", "bigint"),
    ]
