"""Exact money arithmetic.

A distributed sum of doubles depends on how rows are partitioned, which can change a total by a cent and
shift a quartile boundary. Amounts are therefore represented as whole cents in 38-digit decimals and
converted to doubles only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.missing import is_finite

CENTS = "decimal(38,0)"
# Amounts below this limit, in cents, leave four digits of headroom for sums.
AMOUNT_LIMIT = 1e32
# Below this amount, distinct cent values always map to distinct doubles.
_DOUBLE_PRECISION_LIMIT = 1e12


def to_cents(amount: Column) -> Column:
    """Convert to cents, rounding half away from zero. Null, NaN and infinity yield null; oversized amounts raise."""
    rounded_cents = F.rint(amount * 100)
    is_whole_cents = (rounded_cents / 100 == amount) & (
        F.abs(amount) < _DOUBLE_PRECISION_LIMIT
    )
    overflow_message = F.concat(
        F.lit("This amount is too large to add up exactly: "), amount.cast("string")
    )
    # The decimal cast is exact but slow, so use it only for very large amounts and fractional cents.
    return (
        F.when(is_whole_cents, to_wide_decimal(rounded_cents.cast("long")))
        .when(
            F.abs(amount) < AMOUNT_LIMIT,
            to_wide_decimal(amount.cast("decimal(34,2)") * 100),
        )
        .when(is_finite(amount), F.raise_error(overflow_message))
    )


def to_amount(cents: Column | str) -> Column:
    """Convert cents to a currency amount."""
    return (F.col(cents) if isinstance(cents, str) else cents).cast("double") / 100


def line_cents() -> Column:
    """Return an order line's price plus freight in cents, or null if either is null, NaN or infinite."""
    return to_cents(F.col("price")) + to_cents(F.col("freight_value"))


def to_wide_decimal(integer: Column) -> Column:
    """Cast an integer to a 38-digit decimal, for multiplications that would overflow 64 bits."""
    return integer.cast(CENTS)


def divide_truncated(numerator: Column, denominator: Column) -> Column:
    """Divide two integers using exact arithmetic, truncating towards zero. A zero denominator yields null."""
    numerator = to_wide_decimal(numerator)
    denominator = to_wide_decimal(denominator)
    return to_wide_decimal(
        (numerator - F.try_mod(numerator, denominator)) / F.nullifzero(denominator)
    )


def divide_rounded(numerator: Column, denominator: Column) -> Column:
    """Divide two integers using exact arithmetic, rounding half away from zero. A zero denominator yields null."""
    numerator = to_wide_decimal(numerator)
    denominator = to_wide_decimal(denominator)
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    return divide_truncated(numerator * 2 + rounding_offset, denominator * 2)


def percent(part: Column, total: Column) -> Column:
    """Return the ratio of two integers as a percentage, exact to two decimal places, or null if ``total`` is zero."""
    return to_amount(divide_rounded(to_wide_decimal(part) * 10_000, total))


def share(part: Column, total: Column) -> Column:
    """Return the unrounded ratio of two integers, or null if ``total`` is zero."""
    return F.try_divide(part.cast("double"), total.cast("double"))
