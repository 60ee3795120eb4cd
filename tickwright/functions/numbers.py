"""Exact arithmetic for prices and volumes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_BASE = 2**32
WORD_BITS = 64
# A bigint below this magnitude can be multiplied by 1000 without overflow.
SAFE_INTEGER_LIMIT = 9e15

_MAX_DOUBLE = 1.7976931348623157e308
# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding to cents is a no-op.
_CENT_PRECISION_LIMIT = float(2**46)
# Splits a double into high and low parts whose products are exact (Dekker, Numerische Mathematik 18, 1971).
_SPLITTER = float(2**27 + 1)


def trunc_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    return trunc_div(value - F.pmod(value, F.lit(divisor)), divisor)


def bitmap_word_index(value: Column) -> Column:
    """Return the index of the 64-bit bitmap word containing the bit for `value`."""
    return F.shiftright(value, WORD_BITS.bit_length() - 1)


def bitmap_bit_mask(value: Column) -> Column:
    """Return the single-bit mask for `value` within its bitmap word."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        value.bitwiseAND(WORD_BITS - 1).cast("int"),
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= _MAX_DOUBLE, value)


def to_cents(price: Column) -> Column:
    """Convert a price with two decimal places to integer cents."""
    return (price * 100).cast("bigint")


def widen_to_decimal(value: Column) -> Column:
    """Cast a bigint to decimal to avoid overflow in sums and products."""
    return value.cast("decimal(20,0)")


def split_bigint(value: Column) -> tuple[Column, Column]:
    """Split a bigint as `high * HALF_BASE + low`, so each part can be summed quickly without bigint overflow."""
    return F.shiftright(value, 32), value.bitwiseAND(HALF_BASE - 1)


def _from_thousandths(thousandths: Column, precision: int) -> Column:
    return (thousandths * F.lit(Decimal("0.001"))).cast(f"decimal({precision},2)")


def rounded_quotient(numerator: Column, denominator: Column, precision: int) -> Column:
    """Divide integers and round once to two decimal places, ties away from zero. Return null on division by zero.

    Spark's decimal division rounds to six places, so rounding its result would cause double rounding. Truncating the
    quotient to three places first does not affect the final rounding.
    """
    scaled = numerator.cast("decimal(32,0)") * 1000
    return _from_thousandths(
        F.when(denominator != 0, (scaled - scaled % denominator) / denominator),
        precision,
    )


def small_quotient(numerator: Column, denominator: Column, precision: int) -> Column:
    """Compute `rounded_quotient` in 64 bits, several times faster. Requires `abs(numerator) < SAFE_INTEGER_LIMIT`."""
    return _from_thousandths(
        F.when(denominator != 0, trunc_div(numerator * 1000, denominator)), precision
    )


def mean_price(total_cents: Column, count: Column) -> Column:
    """Return the mean of `count` prices that sum to `total_cents`, rounded once."""
    return _from_thousandths(
        trunc_div(total_cents, count) * 10 + trunc_div(total_cents % count * 10, count),
        10,
    )


def percent_change(price: Column, baseline: Column) -> Column:
    """Return the percent change from `baseline` to `price`, rounded once, or null if the baseline is zero."""
    return small_quotient(to_cents(price - baseline) * 100, to_cents(baseline), 15)


def nearest_cents(value: Column) -> Column:
    """Round a double's exact binary value to whole cents, ties to even, and return the cents as a double.

    2.675 is stored just below the midpoint and gives 267, whereas Spark's `round` uses the decimal representation and
    gives 268. Multiplying by 100 can create a false tie, which is resolved by the sign of the exact rounding error.
    """
    product = value * 100.0
    scaled = value * _SPLITTER
    high_part = scaled - (scaled - value)
    error = (high_part * 100.0 - product) + (value - high_part) * 100.0
    is_tie = F.abs(product - F.rint(product)) == 0.5
    return F.rint(F.when(is_tie, product + F.signum(error) * 0.5).otherwise(product))


def round_to_cents(value: Column) -> Column:
    """Round a double to two decimal places using its exact binary value."""
    return F.when(
        F.abs(value) < _CENT_PRECISION_LIMIT, nearest_cents(value) / 100.0
    ).otherwise(value)


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it is outside the bigint range."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))
