"""Numeric parsing and safe arithmetic that return null instead of raising errors."""

import math
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    nullif,
    pmod,
    signum,
    struct,
    try_divide,
    try_sum,
    when,
)

# Spark's casts also accept 'NaN', '1d' and hexadecimal strings, so validate the format first.
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def safe_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null if the result is not finite."""
    return finite_or_null(try_divide(dividend, divisor))


def is_decimal_number(text: Column) -> Column:
    """Check whether text is a decimal number, allowing surrounding spaces, sign and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def is_long_integer(text: Column) -> Column:
    """Check whether text is a 64-bit integer with no decimal point or exponent."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def decimal_number(text: Column) -> Column:
    """Parse text as a finite double, returning null on failure."""
    return when(is_decimal_number(text), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse an integral value ('2020' or '2020.0', not '2020.5') as a bigint, or return null."""
    decimal_value = text.try_cast("decimal(38,19)")
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_decimal_number(text) & (decimal_value == floor(decimal_value)),
        decimal_value.try_cast("bigint"),
    )


def rounded_int(text: Column) -> Column:
    """Parse text as a 32-bit int, rounding half away from zero; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).when(
        is_decimal_number(text), text.try_cast("decimal(38,0)").try_cast("int")
    )


def mean_half_even(total: Column, count: Column, scale: int = 2) -> Column:
    """Divide a decimal total by a count and round half to even, returning a double.

    Returns null if the count is 0. Decimal division already rounds, which can turn a near tie
    into a tie, so the exact remainder of an integer division determines the rounding direction.
    """
    unit = Decimal(1).scaleb(-scale)
    # A higher-precision count would make Spark reduce the scale of the total.
    count = nullif(count, lit(0)).cast("decimal(15,0)")
    divisor = count * unit
    half_divisor = count * (unit / 2)
    quotient = call_function("div", F.abs(total), divisor)
    remainder = F.abs(total) % divisor
    round_up = (remainder > half_divisor) | (
        (remainder == half_divisor) & (quotient % 2 == 1)
    )
    return (
        signum(total).cast("bigint") * (quotient + round_up.cast("bigint")) / 10**scale
    )


def exact_sums(cast_value: Callable[[str], Column]) -> Column:
    """Aggregate sums for ``exact_mean``, given a function that casts the value to a decimal type.

    Integer and fractional parts (to 18 decimal places) are summed separately, so the result is
    independent of row order and small values don't lose precision when added to large ones.
    """
    decimal_values = [cast_value(f"decimal(38,{scale})") for scale in (18, 6)]
    integer_part = coalesce(*map(floor, decimal_values))
    return struct(
        F.count(integer_part).alias("count"),
        try_sum(integer_part).alias("whole"),
        F.sum(coalesce(*[pmod(value, lit(1)) for value in decimal_values])).alias(
            "fraction"
        ),
        # If this doesn't overflow, no partial sum can, regardless of row order.
        try_sum(F.abs(integer_part)).alias("magnitude"),
    )


def exact_mean(sums: Column, count: Column) -> Column:
    """Return the mean of ``count`` values as a double, rounded half to even to two decimal places.

    Returns null if there are no values, or if their magnitudes reach 1e32 singly or 1e38 in total.
    """
    divisor = nullif(count, lit(0)).cast("decimal(15,0)")
    remainder = pmod(sums["whole"], divisor)
    quotient = ((sums["whole"] - remainder) / divisor).cast("decimal(33,0)")
    fraction = mean_half_even(remainder + sums["fraction"], count).cast("decimal(3,2)")
    is_complete = (sums["count"] == count) & sums["magnitude"].isNotNull()
    return when(is_complete, (quotient + fraction).cast("double"))
