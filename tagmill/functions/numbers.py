"""Conversions between numeric strings, doubles and the warehouse decimal type."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tagmill.functions.binding import let

NUMERIC = DecimalType(38, 9)

# A cast alone would also accept "NaN", "1f" and hexadecimal literals.
_DECIMAL_TEXT = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"


def is_finite_text(text: Column) -> Column:
    """Return whether the text represents a number within the range of a double."""
    return text.rlike(_DECIMAL_TEXT) & is_finite(text.try_cast("double"))


def is_int_text(text: Column) -> Column:
    """Return whether the text represents a signed 32-bit integer, such as ``7`` or ``7.0``.

    Checks the digits directly, since casting to double would round away a tiny fractional part.
    """
    significant_digits = F.rtrim(
        F.regexp_replace(text, _DECIMAL_TEXT, "$1$2"), F.lit("0")
    )
    exponent = F.zeroifnull(F.regexp_extract(text, _DECIMAL_TEXT, 3).try_cast("double"))
    integer_places = F.length(F.regexp_extract(text, _DECIMAL_TEXT, 1)) + exponent
    is_integer = F.length(significant_digits) <= F.greatest(integer_places, F.lit(0))
    in_range = text.try_cast("double").between(-(2**31), 2**31 - 1)
    return text.rlike(r"\A\d{1,9}\z") | (
        text.rlike(_DECIMAL_TEXT) & in_range & is_integer
    )


def parse_int(text: Column) -> Column:
    """Parse text as a signed 32-bit integer, returning null if it is not one."""
    return F.when(is_int_text(text), text.try_cast("double").try_cast("int"))


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. NaN gives false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def double_to_numeric(number: Column) -> Column:
    """Convert a double's shortest decimal form to NUMERIC (scale 9, HALF_UP); null on overflow.

    A plain cast works below 2**53. From there on, Java before version 19 emits extra digits, so
    this searches for the coarsest rounding that still round-trips to the same double.
    """

    def find_shortest_decimal(exact: Column) -> Column:
        candidates = F.array(*(F.bround(exact, scale) for scale in range(-14, 1)))
        return F.get(
            F.filter(candidates, lambda rounded: rounded.cast("double") == number), 0
        )

    high_bits = F.floor(number / 2**48)
    exact = high_bits.cast("decimal(16,0)") * 2**48 + (
        number - high_bits * 2.0**48
    ).cast("bigint")
    is_large = F.abs(number).between(2.0**53, 1e29)
    return F.when(
        is_large, let(exact, find_shortest_decimal).try_cast(NUMERIC)
    ).otherwise(number.try_cast(NUMERIC))


def offset_from(value: Column, anchor: Column) -> Column:
    """Return ``value - anchor`` for two NUMERIC columns as a double, subtracting before rounding.

    Dispersion statistics of a signal with a large mean and low variance are only accurate on
    offsets. Precision is reduced by one digit because Spark drops the ninth decimal place when
    it subtracts at full precision.
    """
    narrow_type = DecimalType(NUMERIC.precision - 1, NUMERIC.scale)
    return F.coalesce(
        (value.try_cast(narrow_type) - anchor.try_cast(narrow_type)).cast("double"),
        (value - anchor).cast("double"),
    )


def mean_of(value: Column) -> Column:
    """Aggregate function: return the mean of NUMERIC values as a double.

    Equal means produce identical doubles regardless of the input values or their order, so results
    can be compared for equality. Sums too large for this fall back to floating-point arithmetic.
    """
    total = F.try_sum(value).cast("double")
    # A small sum scaled to an integer is exact as a double, which avoids decimal division.
    scale_factor = 10.0**NUMERIC.scale
    return (
        F.when(
            F.abs(total) < 1e6,
            F.rint(total * scale_factor) / (F.count(value) * scale_factor),
        )
        .when(F.min(value) == F.max(value), F.min(value).cast("double"))
        .otherwise(
            F.coalesce(_exact_mean(value).cast("double"), F.avg(value.cast("double")))
        )
    )


def fraction_of_mean(value: Column) -> Column:
    """Aggregate function: return the mean's fractional part, keeping digits a large double loses."""
    mean = mean_of(value)
    return F.coalesce(
        F.when(F.abs(mean) > 1e4, _exact_mean(value) % 1).cast("double"), mean % 1
    )


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def _exact_mean(value: Column) -> Column:
    total = F.try_sum(value).try_cast("decimal(25,9)")
    return F.try_divide(total, F.count(value).cast("decimal(13,0)"))
