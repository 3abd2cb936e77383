"""Reading quantities and prices typed as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ASCII decimal numeral: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent. Full-width digits and decimal commas do not match.
NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_LONG = 9223372036854775807


def numeral(text: Column) -> Column:
    """A trimmed ASCII numeral as a struct, NULL for other text.

    ``positive`` is false for 0 and below. ``places`` are the decimal places the value needs, below 1
    for whole numbers, and tell what rounding would hide. ``value`` is exact, or NULL beyond 20
    digits before the point or 18 after it. One pattern is matched; the parts are cut out by position.
    """
    s = F.lower(F.trim(text))
    mantissa = F.ltrim(F.substring_index(s, "e", 1), F.lit("+-"))
    exponent = F.when(F.contains(s, F.lit("e")), F.substring_index(s, "e", -1).try_cast("bigint")).otherwise(F.lit(0))
    fraction = F.when(F.contains(mantissa, F.lit(".")), F.char_length(F.substring_index(mantissa, ".", -1))).otherwise(F.lit(0))
    digits = F.ltrim(F.replace(mantissa, F.lit("."), F.lit("")), F.lit("0"))
    zeros = F.char_length(digits) - F.char_length(F.rtrim(digits, F.lit("0")))
    places = F.when(digits == "", F.lit(0)).otherwise(fraction - zeros - exponent)
    return F.when(
        s.rlike(NUMERAL),
        F.struct(
            ((digits != "") & ~F.startswith(s, F.lit("-"))).alias("positive"),
            places.cast("bigint").alias("places"),
            F.when(places <= 18, s.try_cast("decimal(38,18)")).alias("value"),
        ),
    )


def is_blank(text: Column) -> Column:
    """NULL or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def whole_of(number: Column) -> Column:
    """A ``numeral`` as bigint when it is a whole number that fits, else NULL."""
    value = number["value"]
    return F.when((number["places"] <= 0) & (F.abs(value) <= F.lit(_MAX_LONG)), value.cast("bigint"))


def cents_of(number: Column) -> Column:
    """A ``numeral`` as decimal(15,2) when it is a whole number of cents that fits, else NULL."""
    return F.when(number["places"] <= 2, number["value"].try_cast("decimal(15,2)"))
