"""Exact decimal money arithmetic.

Amounts are decimal(21,6) and rates decimal(9,6) in percent. Percentages are applied by
multiplying with the decimal literal 0.01 (never dividing by 100), so every intermediate stays an
exact decimal and only the final result is rounded, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

MONEY = "decimal(21,6)"
RATE = "decimal(9,6)"
CENTS = "decimal(21,2)"
WIDE_MONEY = "decimal(38,6)"
WIDE_CENTS = "decimal(38,2)"



def one_percent() -> Column:
    """The exact decimal literal 0.01."""
    return F.lit(Decimal("0.01"))


def fee(amount: Column, rate: Column) -> Column:
    """``amount * rate / 100`` rounded half away from zero to 6 places."""
    return F.round(amount * rate * one_percent(), 6).cast(MONEY)


def net_of_fee(amount: Column, rate: Column) -> Column:
    """``amount - amount * rate / 100`` rounded half away from zero to 6 places."""
    return F.round(amount - amount * rate * one_percent(), 6).cast(MONEY)


def trunc_cents(x: Column) -> Column:
    """Cut to cents toward zero: -1.239 -> -1.23, 5.559 -> 5.55 (remainder keeps the sign)."""
    return x - x % one_percent()


def round_cents(x: Column) -> Column:
    """Round to cents, half away from zero."""
    return F.round(x, 2)
