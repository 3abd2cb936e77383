"""Card number normalisation for counting distinct cards."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalized_card(card: Column) -> Column:
    """Drop all white space and read the mask characters 'X' and '•' as '*'."""
    return F.translate(F.regexp_replace(card, r"\s+", ""), "X•", "**")
