"""Joins that stay balanced when one key holds a large share of the rows.

A merchant or terminal may hold a third of all transactions. In a shuffle join every row of
that key lands in one task. ``salted_join`` spreads the hot keys' rows of the large side over
``salts`` tasks by a hash of a row column, and copies only the hot keys' rows of the small
side (a few lookup rows per key) once per salt. Cold keys join as usual with salt 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HOT_SHARE = 0.01


def frequent_values(df: DataFrame, column: str, share: float = HOT_SHARE) -> list:
    """Values of ``column`` that may hold at least ``share`` of the rows.

    One pass with Spark's frequent-items sketch; it never misses such a value and returns at most
    about 1/``share`` candidates, so the list reaching the driver has a fixed bound.
    """
    row = df.select(column).freqItems([column], share).first()
    return [v for v in (row[0] if row else []) if v is not None]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    hot_column: str,
    hot_values: list,
    salt_of: Column,
    salts: int,
    how: str = "inner",
) -> DataFrame:
    """``big.join(small, on, how)`` with the rows of ``hot_values`` spread over ``salts`` tasks."""
    if not hot_values or salts <= 1:
        return big.join(small, on, how)
    hot = F.col(hot_column).isin(hot_values)
    spread = big.withColumn("_salt", F.when(hot, F.pmod(salt_of, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    copied = small.withColumn("_salt", F.explode(copies))
    return spread.join(copied, [*on, "_salt"], how).drop("_salt")


def salt_count(df: DataFrame) -> int:
    """Default number of salts: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
