"""Column expressions over text shared by the operators of this package.

Words are maximal runs of characters other than the six ASCII white-space characters. Lower-casing
touches A-Z only, so that it never changes a text's length or depends on a language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when a lambda uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column) -> Column:
    """The words of ``text``; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), BLANK_RUN), "")


def window_hashes(words: Column, width: int) -> Column:
    """64-bit hashes of all runs of ``width`` words; empty when there are fewer words.

    ``words`` must be a column or a lambda variable, not an expression: it is read per window.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(F.size(words) >= width, hashes).otherwise(F.array().cast("array<bigint>"))


def row_key(id_column: str, text_column: str = "text") -> Column:
    """Key of a document row: its id with a hash of its text.

    Rows that repeat an id with other text stay apart; a NULL id equals itself inside a struct.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
