"""Quality rules for documents whose thresholds follow each language and source.

A few fixed rules reject text of no use anywhere. The rest are limits on shares (symbols, capitals,
repeated lines) taken from the corpus itself: quantile sketches are built per language and source,
merged per language, and every document is judged by the limits of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.text import let, split_words, window_hashes
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder

# Share of a document's characters or lines -> how far above its group's upper quartile a document
# may lie even where the group shows no spread at all.
MEASURES = {"symbol_share": 0.05, "capital_share": 0.15, "dup_line_share": 0.3}
SPREADS = 4.0
GROUP_DOCS = 100


def _covered(positions: Column, width: int) -> Column:
    """Number of words under the runs of ``width`` words that start at the sorted ``positions``."""
    steps = F.transform(positions, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(positions, i + 1) - at, F.lit(width))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Words inside runs of ``width`` words that occur at least twice, first occurrences included."""

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def repeated(runs: Column) -> Column:
            same = F.filter(runs, lambda run, i: (run["hash"] == F.get(runs, i - 1)["hash"]) | (run["hash"] == F.get(runs, i + 1)["hash"]))
            return F.sort_array(F.transform(same, lambda run: run["at"]))

        found = let(let(ordered, repeated), lambda at: _covered(at, width))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(found)

    return let(window_hashes(words, width), count)


def measure(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``source`` (a struct) with its counts and shares.

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that repeat an earlier line), ``n_repeat_words`` (see ``repeated_window_words``) and the columns
    of ``MEASURES``. NULL and blank text count zero everywhere.
    """
    text = F.coalesce(F.col("source.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    rows = docs.select(F.struct("*").alias("source")).select("source", split_words(text).alias("words"))
    counted = rows.select(
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("distinct"))).alias("lines"),
        let(F.col("words"), lambda words: repeated_window_words(words)).cast("bigint").alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
    )
    duplicates = (F.col("lines.all") - F.col("lines.distinct")).cast("bigint")
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return counted.select(
        "source", "n_words", "word_chars", "n_symbols", duplicates.alias("n_dup_lines"), "n_repeat_words",
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("capitals") / chars).alias("capital_share"),
        (duplicates / F.greatest(F.col("lines.all"), F.lit(1))).alias("dup_line_share"),
    )


def store_measures(docs: DataFrame) -> DataFrame:
    """``measure(docs)`` without the texts, stored once: thresholds and verdicts both read it."""
    measured = measure(docs).withColumn("source", F.struct("source.doc_id", "source.lang", "source.source"))
    return write_and_read(measured, f"{run_folder(docs.sparkSession, 'quality')}/measures")


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every measure per ``lang`` and ``origin`` (the documents' source).

    A limit is the upper quartile plus ``SPREADS`` times the distance between the quartiles, and at
    least the measure's slack above the upper quartile. Groups under ``GROUP_DOCS`` documents use
    the merged sketch of their language. NULL is a group of its own.
    """
    group = [F.col("source.lang").alias("lang"), F.col("source.source").alias("origin")]
    sketches = measured.groupBy(*group).agg(
        F.count(F.lit(1)).alias("docs"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]
    )
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in MEASURES])
    both = sketches.join(merged.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(name: str, slack: float) -> Column:
        sketch = F.when(F.col("docs") >= GROUP_DOCS, F.col(name)).otherwise(F.col(f"lang_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(SPREADS * (high - low), F.lit(slack))).alias(f"{name}_limit")

    return both.select("lang", "origin", *[limit(name, slack) for name, slack in MEASURES.items()])


def judge(measured: DataFrame, limits: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """``measured`` with ``base_failed`` (the fixed rules) and ``kept`` (those and the group's limits)."""
    too_high = [F.col(name) > F.col(f"{name}_limit") for name in MEASURES]
    outlier = too_high[0] | too_high[1] | too_high[2]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    same_group = F.col("source.lang").eqNullSafe(F.col("lang")) & F.col("source.source").eqNullSafe(F.col("origin"))
    joined = measured.join(limits, same_group, "left").withColumn("base_failed", failed)
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outlier, F.lit(False))).select(
        *measured.columns, "base_failed", "kept"
    )
