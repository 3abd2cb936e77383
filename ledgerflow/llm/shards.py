"""Deal documents into shards of equal row counts that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _number(rows: DataFrame, group: list[str], key: Column, order: list[str], buckets: int, name: str) -> DataFrame:
    """Number rows from 0 within ``group`` by ``key`` (0 <= key < 1), then by ``order``.

    No task sees a whole group: rows are numbered within narrow ranges of the key, and the counts of
    the ranges before (one row per group and range) give each range its start.
    """
    rows = rows.withColumn("_range", F.floor(key * buckets).cast("int")).withColumn("_key", key)
    within = Window.partitionBy(*group, "_range").orderBy("_key", *order)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(*group, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = rows.withColumn("_at", F.row_number().over(within) - 1)
    return numbered.join(starts, [*group, "_range"]).withColumn(name, F.col("_start") + F.col("_at")).drop(
        "_range", "_key", "_at", "_start"
    )


def interleave_shards(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """One row per document with its ``shard`` (from 0) and gapless ``slot`` in it.

    Rows of each source are shuffled by a seeded hash and get their fractional rank, (rank + 1/2) /
    rows of the source. All rows are sorted by that fraction and cut into ``shards`` runs whose lengths
    differ by one at most, so each run holds every source in proportion. Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text, NULL none, plus 8), ``text_crc32``, ``shard`` and ``slot``. A NULL
    source is a source of its own; repeated rows are dealt one by one.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    # The hash's upper 52 bits as a fraction below 1, exact in a double.
    fraction = F.shiftrightunsigned("draw", 12) / F.lit(float(2**52))
    ranked = _number(rows, ["origin"], fraction, ["draw", "doc_id"], buckets, "rank")
    sizes = rows.groupBy("origin").agg(F.count(F.lit(1)).alias("of_source"))
    placed = ranked.join(sizes, "origin").withColumn("place", (F.col("rank") + 0.5) / F.col("of_source"))
    dealt = _number(placed.withColumn("all", F.lit(0)), ["all"], F.col("place"), ["draw", "doc_id"], buckets, "position")

    # Run s starts at ceil(s * total / shards): integer arithmetic, exact at any size.
    total = rows.count()
    shard = F.expr(f"position * {shards} div {max(total, 1)}").cast("int")
    first = F.expr(f"(shard * bigint({total}) + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - first).alias("slot")
    )
