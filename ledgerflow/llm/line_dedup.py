"""Remove lines that many documents share, keeping each in one document.

Only hashes of lines move between tasks. Each document gets a bitmap of the lines it loses, stored
as its non-zero 64-bit words, and the text is joined with that bitmap once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.text import BLANKS, ascii_lower, let, row_key
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder


def lines_of(text: Column) -> Column:
    """Lines of a text; NULL and empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_line_maps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines to drop: ``row`` (see ``row_key``) and ``dropped`` (non-zero words by ``word`` index, with ``bits``).

    A line counts by its text without surrounding blanks, lower-cased. Lines of at least
    ``min_chars`` characters found in at least ``min_docs`` documents are dropped everywhere except
    in the document with the largest id holding them, which keeps all its copies. Rows with one id
    count as one document; NULL is the smallest id. Documents that lose nothing have no row.
    """
    spark = docs.sparkSession
    # Keys first, or they would be computed anew for every line.
    keyed = docs.select(row_key("doc_id").alias("row"), lines_of(F.col("text")).alias("lines"))
    split = keyed.select("row", F.posexplode("lines").alias("at", "line"))
    keys = split.select("row", "at", ascii_lower(F.btrim("line", F.lit(BLANKS))).alias("key"))
    hashed = keys.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), F.struct("row.id").alias("doc"), "row", "at"
    )
    folder = run_folder(spark, "line-dedup")
    lines = write_and_read(hashed, f"{folder}/lines")

    # Ranges over (line, document) split a line that very many documents hold over several tasks.
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(ranges, "hash", "check", "doc").sortWithinPartitions("hash", "check", "doc", "at")
    per_doc = ranged.select("hash", "check", "doc").distinct()
    shared = per_doc.groupBy("hash", "check").agg(F.count("doc").alias("docs"), F.max("doc").alias("keeper"))
    # Stored, so that the join shuffles both sides by itself and can split a line that very many documents hold.
    shared = write_and_read(shared.where(F.col("docs") >= min_docs).drop("docs"), f"{folder}/shared")

    losing = lines.join(shared, ["hash", "check"]).where(F.col("doc") != F.col("keeper"))
    word, bit = F.floor(F.col("at") / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("at") % 64)
    words = losing.groupBy("row", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Each row of ``docs`` as ``source`` (a struct) with ``text`` (kept lines), ``n_lines``, ``n_dropped``.

    See ``repeated_line_maps`` for what is dropped. No row is lost, also when all its lines are.
    """
    maps = repeated_line_maps(docs, min_chars, min_docs)
    rows = docs.select(row_key("doc_id").alias("row"), F.struct("*").alias("source"))
    joined = rows.join(maps, "row", "left")

    def unpacked(word: Column, at: Column) -> Column:
        before = F.coalesce(F.get("dropped", at - 1)["word"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(0).cast("bigint"), word["word"] - before - 1), F.array(word["bits"]))

    def kept(lines: Column) -> Column:
        def without(words: Column) -> Column:
            return F.filter(lines, lambda _, at: F.coalesce(F.getbit(F.get(words, F.floor(at / 64).cast("int")), at % 64), F.lit(0)) == 0)

        # Unpacked once per text, so that each line finds its bit at once.
        return F.when(F.col("dropped").isNull(), lines).otherwise(let(F.flatten(F.transform("dropped", unpacked)), without))

    lines = lines_of(F.col("source.text"))
    out = joined.select("source", F.size(lines).cast("bigint").alias("n_lines"), let(lines, kept).alias("kept"))
    return out.select(
        "source",
        F.array_join("kept", "\n").alias("text"),
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
    )
