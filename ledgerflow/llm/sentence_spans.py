"""Remove passages of ``min_words`` or more words that repeat across or within documents.

A passage may begin and end anywhere, also inside a sentence. It repeats if all its runs of
``min_words`` words do, so the runs are compared by a 64-bit hash of their lower-cased words:

1. Every run is represented by one shorter run inside it, the one with the smallest hash. Neighbours
   mostly share theirs, so few are listed. Equal runs have equal representatives.
2. Only runs whose representative occurs more than once are hashed in full and compared. Words
   covered by any occurrence but the first are removed.

Of documents with equal texts only the first is compared; all words of the others are removed.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerflow.llm.prefix_tree import MIX, WordHashes
from ledgerflow.llm.rows import map_texts
from ledgerflow.llm.text import row_key
from ledgerflow.session import run_folder

WORD = re.compile(r"\S+")
FACTOR = 0x9E3779B97F4A7C15
LONGS, INTS = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
# A span is start * 2**32 + stop in code points, so that spans sort by their start.
SHORT_RUNS = T.StructType([T.StructField("hash", LONGS), T.StructField("place", INTS), T.StructField("words", T.LongType())])
RUNS = T.StructType([T.StructField("hash", LONGS), T.StructField("span", LONGS)])
REMOVED = T.StructType([T.StructField("removed", T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())
])))])


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, given the words' hashes."""
    runs = len(words) - width + 1
    total = sum(words[k : k + runs] * np.uint64(pow(FACTOR, k + 1, 1 << 64)) for k in range(width))
    total = (total ^ (total >> np.uint64(33))) * MIX
    return total ^ (total >> np.uint64(29))


class Runs:
    """Hashes the runs of ``min_words`` words of texts, and the shorter runs that represent them."""

    def __init__(self, min_words: int):
        self.width, self.short = min_words, max(min_words // 3, 1)
        self.hashes = WordHashes()

    def _read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of a text's words and short runs, and for every run the place of its short run."""
        words = (text or "").lower().split()
        if len(words) < self.width:
            return np.array([], np.uint64), np.array([], np.uint64), np.array([], np.int64)
        each = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        short = _run_hashes(each, self.short)
        least = np.lib.stride_tricks.sliding_window_view(short, self.width - self.short + 1).argmin(1)
        return each, short, least + np.arange(len(least))

    def short_runs(self, texts: list[str | None]) -> list[list]:
        """Hash and place of the short runs of each text, and the span of all its words (NULL if it has no full run)."""
        hashes, listed, spans = [], [], []
        for text in texts:
            _, short, places = self._read(text)
            places = np.unique(places)
            hashes.append(short[places].view(np.int64))
            listed.append(places.astype(np.int32))
            spans.append((WORD.search(text).start() << 32) + len(text) if len(places) else None)
        return [hashes, listed, spans]

    def full_runs(self, marked: list[dict]) -> list[list]:
        """Hash and span (up to the next word) of the runs represented at the marked ``places``."""
        hashes, spans = [], []
        for row in marked:
            each, _, places = self._read(row["text"])
            at = np.flatnonzero(np.isin(places, row["places"]))
            starts = [word.start() for word in WORD.finditer(row["text"])]
            starts = np.array([*starts, len(row["text"])], np.int64)
            hashes.append(_run_hashes(each, self.width)[at].view(np.int64))
            spans.append((starts[at] << 32) + starts[at + self.width])
        return [hashes, spans]


def merge_spans(rows: list[list[int]]) -> list[list]:
    """Each row's spans in order and with those that touch made one."""
    out = []
    for row in rows:
        spans = np.sort(np.array(row, np.int64))
        starts, stops = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
        new = np.flatnonzero(starts[1:] > stops[:-1]) + 1
        firsts, lasts = starts[[0, *new]].tolist(), stops[[*(new - 1), -1]].tolist()
        out.append([{"start": start, "stop": stop} for start, stop in zip(firsts, lasts, strict=True)])
    return [out]


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the sorted ``spans`` (start, stop)."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("upto"))

    def add(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["upto"] + 1, span["start"] - acc["upto"])
        return F.struct(F.concat(acc["kept"], gap).alias("kept"), span["stop"].alias("upto"))

    return F.aggregate(spans, start, add, lambda acc: F.concat(acc["kept"], F.substring(text, acc["upto"] + 1, F.char_length(text))))


# Frees the shuffle files of a query when it ends, not when the driver happens to collect its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Store a step and read it again. What it shuffled is not needed any more and goes at once."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        # Spans differ in few bits, which this codec makes use of.
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)


def _same_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the rows' keys, whose id may be NULL."""
    right = right.withColumnsRenamed({"id": "_id", "text_hash": "_text_hash"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return left.join(right, same, how).drop("_id", "_text_hash")


def drop_repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Each row of ``docs`` as ``source`` (a struct) with its ``text`` without repeated passages.

    ``removed`` lists the passages taken out (start, stop in the old text). The first occurrence,
    by document id, stays; rows with equal id and text count as one. NULL text stays NULL, and texts
    under ``min_words`` words stay as they are.
    """
    key = ["id", "text_hash"]
    rows = docs.select(row_key("doc_id").alias("row"), "text").select("row.*", "text")
    folder = run_folder(docs.sparkSession, "sentence-spans")

    # Rows with equal texts, known by two hashes; the smallest id is first.
    texts = rows.where("text IS NOT NULL").select(*key, F.xxhash64(F.lit(1), "text").alias("check")).distinct()
    first = texts.groupBy("text_hash", "check").agg(F.min(F.struct("id")).alias("first"), F.count("text_hash").alias("rows")).where("rows > 1")
    copies = texts.join(first, ["text_hash", "check"]).where(F.struct("id") != F.col("first")).select(*key)
    copies = _stored(copies, f"{folder}/copies")

    listed = _stored(map_texts(rows, "text", SHORT_RUNS, lambda: Runs(min_words).short_runs), f"{folder}/short")
    short = listed.select(*key, F.inline(F.arrays_zip("hash", "place")))
    # What repeats is stored, so that the joins shuffle both sides by themselves and can split a passage that very many documents hold.
    shared = _stored(short.groupBy("hash").agg(F.count("place").alias("times")).where("times > 1").select("hash"), f"{folder}/shared")
    places = _same_rows(short.join(shared, "hash").groupBy(*key).agg(F.collect_set("place").alias("places")), copies, "left_anti")
    marked = _same_rows(rows, places, "inner").select(*key, F.struct("text", "places").alias("marked"))
    full = map_texts(marked, "marked", RUNS, lambda: Runs(min_words).full_runs)
    runs = _stored(full.select(*key, F.inline(F.arrays_zip("hash", "span"))), f"{folder}/runs")
    place = F.struct(*key, "span")
    repeated = runs.groupBy("hash").agg(F.count("span").alias("times"), F.min(place).alias("first"))
    repeated = _stored(repeated.where("times > 1").select("hash", "first"), f"{folder}/repeated")
    again = runs.join(repeated, "hash").where(place != F.col("first"))
    # Where a run overlaps its own first occurrence, the words they share stay.
    own = F.struct(*key) == F.struct("first.id", "first.text_hash")
    stop = F.col("first.span").bitwiseAND(0xFFFFFFFF)
    start = F.when(own, F.greatest(F.shiftright("span", 32), stop)).otherwise(F.shiftright("span", 32))
    spans = again.select(*key, (F.shiftleft(start, 32) + F.col("span").bitwiseAND(0xFFFFFFFF)).alias("span"))
    whole = _same_rows(listed.where("words IS NOT NULL").select(*key, F.col("words").alias("span")), copies, "left_semi")
    spans = spans.unionByName(whole).groupBy(F.struct(*key).alias("row")).agg(F.collect_set("span").alias("spans"))
    removed = map_texts(spans, "spans", REMOVED, lambda: merge_spans)
    sources = docs.select(row_key("doc_id").alias("row"), F.struct("*").alias("source"))
    text = F.col("source.text")
    return sources.join(removed, "row", "left").select(
        "source",
        F.when(F.col("removed").isNull(), text).otherwise(_without(text, F.col("removed"))).alias("text"),
        F.coalesce("removed", F.array().cast("array<struct<start:int,stop:int>>")).alias("removed"),
    )
