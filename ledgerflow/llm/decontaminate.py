"""Find benchmark passages inside documents.

Every run of ``window`` consecutive words of an item is a set of shingles that a document must hold
in full, so one shingle is a sufficient prefix: the rarest. Documents meet items on shingle hashes
only; places found that way are checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.text import ascii_lower, let, row_key, window_hashes
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 5
# Words of a text that are worked on together; every place met carries the words of its piece.
PIECE = 256
# Distinct item shingles (16 bytes each) up to which they are sent to every task.
BROADCAST_SHINGLES = 1_000_000


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased; NULL has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct runs of ``window`` words (whole text if shorter) with the ids of the items holding them."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(words, start, window))

    found = items.select("item_id", F.explode(let(plain_words(F.col("text")), runs)).alias("run"))
    return found.where(F.size("run") > 0).distinct()


def text_pieces(words: Column, window: int) -> Column:
    """``words`` in pieces of ``PIECE`` from ``first`` on, each with the words around it, which begin at ``low``."""

    def pieces(all_words: Column) -> Column:
        def piece(first: Column) -> Column:
            low = F.greatest(first - window, F.lit(0))
            around = F.slice(all_words, low + 1, first - low + PIECE + 2 * window)
            return F.struct(first.alias("first"), low.alias("low"), around.alias("words"))

        return F.transform(F.sequence(F.lit(0), F.size(all_words), F.lit(PIECE)), piece)

    return let(words, pieces)


def item_places(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Places where documents hold a whole run of an item: ``row`` (see ``row_key``), ``start``, ``stop``, ``item_id``.

    Positions count words; ``stop`` is exclusive.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontaminate")
    runs = write_and_read(item_windows(items, window), f"{folder}/runs")
    widths = [r[0] for r in runs.select(F.least(F.size("run"), F.lit(SHINGLE))).distinct().collect()]
    # Keys first, or they would be computed anew for every piece. The outer explode spares a filter on
    # the size of the list, for which Spark would compute the list twice.
    words = docs.select(row_key("doc_id").alias("row"), text_pieces(plain_words(F.col("text")), window).alias("pieces"))
    words = words.select("row", F.explode_outer("pieces").alias("piece")).select("row", "piece.*")
    found = None
    for width in sorted(widths):
        own = runs.where(F.least(F.size("run"), F.lit(SHINGLE)) == width).select("run").distinct()
        tokens = own.select("run", F.posexplode(window_hashes(F.col("run"), width)).alias("offset", "token"))
        known = tokens.select("token").distinct()
        # One pass over the texts keeps the few places that share a shingle, with the words around.
        at = words.select("*", F.posexplode_outer(window_hashes(F.col("words"), width)).alias("place", "token"))
        at = at.withColumn("at", F.col("low") + F.col("place")).where((F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + PIECE))
        if known.count() <= BROADCAST_SHINGLES:
            matched = at.join(F.broadcast(known), "token")
        else:
            matched = at.drop("words", "low").join(known, "token").join(words, ["row", "first"])
        near = F.greatest(F.col("at") - window + width, F.lit(0))
        around = matched.select("row", "token", "at", near.alias("near"), F.slice("words", near - F.col("low") + 1, F.lit(2 * window)).alias("around"))
        shared = write_and_read(around, f"{folder}/shared-{width}")
        rarity = shared.groupBy("token").agg(F.count(F.lit(1)).alias("places"))
        ranked = tokens.join(rarity, "token")
        # A run with a shingle that no document holds cannot occur.
        rarest = ranked.groupBy("run").agg(
            F.count(F.lit(1)).alias("present"), F.min(F.struct("places", "token", "offset")).alias("first")
        ).where(F.col("present") == F.size("run") - width + 1)
        prefix = rarest.select("run", F.col("first.token").alias("token"), F.col("first.offset").alias("offset"))
        start = F.col("at") - F.col("offset")
        inside = (start >= F.col("near")) & (F.size("around") >= start - F.col("near") + F.size("run"))
        places = shared.join(prefix, "token").where(inside).where(
            F.slice("around", start - F.col("near") + 1, F.size("run")) == F.col("run")
        )
        part = places.select("row", start.alias("start"), (start + F.size("run")).alias("stop"), "run")
        found = part if found is None else found.unionByName(part)
    if found is None:
        nothing = runs.select("item_id").where(F.lit(False))
        return words.select("row", F.lit(0).alias("start"), F.lit(0).alias("stop")).join(nothing)
    return found.join(runs, "run").select("row", "start", "stop", "item_id")


def _length_of_union(spans: Column) -> Column:
    """Words covered by sorted spans (start, stop) that may overlap."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))

    def add(acc: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], acc["upto"]))
        return F.struct((acc["covered"] + fresh).alias("covered"), F.greatest(acc["upto"], span["stop"]).alias("upto"))

    return F.aggregate(spans, start, add, lambda acc: acc["covered"])


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Each row of ``docs`` as ``source`` (a struct without ``text``) with ``n_words``, ``n_hit`` (words inside item runs) and ``item_ids``.

    ``item_ids`` are distinct strings in order. Items and documents without words match nothing.
    """
    places = item_places(docs, items, window)
    hits = places.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    hits = hits.select("row", _length_of_union(F.col("spans")).alias("n_hit"), "item_ids")
    source = F.struct(*[name for name in docs.columns if name != "text"]).alias("source")
    rows = docs.select(source, row_key("doc_id").alias("row"), F.size(plain_words(F.col("text"))).alias("n_words"))
    return rows.join(hits, "row", "left").select(
        "source",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a run of an item (see ``item_places``)."""
    hit = item_places(docs, items, window).select("row").distinct()
    rows = docs.select(row_key("doc_id").alias("row"), F.struct("*").alias("source"))
    return rows.join(hit, "row", "left_anti").select("source.*")
