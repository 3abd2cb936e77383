"""A manifest of a document collection that proves which documents it holds.

Documents are the leaves of a hash tree per language; the trees' roots are the leaves of one more
tree, whose root stands for the whole collection. Every node is stored as its digest with the digests
of its up to eight children. A proof is found by descending from the root: each step reads a node by
its digest, follows one digit of the leaf's number and collects the other children. Whoever holds a
document and its proof can compute the root again, and gets another one if the document was changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerflow.plans.storage import write_and_read

FAN = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest_of(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts, joined."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document row: every field with its length in bytes, ``-`` for NULL.

    ``changed`` replaces fields by other values, for a copy of the document that may differ.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``number`` within their ``tree`` in the given order, from 0, and the tree's ``width``.

    Rows are sorted in ranges, so that no task sees a whole tree. Each range's numbers start after
    the rows of the ranges before it, of which there is one small row per range and tree.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    placed = write_and_read(ordered.withColumn("_id", F.monotonically_increasing_id()), f"{folder}/sorted")
    # The upper bits of such an id hold the partition's number.
    placed = placed.withColumn("_range", F.shiftright("_id", 33))
    parts = placed.groupBy("tree", "_range").agg(F.min("_id").alias("_first"), F.count("_id").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "_range", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(tree).alias("width"))
    numbered = placed.join(parts, ["tree", "_range"]).withColumn("number", F.col("_id") - F.col("_first") + F.col("_before"))
    return write_and_read(numbered.select(*rows.columns, "number", "width"), f"{folder}/leaves")


def _grow(leaves: DataFrame, folder: str) -> DataFrame:
    """Store the nodes above ``leaves`` (``tree``, ``number``, ``width``, ``digest``) level by level; returns the tops.

    ``width`` counts the nodes of the tree on their level. Tops have the ``height`` of their tree.
    """
    level = leaves.select("tree", "number", "width", "digest")
    widest, height = level.agg(F.max("width")).first()[0] or 0, 0
    tops = level.where("width = 1").withColumn("height", F.lit(0))
    while widest > 1:
        widest, height = -(-widest // FAN), height + 1
        children = F.transform(F.sort_array(F.collect_list(F.struct("number", "digest"))), lambda child: child["digest"])
        runs = level.where("width > 1").groupBy("tree", F.expr(f"number div {FAN}").alias("run")).agg(
            F.expr(f"(max(width) + {FAN - 1}) div {FAN}").alias("width"), children.alias("children")
        )
        nodes = runs.select("tree", F.col("run").alias("number"), "width", digest_of(F.array_join("children", "")).alias("digest"), "children")
        level = write_and_read(nodes, f"{folder}/height={height}")
        tops = tops.unionByName(level.where("width = 1").drop("children").withColumn("height", F.lit(height)))
    return tops.drop("width")


def _descend(tops: DataFrame, folder: str, wanted: DataFrame) -> DataFrame:
    """``wanted`` leaves (``tree``, ``number``) with the ``steps`` from their tree's top down to them.

    ``tops`` hold the ``steps`` that lead to them. Leaves with a common way down share it: each level
    reads only nodes that some wanted leaf lies below, and each of them once.
    """
    def starting(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).drop("height")

    height = tops.agg(F.max("height")).first()[0] or 0
    if not height:
        return wanted.join(starting(0), ["tree", "number"])
    at = starting(height)
    for height in range(height - 1, -1, -1):
        nodes = tops.sparkSession.read.parquet(f"{folder}/height={height + 1}").select("tree", "number", "digest", "children")
        opened = at.join(nodes, ["digest", "tree", "number"]).drop("digest").withColumnRenamed("number", "parent")
        below = wanted if not height else wanted.select("tree", F.expr(f"number div {FAN**height}").alias("number")).distinct()
        chosen = below.withColumn("parent", F.expr(f"number div {FAN}")).join(opened, ["tree", "parent"])
        digit = (F.col("number") % FAN).cast("int")
        others = F.filter("children", lambda _, i: i != digit)
        chosen = chosen.withColumn("digest", F.get("children", digit)).withColumn(
            "steps", F.concat("steps", F.array(F.struct(digit.alias("digit"), others.alias("others"))))
        )
        start = starting(height) if height else wanted.join(starting(0), ["tree", "number"])
        at = chosen.drop("parent", "children").unionByName(start)
    return at


class Manifest:
    """The manifest stored in ``folder`` (see ``write_manifest``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def leaves(self) -> DataFrame:
        """Every document's ``tree`` (its language in a struct), ``number`` in it, ``doc_id``, ``digest`` and ``kept`` columns."""
        return self.spark.read.parquet(f"{self.folder}/documents/leaves").drop("width")

    def prove(self, leaves: DataFrame) -> DataFrame:
        """``leaves`` (rows of ``leaves()``; read once per level) with ``subroot``, ``root`` and their proof.

        ``proof`` lists, from the leaf up, which child of its run a node is (``digit``) and the run's
        ``others`` in order. A leaf alone in its tree has no step there.
        """
        top = self.spark.read.parquet(f"{self.folder}/root").withColumn("root", F.col("digest"))
        top = top.withColumn("steps", F.expr("CAST(array() AS array<struct<digit:int,others:array<string>>>)"))
        subroots = self.spark.read.parquet(f"{self.folder}/languages/leaves").select("tree", "number", "lang", "height")
        trees = _descend(top, f"{self.folder}/languages", subroots)
        tops = trees.select(
            F.col("lang").alias("tree"), F.lit(0).cast("bigint").alias("number"), "digest", F.col("digest").alias("subroot"), "root", "steps", "height"
        )
        found = _descend(tops, f"{self.folder}/documents", leaves.withColumnRenamed("digest", "leaf"))
        return found.withColumn("proof", F.reverse("steps")).drop("steps", "digest").withColumnRenamed("leaf", "digest")


def write_manifest(docs: DataFrame, folder: str, keep: list[Column] | None = None) -> Manifest:
    """Store the manifest of ``docs`` (the columns of ``FIELDS``) in the new ``folder``.

    Leaves of a language are in the order of ``doc_id`` (NULL first; rows that repeat an id by their
    digest), languages in that of their bytes, NULL first. ``keep`` are columns to store with each leaf
    in the struct ``kept``. An empty collection has a manifest without leaves and root.
    """
    kept = F.struct(*(keep or [F.lit(True).alias("present")]))
    rows = docs.select(F.struct("lang").alias("tree"), "doc_id", leaf_digest().alias("digest"), kept.alias("kept"))
    subroots = _grow(_numbered(rows, ["doc_id", "digest"], f"{folder}/documents"), f"{folder}/documents")
    languages = subroots.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("lang"), "digest", "height")
    top = _grow(_numbered(languages, ["lang"], f"{folder}/languages"), f"{folder}/languages")
    write_and_read(top, f"{folder}/root")
    return Manifest(docs.sparkSession, folder)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def up(digest: Column, step: Column) -> Column:
        left = F.slice(step["others"], F.lit(1), step["digit"])
        right = F.slice(step["others"], step["digit"] + 1, F.lit(FAN))
        return digest_of(F.array_join(left, ""), digest, F.array_join(right, ""))

    return F.aggregate(proof, leaf, up)


def siblings_of(proof: Column) -> Column:
    """All other nodes that a proof names, from the leaf up."""
    return F.flatten(F.transform(proof, lambda step: step["others"]))
