"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node it reaches) for all nodes of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours. Both are aggregations with partial sums and a join, so a node
    with very many neighbours is no task of its own; the number of rounds grows with the logarithm
    of the graph's size. Every round is stored, so a lost executor costs one round at most.
    """
    folder = run_folder(edges.sparkSession, "components")
    now = write_and_read(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = large.where("a != b").distinct()
        least = small.groupBy("a").agg(F.min("b").alias("least"))
        linked = small.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        joined = linked.unionByName(least.withColumnRenamed("least", "b")).where("a != b").distinct()
        turn += 1
        now = write_and_read(joined, f"{folder}/{turn}")
        # Unchanged edges have equal counts and sums of hashes.
        found = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            least = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return least.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
