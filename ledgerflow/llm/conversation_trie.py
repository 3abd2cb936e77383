"""Find the beginnings that conversations share, as a tree of their turns.

1. Every conversation is cut into blocks of eight turns, each known by a digest of all turns up to its
   end. Conversations are grouped by these digests, so a long shared beginning costs one row a block.
2. Where a block is the only one that follows its predecessor, all its turns have the same members.
   Only blocks with siblings are opened: their turns are grouped one by one, with the blocks' counts.
3. A node belongs to its smallest member. Sums over subtrees follow from the nodes of one member, which
   lie in a row, and from what each member passes on to the nodes above its own; no step walks the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.llm.rows import ship_package
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder

BLOCK = 8
ROOT = bytes(16)
TURNS = "array<struct<digest:binary,chars:int>>"


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) with its ``turns``.

    A turn is kept as the ``digest`` of its role and text and the number of ``chars`` (code points) of its text.
    Turns are in the order of ``turn``, NULL first; those that share a number are ordered by role and
    text. NULL role and text are empty. Rows without ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text).withColumn("at", F.row_number().over(order))
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    each = placed.select("conv_id", F.struct("at", digest.alias("digest"), F.char_length("text").alias("chars")).alias("turn"))
    return each.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda turn: F.struct(turn["digest"].alias("digest"), turn["chars"].alias("chars"))).alias("turns")
    )


def _beginnings(conversations: DataFrame) -> DataFrame:
    """``conversations`` with each turn's digest replaced by one of all turns up to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for turns in batch.column("turns").to_pylist():
                so_far = hashlib.md5(usedforsecurity=False)
                for turn in turns:
                    so_far.update(turn["digest"])
                    turn["digest"] = so_far.digest()
                out.append(turns)
            kind = pa.list_(pa.struct([("digest", pa.binary()), ("chars", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(out, kind)], ["conv_id", "turns"])

    ship_package(conversations.sparkSession)
    return conversations.select(F.col("conv_id").cast("bigint"), F.col("turns").cast(TURNS)).mapInArrow(run, f"conv_id bigint, turns {TURNS}")


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """A row per turn of every block, with the block's counts."""

    def node(turn: Column, i: Column) -> Column:
        before = F.when(i == 0, F.col("start")).otherwise(F.get("turns", i - 1)["digest"])
        return F.struct(turn["digest"].alias("digest"), before.alias("parent"), (F.col("depth") + i + 1).alias("depth"), turn["chars"].alias("chars"))

    return blocks.select(F.inline(F.transform("turns", node)), "n_convs", "conv_id")


def _nodes(conversations: DataFrame, folder: str) -> DataFrame:
    """Every node's ``digest``, ``parent``, ``depth``, ``chars`` of its last text, ``n_convs`` and smallest ``conv_id``."""
    cut = conversations.where(F.size("turns") > 0).select(
        "conv_id", "turns", F.explode(F.sequence(F.lit(0), F.size("turns") - 1, F.lit(BLOCK))).alias("depth")
    )
    start = F.when(F.col("depth") == 0, F.lit(ROOT)).otherwise(F.get("turns", F.col("depth") - 1)["digest"])
    own = cut.select("conv_id", "depth", start.alias("start"), F.slice("turns", F.col("depth") + 1, F.lit(BLOCK)).alias("turns"))
    counted = own.groupBy("start", "depth", "turns").agg(F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    blocks = write_and_read(counted, f"{folder}/blocks")
    # Stored, so that the joins can split a start that very many blocks have.
    siblings = write_and_read(blocks.groupBy("start").agg(F.count("depth").alias("blocks")).where("blocks > 1").select("start"), f"{folder}/siblings")
    alone = _turn_nodes(blocks.join(siblings, "start", "left_anti"))
    opened = _turn_nodes(blocks.join(siblings, "start", "left_semi")).groupBy("digest", "parent", "depth", "chars").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    root = conversations.agg(F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("digest"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("chars"), "n_convs", "conv_id"
    )
    return write_and_read(alone.unionByName(opened).unionByName(root), f"{folder}/nodes")


def _ends(conversations: DataFrame) -> DataFrame:
    """``digest`` of every node where conversations end, with the SHA-256 of their ascending ids, joined by commas.

    Ids are joined in sorted runs first; a node's runs are then hashed one after the other, so that
    memory does not grow with the number of conversations that end there.
    """

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[bytes, list[int]] = {}
            for digest, conv_id in zip(batch.column("digest").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                runs.setdefault(digest, []).append(conv_id)
            out = {"digest": list(runs), "first": [ids[0] for ids in runs.values()], "ids": [",".join(map(str, ids)) for ids in runs.values()]}
            yield pa.RecordBatch.from_pydict(out, pa.schema([("digest", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("digest", pa.binary()), ("ends_sha256", pa.string())])
        at, so_far = None, None
        for batch in batches:
            done = []
            for digest, ids in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if digest == at:
                    so_far.update(b",")
                else:
                    if at is not None:
                        done.append((at, so_far.hexdigest()))
                    at, so_far = digest, hashlib.sha256()
                so_far.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"digest": [d for d, _ in done], "ends_sha256": [h for _, h in done]}, schema)
        if at is not None:
            yield pa.RecordBatch.from_pydict({"digest": [at], "ends_sha256": [so_far.hexdigest()]}, schema)

    ranges = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.when(F.size("turns") == 0, F.lit(ROOT)).otherwise(F.get("turns", F.size("turns") - 1)["digest"])
    ends = conversations.select(last.alias("digest"), "conv_id")
    ordered = ends.repartitionByRange(ranges, "digest", "conv_id").sortWithinPartitions("digest", "conv_id")
    runs = ordered.mapInArrow(join_runs, "digest binary, first bigint, ids string")
    return runs.repartition("digest").sortWithinPartitions("digest", "first").mapInArrow(hash_runs, "digest binary, ends_sha256 string")


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """A row per distinct beginning of the ``conversations`` (see ``gather_turns``; one row per ``conv_id``).

    Nodes are known by their smallest member ``conv_id`` and ``depth`` (turns; 0 is the root, which all
    share). ``n_convs`` members begin with the node, ``n_children`` nodes follow it directly, ``n_leaves``
    nodes below it (or itself) have none. ``saved_tokens`` sums (members - 1) * code points of the last
    text over the node and all below it: what storing shared turns once saves. ``ends_sha256`` tells
    which members end there. No conversations have no nodes, not even a root.
    """
    folder = run_folder(conversations.sparkSession, "conversation-trie")
    paths = write_and_read(_beginnings(conversations), f"{folder}/paths")
    nodes = _nodes(paths, folder)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("digest")).agg(F.count("depth").alias("n_children"))
    nodes = nodes.join(children, "digest", "left").fillna(0, ["n_children"])

    saved = (F.col("n_convs") - 1) * F.col("chars")
    counted = nodes.withColumn("saved", saved).withColumn("leaf", (F.col("n_children") == 0).cast("bigint"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    rows = write_and_read(counted.withColumns({"saved": F.sum("saved").over(below), "leaf": F.sum("leaf").over(below)}), f"{folder}/counted")
    # The highest node of a member passes its sums on to all nodes above, which belong to others.
    highest = rows.groupBy("conv_id").agg(F.min("depth").alias("depth"), F.max("saved").alias("saved"), F.max("leaf").alias("leaf"))
    highest = highest.where("depth > 0 AND (saved > 0 OR leaf > 0)")
    above = F.concat(F.array(F.lit(ROOT)), F.slice(F.transform("turns", lambda turn: turn["digest"]), F.lit(1), F.col("depth") - 1))
    passed = highest.join(paths, "conv_id").select(F.explode(above).alias("digest"), "saved", "leaf")
    passed = passed.groupBy("digest").agg(F.sum("saved").alias("more_saved"), F.sum("leaf").alias("more_leaves"))

    parents = rows.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = rows.join(passed, "digest", "left").join(_ends(paths), "digest", "left").join(parents, "parent", "left")
    return out.select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
