"""Find near copies: documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

1. Shingles are counted over the corpus. Only those that several documents share can link documents,
   so a document without enough of them is done.
2. The shared shingles of the others are put in one global order, the rarest first. Linked documents
   must share one of the first few of their sets, so documents that share none never meet.
3. Documents that meet, directly or over others, are compared in a prefix tree of their ordered sets:
   sets with a common beginning share its overlap, and a branch is left when the sets below cannot
   reach the bound.

Equal sets are one node throughout, and links are followed to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.rows import ship_package
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder

WIDTH = 5
# Similarity bound as a fraction, so that comparisons are exact.
PART, WHOLE = 75, 100
# Documents whose shingles are passed on together.
BLOCK = 4096
# Sets, and their shingles, that one prefix tree may hold; larger groups are compared block by block.
TREE, TOKENS = 2000, 4_000_000
# Sizes within one band of a large group differ by less than this factor. A little over 4/3, the most
# that linked sets differ by, so that rounding never puts two bands between them.
BAND = 1.334
# Bytes for the table that tells which sets hold which shingles.
HELD = 64_000_000
LINKS = "a long, b long, links long"
POSTINGS = "bucket int, block long, docs binary, tokens binary, header boolean"
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
MIX = np.uint64(0xFF51AFD7ED558CCD)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words (A-Z lower-cased; one run if fewer words)."""
    words = (text or "").encode().lower().split()
    if len(words) < WIDTH:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = len(each) - WIDTH + 1
    total = sum(each[k : k + runs] * factor for k, factor in enumerate(FACTORS))
    total = (total ^ (total >> np.uint64(33))) * MIX
    return np.unique(total ^ (total >> np.uint64(29)))


def least_overlap(size):
    """Shingles that a set of ``size`` must share with any set it is linked to."""
    return -(-PART * size // WHOLE)


def _postings(docs: DataFrame, bits: int) -> DataFrame:
    """Shingles of blocks of documents by the first ``bits`` of their hash, and a header per block.

    A posting is the number of the document in its block (two bytes) and the next 32 bits of the hash.
    Equal sets within a block are posted once. The header lists ids, set hashes and set sizes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block = WordHashes(), (TaskContext.get().partitionId() << 32) - 1
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part, block = batch.slice(at, BLOCK), block + 1
                sets = [shingle_set(text, hashes) for text in part.column("text").to_pylist()]
                prints = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                sizes = np.array([len(s) for s in sets], np.int64)
                first = np.unique(prints, return_index=True)[1]
                docs = np.repeat(first.astype(np.uint16), sizes[first])
                tokens = np.concatenate([sets[i] for i in first])
                order = np.argsort(tokens)
                docs, tokens = docs[order], tokens[order]
                bucket = (tokens >> np.uint64(64 - bits)).astype(np.int64)
                rest = (tokens >> np.uint64(32 - bits)).astype(np.uint32)
                cuts = np.searchsorted(bucket, np.arange((1 << bits) + 1))
                used = np.flatnonzero(np.diff(cuts))
                header = pa.BufferOutputStream()
                table = pa.table({"doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"), "set_id": prints, "size": sizes})
                with pa.ipc.new_stream(header, table.schema) as out:
                    out.write_table(table)
                rows = {
                    "bucket": pa.array([*used, block % (1 << bits)], pa.int32()),
                    "block": pa.array([block] * (len(used) + 1), pa.int64()),
                    "docs": pa.array([*(docs[cuts[b] : cuts[b + 1]].tobytes() for b in used), header.getvalue().to_pybytes()], pa.binary()),
                    "tokens": pa.array([*(rest[cuts[b] : cuts[b + 1]].tobytes() for b in used), b""], pa.binary()),
                    "header": pa.array([False] * len(used) + [True]),
                }
                yield pa.RecordBatch.from_pydict(rows)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, POSTINGS)


SHARED = "block long, bucket int, docs binary, tokens binary, counts binary, header boolean"


def _shared_only(table: pa.Table) -> pa.Table:
    """Postings of one hash range whose shingle occurs more than once, with their counts (up to 65535)."""
    header = table["header"].to_numpy()
    parts = [np.frombuffer(v, np.uint32) for v in table["tokens"].to_pylist()]
    docs = [np.frombuffer(v, np.uint16) if not h else v for v, h in zip(table["docs"].to_pylist(), header, strict=True)]
    _, place, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    each = np.minimum(counts, 65535).astype(np.uint16)[place]
    out, at = {"docs": [], "tokens": [], "counts": []}, 0
    for part, own, is_header in zip(parts, docs, header, strict=True):
        n = each[at : at + len(part)]
        at += len(part)
        keep = n > 1
        out["docs"].append(own if is_header else own[keep].tobytes())
        out["tokens"].append(part[keep].tobytes())
        out["counts"].append(n[keep].tobytes())
    binary = {name: pa.array(values, pa.binary()) for name, values in out.items()}
    return pa.table({"block": table["block"], "bucket": table["bucket"], **binary, "header": table["header"]})


SETS = "block long, doc_id long, text_hash long, set_id long, size long, tokens array<long>"


def _ordered_sets(table: pa.Table) -> pa.Table:
    """The documents of one block; ``tokens`` are their shared shingles, rarest first, where a link is possible."""
    header = table["header"].to_pylist()
    rows = list(zip(table["bucket"].to_pylist(), table["docs"].to_pylist(), table["tokens"].to_pylist(), table["counts"].to_pylist(), strict=True))
    listed = pa.ipc.open_stream(rows[header.index(True)][1]).read_all()
    rows = [row for row, is_header in zip(rows, header, strict=True) if not is_header]
    docs = np.concatenate([np.frombuffer(row[1], np.uint16) for row in rows] or [np.array([], np.uint16)])
    tokens = np.concatenate([(row[0] << 32) + np.frombuffer(row[2], np.uint32).astype(np.int64) for row in rows] or [np.array([], np.int64)])
    counts = np.concatenate([np.frombuffer(row[3], np.uint16) for row in rows] or [np.array([], np.uint16)])
    order = np.lexsort((tokens, counts, docs))
    docs, tokens = docs[order], tokens[order]
    sizes = listed["size"].to_numpy()
    cuts = np.searchsorted(docs, np.arange(len(sizes) + 1))
    found = np.diff(cuts)
    linkable = (found >= least_overlap(sizes)) & (found > 0)
    sets = [tokens[cuts[i] : cuts[i + 1]] if linkable[i] else None for i in range(len(sizes))]
    listed = listed.add_column(0, "block", pa.array([table["block"][0].as_py()] * len(sizes), pa.int64()))
    return listed.append_column("tokens", pa.array(sets, pa.list_(pa.int64())))


def _similar(stored: list[np.ndarray], stored_sizes: np.ndarray, asking: list[np.ndarray], asking_sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every one of the ``stored`` sets that is similar to some of the ``asking`` ones, with the places of those.

    The stored sets, sorted, are the leaves of a prefix tree from left to right. One walk carries the
    overlaps of all asking sets with the path so far. At each branch those go that cannot reach
    the bound with any set below, and a branch that none is left for is skipped whole.
    """
    lengths = np.array([len(one) for one in stored])
    common = np.zeros(len(stored), np.int64)
    for i, (left, right) in enumerate(pairwise(stored), 1):
        n = min(len(left), len(right))
        differ = np.flatnonzero(left[:n] != right[:n])
        common[i] = differ[0] if len(differ) else n
    # Which asking set holds which token; a last row stands for tokens that none holds.
    asked = np.array([len(one) for one in asking])
    pool, place = np.unique(np.concatenate(asking), return_inverse=True)
    held = np.zeros((len(pool) + 1, len(asking)), np.uint8)
    held[place, np.repeat(np.arange(len(asking)), asked)] = 1
    flat, begins = np.concatenate(stored), np.cumsum(lengths) - lengths
    found = np.minimum(np.searchsorted(pool, flat), len(pool) - 1)
    steps = np.where(pool[found] == flat, found, len(pool))

    branches = [(0, len(stored), 0, np.arange(len(asking)), np.zeros(len(asking), np.int64))]
    while branches:
        first, stop, depth, active, overlap = branches.pop()
        upto = lengths[first] if stop - first == 1 else common[first + 1 : stop].min()
        path = steps[begins[first] + depth : begins[first] + upto]
        path = path[path < len(pool)]
        rows = held[path] if len(active) == len(asking) else held[np.ix_(path, active)]
        overlap = overlap + rows.sum(0, dtype=np.int64)
        most = overlap + np.minimum(lengths[first:stop].max() - upto, asked[active] - overlap)
        both = asking_sizes[active] + stored_sizes[first:stop].min()
        able = (PART + WHOLE) * most >= PART * both
        active, overlap = active[able], overlap[able]
        if not len(active):
            continue
        if stop - first == 1:
            yield first, active
            continue
        cuts = first + 1 + np.flatnonzero(common[first + 1 : stop] == upto)
        branches += [(a, b, upto, active, overlap) for a, b in pairwise([first, *cuts.tolist(), stop])]


def _batches_of(tokens: list[np.ndarray]) -> Iterator[slice]:
    """Runs of sets whose table of held tokens stays under ``HELD`` bytes (one set at least)."""
    first, total = 0, 0
    for i, one in enumerate(tokens):
        total += len(one)
        if i > first and total * (i + 1 - first) > HELD:
            yield slice(first, i)
            first, total = i, len(one)
    yield slice(first, len(tokens))


def _compare(sets: dict[str, list]) -> pa.RecordBatch:
    """Links between the sets of one part: rows of ``LINKS``.

    Sets marked ``asks`` meet those marked ``stored``; either all are both, or none is.
    """
    ids, sizes, copies = (np.array(sets[name], np.int64) for name in ("set_id", "size", "copies"))
    asks, tokens = np.array(sets["asks"]), sets["tokens"]
    asking = np.flatnonzero(asks)
    stored = np.array(sorted(np.flatnonzero(sets["stored"]), key=lambda i: tokens[i].astype(">i8").tobytes()), np.int64)
    links, group, pairs = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    if len(asking) and len(stored):
        paths = [tokens[i] for i in stored]
        for some in _batches_of([tokens[i] for i in asking]):
            now = asking[some]
            for leaf, places in _similar(paths, sizes[stored], [tokens[i] for i in now], sizes[now]):
                one, others = stored[leaf], now[places]
                others = others[others != one]
                links[others] += copies[one]
                if not asks[one]:
                    links[one] += copies[others].sum()
                # One link per group that this set joins is enough to connect them.
                joined, at = np.unique(group[others], return_index=True)
                new = joined != group[one]
                if new.any():
                    pairs += [(ids[one], ids[i]) for i in others[at[new]]]
                    group[np.isin(group, joined[new])] = group[one]
    counted = np.flatnonzero(links)
    return pa.RecordBatch.from_pydict({
        "a": pa.array([*ids[counted], *(a for a, _ in pairs)], pa.int64()),
        "b": pa.array([*[None] * len(counted), *(b for _, b in pairs)], pa.int64()),
        "links": pa.array([*links[counted], *[0] * len(pairs)], pa.int64()),
    })


def _compare_parts(members: DataFrame) -> DataFrame:
    """``_compare`` for every ``part`` of ``members``; a task holds one part at a time."""
    names = ("set_id", "size", "copies", "asks", "stored", "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sets = None, {name: [] for name in names}
        for batch in batches:
            keys, *columns = (batch.column(name).to_pylist() for name in ("part", *names[:-1]))
            tokens = batch.column("tokens")
            for i, key in enumerate(keys):
                if key != part:
                    yield _compare(sets)
                    part, sets = key, {name: [] for name in names}
                for name, column in zip(names, columns, strict=False):
                    sets[name].append(column[i])
                sets["tokens"].append(tokens[i].values.to_numpy().copy())
        yield _compare(sets)

    return members.repartition("part").sortWithinPartitions("part").mapInArrow(run, LINKS)


def _parts_of_large_groups(members: DataFrame) -> DataFrame:
    """``members`` of groups too large for one task, once for every part they are compared in.

    Similar sets differ in size by a third at most. So a group is cut into bands of sizes, a band into
    blocks by hash, and a block meets the blocks of its own band and of the next ones. Every two sets of
    these meet in exactly one part, which holds two blocks at most.
    """
    band = F.floor(F.log("size") / F.log(F.lit(BAND))).cast("int")
    banded = members.withColumn("band", band)
    blocks = F.greatest(F.ceil(F.count("size") / TREE), F.ceil(F.sum("size") / TOKENS)).cast("int")
    counted = banded.groupBy("group", "band").agg(blocks.alias("blocks"))
    layout = counted.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("layout"))
    own = F.pmod(F.xxhash64("set_id"), F.element_at("layout", F.col("band"))).cast("int")
    placed = banded.join(layout, "group").withColumn("own", own)

    def meets(step: int) -> Column:
        number = F.coalesce(F.element_at("layout", F.col("band") + step), F.lit(0))

        def part(_: Column, other: Column) -> Column:
            if step:
                low, high = (F.col("own"), other) if step > 0 else (other, F.col("own"))
                asks, stored = F.lit(step < 0), F.lit(step > 0)
            else:
                low, high = F.least("own", other), F.greatest("own", other)
                asks, stored = F.col("own") >= other, F.col("own") <= other
            lower = F.col("band") + min(step, 0)
            place = F.struct("group", lower.alias("band"), F.lit(abs(step)).alias("step"), low.alias("i"), high.alias("j"))
            return F.struct(place.alias("part"), asks.alias("asks"), stored.alias("stored"))

        return F.transform(F.array_repeat(F.lit(0), number), part)

    every = placed.select("set_id", "copies", "block", F.explode(F.concat(meets(-1), meets(0), meets(1))).alias("meeting"))
    return every.select("set_id", "copies", "block", "meeting.*")


def similar_sets(listed: DataFrame, folder: str) -> DataFrame:
    """Links between the similar sets of ``listed`` (see ``SETS``; a set may come once per block and document).

    Rows with ``b`` are links (``a``, ``b``) that connect all similar sets, directly or over others. Rows
    without it give the number of documents whose sets are similar and not equal to ``a``; its
    sum over all rows of ``a`` counts.
    """
    sets = listed.where("tokens IS NOT NULL").select("block", "set_id", "size", "tokens")
    least = F.ceil(F.col("size") * PART / WHOLE)
    first = F.slice("tokens", F.lit(1), (F.size("tokens") - least + 1).cast("int"))
    prefix = sets.select("set_id", F.explode(first).alias("token"))
    meeting = prefix.groupBy("token").agg(F.min("set_id").alias("least"), F.count("set_id").alias("sets")).where("sets > 1")
    groups = connected_components(prefix.join(meeting, "token").select(F.col("set_id").alias("a"), F.col("least").alias("b")).distinct())

    has_tokens = F.when(F.col("tokens").isNotNull(), F.col("block"))
    each = listed.groupBy("set_id").agg(F.min(has_tokens).alias("block"), F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"))
    members = groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")).join(each, "set_id")
    members = write_and_read(members, f"{folder}/members")
    totals = members.groupBy("group").agg(((F.count("size") <= TREE) & (F.sum("size") <= TOKENS)).alias("fits"))
    sized = members.join(totals, "group")
    whole = F.struct("group", *[F.lit(0).alias(name) for name in ("band", "step", "i", "j")]).alias("part")
    small = sized.where("fits").select("set_id", "copies", "block", whole, F.lit(True).alias("asks"), F.lit(True).alias("stored"))
    parts = small.unionByName(_parts_of_large_groups(sized.where("NOT fits").drop("fits")))
    return _compare_parts(parts.join(sets, ["set_id", "block"]).drop("block"))


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``set_id``, ``size``, ``links`` and the ``group`` (a set's id) of every row of ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-copies")
    # Four hash ranges per shuffle partition, so that a range fits in a task several times over.
    bits = max(1, (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    shared = _postings(docs, bits).groupBy("bucket").applyInArrow(_shared_only, SHARED)
    listed = write_and_read(shared.groupBy("block").applyInArrow(_ordered_sets, SETS), f"{folder}/sets")
    links = write_and_read(similar_sets(listed, folder), f"{folder}/links")
    joined = connected_components(links.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "set_id")
    others = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("others"))
    copies = listed.groupBy("set_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    known = joined.join(others, "set_id", "left").join(copies, "set_id", "full")
    known = write_and_read(known, f"{folder}/known")
    rows = listed.drop("tokens").join(known, "set_id", "left")
    count = F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    links_of_row = F.when(F.col("size") > 0, count).otherwise(0).alias("links")
    return rows.select("doc_id", "text_hash", "set_id", "size", links_of_row, F.coalesce("component", "set_id").alias("group"))


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``docs`` (``doc_id`` long, ``text``).

    ``component_id`` is the smallest id among the documents reached by links, and ``n_links`` the number
    of other rows that a row is linked with directly, its copies included. Texts without words are
    linked with nothing; repeated rows are one set. ``set_id`` tells equal sets.
    """
    rows = _grouped(docs)
    least = rows.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    joined = rows.join(least, "group", "left")
    component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return joined.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("links").alias("n_links"), "set_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The ``row`` key (see ``text.row_key``) of the document with the smallest id in every group of near copies.

    Every document without words is a group of its own. A NULL id is smaller than any other.
    """
    row = F.struct(F.col("doc_id").alias("id"), "text_hash").alias("row")
    rows = _grouped(docs).select("size", "group", row)
    return rows.where("size > 0").groupBy("group").agg(F.min("row").alias("row")).select("row").unionByName(rows.where("size = 0").select("row"))
