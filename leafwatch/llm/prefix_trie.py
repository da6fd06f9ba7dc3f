"""A trie of conversations: which of them begin with the same turns, and how much that saves.

Every beginning of a conversation is named by a digest that all conversations starting with the
same turns share.  A count-min sketch of the digests tells, before anything is grouped, which of
them occur once only: its estimates are never too low, so an estimate of one is a proof.  Their
nodes are written where they are.  Only beginnings that may be shared are shuffled and grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from leafwatch.llm.tables import stored

#: Turns of one conversation that one task puts in order.
BLOCK = 4096
#: Least and most counters in each of the sketch's two rows; the most take 16 MB when sent to the tasks.
FEWEST_CELLS, MOST_CELLS = 1 << 16, 1 << 26
SEGMENT = 1 << 16
NODE = ["depth", "a", "b"]


def accumulated(rows: DataFrame, order: list[Column], block: Column, values: dict[str, Column],
                total: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with totals of ``values`` over each conversation's rows up to and including each.

    ``block`` must rise with ``order``.  Each block of a conversation is summed up first, so a
    very long one is spread over as many tasks as it has blocks.  ``last`` marks the last rows.
    """
    rows = rows.select("*", block.alias("block"), *[v.alias(f"own_{k}") for k, v in values.items()])
    earlier = Window.partitionBy("conv_id").orderBy("block")
    blocks = (rows.groupBy("conv_id", "block").agg(*[total(F.col(f"own_{k}")).alias(k) for k in values])
              .select("conv_id", "block", F.lead("block").over(earlier).isNotNull().alias("goes_on"),
                      *[total(F.col(k)).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias(f"before_{k}")
                        for k in values])
              .where(" or ".join(["goes_on", *[f"before_{k} is not null" for k in values]])))
    within = Window.partitionBy("conv_id", "block").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(blocks, ["conv_id", "block"], "left")
    sums = [add(total(F.col(f"own_{k}")).over(upto), F.coalesce(f"before_{k}", F.lit(0))).alias(k) for k in values]
    last = F.lead("block").over(within).isNull() & ~F.coalesce("goes_on", F.lit(False))
    names = [c for c in rows.columns if c != "block" and c not in {f"own_{k}" for k in values}]
    return joined.select(*names, *sums, last.alias("last"))


def turn_digests(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), two digests and size (bytes of the text) of every turn.

    Turns are ordered by ``turn``, null first; those with equal numbers by a hash of role and
    text, so that repeated rows are turns of their own.  Null roles and texts count as empty.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"))
    block = F.coalesce(F.shiftright("turn", 12), F.lit(-(1 << 62)))
    numbered = accumulated(turns, [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], block,
                           {"place": F.lit(1).cast("long")}, F.sum, lambda x, y: x + y)
    return numbered.select("conv_id", "place", "a", "b", "size")


def with_openings(turns: DataFrame, source: Column, length: Column) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first ``length`` turns are those of the conversation ``source``.

    ``turns`` is the result of ``turn_digests``; ``source`` and ``length`` are made from
    ``conv_id``.  A source with fewer turns gives all it has, one that doesn't exist none.
    Returns the new turns, and all conversations, as some may have no turns left.
    """
    known = turns.select("conv_id").distinct().select("conv_id", source.alias("source"), length.alias("length"))
    openings = turns.select(F.col("conv_id").alias("source"), "place", "a", "b", "size")
    opened = (known.join(openings, "source").where("place <= length")
              .select("conv_id", "place", "a", "b", "size"))
    own = turns.withColumn("length", length).where("place > length")
    # Where the source is too short, the conversation's own turns move up.
    given = opened.groupBy("conv_id").agg(F.count("*").alias("given"))
    short = (known.join(given, "conv_id", "left").withColumn("gap", F.col("length") - F.coalesce("given", F.lit(0)))
             .where("gap > 0").select("conv_id", "gap"))
    own = own.join(short, "conv_id", "left").withColumn("place", F.col("place") - F.coalesce("gap", F.lit(0)))
    return opened.unionByName(own.select(*opened.columns)), known.select("conv_id")


def sketch(digests: DataFrame, cells: int) -> np.ndarray:
    """For each cell of two rows of ``cells`` counters whether it counts several digests, as bits.

    Tasks count their own digests and send the parts of their counters that aren't all zero.
    """
    schema = "line int, segment int, once binary, twice binary"

    def packed(found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for (line, segment), bits in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([line], pa.int32()), pa.array([segment], pa.int32()), *[pa.array([b.tobytes()]) for b in bits]],
                ["line", "segment", "once", "twice"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for line, name in enumerate("ab"):
                cell, number = np.unique(batch[name].to_numpy() & (cells - 1), return_counts=True)
                counts[line, cell] = np.minimum(counts[line, cell] + number, 2)
        for line, segment in zip(*np.nonzero(counts.reshape(2, -1, SEGMENT).any(axis=2))):
            part = counts[line, segment * SEGMENT:(segment + 1) * SEGMENT]
            yield from packed({(int(line), int(segment)): (np.packbits(part > 0), np.packbits(part > 1))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                key, once, twice = (row["line"], row["segment"]), *(np.frombuffer(row[c], np.uint8) for c in ("once", "twice"))
                if key in found:
                    before = found[key]
                    once, twice = before[0] | once, before[1] | twice | (before[0] & once)
                found[key] = once, twice
        yield from packed(found)

    several = np.zeros((2, cells // SEGMENT, SEGMENT // 8), np.uint8)
    for row in digests.select("a", "b").mapInArrow(count, schema).repartition("line", "segment").mapInArrow(merge, schema).collect():
        several[row.line, row.segment] = np.frombuffer(row.twice, np.uint8)
    return several.reshape(2, -1)


def screened(paths: DataFrame, several: np.ndarray) -> DataFrame:
    """``paths`` with ``shared`` and ``parent_shared``: whether others may have the beginning, or the one before.

    The root belongs to all.
    """
    cells = several.shape[1] * 8

    def counted(a: pa.Array, b: pa.Array) -> np.ndarray:
        found = True
        for line, digest in zip(several, (a, b)):
            cell = digest.to_numpy() & (cells - 1)
            found = found & (line[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
        return found

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch["depth"].to_numpy()
            shared = counted(batch["a"], batch["b"]) | (depth == 0)
            before = counted(batch["parent_a"], batch["parent_b"]) | (depth <= 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared), pa.array(before)],
                                             [*batch.schema.names, "shared", "parent_shared"])

    schema = StructType([*paths.schema, StructField("shared", BooleanType()), StructField("parent_shared", BooleanType())])
    return paths.mapInArrow(screen, schema)


def ends_hashes(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 hash of the ids of the conversations that end there, in order.

    Ids are joined in blocks of 65,536 neighbouring numbers first; one task then reads a node's
    blocks one after another.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", 16).alias("block")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, state.hexdigest())],
                                              [*NODE, "ends_sha256"])

        for batch in batches:
            for *found, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if found != node:
                    if node:
                        yield row()
                    node, state = found, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if node:
            yield row()

    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (see ``turn_digests``).

    A node at depth d stands for the conversations that share their first d turns; the root, at
    depth 0, for all, also for those of ``conversations`` (conv_id) without turns.  Returns

    * conv_id (the smallest member) and depth, which together name the node and its turns;
    * parent_conv_id, the parent's conv_id (null for the root);
    * n_convs (members), n_children, and n_leaves (nodes without children below, or itself);
    * saved_tokens: bytes that needn't be kept twice in the subtree, the last text of each node
      counting once less than its members;
    * ends_sha256: a hash of the ids of the members that end here, ascending, joined by commas.

    No conversations give no rows.
    """
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    zero = F.lit(0).cast("long")
    steps = turns.select("conv_id", F.col("place").alias("depth"), "size", F.xxhash64("place", "a", "b").alias("step_a"),
                         F.xxhash64("b", "place", "a").alias("step_b"))
    steps = steps.unionByName(known.distinct().select("conv_id", *[zero.alias(c) for c in steps.columns[1:]]))
    # A turn's hash depends on its place, so beginnings with equal turns have equal sums of hashes.
    paths = accumulated(steps, [F.col("depth")], F.shiftright("depth", 12), {"a": F.col("step_a"), "b": F.col("step_b")},
                        F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    paths = stored(paths.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("step_a")).alias("parent_a"),
                                F.col("b").bitwiseXOR(F.col("step_b")).alias("parent_b"), "size", "last"),
                   "conversation-beginnings")
    cells = min(max(1 << (4 * paths.count()).bit_length(), FEWEST_CELLS), MOST_CELLS)
    rows = screened(paths, sketch(paths.where("depth > 0"), cells))

    hashed = F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise("").cast("binary"), 256)
    alone = [F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
             F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"), hashed.alias("ends_sha256")]
    tails = rows.where("not shared and not parent_shared").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *alone)

    # The last turn of every conversation is needed to count leaves.
    open_ = stored(rows.where("shared or parent_shared or last"), "shared-beginnings")
    starts = open_.where("not shared and parent_shared")
    parent = ["parent_a", "parent_b"]
    groups = stored(open_.where("shared").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("size", *parent)]), "shared-nodes")
    children = (groups.select("depth", *parent).unionByName(starts.select("depth", *parent)).where("depth > 0")
                .groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
                .agg(F.count("*").alias("n_children")))
    groups = groups.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero))

    # What a node adds to all above it is put on the path of its smallest member and summed up from the end.
    own = groups.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("bytes"), "n_children")
    leaf = F.col("last") & (~F.col("shared") | F.coalesce(F.col("n_children") == 0, F.lit(False)))
    placed = (open_.select("conv_id", *NODE, "shared", "last").join(own, ["conv_id", "depth"], "left")
              .select("conv_id", *NODE, "shared", F.coalesce("bytes", zero).alias("bytes"), leaf.cast("long").alias("leaf")))
    below = accumulated(placed, [F.desc("depth")], -F.shiftright("depth", 12),
                        {"n_leaves": F.col("leaf"), "saved_tokens": F.col("bytes")}, F.sum, lambda x, y: x + y)
    below = below.where("shared").groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")])
    ends = ends_hashes(open_.where("shared and last").select(*NODE, "conv_id"))
    columns = ["conv_id", "depth", *parent, "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = (groups.join(below, NODE).join(ends, NODE, "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
             .select(*columns).unionByName(starts.select("conv_id", "depth", *parent, *alone)))
    above = groups.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                          F.col("conv_id").alias("parent_conv_id"))
    # A single beginning may look shared to the sketch; if its parent is no group, that has the same one member.
    first = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return (nodes.join(above, ["depth", *parent], "left").withColumn("parent_conv_id", first)
            .select(*tails.columns).unionByName(tails))
