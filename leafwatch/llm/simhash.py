"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Fingerprints within a few bits of each other are found with a hierarchical index.  Its upper
nodes are bit patterns under a mask: of any two fingerprints within ``max_bits`` bits, some
``k`` of ``max_bits + k`` bit blocks are equal, so Spark brings together the fingerprints that
share such a masked pattern.  Within one pattern they are sorted by Gray rank, which puts
fingerprints with common bits next to each other, and runs of neighbours form the lower nodes.
A node knows the bits that all below it share.  Two nodes are compared by the bits that both
share: where those differ too often, all pairs below are passed over at once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.llm.components import connected_components
from leafwatch.llm.groups import group_numbers, meet, unite, whole_groups
from leafwatch.llm.tables import stored

SEED = 42
FAN_OUT = 8
#: Pairs of index nodes compared at once.
PAIRS = 1 << 20
#: Fingerprints that share a masked pattern by chance, on average, at most.
PER_PATTERN = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if set in over half their hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[:1 - shingle_words or None], ends[shingle_words - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), 1 << 16):
        part = slice(k, k + (1 << 16))
        hashes = np.array([digest(line[a:b], SEED) for a, b in
                           zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id, text_hash and simhash (a signed long) of every row of ``docs``."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(codes.view(np.int64))],
                ["doc_id", "text_hash", "simhash"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("string"))
            .mapInArrow(prints, "doc_id long, text_hash long, simhash long"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def link_within(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the first row it is linked with, over links of its group, or itself.

    Rows must be sorted by group and Gray rank.
    """
    labels = np.arange(len(codes))
    every, some, owner = codes, codes, groups
    levels = [(codes, ~np.zeros_like(codes), labels, labels)]
    while (starts := np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])).size < owner.size:
        place = np.arange(owner.size) - np.repeat(starts, np.diff(np.r_[starts, owner.size]))
        heads = np.flatnonzero(place % FAN_OUT == 0)
        every, some = np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads)
        levels.append((every, ~(every ^ some), heads, np.diff(np.r_[heads, owner.size])))
        owner = owner[heads]
    top = np.arange(owner.size)
    waiting = [(len(levels) - 1, top, top)] if len(levels) > 1 else []
    while waiting:
        level, a, b = waiting.pop()
        _, _, heads, sizes = levels[level]
        if level == 1:  # all below two nodes may be linked already
            low, high = np.minimum.reduceat(labels, heads), np.maximum.reduceat(labels, heads)
            open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            a, b = a[open_], b[open_]
        if a.size > PAIRS // FAN_OUT ** 2:
            half = a.size // 2
            waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        pairs = sizes[a] * sizes[b]
        of = np.repeat(np.arange(a.size), pairs)
        k = np.arange(of.size) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a, b = heads[a][of] + k // sizes[b][of], heads[b][of] + k % sizes[b][of]
        pattern, shared, _, _ = levels[level - 1]
        differ = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b])
        near = (differ <= max_bits) & (a < b if level == 1 else a <= b)
        if level == 1:
            unite(labels, a[near], b[near])
        elif near.any():
            waiting.append((level - 1, a[near], b[near]))
    return labels


def masks(count: int, max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` bits agree on at least one.

    The more fingerprints there are, the more bits each mask has, so that the number that share
    a pattern by chance doesn't grow.
    """
    for k in range(1, 5):
        blocks = np.array_split(np.arange(64), max_bits + k)
        if count / 2 ** (64 * k // (max_bits + k)) <= PER_PATTERN:
            break
    return [sum(1 << int(bit) for block in some for bit in block)
            for some in itertools.combinations(blocks, k)]


def link_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct ``simhash`` values that join all within ``max_bits`` bits."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks(codes.count(), max_bits)]
    patterns = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("simhash").bitwiseAND(F.lit(m)).alias("pattern"))
        for i, m in enumerate(signed)])).alias("node")
    keys = ["mask", "pattern"]
    members = codes.select("simhash", patterns).select("simhash", "node.*")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, [*keys, "lo", "hi"]):
            groups = group_numbers(table, [*keys, "lo", "hi"])
            values = table["simhash"].to_numpy().astype(np.int64).view(np.uint64)
            order = np.lexsort((gray_rank(values), groups))
            values = values[order]
            first = link_within(groups[order], values, max_bits)
            linked = first != np.arange(first.size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[linked].view(np.int64)),
                 pa.array(values[first[linked]].view(np.int64))], ["a", "b"])

    return meet(members, keys, F.xxhash64("simhash")).mapInArrow(links, "a long, b long")


def grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """(simhash, component) for every distinct fingerprint of ``prints``."""
    codes = stored(prints.select("simhash").distinct(), "fingerprints")
    roots = connected_components(link_codes(codes, max_bits))
    return (codes.join(roots, codes.simhash == roots.node, "left")
            .select("simhash", F.coalesce("root", "simhash").alias("component")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is
    the smallest doc_id that links lead to.  Null and empty texts have fingerprint 0 and are
    linked like others; equal texts always are.  Null ids take part, but name a component only
    when it holds nothing else (then component_id is null).  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    parts = grouped(prints, max_bits)
    smallest = prints.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    named = stored(parts.join(smallest, "simhash"), "simhash-components")
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(named.join(ids, "component").select("simhash", "component_id"), "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps one document.

    The one with the smallest doc_id stays (null ids come last, then the text's hash decides);
    rows that repeat it count as copies.  All columns of ``docs`` are returned as they are.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    least = prints.groupBy("simhash").agg(first.alias("first"))
    keep = (grouped(prints, max_bits).join(least, "simhash")
            .groupBy("component").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept")))
    same = docs["doc_id"].cast("long").eqNullSafe(keep.kept_id) & (F.xxhash64(docs["text"]) == keep.kept)
    key = [F.struct(F.col("doc_id"), F.xxhash64("text"))]
    rows = docs.join(keep, same, "left_semi").select(F.struct(*docs.columns).alias("row"), key[0].alias("key"))
    return rows.dropDuplicates(["key"]).select("row.*")
