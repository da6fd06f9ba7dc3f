"""Fingerprints of texts by Order MinHash, which tell how little editing turns one into another.

A text is taken as its runs of ``RUN`` characters, each with the number of times that it has
occurred before.  For every place of the fingerprint a hash function of its own picks the two
smallest runs, which are hashed in the order in which they stand in the text.  Two texts thus
agree at a place if they share those runs and their order, so moved text counts as changed, which
a plain MinHash wouldn't see.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from leafwatch.llm.tables import stored
from leafwatch.llm.text import slices

RUN, PLACES = 8, 64  # RUN is a power of two
#: Beyond all code points; stands before and after a text, so that short ones have enough runs.
EDGE = 0x110000
_RANDOM = np.random.default_rng(8)
FACTORS = _RANDOM.integers(0, 2 ** 63, RUN.bit_length() - 1, np.uint64) * np.uint64(2) + np.uint64(1)
PICKERS = _RANDOM.integers(0, 2 ** 31, PLACES, np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Runs looked at by all hash functions at once.
TOGETHER = 8192


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return (x ^ (x >> np.uint64(29))) * MIX


def runs(text: str) -> np.ndarray:
    """A 32-bit hash of every run of characters, different each time that the run occurs."""
    codes = np.full(len(text) + 2 * (RUN - 1), EDGE, np.uint64)
    codes[RUN - 1:len(codes) - RUN + 1] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    hashes, width = codes * MIX, 1
    for factor in FACTORS:  # runs of twice the width from two neighbouring ones
        hashes = hashes[:-width] * factor + hashes[width:]
        width *= 2
    hashes = mixed(hashes)
    # Equal runs become neighbours, in text order, and are numbered by their distance from the first.
    bits = np.uint64(len(hashes).bit_length())
    ordered = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    again = np.flatnonzero((ordered[1:] ^ ordered[:-1]) >> bits == 0) + 1
    if again.size:
        number = np.arange(1, again.size + 1)
        new = np.r_[True, again[1:] != again[:-1] + 1]
        number -= np.maximum.accumulate(np.where(new, number - 1, 0))
        hashes[ordered[again] & ((np.uint64(1) << bits) - np.uint64(1))] += number.astype(np.uint64) * MIX
    return (hashes >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> np.ndarray:
    """The ``PLACES`` values of a text, 16 bits each."""
    hashes, rows = runs(text), np.arange(PLACES)
    values, places = [], []
    for start in range(0, len(hashes), TOGETHER):
        picked = PICKERS[:, None] * hashes[None, start:start + TOGETHER]
        for _ in range(2):
            at = picked.argmin(axis=1)
            values.append(picked[rows, at])
            places.append(at + start)
            picked[rows, at] = 0xFFFFFFFF
    if len(values) > 2:
        best = np.argsort(np.array(values), axis=0, kind="stable")[:2]
        places = list(np.take_along_axis(np.array(places), best, 0))
    first, second = np.minimum(*places), np.maximum(*places)
    return (mixed(hashes[first] * FACTORS[0] + hashes[second]) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of places at which two fingerprints agree, from 0 to 1."""
    return float((a == b).mean())


def written(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the ``fingerprint`` of its ``text``, in hexadecimal.

    Equal texts have equal fingerprints.  A null text counts as empty.  Long texts take memory in
    proportion to their length, about 50 bytes a character.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [written(fingerprint(text or "")) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(found, pa.string())], ["row", "fingerprint"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, StructType([rows.schema["row"], StructField("fingerprint", StringType())]))


#: What the edited text of a document is like.
EDITS = StructType([
    StructField("doc_id", LongType()), StructField("n_chars", LongType()), StructField("edited_sha256", StringType()),
    StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
    StructField("near_edited", DoubleType()), StructField("near_next", DoubleType())])
#: The first and last text of a partition, whose neighbours lie in other partitions.
ENDS = StructType([StructField("part", IntegerType()), StructField("first_text", StringType()),
                   StructField("last_id", LongType()), StructField("last_text", StringType())])


class Text:
    """A text with its fingerprint."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.fingerprint = fingerprint(self.text)

    def edited(self, doc_id: int | None, following: "Text") -> tuple:
        """The row of ``EDITS`` if the second half gives way to the beginning of the ``following`` text."""
        half = len(self.text) // 2
        text = self.text[:len(self.text) - half] + following.text[:half]
        edited = fingerprint(text)
        return (doc_id, len(self.text), hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest(),
                written(self.fingerprint), written(edited), likeness(self.fingerprint, edited),
                likeness(self.fingerprint, following.fingerprint))


def batch_of(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), to_arrow_schema(schema).types)],
                                      schema.names)


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How much of each fingerprint outlives an edit of half the text (the columns of ``EDITS``).

    The last half of each text (rounded down) is replaced by as many characters from the start of
    the next document, by falling ``doc_id``; the first document follows the last.  ``near_edited``
    compares the fingerprints of the text and of the edited one, ``near_next`` those of the text
    and of the next document.

    Null ids come last, and rows with equal ids follow each other in an order that depends on
    their texts only.  A null text counts as empty; a single document is its own next one.  Other
    columns are ignored.  Whole texts are shuffled once, into ranges of ids; only the texts at the
    ends of a range travel further.
    """
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .repartitionByRange(*order).sortWithinPartitions(*order))
    both = StructType([*EDITS.fields, *ENDS.fields])
    no_edit, no_end = (None,) * len(EDITS), (None,) * len(ENDS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = before = before_id = None
        for batch in batches:
            for part in slices(batch):
                found = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    text = Text(text)
                    if before is None:
                        first = text
                    else:
                        found.append(before.edited(before_id, text) + no_end)
                    before, before_id = text, doc_id
                if found:
                    yield batch_of(found, both)
        if before is not None:
            end = TaskContext.get().partitionId(), first.text, before_id, before.text
            yield batch_of([no_edit + end], both)

    found = stored(rows.mapInArrow(compare, both), "edited-texts")
    ends = found.where("part is not null").select(*ENDS.names)
    # One number for each range: the range that follows it.
    parts = sorted(row.part for row in ends.select("part").collect())
    following = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    pairs = (ends.select("part", "last_id", "last_text").join(following, "part")
             .join(ends.select(F.col("part").alias("next"), "first_text"), "next"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield batch_of([Text(row["last_text"]).edited(row["last_id"], Text(row["first_text"]))], EDITS)

    return found.where("part is null").select(*EDITS.names).unionByName(pairs.mapInArrow(across, EDITS))
