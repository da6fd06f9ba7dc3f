"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; its hash is the axis that it then
points along most.  Two such hashes name its home bucket.  Each vector also visits the next-best
buckets, so that it meets close vectors that fell just across an edge.  Pairs that meet are
verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, LongType, StructField, StructType

from leafwatch.llm.components import connected_components
from leafwatch.llm.groups import group_numbers, meet, unite, whole_groups
from leafwatch.llm.tables import stored

TURNS = 3
#: Best axes of each rotation that are combined to buckets.
AXES = 16


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """``x`` turned by ``signs`` and a fast Hadamard transform, several times."""
    rows, width = x.shape
    for flip in signs:
        x = x * flip
        half = 1
        while half < width:
            pairs = x.reshape(rows, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            x, half = x.reshape(rows, width), 2 * half
        x = x / np.sqrt(width)
    return x


def buckets(x: np.ndarray, visits: int, seed: int) -> np.ndarray:
    """Each unit vector's ``visits`` best buckets; the first is its home."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    random, best = np.random.default_rng(seed), []
    for _ in range(2):
        turned = rotate(x, random.choice([-1.0, 1.0], (TURNS, width)))
        along = np.hstack([turned, -turned])
        axes = np.argsort(-along, axis=1, kind="stable")[:, :min(AXES, 2 * width)]
        values = np.take_along_axis(along, axes, 1)
        best.append((axes, (values[:, :1] - values) ** 2))
    (first, a), (second, b) = best
    loss = (a[:, :, None] + b[:, None, :]).reshape(len(x), -1)
    order = np.argsort(loss, axis=1, kind="stable")[:, :visits]
    return (np.take_along_axis(first, order // second.shape[1], 1) * 2 * width
            + np.take_along_axis(second, order % second.shape[1], 1))


def visits_for(length: int) -> int:
    """Buckets that a vector of ``length`` components visits: close vectors of many components are parted more often."""
    return 16 if length <= 128 else 32 if length <= 512 else 48


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of an Arrow list column of equal lengths as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # very small and large vectors keep their digits
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, visits: int | None = None, seed: int = 0) -> DataFrame:
    """The links of every row of ``vectors`` (vec_id, embedding) to others of at least ``cosine``.

    Returns vec_id, n_links (rows linked directly), component_id (the smallest vec_id that links
    lead to) and kept (whether that is its own).  Equal vectors are compared once and count as
    linked.  Vectors that are null, zero, or hold null or non-finite components link with nothing,
    nor do vectors of different lengths.  Other columns are ignored.  ``visits`` is the number of
    buckets in which a vector is looked for (more find more of the links near ``cosine``); unless
    given, it depends on the length of the vectors.
    """
    number = vectors.schema["embedding"].dataType
    numbers = number if number == ArrayType(FloatType()) else ArrayType(DoubleType())
    usable = (F.exists("embedding", lambda v: v != 0)
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(numbers))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    classes = stored(rows.where("embedding is not null").groupBy("embedding")
                     .agg(F.count("*").alias("rows"), F.min("vec_id").alias("least"))
                     .withColumn("node", F.monotonically_increasing_id()), "vectors")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                lengths = part["length"].to_numpy()
                for length in np.unique(lengths):
                    some = part.filter(pa.array(lengths == length))
                    places = buckets(matrix(some["embedding"]), visits or visits_for(length), seed)
                    number = places.shape[1]
                    of = pa.array(np.repeat(np.arange(some.num_rows), number))
                    yield pa.RecordBatch.from_arrays(
                        [some[c].take(of) for c in ("node", "rows", "length", "embedding")]
                        + [pa.array(places.ravel()), pa.array(np.repeat(places[:, 0], number))],
                        ["node", "rows", "length", "embedding", "bucket", "home"])

    keys = ["length", "bucket"]
    guests = classes.select("node", "rows", F.size("embedding").cast("long").alias("length"), "embedding").mapInArrow(
        visit, StructType([StructField("embedding", numbers) if c == "embedding" else StructField(c, LongType())
                           for c in ("node", "rows", "length", "embedding", "bucket", "home")]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = [*keys, "lo", "hi"]
        for table in whole_groups(batches, order):
            groups = group_numbers(table, order)
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            for start, stop in zip(starts, [*starts[1:], len(groups)]):
                if stop - start > 1:
                    yield from meeting(table.slice(start, stop - start))

    def meeting(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Links of one bucket: each pair of a resident and a resident or guest, once."""
        home, side = table["home"].to_numpy(), table["side"].to_numpy()
        bucket, across = table["bucket"][0].as_py(), table["lo"][0] != table["hi"][0]
        residents = np.flatnonzero(home == bucket)
        if not residents.size:
            return
        x, rows = matrix(table["embedding"]), table["rows"].to_numpy()
        labels, links = np.arange(len(x)), np.zeros(len(x), np.int64)
        for k in range(0, len(x), 512):
            a, b = np.nonzero(x[k:k + 512] @ x[residents].T >= cosine)
            a, b = a + k, residents[b]
            # Two residents meet in both orders.  A guest's pair is left to its own home if the
            # resident visits that too and it has the smaller number.
            once = np.where(home[a] == bucket, a < b, True) & ((side[a] != side[b]) == across)
            a, b = a[once], b[once]
            guest = home[a] != bucket
            twice = guest & (home[a] < bucket)
            if twice.any():
                some, of = np.unique(b[twice], return_inverse=True)
                places = buckets(x[some], visits or visits_for(x.shape[1]), seed)
                twice[twice] = (places[of] == home[a[twice], None]).any(axis=1)
            a, b = a[~twice], b[~twice]
            np.add.at(links, a, rows[b])
            np.add.at(links, b, rows[a])
            unite(labels, a, b)
        some, node = links > 0, table["node"].to_numpy()
        if some.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[labels[some]]), pa.array(links[some])], ["node", "other", "links"])

    found = stored(meet(guests, keys, F.xxhash64("node")).mapInArrow(
        compare, "node long, other long, links long"), "vector-links")
    roots = connected_components(found.select("node", "other")).withColumnRenamed("node", "linked")
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).withColumnRenamed("node", "counted")
    named = (classes.join(roots, F.col("node") == F.col("linked"), "left")
             .join(counts, F.col("node") == F.col("counted"), "left")
             .select(F.col("embedding").alias("vector"), "least", F.coalesce("root", "node").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links")))
    named = stored(named, "vector-components")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    result = rows.join(named.join(least, "root"), F.col("embedding") == F.col("vector"), "left")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
