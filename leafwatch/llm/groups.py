"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafwatch.llm.tables import stored

#: Most members of one group that one side of a comparison holds.
BLOCK = 4096


def meet(members: DataFrame, keys: list[str], row_hash: Column, block: int = BLOCK) -> DataFrame:
    """Deal out ``members`` so that all pairs of a group (equal ``keys``) meet in some task.

    A group of over ``block`` rows is cut into blocks by ``row_hash``, and every pair of its
    blocks meets on its own.  Adds ``side`` (the row's block), ``lo`` and ``hi`` (the blocks
    that meet); the rows of a meeting lie together, in one partition.
    """
    large = stored(members.groupBy(*keys).count().where(F.col("count") > block), "large-groups")
    parts = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    sided = (members.join(large, keys, "left")
             .withColumn("parts", parts).drop("count")
             .withColumn("side", F.pmod(row_hash, F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    dealt = (sided.withColumn("lo", F.least("side", "other"))
             .withColumn("hi", F.greatest("side", "other")).drop("parts", "other"))
    order = [*keys, "lo", "hi"]
    return dealt.repartition(*order).sortWithinPartitions(*order)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join and cut sorted ``batches`` so that no group lies in two of the tables."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        last = np.ones(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            last &= values == values[-1]
        cut = int(np.argmax(last))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held


def group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    """0, 1, 2 ... for the groups of a sorted table, one number per row."""
    new = np.zeros(table.num_rows, bool)
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` for all i; a set's label is its smallest row."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (further := labels[labels] != labels).any():
            labels[further] = labels[labels[further]]
