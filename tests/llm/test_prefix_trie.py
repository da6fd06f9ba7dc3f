"""The trie of conversations against one built from dictionaries."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafwatch.llm import prefix_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, size string, depth int"


def plain_trie(conversations):
    """{conv_id: [(role, text)]} to the rows of the trie."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        todo, leaves, saved = [node], 0, 0
        while todo:
            top = todo.pop()
            todo += children.get(top, [])
            leaves += top not in children
            saved += (len(members[top]) - 1) * len(top[-1][1].encode()) if top else 0
        return leaves, saved

    def ends(node):
        found = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        return hashlib.sha256(",".join(map(str, found)).encode()).hexdigest()

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])),
             *below(node), ends(node)) for node, m in members.items()}


def turns_of(rows):
    """Rows of a table to {conv_id: [(role, text)]}; turn numbers must differ."""
    found = {}
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def made_up(seed):
    """Conversations of random turns from a small choice, so that many begin alike."""
    pick = random.Random(seed)
    rows = []
    for c in range(120):
        for t in range(pick.choice([1, 2, 3, 5, 12])):
            text = pick.choice(["hi", "hé", None, ""]) if t < 3 else pick.choice(["a", f"{c} {t}"])
            rows.append((c * 65_000 - 70_000, t if t else None, pick.choice(["user", None]), text, "x", t))
    return rows


def plain(found):
    rows = found.collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("cells", [1 << 16, 1 << 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, cells):
    # With few counters most single beginnings look shared, and blocks of 2 turns cut all conversations.
    monkeypatch.setattr(prefix_trie, "FEWEST_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "SEGMENT", min(cells, 1 << 16))
    rows = made_up(cells)
    table = spark.createDataFrame(rows + [(None, 1, "user", "no id", "x", 1)], SCHEMA).repartition(5)
    assert plain(prefix_trie.prefix_trie(prefix_trie.turn_digests(table))) == plain_trie(turns_of(rows))


def test_single_beginnings_that_look_shared_keep_their_parents(spark, monkeypatch):
    # With this many counters some single beginnings look shared while the one before them doesn't.
    for name in ("FEWEST_CELLS", "MOST_CELLS", "SEGMENT"):
        monkeypatch.setattr(prefix_trie, name, 1 << 10)
    rows = [(c, t, "user", f"{c} {t}" if t else "hi", "x", 0) for c in range(80) for t in range(8)]
    found = plain(prefix_trie.prefix_trie(prefix_trie.turn_digests(spark.createDataFrame(rows, SCHEMA))))
    assert found == plain_trie(turns_of(rows))


def test_very_long_conversations_are_cut_into_blocks(spark):
    rows = [(c, t, "user", "same" if t < 9000 else f"{c}", "x", 0) for c in (1, 2) for t in range(9500 + c)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(prefix_trie.turn_digests(table)).collect()}
    assert len(found) == 9001 + 501 + 502
    root, fork, end = found[1, 0], found[1, 9000], found[2, 9502]
    assert (root.n_convs, root.n_leaves, root.saved_tokens, root.parent_conv_id) == (2, 2, 36_000, None)
    assert (fork.n_children, fork.saved_tokens, found[2, 9001].parent_conv_id) == (2, 4, 1)
    assert end.n_children == 0 and end.ends_sha256 == hashlib.sha256(b"2").hexdigest()


def test_openings_from_other_conversations(spark, data_root):
    rows = made_up(3)
    rows = [(r[0] // 65_000 + 2, *r[1:]) for r in rows if r[0] // 65_000 % 11]
    old = turns_of(rows)
    new = {}
    for c, turns in old.items():
        length = zlib.crc32(str(c).encode()) % 9
        new[c] = old.get(c - c % 5, [])[:length] + turns[length:]
    assert not all(new.values())
    conv = F.col("conv_id")
    turns = prefix_trie.with_openings(prefix_trie.turn_digests(spark.createDataFrame(rows, SCHEMA)), conv - conv % 5,
                                      F.crc32(conv.cast("string").cast("binary")) % 9)
    assert plain(prefix_trie.prefix_trie(*turns)) == plain_trie(new)


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", "x", 0)] * 3 + [(1, 0, None, None, "x", 0), (2, None, None, None, None, None)]
    found = prefix_trie.prefix_trie(prefix_trie.turn_digests(spark.createDataFrame(rows, SCHEMA)))
    assert {(r.conv_id, r.depth) for r in found.collect() if r.n_children == 0} >= {(1, 4)}
    assert prefix_trie.prefix_trie(prefix_trie.turn_digests(spark.createDataFrame([], SCHEMA))).count() == 0


def test_sketch_counts_are_never_too_low(spark):
    digests = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, (5000, 2)).tolist()
    table = spark.createDataFrame(digests + digests[:100], "a long, b long").repartition(6)
    bits = np.unpackbits(prefix_trie.sketch(table, 1 << 16), axis=1)
    assert all(bits[0, a & 0xFFFF] and bits[1, b & 0xFFFF] for a, b in digests[:100])
    assert np.mean([bits[0, a & 0xFFFF] and bits[1, b & 0xFFFF] for a, b in digests[100:]]) < 0.05


def test_registered_columns(spark, data_root):
    found = queries.shared_beginnings(spark, f"{data_root}/sf0.001")
    assert found.dtypes == [(c, "bigint") for c in (
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [
        ("ends_sha256", "string")]
    assert found.where("depth = 0").count() == 1
