"""Operators that compare or choose documents, against plain versions of the same rules."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from leafwatch.llm import embeddings, groups, mixing, queries, simhash


def plain_components(ids, near):
    found = [float("inf") if i is None else i for i in ids]
    while True:
        new = [min(found[j] for j in np.flatnonzero(row)) for row in near]
        if new == found:
            return [None if i == float("inf") else i for i in found]
        found = new


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, no_docs, texts):
    codes = [plain_fingerprint(t) for _, t in texts]
    near = [[(a ^ b).bit_count() <= 4 for b in codes] for a in codes]
    want = zip([i for i, _ in texts], map("{:016x}".format, codes), plain_components([i for i, _ in texts], near))
    got = simhash.near_duplicates(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.component_id for r in got})


def test_linked_codes_equal_brute_force():
    random = np.random.default_rng(3)
    base = random.integers(0, 2 ** 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([base ^ np.uint64(1 << a) ^ np.uint64(1 << b)
                                      for a, b in random.integers(0, 63, (30, 2)).tolist()]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    labels = simhash.link_within(np.zeros(codes.size, int), codes, 3)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    assert labels.tolist() == plain_components(range(codes.size), near)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 24))
    x = np.vstack([centres, *(centres[:30] + random.normal(size=(30, 24)) * s for s in (0.1, 0.25, 0.3))])
    hot = centres[0] + random.normal(size=(200, 24)) * 0.02
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*x, *hot, x[1], x[1] * 3])]
    bad = [(1000, None, "x"), (1001, [0.0] * 24, "x"), (1002, [float("nan")] * 24, "x"), (1003, [None] * 24, "x"),
           (None, [0.0], "x"), (1004, [], "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, bucket string")
    monkeypatch.setattr(groups.meet, "__defaults__", (64,))  # the large group is cut into blocks
    got = {r.vec_id: r for r in embeddings.similar_vectors(table, 0.95).collect()}
    y = np.array([v for _, v, _ in rows])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = y @ y.T >= 0.95
    links = near.sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(len(y))) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(len(y)))
    assert np.mean([got[i].component_id == c for i, c in enumerate(plain_components(range(len(y)), near))]) > 0.97
    assert all(got[i].n_links == 0 and got[i].kept for i in (1000, 1001, 1002, 1003, 1004, None))


@pytest.mark.parametrize("length", [64, 384, 768, 1536])
def test_vectors_just_close_enough_are_found(length):
    """Pairs at cosine 0.951 meet in the home bucket of one of them."""
    random = np.random.default_rng(length)
    x, y = random.normal(size=(2, 1500, length))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.951 * x + np.sqrt(1 - 0.951 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    a, b = (embeddings.buckets(side, embeddings.visits_for(length), 0) for side in (x, y))
    assert np.mean((a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)) > 0.93


def test_mix_comes_near_its_targets(spark, no_docs):
    rows = [(i, "w " * (1 + i * 7 % 90), "ab"[i % 3 % 2] if i % 50 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(docs, F.array("source"), queries.source_targets)
    sums = taken.groupBy(F.col("shares")[0]["target"].alias("target")).agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(sums) == 3
    assert all(abs(r.taken / r.target - 1) < 0.01 and r.most <= 2 for r in sums)
    assert mixing.mixed(docs, F.array("source"), queries.source_targets).count() == taken.agg(F.sum("copies")).first()[0]
    assert mixing.mix(no_docs, F.array("source"), queries.source_targets).count() == 0


def test_overlapping_sources_share_documents():
    amounts = {("a",): 10, ("a", "b"): 10, ("b",): 1}
    given = mixing.route(amounts, {"a": 10, "b": 11}, 2)
    assert given == {("a",): 10, ("a", "b"): 10, ("b",): 1}  # nothing twice while something is unseen
    assert sum(mixing.route(amounts, {"a": 30, "b": 12}, 2).values()) == 42


def test_targets_stop_at_twice_the_size():
    got = mixing.targets_by_weight({"a": 10, "b": 100, "c": 100}, [5, 2, 1], 1.5, 2)
    # 315 words in all: a stops at 20, and b and c share the other 295 by 2 to 1.
    assert got == pytest.approx({"a": 20, "b": 295 * 2 / 3, "c": 295 / 3})


def test_pipeline_runs_on_odd_rows(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert packed.count() > 500 and packed.select("sequence_id", "offset").distinct().count() == packed.count()
