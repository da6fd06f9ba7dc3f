"""Order MinHash against a plain version, and edits against plain string operations."""

import hashlib

import numpy as np
import pytest

from leafwatch.llm import order_minhash, queries
from tests.llm.conftest import prose


def test_repeated_runs_are_told_apart():
    for text in ("abcdefghij" * 5, "a" * 300, prose(1, 500)):
        padded = "\0" * 7 + text + "\0" * 7
        seen, numbered = {}, []
        for k in range(len(text) + 7):
            run = padded[k:k + 8]
            seen[run] = seen.get(run, 0) + 1
            numbered.append((run, seen[run]))
        hashes = order_minhash.runs(text).tolist()
        assert len(hashes) == len(numbered)
        assert len(set(hashes)) == len(set(zip(numbered, hashes))) == len(set(numbered))


@pytest.mark.parametrize("size", [0, 1, 9, 300, 30_000])
def test_places_hold_the_two_smallest_runs_in_text_order(size):
    text = prose(size, size)[:size]
    hashes = order_minhash.runs(text)
    want = []
    for picker in order_minhash.PICKERS:
        a, b = sorted(np.argsort(picker * hashes, kind="stable")[:2])
        value = order_minhash.mixed(hashes[[a]] * order_minhash.FACTORS[0] + hashes[[b]])
        want.append(int(value[0]) >> 48)
    assert order_minhash.fingerprint(text).tolist() == want


def test_likeness_falls_with_edits_and_moves():
    text = prose(7, 3000)
    same = order_minhash.fingerprint(text)

    def near(other):
        return order_minhash.likeness(same, order_minhash.fingerprint(other))

    half = len(text) // 2
    assert near(text) == 1 and near(text[:half] + "x" + text[half:]) > 0.9
    assert near(prose(8, 3000)) < 0.1 < near(text[:half] + prose(8, 1500)) < near(text[:9 * len(text) // 10])
    assert near(text[half:] + text[:half]) < 0.8  # the same runs in another order


def test_edited_texts_equal_string_operations(spark, docs, no_docs, texts):
    texts = [(i, t) for i, t in texts if i not in (None, 5)] + [(5, "five"), (None, "no id")]
    table = docs.select("size", "row").limit(1).crossJoin(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r.doc_id: r for r in order_minhash.edit_likeness(table.repartition(3)).collect()}
    assert len(got) == len(texts)
    order = sorted(texts, key=lambda row: -1 if row[0] is None else row[0], reverse=True)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        prints = [order_minhash.fingerprint(t) for t in (text, edited, following)]
        assert tuple(got[i]) == (i, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                                 order_minhash.written(prints[0]), order_minhash.written(prints[1]),
                                 order_minhash.likeness(*prints[:2]), order_minhash.likeness(prints[0], prints[2]))
    assert order_minhash.edit_likeness(no_docs).count() == 0
    alone = order_minhash.edit_likeness(table.where("doc_id = 7")).first()
    assert alone.near_next == 1


def test_registered_columns(spark, data_root):
    found = queries.edited_documents(spark, f"{data_root}/sf0.001")
    assert found.dtypes == [("doc_id", "bigint"), ("n_chars", "bigint"), ("edited_sha256", "string"),
                            ("fingerprint", "string"), ("edited_fingerprint", "string"),
                            ("near_edited", "double"), ("near_next", "double")]
    assert found.count() == queries.documents(spark, f"{data_root}/sf0.001").count()
