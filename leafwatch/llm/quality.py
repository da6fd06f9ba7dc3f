"""Document quality from rule statistics and an isolation forest.

The statistics are what common filter rules look at: length, symbols, punctuation, repeated lines
and passages.  Fixed rules on length and repeated passages reject the clear cases.  For the rest,
trees of random splits are grown on the word length and the shares of symbols and punctuation of
ordinary documents; a document that few splits isolate is an anomaly.  From which path length on
it counts as one is set on all labelled documents.  Length and repeats stay out of the trees:
good documents differ so much in them that more of these would be lost, and no more junk found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.llm.linear import even_sample
from leafwatch.llm.tables import stored

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]
SYMBOLS = tuple(bytes([b]) for b in b"#*$%&|<>")
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
TREES, SUBSAMPLE, DEPTH = 200, 256, 8
#: Steps in which the threshold is set.
BINS = 10_000


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of eight words that stand in the text at least twice."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows, factor = np.zeros(count, np.uint64), 1
    for k in range(WINDOW):
        windows += hashes[k:k + count] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % 2 ** 64
    again = pd.Series(windows).duplicated(keep=False).to_numpy()
    if not again.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    change[:count] += again
    change[WINDOW:] -= again
    return int((np.cumsum(change) > 0).sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            len(text) - len(text.translate(None, MARKS)))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``COUNTS`` of every row of ``docs``; null texts have no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py() or b"") for text in batch["text"].cast(pa.binary())]
            table = np.array(rows, np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, table.T)], ["doc_id", *COUNTS])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)))


def features(table: np.ndarray) -> np.ndarray:
    """The mean word length and the shares of symbols and punctuation, from rows of ``COUNTS``."""
    words, chars, symbols, *_, marks = table.T.astype(float)
    letters = np.maximum(chars, 1)
    return np.column_stack([chars / np.maximum(words, 1), np.sqrt(symbols / letters),
                            np.sqrt(marks / letters)])


class IsolationForest:
    """Trees of random splits, each on a few rows, as arrays of full binary trees."""

    def __init__(self, x: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((TREES, nodes), np.int64)
        self.value = np.full((TREES, nodes), np.inf)  # all go left where a tree has ended
        self.path = np.zeros((TREES, nodes))
        for tree in range(TREES):
            rows = x[random.choice(len(x), min(SUBSAMPLE, len(x)), replace=False)]
            self._grow(tree, 0, 0, rows, random)
        self.usual = self._rest(min(SUBSAMPLE, len(x)))

    @staticmethod
    def _rest(count: int) -> float:
        """The mean depth of a search tree of ``count`` rows."""
        return 2 * (np.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count if count > 2 else float(count == 2)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, random: np.random.Generator) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (0, 0)
        open_ = np.flatnonzero(np.asarray(high) > low)
        self.path[tree, node] = depth + self._rest(len(rows))
        if depth == DEPTH or len(rows) < 2 or not open_.size:
            while 2 * node + 1 < self.path.shape[1]:  # the leaf that searches reach from here
                self.path[tree, 2 * node + 1] = self.path[tree, node]
                node = 2 * node + 1
            return
        k = random.choice(open_)
        at = random.uniform(low[k], high[k])
        self.feature[tree, node], self.value[tree, node] = k, at
        right = rows[:, k] >= at
        self._grow(tree, 2 * node + 1, depth + 1, rows[~right], random)
        self._grow(tree, 2 * node + 2, depth + 1, rows[right], random)

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; the shorter the paths, the higher."""
        total, every = np.zeros(len(x)), np.arange(len(x))
        for tree in range(TREES):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[every, self.feature[tree, node]] >= self.value[tree, node])
            total += self.path[tree, node]
        return 2 ** (-total / TREES / max(self.usual, 1e-9))


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that best separates good rows (below) from bad ones, both kinds weighing the same.

    Both are counts of rows by score, in bins of equal width from 0 to 1.  Between cuts that
    separate equally well the middle is taken.
    """
    gain = np.cumsum(good) / max(good.sum(), 1) - np.cumsum(bad) / max(bad.sum(), 1)
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    run = best[:np.argmax(np.r_[np.diff(best) > 1, True]) + 1]  # the first such cuts side by side
    return (run.mean() + 1) / len(good)


def quality(docs: DataFrame, labels: DataFrame, per_label: int = 10_000) -> DataFrame:
    """doc_id, the ``COUNTS``, base_failed, anomaly and kept of every row of ``docs``.

    base_failed: under 20 words, or over 30 % of the words in repeated passages.  The forest is
    grown on about ``per_label`` rows of each ``quality`` (1 good, 0 bad) in ``labels`` (doc_id,
    quality); its threshold comes from all of them.  Documents with equal statistics get the same
    verdict.  Without both kinds of labels the fixed rules decide alone.  Null and empty texts
    fail, texts of any length are read whole, and other columns are ignored.
    """
    stats = stored(rule_statistics(docs), "rule-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int"))
    sample = stored(even_sample(known, "quality", per_label, "id"), "label-sample")
    rows = np.array(stats.where(~failed).join(sample, F.col("doc_id") == F.col("id"))
                    .select("quality", *COUNTS).orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).toPandas(), np.int64)
    good, forest = rows[:, 0] == 1, None
    if good.sum() > 1 and not good.all():
        # A few bad rows let the trees split on symbols that good ones never hold.
        some = np.vstack([rows[good], rows[~good][:max(1, good.sum() // 10)]])
        forest = IsolationForest(features(some[:, 1:]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([batch[c].to_numpy() for c in COUNTS])
            scores = forest.anomaly(features(table)) if forest else np.zeros(len(table))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "anomaly"])

    judged = stats.mapInArrow(judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", anomaly double")
    cut = 1.0
    if forest:
        judged = stored(judged, "anomalies")
        place = F.least(F.floor(F.col("anomaly") * BINS), F.lit(BINS - 1)).alias("bin")
        table = np.zeros((2, BINS), np.int64)
        for row in (judged.where(~failed).join(known.where("quality in (0, 1)"), F.col("doc_id") == F.col("id"))
                    .groupBy("quality", place).count().collect()):
            table[row.quality, row.bin] = row["count"]
        cut = best_cut(table[1], table[0])
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(float(cut)) if forest else F.lit(True)))
