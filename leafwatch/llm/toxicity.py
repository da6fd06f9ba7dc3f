"""Toxicity of texts by a chain of linear models.

Categories are predicted one after another.  The probability of each earlier category is an input
of the later models.  They are fitted on out-of-fold predictions, so that they see the earlier
models' real errors.  What the models look at is how often certain words, or beginnings of words,
stand in a text; those that tell most about a category are taken from labelled texts.  Long texts
are also judged passage by passage, so that clean text around a toxic passage doesn't hide it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from leafwatch.llm.linear import even_sample, fit_probability, sigmoid, with_constant
from leafwatch.llm.tables import stored
from leafwatch.llm.text import segments, slices

TERM = re.compile(r"[^\W\d_]+|[^\w\s]{2,}")
#: Lengths of word beginnings that are terms of their own, besides the whole word.
BEGINNINGS = (4, 5, 6)
#: The share of a text's words from which on more of a term counts for nothing.
FULL_SHARE = 0.02
#: Words from the start of one passage to the next; passages are twice as long and overlap by half.
STEP = 125
#: Passages and texts judged at once.
TOGETHER = 1000
REMEMBERED = 500_000
FOLDS = 5


def terms(word: str) -> set[str]:
    """The terms of a text between two spaces: words, runs of marks and beginnings of words."""
    whole = TERM.findall(word.lower())
    return {*whole, *(f"{w[:n]}*" for w in whole for n in BEGINNINGS if len(w) >= n)}


def text_words(text: str) -> Counter[str]:
    """How often each string between two spaces stands in ``text``."""
    words: Counter[str] = Counter()
    for part in segments(text):
        words.update(part.split(" "))
    return words


def text_terms(text: str) -> list[tuple[str, float]]:
    """Each term of ``text`` with its share of the words."""
    words, found = text_words(text), Counter()
    for word, count in words.items():
        for term in terms(word):
            found[term] += count
    total = words.total()
    return [(term, found[term] / total) for term in sorted(found)]


def steps(text: str) -> Iterator[list[str]]:
    """The strings between spaces, ``STEP`` at a time; the last list holds the rest, under two steps."""
    words: list[str] = []
    for part in segments(text):
        words += part.split(" ")
        start = 0
        while len(words) - start >= 2 * STEP:
            yield words[start:start + STEP]
            start += STEP
        words = words[start:]
    yield words


def strength(share: np.ndarray) -> np.ndarray:
    """What the models see of a term's share: from 0 to 1, with rare terms weighing more."""
    return np.sqrt(np.minimum(share / FULL_SHARE, 1))


class Chain:
    """Linear models of 0/1 columns, each also fed with the probabilities of those before it."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.weights = []
        folds = np.arange(len(x)) % FOLDS
        for k in range(y.shape[1]):
            self.weights.append(fit_probability(x, y[:, k], ridge))
            unseen = np.zeros(len(x))
            for fold in range(FOLDS):
                model = fit_probability(x[folds != fold], y[folds != fold, k], ridge)
                unseen[folds == fold] = sigmoid(with_constant(x[folds == fold]) @ model)
            x = np.column_stack([x, unseen])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """A column of probabilities for each category."""
        for weights in self.weights:
            x = np.column_stack([x, sigmoid(with_constant(x) @ weights)])
        return x[:, x.shape[1] - len(self.weights):]


def telling_terms(rows: DataFrame, categories: list[str], count: int) -> list[str]:
    """Up to ``count`` terms for each category that its texts hold far more often than others."""
    sums = [F.sum(c).alias(c) for c in categories]
    sizes = rows.agg(F.count("*").alias("all"), *sums).first()
    found = rows.select(*categories, F.explode(F.map_keys("terms")).alias("term")).groupBy("term").agg(
        F.count("*").alias("all"), *sums)
    chosen: set[str] = set()
    for c in categories:
        inside = (F.col(c) + 0.5) / ((sizes[c] or 0) + 1)
        outside = (F.col("all") - F.col(c) + 0.5) / (sizes["all"] - (sizes[c] or 0) + 1)
        weight = F.col(c) * F.log(inside / outside)
        best = found.where((F.col(c) >= 3) & (inside > 3 * outside)).orderBy(weight.desc(), "term")
        chosen |= {r.term for r in best.select("term").limit(count).collect()}
    return sorted(chosen)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], per_label: int,
              count: int) -> tuple[list[str], Chain | None]:
    """Terms and a chain from about ``per_label`` labelled texts with and without the last category."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found, pa.map_(pa.string(), pa.float64()))],
                [*batch.schema.names[1:], "terms"])

    known = labels.select(F.col("doc_id").cast("long").alias("id"),
                          *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    sample = stored(even_sample(known, categories[-1], per_label, "id"), "label-sample")
    names = ", ".join(f"{c} int" for c in categories)
    texts = docs.select(F.col("doc_id").alias("text_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.join(sample, F.col("text_id") == F.col("id")).select("text", "id", *categories)
                  .mapInArrow(find, f"id long, {names}, terms map<string,double>"), "labelled-terms")
    chosen = telling_terms(rows, categories, count)
    place = {term: k for k, term in enumerate(chosen)}
    held = F.array_intersect(F.map_keys("terms"), F.lit(chosen) if chosen else F.expr("cast(array() as array<string>)"))
    shares = F.transform("held", lambda term: F.col("terms")[term]).alias("shares")
    table = sorted(rows.withColumn("held", held).select("id", *categories, "held", shares).collect())
    if not place or not table:
        return chosen, None
    x = np.zeros((len(table), len(place)))
    for row, r in zip(x, table):
        row[[place[term] for term in r.held]] = r.shares
    return chosen, Chain(strength(x), np.array([[r[c] for c in categories] for r in table], float))


def with_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, categories: list[str],
                  per_label: int = 2000, count: int = 300) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``probabilities``, one for each category, in order.

    Each is the highest of those of the whole text and of its passages.
    ``labelled`` holds the texts (doc_id, text) of ``labels`` (doc_id and 0/1 categories).  A null
    or empty text has no terms, as have all if there is nothing to learn from; probabilities are
    then 0.
    """
    chosen, chain = fit_chain(labelled, labels, categories, per_label, count)
    place = {term: k for k, term in enumerate(chosen)}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}

        def counted(words: list[str]) -> np.ndarray:
            row, counts = np.zeros(len(place)), Counter(words)
            if len(known) > REMEMBERED:
                known.clear()
            for word in set(counts).difference(known):
                known[word] = tuple(place[t] for t in terms(word) if t in place)
            for word, count in counts.items():
                if known[word]:
                    row[list(known[word])] += count
            return row

        def shares(text: str) -> Iterator[np.ndarray]:
            """Each term's share of the words of every passage, if there are several, and of the text."""
            whole, total, before, size = np.zeros(len(place)), 0, None, 0
            for words in steps(text):
                row = counted(words)
                if before is not None:
                    yield (before + row) / (size + len(words))
                whole, total, before, size = whole + row, total + len(words), row, len(words)
            yield whole / total

        for batch in batches:
            for part in slices(batch):
                found = np.zeros((part.num_rows, len(categories)))
                every = ((k, row) for k, text in enumerate(part["text"].to_pylist())
                         for row in shares(text or "") if row.any())
                while chain and (some := list(islice(every, TOGETHER))):
                    at, x = zip(*some)
                    np.maximum.at(found, list(at), chain.predict(strength(np.array(x))))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(list(found), pa.list_(pa.float64()))], ["row", "probabilities"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["row"], StructField("probabilities", ArrayType(DoubleType()))])
    return rows.mapInArrow(judge, schema)


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, categories: list[str],
               limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose probability of the last category is below ``limit``."""
    judged = with_toxicity(docs, labelled, labels, categories)
    return judged.where(F.get("probabilities", F.lit(len(categories) - 1)) < limit).select("row.*")
