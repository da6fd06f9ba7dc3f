"""The language of texts: first the family, then the language within it.

Families and the languages of a family are told apart by linear support vector machines, one for
each pair of them, over how often letters follow each other in the whole text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafwatch.llm.linear import even_sample, fit_margin, sigmoid, with_constant

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sr", "uk"),
}
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Letters a-z are kinds 1 to 26 in either case, bytes of other letters 27 to 31, the rest 0.
KIND = np.array([b & 31 if chr(b).isalpha() and b < 128 else 27 + b % 5 if b > 127 else 0
                 for b in range(256)], np.uint16)


def letter_pairs(texts: pa.Array) -> np.ndarray:
    """A row per text: the root of the share of each pair of neighbouring letter kinds."""
    table = np.zeros((len(texts), 1024))
    for row, text in zip(table, texts.cast(pa.binary())):
        kinds = KIND[np.frombuffer(text.as_py() or b"", np.uint8)]
        for k in range(0, kinds.size, 1 << 20):
            part = kinds[k:k + (1 << 20) + 1]
            row += np.bincount(part[:-1] * 32 + part[1:], minlength=1024)
    table[:, 0] = 0
    return np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))


class Pairwise:
    """One-versus-one machines for a set of classes."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, ridge: float):
        self.classes = sorted(set(labels))
        self.machines = {}
        for a, b in itertools.combinations(range(len(self.classes)), 2):
            some = np.isin(labels, [self.classes[a], self.classes[b]])
            self.machines[a, b] = fit_margin(x[some], labels[some] == self.classes[a], ridge)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each row and a score from 0 to 1."""
        support = np.zeros((len(x), len(self.classes)))
        for (a, b), weights in self.machines.items():
            chance = sigmoid(4 * (with_constant(x) @ weights))
            support[:, a] += chance
            support[:, b] += 1 - chance
        best = support.argmax(axis=1)
        return (np.array(self.classes, object)[best],
                support.max(axis=1) / max(1, len(self.classes) - 1))


class Languages:
    """Family and language machines fitted on labelled rows."""

    def __init__(self, x: np.ndarray, languages: np.ndarray, ridge: float = 0.01):
        family = {name: f for f, names in FAMILIES.items() for name in names}
        families = np.array([family.get(name, name) for name in languages], object)
        self.families = Pairwise(x, families, ridge)
        self.within = {f: Pairwise(x[families == f], languages[families == f], ridge)
                       for f in self.families.classes}

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, scores = self.families.predict(x)
        if len(self.families.classes) == 1:
            scores = np.ones(len(x))
        languages = families.copy()
        for name, pairs in self.within.items():
            some = families == name
            languages[some], inner = pairs.predict(x[some])
            if len(pairs.classes) > 1:
                scores[some] *= inner
        return languages, scores


def fit_languages(docs: DataFrame, per_language: int = 400) -> Languages | None:
    """Machines fitted on about ``per_language`` texts of each non-null ``lang`` of ``docs``."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = letter_pairs(batch["text"]).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([row.tobytes() for row in pairs], pa.binary())], ["lang", "pairs"])

    rows = (even_sample(docs.where("text is not null"), "lang", per_language)
            .select("lang", "text").mapInArrow(features, "lang string, pairs binary").collect())
    if not rows:
        return None
    rows.sort()
    return Languages(np.array([np.frombuffer(r.pairs, "<f4") for r in rows], float),
                     np.array([r.lang for r in rows], object))


def predict_languages(docs: DataFrame, learn: Column, per_language: int = 400) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text, lang).

    Machines are fitted on a bounded sample of the rows for which ``learn`` holds and applied to
    the text alone.  A text that is null or has no letter is "und" with score 0, and so are all if
    nothing can be learned.  Other columns are ignored.
    """
    known = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    model = fit_languages(docs.where(learn).select(*known, F.col("lang").cast("string")), per_language)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                texts = part["text"]
                names = np.full(len(texts), UNKNOWN, object)
                scores = np.zeros(len(texts))
                some = np.array([bool(LETTER.search(t.as_py() or "")) for t in texts])
                if model and some.any():
                    names[some], scores[some] = model.predict(letter_pairs(texts.filter(pa.array(some))))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(*known).mapInArrow(predict, "doc_id long, lang_pred string, score double")
