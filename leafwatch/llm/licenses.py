"""Licence statements in texts: notice phrases and identifier tags.

One Aho-Corasick pass over a text's words finds all phrases at once.  After an identifier tag
stands a licence expression such as "MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)", which
a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases with the label that each stands for.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "public domain": "public-domain",
}
#: How freely a text under a licence may be used, by the start of its label.
FREEDOM = {
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.6, "cc-by": 0.9, "cc0": 1.0,
    "public-domain": 1.0, "unlicense": 1.0, "apache": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0,
    "mpl": 0.8, "lgpl": 0.7, "agpl": 0.3, "gpl": 0.4, "reserved": 0.0,
}
UNSTATED = 0.5
TAG = "spdx license identifier"
EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+:-]*)")
#: Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def freedom(label: str) -> float:
    """The freedom of the longest known start of ``label``; unknown labels are in the middle."""
    known = [start for start in FREEDOM if label.startswith(start)]
    return FREEDOM[max(known, key=len)] if known else UNSTATED


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences that a lower-case expression names, and how free it is.

    OR leaves the choice, so the freest side counts; AND binds to both, so the strictest does; an
    exception after WITH loosens a licence half-way.  Text after a complete expression is
    ignored.  None if there is no valid expression.
    """
    priority = {"or": 1, "and": 2, "with": 3}
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        word = waiting.pop()
        (more, right), (labels, left) = values.pop(), values.pop()
        if word == "with":
            values.append((labels, (1 + left) / 2))
        else:
            values.append((labels | more, max(left, right) if word == "or" else min(left, right)))

    operand, at = True, 0  # whether an operand comes next
    while found := TOKEN.match(expression, at):
        token, at = found[1], found.end()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token != ")" and token not in priority:
            values.append(({token}, freedom(token)))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and token in priority:
            while waiting and priority.get(waiting[-1], 0) >= priority[token]:
                apply()
            waiting.append(token)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def license_scan(docs: DataFrame, base: dict[str, str] = BASE_PHRASES,
                 more: dict[str, str] = MORE_PHRASES) -> DataFrame:
    """What every row of ``docs`` says about its licence.

    Per row: doc_id, n_words, n_base (places where a phrase of ``base`` stands), first_word and
    last_word (their smallest and largest first word, from 0, or null), base_labels, labels (also
    those of ``more`` and of tagged expressions) and score: how freely the text may be used, by
    its strictest statement, from 0 to 1, and 0.5 if it makes none.  Null and empty texts have no
    words.  Other columns are ignored.
    """
    phrases = {**more, **base, TAG: ""}

    def scan(text: bytes, finder: ahocorasick.Automaton) -> tuple:
        words = text.translate(WORD_BYTES).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        places, ours, labels, scores, at, word = [], set(), set(), [], 0, 0
        for end, phrase in finder.iter(line):
            start = end + 1 - len(phrase)
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at, name = start, phrase.strip()
            if name in base:
                places.append(word)
                ours.add(base[name])
            if name == TAG:
                continue
            labels.add(phrases[name])
        scores = [freedom(label) for label in labels]
        if TAG in line:
            for found in EXPRESSION.findall(text.lower()):
                if result := evaluate(found.decode("utf-8", "replace")):
                    labels |= result[0]
                    scores.append(result[1])
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(ours)), ",".join(sorted(labels)), min(scores, default=UNSTATED))

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for phrase in phrases:
            finder.add_word(f" {phrase} ", f" {phrase} ")
        finder.make_automaton()
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            columns = zip(*[scan(text.as_py() or b"", finder) for text in texts]) if len(texts) else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, kinds)], ["doc_id", *names])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scan_all, "doc_id long, n_words long, n_base long, first_word long, "
                        "last_word long, base_labels string, labels string, score double"))
