"""Token counts of documents under a word-level BPE vocabulary, without building the tokens.

Every distinct word is merged once.  The words of a batch lie in one ragged numpy array of
symbols; in each step every word merges its lowest-ranked pair, all words at the same time,
until no pair is left.  The symbols that remain are its tokens.
"""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.llm.packing import byte_symbols
from leafwatch.llm.text import segments, slices

REMEMBERED = 1_000_000
NO_PAIR = np.iinfo(np.int64).max


class Merges:
    """A BPE vocabulary's merges as sorted arrays."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.inner[byte], self.last[byte] = vocab[symbol], vocab[symbol + suffix]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        made = np.array([vocab[a + b] for a, b in pairs])
        self.rank = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.rank], made[self.rank]

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word; none may be empty."""
        counts = np.zeros(len(words), np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols, of = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        while symbols.size:
            key = symbols * self.size
            key[:-1] += symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), self.keys.size - 1)
            known = self.keys[at] == key
            known[:-1] &= of[1:] == of[:-1]
            known[-1] = False
            rank = np.where(known, self.rank[at], NO_PAIR)
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            lengths = np.diff(np.r_[starts, of.size])
            lowest = np.minimum.reduceat(rank, starts)
            open_ = lowest < NO_PAIR
            counts[of[starts[~open_]]] = lengths[~open_]
            merge = known & (rank == np.repeat(lowest, lengths))
            # In a run such as "aaa" every second pair is merged, from the left.
            place = np.arange(merge.size)
            begins = merge & ~np.r_[False, merge[:-1]]
            merge &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            symbols = np.where(merge, self.made[at], symbols)
            stays = np.repeat(open_, lengths) & ~np.r_[False, merge[:-1]]
            symbols, of = symbols[stays], of[stays]
        return counts


class Counter:
    """Counts tokens; remembers those of words it has seen."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if not {*kinds} <= {"NFC", "Replace", "Lowercase"} or not split["invert"]:
            raise ValueError("the vocabulary must normalise by NFC and case, and drop white space")
        self.lower, self.composed = "Lowercase" in kinds, "NFC" in kinds
        self.split = regex.compile(split["pattern"]["Regex"])
        self.merges = Merges(spec["model"])
        tokens = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, tokens)) or r"(?!)")
        self.known: dict[str, int] = {"": 0}
        self.pieces: dict[str, int] = {}

    def parts(self, word: str) -> list[str]:
        """What is merged on its own in ``word``."""
        if self.composed and not word.isascii():
            word = unicodedata.normalize("NFC", word)
        if self.lower:
            word = word.replace("Σ", "σ").lower()  # lower() alone has a final sigma
        return self.split.findall(word)

    def learn(self, words: set[str]) -> None:
        parts, special = {}, {}
        for word in words:
            special[word] = len(self.special.findall(word)) if "<" in word else 0
            texts = self.special.split(word) if special[word] else [word]
            parts[word] = [p for text in texts for p in self.parts(text)]
        if len(self.pieces) + len(words) > REMEMBERED:
            self.pieces.clear()
        new = list(set().union(*parts.values()).difference(self.pieces))
        if new:
            self.pieces.update(zip(new, self.merges.count([p.encode() for p in new]).tolist()))
        for word, some in parts.items():
            self.known[word] = special[word] + sum(map(self.pieces.__getitem__, some))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        totals = [0] * len(texts)
        pieces = ((k, part) for k, text in enumerate(texts) for part in segments(text))
        while some := list(itertools.islice(pieces, 1000)):
            words = [part.replace("\n", " ").split(" ") for _, part in some]
            distinct = set().union(*words)
            if len(self.known) > REMEMBERED:
                self.known = {"": 0}
            self.learn(distinct.difference(self.known))
            for (k, _), of in zip(some, words):
                totals[k] += sum(map(self.known.__getitem__, of))
        return totals


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row of ``docs``.

    Special tokens spelled out in a text count as one token each, none are added, and nothing is
    cut.  A null or empty text has no bytes and no tokens.  Other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in batches:
            for part in slices(batch):
                counts = counter.count([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
