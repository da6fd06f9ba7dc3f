"""Packing tokenized documents into training sequences of a fixed length.

Pieces are dealt to groups that each fit in one task, and every group is packed best-fit
decreasing.  Lower bounds from dual feasible functions certify a group's number of sequences.
Groups with a gap to their bound hand on the documents of their emptiest sequences, and every
group hands on its last one; these documents meet in new, fewer groups and are packed again.
"""

from __future__ import annotations

import itertools
import json
import math
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leafwatch.llm.groups import whole_groups
from leafwatch.llm.tables import stored
from leafwatch.llm.text import segments, slices

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{1000}")
EDGE = re.compile(r" \s|\s | $")
#: Words whose ids a task remembers.
REMEMBERED = 500_000
#: Pieces packed together, on average.
GROUP = 50_000
#: Sequences that a group hands on for each one it has above its bound.
HANDED_ON = 16
ROUNDS = 6


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def encoder(vocabulary: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids under a byte-level BPE vocabulary (JSON text).

    The ids are little-endian unsigned 32-bit integers.
    """
    spec = json.loads(vocabulary)
    symbols, vocab = byte_symbols(), spec["model"]["vocab"]
    merged = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))]
              for pair in spec["model"]["merges"]]
    if merged != sorted(merged) or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("the vocabulary must be byte-level with ids in merge order")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): rank for token, rank in vocab.items()
             if token not in special}
    coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                              special_tokens=special)
    spaced = np.zeros(max(vocab.values()) + 2, bool)  # tokens that begin with a space
    spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
    known: dict[str, bytes] = {}  # the ids of a space and a word

    def encode(text: str) -> bytes:
        if LONG_GAP.search(text):  # too deep for the faster coder's pattern
            ids = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
        elif any(token in text for token in special):
            ids = coder.encode(text, allowed_special="all")
        else:
            ids = coder.encode_ordinary(text)
        return array("I", ids).tobytes()

    def learn(words: set[str]) -> None:
        line = " " + " ".join(words)
        if EDGE.search(line) or any(token in line for token in special):
            words = {w for w in words if w and not w[0].isspace() and not w[-1].isspace()}
            odd = {w for w in words if any(token in w for token in special)}
            known.update((word, encode(f" {word}")) for word in odd)
            words -= odd
            line = "".join(f" {word}" for word in words)
        ids = np.array(coder.encode_ordinary(line), "<u4")
        data, starts = ids.tobytes(), (4 * np.flatnonzero(spaced[ids])).tolist()
        known.update(zip(words, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))))

    def encode_texts(texts: list[str]) -> list[bytes]:
        # No token spans the place before a single space, so words are looked up one by one;
        # texts with white space next to a space, which aren't made of such words, are encoded whole.
        ids: list[list[bytes]] = [[] for _ in texts]
        whole = set()
        pieces = ((k, part) for k, text in enumerate(texts) for part in segments(text))
        while some := list(itertools.islice(pieces, 1000)):
            split = [part.split(" ") for _, part in some]
            if new := set().union(*split).difference(known):
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = set().union(*split)
                learn(new)
            for (k, _), words in zip(some, split):
                try:
                    if not ids[k]:
                        ids[k].append(encode(words[0]) if words[0] in known else known[""])
                        del words[0]
                    ids[k].append(b"".join(map(known.__getitem__, words)))
                except KeyError:
                    whole.add(k)
        return [encode(text) if k in whole else b"".join(ids[k]) for k, text in enumerate(texts)]

    return encode_texts


def tokenized(docs: DataFrame, vocabulary_path: str, capacity: int = 2048,
              end_id: int = 0) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids.

    ids holds the piece's token ids as little-endian unsigned 32-bit integers.  Each document
    ends with ``end_id``; a null text is an empty one.  Documents of more than ``capacity``
    ids are cut; all pieces but the first are then full.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary), array("I", [end_id]).tobytes()
        for batch in batches:
            for part in slices(batch):
                rows = []
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(texts)):
                    ids += end
                    stops = range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)
                    start = 0
                    for piece, stop in enumerate(stops):
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                        start = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences below which ``lengths`` can't be packed.

    Each dual feasible function changes the lengths so that whatever fits in a sequence still
    does; the sum of changed lengths is then a lower bound.  One kind counts lengths above
    capacity - t as full and drops those below t, the other rounds down to steps of 1/k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    total = np.r_[0, np.cumsum(sizes * counts)]
    number = np.r_[0, np.cumsum(counts)]
    t = np.r_[0, sizes[2 * sizes <= capacity]]
    low, high = np.searchsorted(sizes, t), np.searchsorted(sizes, capacity - t, "right")
    best = (total[high] - total[low] + (number[-1] - number[high]) * capacity).max()
    bound = -(-int(best) // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        changed = np.where(scaled % capacity, scaled // capacity * capacity * (k + 1), scaled * k)
        bound = max(bound, -(-int((changed * counts).sum()) // (k * (k + 1) * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's sequence and offset, and the room left in each."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[int] = []  # the different amounts of room, ascending
    having: dict[int, list[int]] = {}  # sequences by room
    left: list[int] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        if (at := bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            into = having[room].pop()
            if not having[room]:
                del having[room], rooms[at]
        else:
            room, into = capacity, len(left)
            left.append(capacity)
        sequence[k], offset[k] = into, capacity - room
        left[into] = room = room - length
        if room and room not in having:
            having[room] = []
            insort(rooms, room)
        if room:
            having[room].append(into)
    return sequence, offset, np.array(left)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence_id and offset at which each lies; offsets have no gaps.

    ``pieces`` has a ``length`` of 1 to ``capacity``; other columns are returned as they are,
    but for a sequence_id or offset, which are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("long"),
                                F.monotonically_increasing_id().alias("number")), "pieces")
    places, waiting = [], rows.select("number", "length")
    for turn in range(ROUNDS):
        groups = math.ceil(waiting.count() / GROUP)
        if not groups:
            break
        final = groups == 1 or turn == ROUNDS - 1

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, ["part"]):
                parts = table["part"].to_numpy()
                for part in np.unique(parts):
                    one = table.filter(pa.array(parts == part))
                    lengths = one["length"].to_numpy()
                    sequence, offset, room = best_fit(lengths, capacity)
                    gap = len(room) - fewest_sequences(lengths, capacity)
                    again = np.zeros(len(room), bool)
                    if not final:
                        again[np.argsort(-room, kind="stable")[:1 + HANDED_ON * gap]] = True
                    first = (turn << 56) + (int(part) << 24)
                    yield pa.RecordBatch.from_arrays(
                        [one["number"].combine_chunks(), one["length"].combine_chunks(),
                         pa.array(first + sequence), pa.array(offset), pa.array(again[sequence])],
                        ["number", "length", "sequence_id", "offset", "again"])

        dealt = (waiting.withColumn("part", F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(groups)))
                 .repartition("part").sortWithinPartitions("part", "number"))
        packed = stored(dealt.mapInArrow(
            fill, "number long, length long, sequence_id long, offset long, again boolean"), "packed")
        places.append(packed.where("not again").select("number", "sequence_id", "offset"))
        waiting = packed.where("again").select("number", "length")
    if not places:
        return rows.select("row.*", F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset"))
    placed = places[0]
    for more in places[1:]:
        placed = placed.unionByName(more)
    return rows.select("row", "number").join(placed, "number").select("row.*", "sequence_id", "offset")
