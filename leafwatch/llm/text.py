"""Cutting long texts into pieces that can be worked on one after another."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute


def segments(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` cut at single spaces, which are left out, into segments of about ``size``."""
    start = 0
    while (end := text.find(" ", start + size)) >= 0:
        yield text[start:end]
        start = end + 1
    yield text[start:]


def slices(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``text`` column holds about ``size`` bytes each."""
    start, held = 0, 0
    for k, length in enumerate(pa.compute.binary_length(batch["text"]).to_pylist()):
        held += length or 0
        if held >= size:
            yield batch.slice(start, k + 1 - start)
            start, held = k + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
