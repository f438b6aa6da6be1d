"""Objects that a Python worker keeps from task to task, and batches of text as bytes."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES, LIST_BYTES = 1 << 18, 1 << 21


def kept(key: Any, build: Callable[[], Any]) -> Any:
    """``build()``, made once per worker process.

    Functions reach the workers by value, so their own globals start anew with
    every task; a tokenizer and what it has already seen are worth keeping.
    """
    store = sys.modules.setdefault("vidlake_worker_objects", types.ModuleType("vidlake_worker_objects")).__dict__
    if key not in store:
        store[key] = build()
    return store[key]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, bounds of the rows in them) for whole texts, about 256 KB at a time.

    Null texts are empty. A text is never split, so one longer than a block
    is a block of its own.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        yield first, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def text_lists(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, whole texts) about 2 MB at a time, so that splitting a batch into words stays small. Null texts are empty."""
    lengths = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = lengths[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(lengths, before + LIST_BYTES, "right")))
        yield first, [t or "" for t in column.slice(first, last - first).to_pylist()]
        first = last
