"""Helpers for Arrow batches of texts inside tasks.

Python workers see a table as Arrow batches.  The helpers cut a batch into
slices of bounded text size, so that memory does not depend on how long the
texts are, and turn ragged lists of tokens into flat arrays.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
MARKS = ".,;:!?\"'()[]{}<>|*#$%&=~_-"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches whose texts take ``max_bytes`` at most (or are one row), with the texts, null read as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to
            release_memory()  # what one slice took would add up, and the worker stays for other tasks


def release_memory() -> None:
    """Give freed memory back to the system, which Arrow and the C library would keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of glibc only
    if trim:
        trim(0)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of large_string texts laid end to end, and the n + 1 offsets of the texts in them."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i] : starts[i] + lengths[i]]`` for every i, laid end to end."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(total)]


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def word_forms(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of each word's distinct form, the forms (lower case, marks at the ends off), and the n + 1 offsets of the texts in the words."""
    split = pc.utf8_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    forms = pc.utf8_trim(pc.utf8_lower(coded.dictionary), MARKS).dictionary_encode()
    word = forms.indices.to_numpy()[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64)
    return word, forms.dictionary, np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
