"""Whole texts as arrays of words, one Arrow batch at a time.

The text operators see a batch as a flat array of words and the place where each
document's words begin, so that their per-word work runs in numpy and anything costly
is done once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at once. A document longer than this is a slice of its own, never cut.
SLICE_BYTES = 4 << 20

#: Words are runs of bytes outside space, tab, line feed, vertical tab, form feed and return.
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class Words:
    """The words of a slice of documents.

    values: distinct words; codes: each word's index in values; bounds: where the words of
    document i begin (bounds[i]) and end (bounds[i + 1]).
    """

    values: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text begins; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(data: np.ndarray, keep: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Maximal runs of kept bytes that do not cross a bound, and where each document's runs begin."""
    starts = np.zeros(len(keep) + 1, dtype=bool)
    starts[bounds] = True
    after = np.append(keep[1:], False)
    ends = np.flatnonzero(keep & (starts[1:] | ~after)) + 1
    starts[1:-1] |= ~keep[:-1]
    first = np.flatnonzero(keep & starts[:-1])
    offsets = np.append(0, np.cumsum(ends - first)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data[keep]))
    return found, np.searchsorted(first, bounds)


def split_words(texts: pa.Array) -> Words:
    """The words of every text; null and blank texts have none."""
    data, bounds = text_bytes(texts)
    found, starts = runs(data, ~_BLANK[data], bounds)
    coded = found.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), starts)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive ranges of rows, zero for an empty range."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.result_type(values.dtype, np.int64))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        total[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=total.dtype)
    return total


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many bytes of text, or of one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
