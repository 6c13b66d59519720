"""Near-duplicate documents by SimHash fingerprints, found through their bit counts.

A fingerprint has 64 bits; documents link if theirs differ in at most 3. Cut into segments
of two bits, a fingerprint becomes a vector of bit counts, and one differing bit changes one
count by one. So the Manhattan distance of two vectors never exceeds the number of differing
bits: vectors further apart need no look. Of two fingerprints within 3 bits, one half of the
vector is within distance 1. The grid therefore has a cell for each half vector, and a
fingerprint also visits the neighbouring cells at distance 1. Rows that meet in a cell are
compared by the whole vector first and then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.cells import compare_in_cells, roots
from reelsight.llm.components import connected_components
from reelsight.llm.storage import stored
from reelsight.operators.joins import spread_join

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE = 3
MAX_BITS = 3

#: Shingles hashed at once, to bound the memory that a very long text takes.
_AT_ONCE = 1 << 18

_ODD = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64 majority bits of a text's shingle hashes; 0 for a text without words.

    A-Z are lower-cased. Words are separated by ASCII white space; a text with fewer words
    than a shingle has is one shingle. Hashes are XXH64 with seed 42, repeats count each
    time, and a bit is set if more than half of the hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _AT_ONCE):
        part = words[start:start + _AT_ONCE + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in joined), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """docs without its text and with fingerprint long (the 64 bits as a signed number)."""
    kept = [c for c in docs.columns if c not in ("text", "fingerprint")]
    schema = docs.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(marks.view(np.int64))],
                                             names=[*kept, "fingerprint"])

    return docs.select(*kept, "text").mapInArrow(run, schema)


def _pair_counts(marks: np.ndarray) -> np.ndarray:
    """The counts of set bits in each two-bit segment, two bits for each."""
    return (marks & _ODD) + ((marks >> np.uint64(1)) & _ODD)


def _grid_cells(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the grid as (index of the fingerprint, cell, whether it lives there).

    Vectors at distance 1 have sums of different parity. So only those with an even sum
    visit their neighbours.
    """
    counts = _pair_counts(marks)
    index, cells, home = [], [], []
    for half in (0, 1):
        own = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        even = np.bitwise_count(own & np.uint64(0x55555555)) % 2 == 0
        tag = np.uint64(half << 32)
        index.append(np.arange(len(marks)))
        cells.append(own | tag)
        home.append(np.ones(len(marks), dtype=bool))
        for segment in range(16):
            shift = np.uint64(2 * segment)
            digit = (own >> shift) & np.uint64(3)
            for visits, cell in ((even & (digit < 2), own + (np.uint64(1) << shift)),
                                 (even & (digit > 0), own - (np.uint64(1) << shift))):
                at = np.flatnonzero(visits)
                index.append(at)
                cells.append(cell[at] | tag)
                home.append(np.zeros(len(at), dtype=bool))
    return np.concatenate(index), np.concatenate(cells).view(np.int64), np.concatenate(home)


def _near(marks: np.ndarray, i: int, others: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(marks[others] ^ marks[i]) <= max_bits


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints (column fingerprint, distinct) within max_bits, directly or by others.

    Within a cell only the links that hold its components together are returned, so a
    group of very many near copies yields links in proportion to its size, not its square.
    """
    if max_bits > 3:
        raise ValueError("half a vector within distance 1 is sure for up to 3 differing bits only")

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1 << 15):
                own = batch.column("fingerprint").slice(start, 1 << 15).to_numpy()
                index, cell, home = _grid_cells(own.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(own[index]), pa.array(home)],
                                                 names=["cell", "node", "home"])

    def compare(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        marks = table["node"].to_numpy().view(np.uint64)
        home = table["home"].to_numpy()
        counts = _pair_counts(marks)
        sizes = np.diff(bounds)
        cell = np.repeat(np.arange(len(sizes)), sizes)
        a, b = [], []
        # Small cells all at once: each row against the next, the one after it, and so on.
        small = np.flatnonzero(sizes[cell] <= 32)
        for step in range(1, 32):
            left = small[:-step] if len(small) > step else small[:0]
            right = small[step:]
            same = (cell[left] == cell[right]) & (home[left] | home[right])
            if not same.any():
                if not (cell[left] == cell[right]).any():
                    break
                continue
            left, right = left[same], right[same]
            apart = _manhattan(counts[left], counts[right]) <= max_bits
            left, right = left[apart], right[apart]
            close = np.bitwise_count(marks[left] ^ marks[right]) <= max_bits
            a.append(marks[left[close]])
            b.append(marks[right[close]])
        for k in np.flatnonzero(sizes > 32):
            own = np.unique(marks[bounds[k]:bounds[k + 1]])
            root = roots(len(own), lambda i, others: _near(own, i, others, max_bits))
            linked = root != np.arange(len(own))
            a.append(own[linked])
            b.append(own[root[linked]])
        join = lambda parts: pa.array(np.concatenate(parts).view(np.int64) if parts else np.zeros(0, dtype=np.int64))
        return pa.table({"a": join(a), "b": join(b)})

    cells = marks.select("fingerprint").mapInArrow(visits, "cell long, node long, home boolean")
    return compare_in_cells(cells, 28 * marks.count(), compare, "a long, b long")


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of two vectors of 32 counts of 0 to 2, two bits each."""
    # A count of 0, 1, 2 as 00, 01, 11: then differing bits are the distance.
    unary = lambda x: (x | (x >> np.uint64(1))) & _ODD | (x & ~_ODD)
    return np.bitwise_count(unary(a) ^ unary(b))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row of docs (doc_id long, text) with its fingerprint and component, without the text.

    component_id is the smallest doc_id that can be reached over links, the row's own
    included, or null if no row there has an id. Null, empty and blank texts have fingerprint 0 and
    link like any other. Other columns of docs are kept; fingerprint and component_id are
    replaced.
    """
    marked = stored(with_fingerprints(docs.drop("component_id"), shingle), "fingerprints")
    marks = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(marks, max_bits))
    found = found.select(F.col("node").alias("fingerprint"), F.col("root"))
    # Only fingerprints with a link to another have a row in found.
    rooted = stored(marks.join(found, "fingerprint").withColumnRenamed("_first", "_id"), "rooted-fingerprints")
    smallest = rooted.groupBy("root").agg(F.min("_id").alias("_linked"))
    # One group, and one fingerprint, may hold a large part of all rows.
    linked = stored(spread_join(rooted, smallest, ["root"], "fingerprint").select("fingerprint", "_linked"), "linked-fingerprints")
    ids = marks.join(linked, "fingerprint", "left").select(
        "fingerprint", F.least("_first", "_linked").alias("component_id"))
    return spread_join(marked, ids, ["fingerprint"], "doc_id").select(*marked.columns, "component_id")
