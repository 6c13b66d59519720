"""Pack tokenized documents into as few training sequences as possible.

How well documents fit together depends on their lengths alone, and there are no more
lengths than a sequence has tokens. So the plan is made on the driver from the number of
pieces of each length, and every piece finds its place from its rank among those of its
length: the plan is global, and no task or driver ever sees more than counts.

Lengths that provably go together in some best packing are fixed first (Martello and
Toth's dominance reduction); what remains is packed best-fit, longest first.

Documents may have a place in an order, such as a mix of sources. Pieces of one length are
alike to the plan, so they are dealt out by place: the sequences follow the order, and are no more.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.llm.storage import stored
from reelsight.llm.words import slices, split_words
from reelsight.operators.ranking import global_positions

SEQUENCE_TOKENS = 2048

#: Follows every document.
END = 0

#: Pieces of one length that are numbered together at most, about. A common length is numbered in parts.
RANK_ROWS = 100_000

#: Stretches of an order that the plan is spread over, so that a sequence holds pieces from one stretch, about.
STRETCHES = 16

Contents = tuple[tuple[int, int], ...]


class WordTokenizer:
    """Token ids of texts under a tokenizer whose tokens never span white space.

    Such a tokenizer gives a text the ids of its words, one after another, so each distinct
    word is encoded once. Runs of Latin letters and of ASCII punctuation are by far the most
    and go straight to the merge rules; every other word takes the tokenizer's full path.
    """

    #: Words made of letters A-Z, a-z and U+00C0 to U+00FF, then punctuation without an apostrophe.
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")

    #: Encodings remembered at most.
    _REMEMBERED = 200_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        plain = [chr(c) for c in range(33, 256) if self._PLAIN.fullmatch(chr(c))]
        mapped = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in plain}
        self.to_bytes = str.maketrans(mapped)
        self.known: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        ids = self.known.get(run)
        if ids is None:
            found = self.tokenizer.model.tokenize(run.translate(self.to_bytes)) if run else []
            ids = self.known[run] = array("I", [t.id for t in found]).tobytes()
        return ids

    def word(self, word: str) -> bytes:
        """The ids of a word, four bytes each."""
        letters, marks = self._PLAIN.match(word).groups()
        if len(letters) + len(marks) < len(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return self._run(letters.lower()) + self._run(marks) if marks else self._run(letters.lower())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        words = split_words(texts)
        if len(self.known) > self._REMEMBERED:
            self.known = {}
        ids = [self.word(w) for w in words.values.to_pylist()]
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        for low, high in zip(words.bounds[:-1], words.bounds[1:]):
            codes = words.codes[low:high]
            each = sizes[codes]
            ends = np.cumsum(each)
            yield flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[codes] - ends + each, each)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each process, so that a later task finds the words an earlier one encoded."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, place: str | None = None) -> DataFrame:
    """Tokenize docs (doc_id, text) and cut those longer than a sequence.

    Returns doc_id and, for each piece, piece int, start long (its document's tokens before
    it), length long and ids_crc32 long, over the ids as little-endian 32-bit numbers. Each
    document ends with END; a null or blank text is that token alone. A column named by place
    is kept, other columns are dropped.
    """
    kept = ["doc_id", *([place] if place else [])]
    schema = docs.select(*kept, F.lit(0).alias("piece"),
                         *(F.lit(0).cast("long").alias(c) for c in ("start", "length", "ids_crc32"))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer)
        end = np.array([END], dtype="<u4").tobytes()
        for batch in slices(batches):
            row, piece, start, length, crc = [], [], [], [], []
            for i, ids in enumerate(coder.encode(batch.column("text"))):
                own = ids.astype("<u4").tobytes() + end
                for k, at in enumerate(range(0, len(own), 4 * tokens)):
                    part = own[at:at + 4 * tokens]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row, pa.int64())) for c in kept), pa.array(piece, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in (start, length, crc))], names=schema.names)

    return docs.select(*kept, "text").mapInArrow(run, schema)


def _dominating(size: int, counts: dict[int, int], sizes: list[int], capacity: int) -> Contents | None:
    """What to put beside an item so that no other choice can lead to fewer bins, if that is provable.

    A choice dominates another if the other's items can be swapped against single larger ones
    of it. sizes: those with a count above 0, ascending.
    """
    room = capacity - size
    least = []
    for s in sizes:
        least += [s] * min(3, counts[s] - (s == size))
        if len(least) >= 3 or s > room:
            break
    if not least or least[0] > room:
        return ((size, 1),)
    others = [s for s in sizes[:bisect_left(sizes, room + 1)] if counts[s] > (s == size)]
    large = others[-1]
    one = ((size, 1), (large, 1)) if large != size else ((size, 2),)
    # The largest that fits fills the bin, or nothing else fits beside any second item.
    if large == room or len(least) < 2 or least[0] + least[1] > room:
        return one
    if len(least) >= 3 and sum(least[:3]) <= room:
        return None
    # Two more items fit at most. Compare the largest one with the fullest pair.
    left = lambda s, *taken: counts[s] - sum(s == t for t in (size, *taken))
    pair = 0
    for a in others:
        rest = bisect_left(others, room - a + 1) - 1
        while rest >= 0 and left(others[rest], a) < 1:
            rest -= 1
        if rest >= 0:
            pair = max(pair, a + others[rest])
    if pair <= large:
        return one
    # The largest with the largest beside it dominates unless two items above the latter fit.
    second = next((s for s in reversed(others) if s <= room - large and left(s, large) > 0), None)
    if second is None:
        return None
    above = [s for s in others if s > second for _ in range(min(2, left(s)))][:2]
    if len(above) == 2 and sum(above) <= room:
        return None
    found: dict[int, int] = {}
    for s in (size, large, second):
        found[s] = found.get(s, 0) + 1
    return tuple(found.items())


def plan_bins(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, Contents]]:
    """Groups of equal bins for so many items of each size: (bins, ((size, items in each bin), ...))."""
    counts = {s: n for s, n in counts.items() if n}
    sizes = sorted(counts)
    groups: list[tuple[int, Contents]] = []

    for size in reversed(sizes.copy()):
        while counts.get(size):
            fixed = _dominating(size, counts, sizes, capacity)
            if fixed is None:
                break
            # Taking items away never makes the choice worse, so it holds as often as they last.
            times = min(counts[s] // n for s, n in fixed)
            groups.append((times, fixed))
            for s, n in fixed:
                counts[s] -= times * n
                if not counts[s]:
                    del counts[s]
                    sizes.remove(s)

    # Best fit for all items of a size at once. Open bins, by the room left in them.
    open_bins: dict[int, list[tuple[int, Contents]]] = {}
    rooms: list[int] = []

    def leave(bins: int, contents: Contents, room: int) -> None:
        if room not in open_bins:
            open_bins[room] = []
            insort(rooms, room)
        open_bins[room].append((bins, contents))

    for size in reversed(sizes):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                bins, contents, room = left, (), capacity
            else:
                room = rooms[at]
                bins, contents = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            # The fullest bin that an item fits stays the fullest for the next one.
            each = min(room // size, left)
            filled = min(bins, left // each)
            leave(filled, (*contents, (size, each)), room - each * size)
            if contents and bins > filled:
                leave(bins - filled, contents, room)
            left -= filled * each
    return groups + [g for part in open_bins.values() for g in part]


def _spread(groups: list[tuple[int, Contents]], stretches: int) -> Iterator[tuple[int, Contents]]:
    """The bins of each group dealt evenly over so many stretches, one stretch after another."""
    for stretch in range(stretches):
        for k, (bins, contents) in enumerate(groups):
            # Groups of few bins start at different stretches.
            shift = 7 * k % stretches
            part = (bins * (stretch + 1) + shift) // stretches - (bins * stretch + shift) // stretches
            if part:
                yield part, contents


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, place: str | None = None) -> DataFrame:
    """pieces (length between 1 and tokens) with sequence_id long and offset long added.

    Every piece gets a place; pieces in a sequence follow one another from offset 0 without
    gaps. An empty table gives an empty result. Existing columns of these names are replaced.

    place names a column of whole numbers from 0, spread about evenly. Sequences are then numbered
    by the mean place of their pieces, and the column is dropped.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    names = pieces.columns
    parts = 1 + pieces.count() // RANK_ROWS
    if place:
        last = pieces.agg(F.max(place)).first()[0] or 0
        pieces = pieces.withColumn("_group", F.expr(f"`{place}` div {last // parts + 1}"))
    else:
        pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(parts)))
    groups = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    # For each length, ranges of ranks and the bins that they fill.
    taken, entries, first_bin = dict.fromkeys(counts, 0), [], 0
    for bins, contents in _spread(plan_bins(counts, tokens), STRETCHES if place else 1):
        offset = 0
        for length, each in contents:
            entries.append((length, taken[length], first_bin, each, offset))
            taken[length] += bins * each
            offset += length * each
        first_bin += bins
    plan = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5).T
    keys = (plan[0] << 48) + plan[1]

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    # Only equal rows tie, so the same pieces always get the same places.
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*([place] if place else []), F.xxhash64(*names)))
    ranked = (pieces.withColumn("_rank", within - 1).join(firsts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_first")))
    schema = pieces.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            entry = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            _, first, bin_, each, offset = plan[:, entry]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(bin_ + (rank - first) // each),
                 pa.array(offset + (rank - first) % each * length)], names=schema.names)

    packed = ranked.select(*names, "_rank").mapInArrow(seat, schema)
    if not place:
        return packed
    packed = stored(packed, "packed")
    means = packed.groupBy(F.col("sequence_id").alias("_bin")).agg(F.avg(place).alias("_mean"))
    numbered = global_positions(means, [F.col("_mean"), F.col("_bin")], "_number")
    return (packed.join(numbered, packed.sequence_id == numbered._bin)
            .withColumn("sequence_id", F.col("_number").cast("long")).drop("_bin", "_mean", "_number", place))
