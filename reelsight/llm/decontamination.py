"""Find and remove passages of test items in training texts, with a suffix automaton of all items.

The automaton recognises every run of words that occurs in an item. A text streams through it word by word, and it
tells at each word how long the longest such run is that ends there. Wherever that is a whole
window, the text repeats the item.

Most texts share no two neighbouring words in a row with an item, so a quick look at pairs of words picks the
stretches that can hold a window at all; only these pass through the automaton.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.storage import stored
from reelsight.llm.words import runs, slices, sums, text_bytes
from reelsight.operators.joins import spread_join

#: Consecutive words that count as a copy of an item.
WINDOW = 10

#: Copied spans from this many words on are removed, and in texts of which copies make up this share, all of them are.
LONGEST, COVERAGE = 20, 0.1

#: Words of the items in one automaton, about 100 bytes each. More items take further passes over the texts.
AUTOMATON_WORDS = 1 << 18

SPAN = "struct<first:long,words:long,start:long,bytes:long>"
_SPAN = pa.struct([("first", pa.int64()), ("words", pa.int64()), ("start", pa.int64()), ("bytes", pa.int64())])

#: Words are runs of digits, letters a-z and characters outside ASCII, after A-Z were lower-cased.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SOLID = np.zeros(256, dtype=bool)
_SOLID[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


@dataclass
class Automaton:
    """A generalised suffix automaton over numbered words.

    keys and targets: the transitions, sorted by state * words + word. link and length: the suffix link of
    each state and the length of its longest run of words. items: which items' windows end in a state.
    whole: for items shorter than a window, their length and number, at the state where they end.
    """

    words: list[str]
    window: int
    keys: array = field(default_factory=lambda: array("q"))
    targets: array = field(default_factory=lambda: array("i"))
    link: array = field(default_factory=lambda: array("i"))
    length: array = field(default_factory=lambda: array("i"))
    items: dict[int, set[str]] = field(default_factory=dict)
    whole: dict[int, list[tuple[int, str]]] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    shortest: int = 0

    def next(self, state: int, word: int) -> int | None:
        key = state * len(self.words) + word
        at = bisect_left(self.keys, key)
        return self.targets[at] if at < len(self.keys) and self.keys[at] == key else None

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest run of some item that ends there."""
        state = matched = 0
        for word in words:
            to = self.next(state, word)
            while to is None and state:
                state = self.link[state]
                matched = self.length[state]
                to = self.next(state, word)
            if to is not None:
                state, matched = to, matched + 1
            yield state, matched

    def windows(self, state: int, matched: int) -> Iterator[tuple[int, set[str]]]:
        """Length and items of all windows that end at a place of the stream."""
        at = state
        while at:
            for size, item in self.whole.get(at, ()):
                if size <= matched:
                    yield size, {item}
            if matched >= self.window and self.length[self.link[at]] < self.window <= self.length[at]:
                yield self.window, self.items[at]
            at = self.link[at]


def build(items: list[tuple[str, list[str]]], window: int = WINDOW) -> Automaton:
    """The automaton of items given as (id, words). Items without words take no part."""
    items = [(item, words) for item, words in items if words]
    number = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in items for w in words))}
    following: list[dict[int, int]] = [{}]
    link, length = array("i", [-1]), array("i", [0])

    def state(size: int, moves: dict[int, int], suffix: int) -> int:
        following.append(moves)
        link.append(suffix)
        length.append(size)
        return len(length) - 1

    def target(source: int, word: int) -> int:
        """Where word leads, as a state of its own for runs no longer than those of source and the word."""
        to = following[source][word]
        if length[to] == length[source] + 1:
            return to
        copy = state(length[source] + 1, dict(following[to]), link[to])
        link[to] = copy
        while source >= 0 and following[source].get(word) == to:
            following[source][word] = copy
            source = link[source]
        return copy

    for _, words in items:
        last = 0
        for word in map(number.__getitem__, words):
            if word in following[last]:
                last = target(last, word)
                continue
            own = state(length[last] + 1, {}, 0)
            while last >= 0 and word not in following[last]:
                following[last][word] = own
                last = link[last]
            if last >= 0:
                link[own] = target(last, word)
            last = own

    found = Automaton(list(number), window, link=link, length=length, shortest=min((len(w) for _, w in items), default=0))
    found.shortest = min(found.shortest, window)
    moves = sorted((s * len(number) + w, to) for s, own in enumerate(following) for w, to in own.items())
    found.keys, found.targets = array("q", (k for k, _ in moves)), array("i", (to for _, to in moves))
    pairs = set()
    for item, words in items:
        codes = [number[w] for w in words]
        pairs.update(a * len(number) + b for a, b in zip(codes, codes[1:]))
        if len(codes) < window:
            *_, (end, _) = found.stream(codes)
            found.whole.setdefault(end, []).append((len(codes), item))
            continue
        for end, matched in found.stream(codes):
            if matched >= window:
                while length[link[end]] >= window:
                    end = link[end]
                found.items.setdefault(end, set()).add(item)
    found.pairs = np.array(sorted(pairs), dtype=np.int64)
    return found


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words, where each text's words begin, the texts' bytes that belong to words, and where each text begins."""
    data, bounds = text_bytes(texts)
    lower = _LOWER[data]
    solid = _SOLID[lower]
    found, starts = runs(lower, solid, bounds)
    return found, starts, solid, bounds


def _stretches(codes: np.ndarray, starts: np.ndarray, automaton: Automaton) -> Iterator[tuple[int, int]]:
    """Ranges of words that may hold a window: each neighbouring pair in them occurs in an item."""
    joined = np.zeros(len(codes) + 1, dtype=bool)
    both = np.flatnonzero((codes[1:] >= 0) & (codes[:-1] >= 0)) + 1
    if len(automaton.pairs):
        pair = codes[both - 1] * len(automaton.words) + codes[both]
        at = np.minimum(np.searchsorted(automaton.pairs, pair), len(automaton.pairs) - 1)
        joined[both[automaton.pairs[at] == pair]] = True
    joined[starts] = False
    first = np.flatnonzero((codes >= 0) & ~joined[:-1])
    # A stretch lasts until the first word that is not joined to the one before it.
    breaks = np.append(np.flatnonzero(~joined[:-1]), len(codes))
    last = breaks[np.searchsorted(breaks, first, side="right")]
    long = last - first >= automaton.shortest
    yield from zip(first[long].tolist(), last[long].tolist())


def _overlaps(texts: pa.Array, automaton: Automaton) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each text: its number of words, the spans copied from items, and the ids of these items."""
    words, starts, solid, bounds = _split(texts)
    covered = np.zeros(len(words) + 1, dtype=bool)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    if automaton.words and len(words):
        codes = pc.index_in(words, pa.array(automaton.words, words.type)).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, last in _stretches(codes, starts, automaton):
            own = items[int(np.searchsorted(starts, first, side="right")) - 1]
            for at, (state, matched) in enumerate(automaton.stream(codes[first:last].tolist()), first + 1):
                if matched >= automaton.shortest:
                    for size, which in automaton.windows(state, matched):
                        covered[at - size:at] = True
                        own |= which
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(sums(covered[:-1], starts)):
        own = covered[starts[i]:starts[i + 1]]
        edge = np.flatnonzero(np.diff(own, prepend=False, append=False))
        letters = np.flatnonzero(np.diff(solid[bounds[i]:bounds[i + 1]], prepend=False, append=False))
        for a, b in edge.reshape(-1, 2).tolist():
            start, end = int(letters[2 * a]), int(letters[2 * b - 1])
            spans[i].append({"first": a, "words": b - a, "start": start, "bytes": end - start})
    return np.diff(starts), pa.array(spans, pa.list_(_SPAN)), pa.array([sorted(s) for s in items], pa.list_(pa.string()))


def _automata(items: DataFrame, window: int) -> Iterator[Automaton]:
    """Automata that together hold all items (item_id, text), each of bounded size."""
    known = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and the blank after it take two bytes at least.
    parts = 1 + size // (2 * AUTOMATON_WORDS)
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        words, starts, *_ = _split(rows["text"].combine_chunks())
        flat = words.to_pylist()
        yield build([(item, flat[a:b]) for item, a, b in zip(rows["item"].to_pylist(), starts, starts[1:])], window)


def _scan(docs: DataFrame, automaton: Automaton, kept: list[str]) -> DataFrame:
    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(f"array<{SPAN}>").alias("spans"),
                         F.array().cast("array<string>").alias("items")).schema
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            count, spans, items = _overlaps(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(count.astype(np.int64)), spans, items],
                                             names=schema.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def _merged(spans: Column) -> Column:
    """Spans of several passes as spans that neither touch nor overlap."""
    end = lambda s, a, b: s[a] + s[b]
    longer = lambda x, y, a, b: F.greatest(end(x, a, b), end(y, a, b)) - x[a]

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), longer(last, span, "first", "words").alias("words"),
                          last["start"].alias("start"), longer(last, span, "start", "bytes").alias("bytes"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["first"] + F.try_element_at(done, F.lit(-1))["words"] >= span["first"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{SPAN}>"), add)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """docs with n_words long, spans and items: what its text shares with test items (item_id, text).

    A window is so many consecutive words of an item, or a shorter item as a whole. spans are the stretches of the text
    that lie in some occurrence of a window: first (its word's number from 0), words, start (byte) and bytes. items are the ids, as
    sorted strings, of all items with such a window. A null or blank text has no words; items without an id
    or words are never found. Every row of docs is kept, with its other columns, but for columns of these names, and
    the text only if asked for.

    The items may be many: each automaton holds a bounded part of them, and the texts pass once through each.
    """
    added = ("n_words", "spans", "items")
    kept = [c for c in docs.columns if c not in added and (keep_text or c != "text")]
    automata = _automata(items, window)
    first, second = next(automata), next(automata, None)
    if second is None:
        return _scan(docs, first, kept)
    # Copies of a text share their digest, under which the passes meet. Few texts have any overlap.
    marked = docs.drop(*added).withColumn("_key", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = stored(_scan(marked, first, [*kept, "_key"]), "overlaps")
    passes = [found.where("size(items) > 0").select("_key", "spans", "items")]
    for automaton in [second, *automata]:
        passes.append(stored(_scan(marked, automaton, ["_key"]).where("size(items) > 0").select("_key", "spans", "items"), "overlaps"))
    every = passes[0]
    for more in passes[1:]:
        every = every.union(more)
    joined = stored(every.distinct().groupBy("_key").agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                                         F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
                    .select("_key", _merged(F.col("spans")).alias("spans"), "items"), "overlaps")
    clean = found.join(joined.select("_key"), "_key", "left_anti")
    hit = spread_join(found.drop("spans", "items"), joined, ["_key"], "n_words")
    return clean.unionByName(hit).select(*kept, *added)


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, longest: int = LONGEST,
                    coverage: float = COVERAGE) -> DataFrame:
    """docs whose texts lost the spans that they share with test items, where these exceed a limit.

    A span of at least ``longest`` words is removed. Where all spans together make up at least the share ``coverage`` of a
    text's words, all are. What stood around them stays as it was. Adds the columns of ``find_overlaps``, whose
    spans are those of the text before.
    """
    found = find_overlaps(docs, items, window, keep_text=True)
    total = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    cut = F.filter("spans", lambda s: (s["words"] >= longest) | (total >= F.col("n_words") * coverage))
    data = F.col("text").cast("binary")
    piece = lambda start, size: F.substring(data, (start + 1).cast("int"), size.cast("int"))
    state = F.struct(F.lit(b"").alias("done"), F.lit(0).cast("long").alias("at"))
    text = F.aggregate(cut, state, lambda a, s: F.struct(F.concat(a["done"], piece(a["at"], s["start"] - a["at"])).alias("done"),
                                                         (s["start"] + s["bytes"]).alias("at")),
                       lambda a: F.decode(F.concat(a["done"], piece(a["at"], F.octet_length("text") - a["at"])), "UTF-8"))
    return found.withColumn("text", F.when(F.size(cut) > 0, text).otherwise(F.col("text"))).select(
        *(c for c in docs.columns if c not in ("n_words", "spans", "items")), "n_words", "spans", "items")
