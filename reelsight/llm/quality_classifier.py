"""A quality classifier: logistic regression over hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, which adapt the step of each
weight to how often its n-gram occurs. A text's score is the sparse dot product of the weights
with its n-gram frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.words import Words, slices, split_words, sums

#: Hash buckets of the n-grams, one weight each.
BUCKETS = 1 << 18

#: Labelled texts at most that the weights are learned from; all are used if there are fewer.
TRAINING_TEXTS = 12_000

#: Texts for one learner. The weights of several learners are averaged.
LEARNER_TEXTS = 3_000

PASSES = 4

#: Step size and its damping, and the strength of the pull of weights to zero.
ALPHA, BETA, L1, L2 = 0.5, 0.01, 0.0005, 0.0001

#: The hash of a word that repeats the one before it.
_SAME = 0x5EED


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(crc32, values.cast(pa.large_binary()).to_pylist()), dtype=np.uint64, count=len(values))


def ngram_buckets(words: Words) -> np.ndarray:
    """Four buckets for each word: the word and its shape, each alone and with the one before.

    A shape is the word with its letters and digits run together, such as Aa, or a*** for
    the***, and lets rare words share what is learned. A word equal to the one before it
    makes the same pair whatever the word.
    """
    shapes = words.values
    for pattern, sign in ((r"\p{Lu}{2,}", "AA"), (r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    word = _hashes(words.values)[words.codes] if len(words.codes) else np.zeros(0, dtype=np.uint64)
    shape = _hashes(shapes.dictionary)[shapes.indices.to_numpy(zero_copy_only=False)[words.codes]] if len(words.codes) else word
    first = np.zeros(len(word), dtype=bool)
    first[words.bounds[:-1][words.counts > 0]] = True
    same = np.append(False, words.codes[1:] == words.codes[:-1])[:len(word)] & ~first
    prime = np.uint64(0x9E3779B97F4A7C15)
    found = []
    for kind, own in enumerate((word, shape)):
        before = np.where(first, np.uint64(1), np.append(np.uint64(1), own[:-1])[:len(own)])
        pair = np.where(same, np.uint64(_SAME), before * np.uint64(31) + own)
        for mix in (own + np.uint64(2 * kind << 40), pair + np.uint64(2 * kind + 1 << 40)):
            found.append(mix * prime >> np.uint64(64 - 18))
    return np.stack(found, axis=1).astype(np.int64) % BUCKETS


def follow_the_leader(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = PASSES) -> np.ndarray:
    """Weights for texts given as (buckets, frequencies); the last weight is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(texts)):
            at, x = texts[k]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[k]) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient ** 2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, use: Column | None = None, texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Learn weights from docs (doc_id, text) and labels (doc_id, quality 0 or 1) where use holds on doc_id.

    At most about ``texts`` labelled texts are used, chosen by a hash. Labels that are null,
    and texts that are null, teach nothing; without any labelled text all weights are 0.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").alias("_label"))
    known = known if use is None else known.where(use)
    total = known.count()
    if total > texts:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * texts / total))
    learners = max(1, round(min(total, texts) / LEARNER_TEXTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, marks = [], []
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            buckets = ngram_buckets(words)
            for i, label in enumerate(batch.column("_label").to_pylist()):
                own = buckets[words.bounds[i]:words.bounds[i + 1]]
                if len(own):
                    at, times = np.unique(own, return_counts=True)
                    seen.append((np.append(at, BUCKETS), np.append(times / len(own), 1.0)))
                    marks.append(label)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([follow_the_leader(seen, marks).astype("<f4").tobytes()])], names=["weights"])

    # The labels are bounded by the parameter above, so the texts need no shuffle to meet them.
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "_label")
    # A learner's weights depend on the order of its texts, so that is fixed too.
    order = F.xxhash64("text")
    learned = (sample.repartitionById(learners, F.pmod(order, F.lit(learners)).cast("int"))
               .sortWithinPartitions(order, "_label").mapInArrow(run, "weights binary"))
    found = [np.frombuffer(r["weights"], dtype="<f4") for r in learned.collect()]
    return np.mean(found, axis=0) if found else np.zeros(BUCKETS + 1, dtype="<f4")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """docs with score double: how likely a text is good, between 0 and 1.

    Null and blank texts have no n-gram and score 0. Every row and column is kept, but for a
    column named score, which is replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            n = words.counts
            each = weights[ngram_buckets(words)].sum(axis=1, dtype=np.float64)
            dot = sums(each, words.bounds) / np.maximum(n, 1) + weights[BUCKETS]
            found = np.where(n > 0, 1 / (1 + np.exp(-np.clip(dot, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found)], names=[*kept, "score"])

    return docs.select(*kept).mapInArrow(run, schema)
