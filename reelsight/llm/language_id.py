"""Language identification by how well each language's piece frequencies explain a text.

Each language has a probability for every piece of one public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, found by the
forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.pieces import endings, read_pieces, score_words
from reelsight.llm.words import slices, split_words, sums

#: Texts of each language at most that its piece frequencies are learned from; all are used if there are fewer.
TRAINING_TEXTS = 2_500

#: Letters whose probability is surely a number above zero. Longer runs, as in scripts without spaces, are scored by logarithms.
SHORT = 24

WORD_START = "▁"

UNKNOWN = "und"

#: Text whose distinct words are looked at together: more text repeats more of its words.
SLICE_BYTES = 12 << 20


@dataclass
class LanguageModel:
    """probabilities[i, j]: piece i in language j. The last four rows are for letters without a piece."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray


def _letter_runs(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words, a mark before their letters and no other characters, each word's index among them, and bounds.

    A word without letters is empty.
    """
    words = split_words(texts)
    bare = pc.replace_substring_regex(pc.utf8_lower(words.values), r"[^\pL]+", "")
    bare = pc.replace_substring_regex(bare, r"^(.)", WORD_START + r"\1").dictionary_encode()
    index = bare.indices.to_numpy(zero_copy_only=False)
    return bare.dictionary.to_pylist(), index[words.codes] if len(index) else words.codes, words.bounds


def train(docs: DataFrame, model: str, use: Column | None = None, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn piece frequencies from docs (text, lang) where lang is known and use holds.

    At most about ``texts`` texts of each language are read, chosen by a hash, so that rare languages are learned too. A piece
    counts wherever it occurs in a word; what returns to the driver is one sum for each language and piece.
    """
    pieces = [p for p in read_pieces(model) if p == WORD_START or p.removeprefix(WORD_START).isalpha()]
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known if use is None else known.where(use)
    # One row for each language, of which the world has few.
    shares = F.broadcast(known.groupBy("lang").agg((F.lit(texts) / F.count(F.lit(1))).alias("_share")))
    known = known.join(shares, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("_share") * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {p: i for i, p in enumerate(pieces)}
        longest = max(map(len, pieces))
        for batch in slices(batches):
            names = batch.column("lang").dictionary_encode()
            language = names.indices.to_numpy(zero_copy_only=False)
            words, codes, bounds = _letter_runs(batch.column("text"))
            of_word = np.repeat(language, np.diff(bounds))
            found = [[numbers[w[i:j]] for i in range(len(w)) for j in range(i + 1, min(len(w), i + longest) + 1)
                      if w[i:j] in numbers] for w in words]
            flat = np.array([n for f in found for n in f], dtype=np.int64)
            owner = np.repeat(np.arange(len(words)), [len(f) for f in found])
            for k, name in enumerate(names.dictionary.to_pylist()):
                times = np.bincount(codes[of_word == k], minlength=len(words))
                counts = np.bincount(flat, weights=times[owner], minlength=len(pieces)).astype(np.int64)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                                 names=["lang", "piece", "n"])

    rows = (known.select("lang", "text").mapInArrow(run, "lang string, piece long, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("piece", "n")).alias("counts")).collect())
    languages = sorted(r["lang"] for r in rows)
    counts = np.full((len(pieces) + 4, len(languages)), 0.1)
    for r in rows:
        at, n = np.array(r["counts"], dtype=np.int64).T
        counts[at, languages.index(r["lang"])] += n
    return LanguageModel(languages, pieces, counts / counts.sum(axis=0))


def word_scores(words: list[str], pieces: dict[str, int | None], probabilities: np.ndarray) -> np.ndarray:
    """The log-probability of each distinct word in each language, over all its segmentations."""
    short = np.array([len(w) <= SHORT for w in words], dtype=bool)
    scores = np.zeros((len(words), probabilities.shape[1]))
    part = lambda which: [words[k] for k in np.flatnonzero(which)]
    scores[short] = np.log(score_words(part(short), pieces, np.ones(probabilities.shape[1]), np.multiply, probabilities, np.add))
    if not short.all():
        scores[~short] = score_words(part(~short), pieces, scores[0] * 0, np.add, np.log(probabilities), np.logaddexp)
    return scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs without its text and with lang_pred string and score double.

    score is the probability of the language for an average word of the text, so that it says
    how clear the text is and not how long. Texts that are null or have no letter get UNKNOWN
    and score 0, as does every text if the model has no language. Columns named lang_pred or
    score are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = endings(model.pieces)
        for batch in slices(batches, most=SLICE_BYTES):
            best = np.full(batch.num_rows, len(model.languages))
            score = np.zeros(batch.num_rows)
            words, codes, bounds = _letter_runs(batch.column("text"))
            if words and model.languages:
                lettered = np.array([bool(w) for w in words])
                n = sums(lettered[codes], bounds)
                logs = word_scores(words, ways, model.probabilities)
                total = np.stack([sums(logs[:, j][codes], bounds) for j in range(logs.shape[1])], axis=1)
                some = np.flatnonzero(n)
                best[some] = total[some].argmax(axis=1)
                mean = (total[some] - total[some].max(axis=1, keepdims=True)) / n[some, None]
                score[some] = 1 / np.exp(mean).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=[*kept, "lang_pred", "score"])

    return docs.select(*kept, "text").mapInArrow(run, schema)
