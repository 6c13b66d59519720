"""Token counts of documents under a unigram tokenizer, without tokenizing each text.

A unigram tokenizer cuts each word into the likeliest pieces. The distinct words of a batch
share a trie in which the best score of each beginning is computed once; the token count
stored at a word's last node then serves all its occurrences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.pieces import endings, read_pieces, score_words
from reelsight.llm.words import slices, split_words, sums

WORD_START = "▁"

#: Text whose distinct words are looked at together: more text repeats more of its words.
SLICE_BYTES = 12 << 20

#: The cost of a way to cut a word holds its number of tokens in the lowest bits. So
#: the cheapest way is the likeliest, and of equally likely ones the one with fewer tokens.
_TOKEN_BITS = 20
_COST_UNITS = 1 << 16

#: Characters of a word whose tokens surely fit in these bits: one without a piece takes up to four.
_FITTING = (1 << _TOKEN_BITS - 2) - 1


def piece_costs(pieces: int) -> np.ndarray:
    """Costs by piece number: minus the log of a probability that falls as one over the rank.

    The vocabulary lists its pieces from frequent to rare but has no probabilities, so they
    follow Zipf's law. Numbers -4 to -1 stand for characters written as so many byte tokens,
    each as costly as the rarest piece.
    """
    total = np.log(np.sum(1 / np.arange(1, pieces + 1)))
    cost = np.rint((np.log(np.arange(1, pieces + 1)) + total) * _COST_UNITS).astype(np.int64)
    byte = np.arange(4, 0, -1, dtype=np.int64)
    return np.append((cost << _TOKEN_BITS) + 1, ((cost[-1] << _TOKEN_BITS) + 1) * byte)


def count_tokens(words: list[str], pieces: dict[str, int | None], costs: np.ndarray) -> np.ndarray:
    """Tokens of each distinct word in its likeliest cut."""
    marked = [WORD_START + w for w in words]
    long = [k for k, w in enumerate(marked) if len(w) > _FITTING]
    best = score_words([w if len(w) <= _FITTING else "" for w in marked], pieces, np.zeros((), dtype=np.int64), np.add, costs, np.minimum)
    tokens = best & ((1 << _TOKEN_BITS) - 1)
    tokens[long] = [count_long(marked[k], pieces, costs) for k in long]
    return tokens


def count_long(word: str, pieces: dict[str, int | None], costs: np.ndarray) -> int:
    """Tokens of a word of any length, such as an encoded file. Only the last few positions are remembered."""
    known, most = costs.tolist(), (1 << _TOKEN_BITS) - 1
    best: deque[tuple[int, int]] = deque([(0, 0)], maxlen=max(map(len, pieces), default=1))
    for end in range(1, len(word) + 1):
        ways, size = [], 1
        number = pieces.get(word[end - 1], -1)
        if number is None or number < 0:
            ways.append((-len(word[end - 1].encode("utf-8", "replace")), 1))
        while number != -1:
            if number is not None:
                ways.append((number, size))
            size += 1
            if size > end:
                break
            number = pieces.get(word[end - size:end], -1)
        best.append(min((best[-size][0] + (known[n] >> _TOKEN_BITS), best[-size][1] + (known[n] & most)) for n, size in ways))
    return best[-1][1]


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """docs without its text and with n_words and n_tokens (long).

    model is the path of a SentencePiece vocabulary. Null and blank texts have no words and
    no tokens; a word may be of any length. Every row is kept; columns named n_words or n_tokens are replaced.
    """
    pieces = read_pieces(model)
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_tokens")]
    zero = F.lit(0).cast("long")
    schema = docs.select(*kept, zero.alias("n_words"), zero.alias("n_tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways, costs = endings(pieces), piece_costs(len(pieces))
        for batch in slices(batches, most=SLICE_BYTES):
            words = split_words(batch.column("text"))
            tokens = count_tokens(words.values.to_pylist(), ways, costs)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(words.counts.astype(np.int64)),
                 pa.array(sums(tokens[words.codes], words.bounds))], names=[*kept, "n_words", "n_tokens"])

    return docs.select(*kept, "text").mapInArrow(run, schema)
