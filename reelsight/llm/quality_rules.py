"""A ledger of quality rules: every rule is evaluated once, policies are applied afterwards.

``ledger`` measures each text and stores, beside the measurements, one bit for each rule the
text fails. A policy is a named set of rules, so a new version, or the question what a rule
costs, needs the bits alone and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.words import _BLANK, runs, slices, split_words, sums, text_bytes

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters")

#: Rule i owns bit i; rules are only ever appended, so stored bits keep their meaning.
#: Each is a condition that a text fails by meeting it.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "capitals"),
    "v2": ("few_words", "repeated_words", "symbols", "capitals", "duplicate_lines", "word_length"),
}


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """MEASURES of each text; all are 0 for a null or blank one."""
    data, bounds = text_bytes(texts)
    words = split_words(texts)
    solid = ~_BLANK[data]
    upper = (data >= ord("A")) & (data <= ord("Z"))
    letters = upper | ((data >= ord("a")) & (data <= ord("z")))

    lines, line_bounds = runs(data, data != ord("\n"), bounds)
    line_data, line_starts = text_bytes(lines)
    worded = sums(~_BLANK[line_data], line_starts) > 0
    of_line = np.repeat(np.arange(len(texts)), np.diff(line_bounds))[worded]
    line_codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)[worded].astype(np.int64)
    n_lines = np.bincount(of_line, minlength=len(texts))
    distinct = np.unique(line_codes * len(texts) + of_line) % max(len(texts), 1)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": sums(solid & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": sums(_SYMBOL[data], bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": _repeated(words.codes.astype(np.int64), len(words.values), words.documents(), words.bounds),
        "n_capitals": sums(upper, bounds),
        "n_letters": sums(letters, bounds),
    }


def _repeated(codes: np.ndarray, distinct: int, document: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each document within any window of three words that occurs in it twice or more."""
    covered = np.zeros(len(codes), dtype=bool)
    whole = np.flatnonzero(document[:-2] == document[2:]) if len(codes) > 2 else np.zeros(0, dtype=np.int64)
    if len(whole):
        pair, _ = pd.factorize(codes[whole] * distinct + codes[whole + 1])
        triple, _ = pd.factorize(pair * distinct + codes[whole + 2])
        window, _ = pd.factorize(triple * len(bounds) + document[whole])
        again = whole[np.bincount(window)[window] > 1]
        for step in range(3):
            covered[again + step] = True
    return sums(covered, bounds)


def ledger(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """docs with MEASURES (long) and failed_rules (long, one bit for each of RULES), and without its text unless asked for.

    Null and blank texts measure 0 and fail few_words. Every row is kept; columns of docs
    that carry a measure's name are replaced.
    """
    kept = [c for c in docs.columns if c not in ("failed_rules", *MEASURES) and (keep_text or c != "text")]
    schema = docs.select(*kept, *(F.lit(0).cast("long").alias(m) for m in MEASURES)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(found[m]) for m in MEASURES)],
                                             names=[*kept, *MEASURES])

    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema).withColumn("failed_rules", failed.cast("long"))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of a ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only this rule rejects.

    Works on the counts of distinct bit patterns, at most 2 ** len(RULES) of them.
    """
    patterns = (rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    order = list(RULES)
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]))
    return (patterns.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy("r.rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")))
