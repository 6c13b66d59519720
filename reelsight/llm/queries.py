"""The operators of this package over the tables of a data folder, with the parameters of production runs."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.llm import (decontamination, embedding_dedup, html_text, language_id, mixing, packing,
                           quality_classifier, quality_rules, resharding, simhash, token_counts)

#: The score from which a text counts as good.
GOOD = 0.7

#: Shards that the documents lie in by their source, and the shards they are moved to.
OLD_SHARDS, SHARDS = 16, 24

PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved from the shards of their sources into 24 shards of even size."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    placed = resharding.reshard(docs, F.pmod(F.xxhash64("source"), F.lit(OLD_SHARDS)), SHARDS)
    return placed.select("doc_id", resharding.document_size().alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.token_counts(_table(spark, data_dir, "documents").select("doc_id", "text"), _vocabulary(PIECE_MODEL))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, place: str | None = None) -> DataFrame:
    return packing.pack(packing.token_pieces(docs, _vocabulary(SEQUENCE_TOKENIZER), place=place), place=place)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score(docs, train_quality(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def train_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    return quality_classifier.train(docs, labels, _fold(4) != 2)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot in a mix that raises small sources by the square root of their size."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, mixing.tempered_shares(docs)).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near copies, their group, and whether it is the one to keep."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, the rules it fails, and the verdict of the current policy."""
    rows = quality_rules.ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.withColumns({"base_failed": ~quality_rules.passes("base"), "kept": quality_rules.passes("v2")})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of those whose language is known."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs, _vocabulary(PIECE_MODEL), _fold(3) != 1)
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of test items, and in which items."""
    found = decontamination.find_overlaps(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                          _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
