"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; the last returns
where each piece of a document lies in the training sequences. Between stages the documents
are written as Parquet and read again, so that a stage starts from files and not from the
work of the stages before it.

Every stage takes an empty table, null or repeated texts, and further columns of any name, which all but the
last keep as they are. Texts reach Python in batches of bounded size, for which the stages set
``spark.sql.execution.arrow.maxBytesPerBatch`` of the session.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.llm import mixing, quality_classifier, quality_rules, queries, simhash
from reelsight.llm.storage import stored

#: Bytes of a batch on its way to Python. A longer text is a batch of its own. What a Python worker
#: holds grows with its batches, and an executor has several workers.
BATCH_BYTES = 1 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run


def _renamed(docs: DataFrame, *kept: str) -> DataFrame:
    """docs with names that no operator adds, but for doc_id, text and those given."""
    kept = ("doc_id", "text", *kept)
    return docs.select(*(F.col(c).alias(c if c in kept else f"_{i}") for i, c in enumerate(docs.columns)))


@in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold. Without labels to learn from, all stay."""
    weights = queries.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not weights.any():
        return docs
    own = _renamed(docs)
    return quality_classifier.score(own, weights).where(F.col("score") >= queries.GOOD).select(own.columns).toDF(*docs.columns)


@in_small_batches
def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current policy."""
    own = _renamed(docs)
    return quality_rules.ledger(own, keep_text=True).where(quality_rules.passes("v2")).select(own.columns).toDF(*docs.columns)


@in_small_batches
def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs.select("doc_id", "text"))
    dropped = stored(found.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which the sources follow their target weights.

    The order is that of the rows in the written files.
    """
    own = _renamed(docs, "source")
    return mixing.in_mixed_order(mixing.mix(own, mixing.tempered_shares(own))).toDF(*docs.columns)


def _in_file_order(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, place long): places grow with the files' numbers and with the rows in each."""
    rows = docs.select("doc_id", "text", F.col("_metadata.row_index").alias("_row"),
                       F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("_file"))
    longest = 1 + (rows.agg(F.max("_row")).first()[0] or 0)
    number = F.coalesce(F.col("_file").try_cast("long"), F.lit(0))
    return rows.select("doc_id", "text", (number * longest + F.col("_row")).alias("place"))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences, which follow the order of the rows in the files of docs.

    Documents that are not read straight from files have no order.
    """
    try:
        ordered = _in_file_order(docs)
    except AnalysisException:
        return queries.pack_documents(docs)
    return queries.pack_documents(ordered, "place")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_copy),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
