"""The stages of the corpus pipeline and the whole of it, with odd rows, clashing columns and missing labels."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelsight.llm.storage import stored

#: Columns that operators add names like, in an order of their own.
SCHEMA = "score string, doc_id long, n_words int, text string, source string, slot int, place string, failed_rules string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose from three sources, junk, copies, and texts that are null, blank or one word."""
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(2000)]
    prose = lambda: " ".join(draw.choices(words, k=120)) + "."
    texts = [prose() for _ in range(300)] + [" ".join(["$$$ buy", "***"] * 60 + [draw.choice(words)]) for _ in range(100)]
    texts += [*texts[:20], None, "", " \n", "one", "a" * 3000]
    rows = [("kept", i, -1, t, f"s{i % 3}" if i % 11 else None, 7, None, "x") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r["doc_id"]: r for r in docs.collect()}
    expected = {
        "quality classifier": set(range(300)) | set(range(400, 420)),
        "quality rules": set(range(300)) | set(range(400, 420)),
        "near duplicates": set(range(300)),
        "source mix": set(range(300)),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString(), name
        kept = docs.collect()
        assert all(given[r["doc_id"]] == r for r in kept), name
        assert len(kept) == len({r["doc_id"] for r in kept})
        # The classifier may keep texts of no or one word; the rules do not.
        told = {r["doc_id"] for r in kept if name != "quality classifier" or r["doc_id"] < 420}
        assert told == expected[name], name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_and_empty_tables(spark, folder):
    odd = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 415")
    odd = odd.union(odd).union(odd.withColumn("doc_id", F.lit(None).cast("long")))
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, folder)
            if name in ("source mix", "packing"):
                assert found.count() >= docs.count(), name
            else:
                assert found.columns == docs.columns and found.count() <= docs.count(), name


def test_without_labels_no_document_goes(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == docs.count()


def test_texts_reach_python_in_batches_of_a_megabyte(spark, folder):
    docs = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))
    corpus_pipeline.pack_sequences(spark, docs, folder)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    found = docs.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 60
    assert max(r["bytes"] for r in found) < 1.25 * 2**20


def test_the_whole_pipeline_fills_sequences(spark, folder):
    found = corpus_pipeline.run(spark, folder).toPandas()
    assert set(found.doc_id) == set(range(300))
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
