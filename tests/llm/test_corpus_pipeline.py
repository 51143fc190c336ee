"""Stages on made-up documents: odd rows, and columns named like those the operators add."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from lakeloom.session import BATCH_BYTES

GOOD = "The committee met on Tuesday to review plans for the new library and heard from several residents about access. "


@pytest.fixture(scope="module")
def docs(spark):
    texts = [GOOD, GOOD, f"{GOOD} Write to ann.lee@example.org or call.", "A short note on tides and harbours.", "", None]
    rows = [(i, text, "web" if i % 2 else None, i, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, found long, mix string").withColumn("n_chars", F.length("text").cast("long"))


def test_near_copies_leave_one_of_each(spark, docs):
    left = [r.doc_id for r in pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len({0, 1} & set(left)) == 1 and {3, 4, 5} <= set(left)


def test_personal_data_goes_and_columns_stay(spark, docs):
    clean = {r.doc_id: r for r in pipeline.remove_personal_data(spark, docs, "").collect()}
    assert len(clean) == 6 and "<EMAIL>" in clean[2].text and "ann.lee" not in clean[2].text
    assert all((r.found, r.mix) == (i, "kept") for i, r in clean.items())
    assert (clean[0].text, clean[3].n_chars) == (GOOD, 35)


def test_mixture_keeps_every_document_and_its_columns(spark, docs):
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.found, r.mix) for r in mixed.collect()} == {(i, i, "kept") for i in range(6)}


@pytest.mark.parametrize("stage", [pipeline.drop_near_copies, pipeline.remove_personal_data, pipeline.mix])
def test_empty_tables(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0


def test_python_gets_whole_texts_in_small_batches(spark):
    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    before = spark.conf.get(BATCH_BYTES, None)
    try:
        spark.conf.unset(BATCH_BYTES)
        pipeline.drop_near_copies(spark, docs.limit(1), "")
        sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [x.nbytes]}) for x in batches), "size long")
        assert sizes.agg(F.max("size")).first()[0] < 4 << 20
        spark.conf.set(BATCH_BYTES, "8m")
        pipeline.drop_near_copies(spark, docs.limit(1), "")
        assert spark.conf.get(BATCH_BYTES) == "8m"
    finally:
        spark.conf.unset(BATCH_BYTES)
        if before is not None:
            spark.conf.set(BATCH_BYTES, before)
