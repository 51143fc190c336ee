"""From raw documents to token ids: select by quality, drop near copies, remove personal data, mix sources, encode.

Each stage is a function of (spark, docs, tables_dir).  It reads all rows that
the stage before it kept and returns rows with the columns of ``documents``; the
last one returns token ids.  ``run`` writes every stage's result and reads it
back, so that a lost executor costs only work of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.bpe import encode_documents
from lakeloom.llm.columns import free_name
from lakeloom.llm.jaccard import keep_one_of_each
from lakeloom.llm.mixing import mix_sources
from lakeloom.llm.privacy import sanitise
from lakeloom.llm.quality import keep_selected, train_importance
from lakeloom.llm.queries import default_ranks
from lakeloom.session import limit_batches, work_dir


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn by their importance for text of labelled good quality."""
    limit_batches(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return keep_selected(docs, train_importance(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 percent or more."""
    limit_batches(spark)
    return keep_one_of_each(docs, width=5, threshold=0.8)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with personal data, and terms that give it away, replaced by their kind."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, in blocks that hold every source's share."""
    place = free_name(docs, "mix")
    order = [f"{place}.block", f"{place}.place"]
    mixed = mix_sources(docs, max_repeats=2.0, result_col=place).repartitionByRange(*order)
    return mixed.sortWithinPartitions(*order).drop(place)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    limit_batches(spark)
    return encode_documents(docs, default_ranks())


STAGES = [
    ("quality", select_quality),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the token ids."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
