"""The operators applied to a folder of tables, with the settings for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.bpe import encode_documents
from lakeloom.llm.credentials import find_secrets
from lakeloom.llm.filter_audit import audit_filters
from lakeloom.llm.jaccard import link_similar
from lakeloom.llm.labelled import is_in_part
from lakeloom.llm.language import predict_language, train_language_model
from lakeloom.llm.mixing import mix_sources
from lakeloom.llm.neighbours import nearest_neighbours
from lakeloom.llm.packing import cut_documents, pack_pieces
from lakeloom.llm.privacy import find_personal_data
from lakeloom.llm.quality import resample, train_importance
from lakeloom.llm.spans import count_kind, listed
from lakeloom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from lakeloom.llm.whitening import whiten
from lakeloom.session import limit_batches


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 percent or more, directly or over others."""
    return link_similar(_table(spark, tables_dir, "documents"), width=3, threshold=0.9)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = is_in_part(F.col("doc_id"), 5, 0)
    found = predict_language(docs, train_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document with digests of its token ids and of the text decoded from them."""
    return encode_documents(_table(spark, tables_dir, "documents"), default_ranks(), with_ids=False)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether it is drawn for the training set."""
    docs = _table(spark, tables_dir, "documents")
    return resample(docs, train_importance(docs, _table(spark, tables_dir, "labels")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of those reported alone, and all spans with linked parts."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    strong = F.col("strong")
    return found.select(
        "doc_id",
        *[count_kind(strong, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of pattern matches, and all spans with disclosing terms."""
    found = find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    protected = F.col("found.protected")
    return found.select(
        "doc_id",
        *[count_kind(protected, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(protected), 256).alias("base_sha256"),
        listed(F.col("found.spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth embedding, among all embeddings."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), "id % 50 = 0", k=5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    limit_batches(spark)
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = is_in_part(F.col("doc_id"), 4, 2)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "flagged"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mixture of sources uses, in which block and on which pass."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "mix.block", "mix.pass", "mix.place")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components of the distinct embeddings, each with variance 1."""
    return whiten(_table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in each of the 120 orders of applying them."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_documents(_table(spark, tables_dir, "documents"), tokenizer, with_ids=False))
