"""Broker records from a message broker, shaped for the capture jobs.

The capture jobs take rows of ``topic``, ``partition``, ``offset``,
``timestamp``, ``key`` and ``value`` (JSON text).  Spark's Kafka source
yields that shape with binary ``key`` and ``value``; ``broker_records``
converts it.  The Kafka source itself ships as a separate Spark package
(``spark-sql-kafka``) that must be on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def broker_records(raw: DataFrame) -> DataFrame:
    """Rows of a Kafka-shaped source (binary key and value) as broker records with text."""
    return raw.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest"
) -> DataFrame:
    """A stream of broker records from Kafka topics (needs the Kafka source package)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return broker_records(raw)
