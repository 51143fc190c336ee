"""lakeloom: lakehouse data work on stock Apache Spark.

Change-data replay, shop marts, CSV ingestion, data-quality checks and
monitoring, written as plain functions over DataFrames and streaming
DataFrames.  Operators live in ``lakeloom.operators``; jobs that read a folder
of tables and compose operators live in ``lakeloom.plans``; streaming jobs in
``lakeloom.streaming``; readers and writers in ``lakeloom.sources``; shared
column expressions in ``lakeloom.functions``.
"""

__version__ = "0.1.0"
