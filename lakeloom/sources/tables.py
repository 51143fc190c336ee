"""Reading a folder of Parquet tables, in batch or as a stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Where the table ``name`` of ``base_dir`` is stored."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path`` (its columns in ``schema``, if given), or None if nothing has been stored there yet.

    Only a missing path, or a folder without any data file, counts as nothing
    stored.  Every other failure is raised: data that cannot be read must not be
    taken for data that does not exist.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every Parquet file matching a glob (local, HDFS or object store) as one table."""
    return spark.read.parquet(pattern)


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the table ``name`` of ``base_dir`` as a file stream.

    The table may be one file, several files named like it, or a folder of part
    files; files arriving later are picked up by the next micro-batch.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(base_dir, name)}*")


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file that lands in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
