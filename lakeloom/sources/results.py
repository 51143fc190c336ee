"""The lasting table of data-quality results, ``quality_check_results``.

Results of all kinds of runs are added to one table.  It is partitioned by the UTC date of
``run_ts``, by run and by checked table, so reports over recent runs read recent
partitions only, and a run that is repeated replaces its own rows and no others.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import utc_date

COLUMNS = {
    "table_name": "string",
    "check_name": "string",
    "column_name": "string",
    "status": "string",
    "metric": "double",
    "failures": "bigint",
    "message": "string",
    "attributes": "string",
    "run_ts": "timestamp",
    "day": "date",  # of the checked rows, NULL where a check covers the whole table
    "row_count": "bigint",
}
_PARTITIONS = {"run_date": "date", "run": "string", "checked": "string"}


def results_table(spark: SparkSession) -> str:
    """Where the results table lies unless a job is given another place: in the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/quality_check_results"


def run_name(kind: str, source: str) -> str:
    """The name of a kind of run over the tables of one folder; with ``run_ts`` it identifies a run."""
    return f"{kind}-{zlib.crc32(source.encode()):08x}"


def store_results(results: DataFrame, target: str, run: str = "suite") -> DataFrame:
    """Add check results to the results table at ``target``; returns what was added.

    Columns that the results lack are NULL.  Storing the same ``run``, ``run_ts`` and
    table again replaces the earlier rows.
    """
    known = [F.col(c) if c in results.columns else F.lit(None) for c in COLUMNS]
    rows = results.select(*[c.cast(kind).alias(name) for c, (name, kind) in zip(known, COLUMNS.items(), strict=True)])
    moment = F.unix_micros("run_ts").cast("string")
    rows = rows.select("*", utc_date(F.col("run_ts")).alias("run_date"), F.concat(F.lit(f"{run}-"), moment).alias("run"), F.col("table_name").alias("checked"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_PARTITIONS).parquet(target)
    return results


def read_results(spark: SparkSession, target: str, run: str | None = None) -> DataFrame:
    """All stored results, or those of one kind of run, in their stored column order."""
    schema = ", ".join(f"{name} {kind}" for name, kind in {**COLUMNS, **_PARTITIONS}.items())
    stored = spark.read.schema(schema).parquet(target)
    if run is not None:
        stored = stored.where(F.col("run").startswith(f"{run}-"))
    return stored.select(*COLUMNS)
