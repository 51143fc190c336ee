"""Storing models and exporting relations: views, tables, Parquet files, copies."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from lakeloom.operators.profile import row_hashes

MANIFEST_SCHEMA = StructType(
    [
        StructField("relation", StringType()),
        StructField("target", StringType()),
        StructField("row_count", LongType()),
        StructField("exported", BooleanType()),
    ]
)


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern (``%`` any run, ``_`` one character) to a regex."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "".join(out)


def like(value: str, pattern: str) -> bool:
    """True when ``value`` matches the SQL LIKE ``pattern``."""
    return re.fullmatch(like_to_regex(pattern), value, flags=re.DOTALL) is not None


def export_relations(
    spark: SparkSession,
    relations: Mapping[tuple[str, str], DataFrame],
    dest: str,
    schema_pattern: str = "%",
    table_pattern: str = "%",
    enabled: bool = True,
    compression: str = "zstd",
) -> DataFrame:
    """Export every relation whose schema and name match two LIKE patterns.

    ``relations`` maps ``(schema, name)`` to a DataFrame.  Each match is
    written with ZSTD compression to ``<dest>/<schema>/<name>.parquet`` by all tasks of
    the job in parallel (one Parquet data set per relation, never funnelled
    through a single writer).  With ``enabled=False`` nothing is written and
    the manifest lists what would be exported.  The row count is read back
    from the Parquet footers of the written files.
    """
    rows = []
    for (schema, name), df in relations.items():
        if not (like(schema, schema_pattern) and like(name, table_pattern)):
            continue
        target = "/".join(part for part in (dest.rstrip("/"), schema, f"{name}.parquet") if part)
        if enabled:
            df.write.mode("overwrite").option("compression", compression).parquet(target)
            count = spark.read.parquet(target).count()
        else:
            count = df.count()
        rows.append((name, target, count, enabled))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def export_catalog(
    spark: SparkSession,
    dest: str,
    schema_pattern: str = "%",
    table_pattern: str = "%",
    enabled: bool = True,
) -> DataFrame:
    """Export matching tables and views of the session catalog (see ``export_relations``)."""
    relations: dict[tuple[str, str], DataFrame] = {}
    for database in spark.catalog.listDatabases():
        if not like(database.name, schema_pattern):
            continue
        for table in spark.catalog.listTables(database.name):
            if table.isTemporary:
                continue
            relations[(database.name, table.name)] = spark.table(f"`{database.name}`.`{table.name}`")
    for table in spark.catalog.listTables():
        if table.isTemporary:
            relations[("", table.name)] = spark.table(f"`{table.name}`")
    return export_relations(spark, relations, dest, schema_pattern, table_pattern, enabled)


def rows_fingerprint(df: DataFrame) -> tuple:
    """An order-independent fingerprint of a multiset of rows: one aggregate, no shuffle.

    The row count and two sums of independent 64-bit hashes of every row.
    Each column is hashed together with a NULL marker, so rows that differ
    only in where a NULL sits hash differently.
    """
    first, second = (h.cast("decimal(38,0)") for h in row_hashes(df))
    row = df.agg(F.count(F.lit(1)), F.sum(first), F.sum(second)).first()
    return tuple(row)


def same_rows(left: DataFrame, right: DataFrame, exact: bool = False) -> bool:
    """True when two DataFrames hold the same rows as multisets, with the same columns.

    By default the sides are compared by fingerprints (``rows_fingerprint``),
    which scans each side once; ``exact=True`` compares with ``exceptAll``
    both ways, which shuffles both sides.
    """
    if [f.name for f in left.schema.fields] != [f.name for f in right.schema.fields]:
        return False
    if [f.dataType for f in left.schema.fields] != [f.dataType for f in right.schema.fields]:
        return False
    if not exact:
        return rows_fingerprint(left) == rows_fingerprint(right)
    diff = left.exceptAll(right).limit(1).union(right.exceptAll(left).limit(1))
    return diff.isEmpty()


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Store a model as a temporary ``view``, a managed ``table`` or external ``files``.

    Returns the stored relation read back.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        df.write.mode("overwrite").saveAsTable(name)
        return spark.table(name)
    if kind == "files":
        if not path:
            raise ValueError("materializing as files needs a path")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    raise ValueError(f"unknown materialization kind: {kind}")


def copy_table(
    spark: SparkSession,
    source: str,
    target: str,
    source_format: str = "parquet",
    target_format: str = "orc",
    table_name: str | None = None,
) -> DataFrame:
    """Extract a table from one store and load it into another; report both row counts.

    The copy is one distributed read and write.  The target is read back to
    count what landed, so a partial write shows up as a mismatch.
    """
    data = spark.read.format(source_format).load(source)
    source_rows = data.count()
    data.write.mode("overwrite").format(target_format).save(target)
    target_rows = spark.read.format(target_format).load(target).count()
    return spark.createDataFrame(
        [(table_name or source.rstrip("/").rsplit("/", 1)[-1], source_rows, target_rows)],
        "table_name string, source_rows bigint, target_rows bigint",
    )

