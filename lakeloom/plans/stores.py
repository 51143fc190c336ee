"""Storage jobs: copying a table between stores and materializing a model three ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.shop import orders_mart
from lakeloom.session import ensure_checkpoint_dir, work_dir
from lakeloom.sources.export import copy_table, materialize, rows_fingerprint
from lakeloom.sources.tables import table_path


def table_copy(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Copy raw_orders from its Parquet store to an ORC store and report both row counts."""
    dest = dest or work_dir(spark, "table_copy")
    return copy_table(
        spark, table_path(tables_dir, "raw_orders"), f"{dest}/raw_orders", "parquet", "orc", "raw_orders"
    )


def model_materialize(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Store the orders mart as a view, a managed table and Parquet files; check each read-back."""
    dest = dest or work_dir(spark, "model_materialize")
    ensure_checkpoint_dir(spark)
    model = orders_mart(spark, tables_dir).checkpoint()  # built once for all stores
    expected = rows_fingerprint(model)
    rows = []
    for kind, path in (("view", None), ("table", None), ("files", f"{dest}/orders_mart")):
        stored = materialize(model, "lakeloom_orders_mart" if kind != "files" else "orders_mart", kind, path)
        found = rows_fingerprint(stored)
        rows.append((kind, found[0], found == expected and stored.dtypes == model.dtypes))
        if kind == "view":
            spark.catalog.dropTempView("lakeloom_orders_mart")
    return spark.createDataFrame(rows, "kind string, row_count bigint, matches boolean")
