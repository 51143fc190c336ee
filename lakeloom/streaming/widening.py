"""Streaming load of records that bring their own schema into one table that widens.

Each record's value is JSON text ``{"schema": {"version": n, "fields": [{"field": ...,
"type": ...}]}, "payload": {...}}``, as brokers' JSON converters write it.  A batch decodes its
records version by version.  A column seen for the first time is added to the table's
list of columns; files written earlier are left alone and read as NULL there.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.tables import read_if_stored
from lakeloom.streaming.capture import RECORD_ID, write_batch
from lakeloom.streaming.offsets import OffsetIndex
from lakeloom.streaming.store import run_until_caught_up

# Converter types and the column types they are stored as: wide enough for a later version's wider numbers.
TYPES = {
    "int8": "bigint", "int16": "bigint", "int32": "bigint", "int64": "bigint",
    "float": "double", "double": "double", "boolean": "boolean", "string": "string", "bytes": "string",
}
_COLUMNS = "name string, type string, place int, batch_id bigint"


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in columns.items())


class WideningTable:
    """The table below ``dest``: record ids, ``schema_version`` and the record's fields in the struct ``row``."""

    def __init__(self, spark: SparkSession, dest: str):
        self.spark = spark
        self.dest = dest.rstrip("/")

    def columns(self, before: int | None = None) -> dict[str, str]:
        """Names and types of the fields known so far (before a batch), in order of appearance."""
        known = read_if_stored(self.spark, f"{self.dest}/columns", _COLUMNS)
        if known is None:
            return {}
        if before is not None:
            known = known.where(F.col("batch_id") < before)
        return {r["name"]: r["type"] for r in known.orderBy("batch_id", "place").collect()}  # one row per column

    def load(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's new records; repeating a batch changes nothing.

        Records whose value is NULL, is no JSON or lacks a usable schema go to ``errors``.  A field that
        comes back with another type stops the load, because no column can hold both.
        """
        index = OffsetIndex(self.spark, f"{self.dest}/offsets")
        schema = F.get_json_object("value", "$.schema")
        fresh = index.new_records(batch, batch_id).select(*RECORD_ID, schema.alias("schema"), F.get_json_object("value", "$.payload").alias("payload"))
        fresh = fresh.persist()
        try:
            texts = [r[0] for r in fresh.where("schema IS NOT NULL AND payload IS NOT NULL").select("schema").distinct().collect()]
            known = self.columns(before=batch_id)
            earlier = len(known)
            parts, usable = [], []
            for text in sorted(texts):  # one per schema version in the batch
                version = self._read_schema(text)
                if version is None:
                    continue
                number, fields = version
                for name, kind in fields.items():
                    if known.setdefault(name, kind) != kind:
                        raise ValueError(f"column {name} is {known[name]} but version {number} has {kind}")
                usable.append(text)
                rows = fresh.where(F.col("schema") == text)
                parts.append(rows.select(*RECORD_ID, F.lit(number).alias("schema_version"), F.from_json("payload", _ddl(fields)).alias("row")))
            write_batch(fresh.where(~F.coalesce(F.col("schema").isin(usable) & F.col("payload").isNotNull(), F.lit(False))), f"{self.dest}/errors", batch_id)
            if parts:
                new = [(name, kind, place) for place, (name, kind) in enumerate(known.items()) if place >= earlier]
                self.spark.createDataFrame(new, "name string, type string, place int").coalesce(1).write.mode("overwrite").parquet(
                    f"{self.dest}/columns/batch_id={batch_id}"
                )
                write_batch(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), f"{self.dest}/rows", batch_id)
            index.add(batch, batch_id)
        finally:
            fresh.unpersist()

    @staticmethod
    def _read_schema(text: str) -> tuple[int, dict[str, str]] | None:
        """Version and stored column types of a schema, or None where it is not usable."""
        try:
            schema = json.loads(text)
            fields = {field["field"]: TYPES[field["type"]] for field in schema["fields"]}
            return (int(schema["version"]), fields) if fields else None
        except (ValueError, KeyError, TypeError):
            return None

    def read(self) -> DataFrame:
        """All rows under the widest schema; a field that a record's version lacks is NULL."""
        schema = f"topic string, partition int, offset bigint, schema_version int, row struct<{_struct(self.columns())}>"
        rows = read_if_stored(self.spark, f"{self.dest}/rows", schema)
        if rows is None:
            rows = self.spark.createDataFrame([], schema)
        return rows.select(*RECORD_ID, "schema_version", "row")


def _struct(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name.replace('`', '``')}`: {kind}" for name, kind in columns.items())


def start_widening_load(records: DataFrame, dest: str, checkpoint: str) -> WideningTable:
    """Load a stream of self-describing records until it has caught up."""
    table = WideningTable(records.sparkSession, dest)
    run_until_caught_up(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.load))
    return table
