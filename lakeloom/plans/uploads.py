"""Upload jobs over ``upload_lines``: strict parsing, typing, audits and the whole load.

Each job takes a SparkSession and the folder holding ``upload_lines`` (one
row per line of every uploaded CSV file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators import ingest
from lakeloom.session import work_dir
from lakeloom.sources.tables import read_table

DATE_COLUMNS = ("order_date", "taken_at", "signup_date")
# Format rules: column name -> (rule kind, enum members).
FORMAT_RULES = {
    "ok": (ingest.BOOLEAN_RULE, None),
    "active": (ingest.BOOLEAN_RULE, None),
    "_2nd_try": (ingest.BOOLEAN_RULE, None),
    "customer_id": (ingest.UUID_RULE, None),
    "device_uuid": (ingest.UUID_RULE, None),
    "status": (ingest.ENUM_RULE, ("active", "paused", "closed")),
}


def parsed_uploads(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The strict parse of ``upload_lines`` (see ``ingest.strict_parse``)."""
    return ingest.strict_parse(read_table(spark, tables_dir, "upload_lines"))


def csv_strict_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every record (header included) of each strictly well-formed file."""
    return parsed_uploads(spark, tables_dir)["records"].select("file_name", "line_no", "cells")


def rejected_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected file with its first bad line number."""
    return parsed_uploads(spark, tables_dir)["rejected"]


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.classify_cells(ingest.data_cells(parsed_uploads(spark, tables_dir)["records"]))


def cell_type_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column, the count and share of cells in each type class."""
    return ingest.type_histogram(_classified(spark, tables_dir)).select(
        "file_name", "position", "type_class", "count", "percentage"
    )


def column_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One storage type per uploaded column (threshold 1.0)."""
    return ingest.column_types(parsed_uploads(spark, tables_dir)["records"])


def _cast_uploads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Records that do not fit the column types inferred at threshold 0.95, and the cells of all others."""
    records = parsed_uploads(spark, tables_dir)["records"]
    types = ingest.column_types(records, 0.95)
    rejects = ingest.cast_rejects(ingest.classify_cells(ingest.data_cells(records)), types)
    return rejects, ingest.typed_cells(records, types, rejects)


def typed_cast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with cells that do not fit their column type; ``typed_upload_rows`` has the others."""
    return _cast_uploads(spark, tables_dir)[0]


def typed_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell, as a typed value, of the records that fit their column types."""
    return _cast_uploads(spark, tables_dir)[1]


def null_literal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded column, empty cells and the literal text null (which must not occur)."""
    return ingest.null_literal_audit(parsed_uploads(spark, tables_dir)["records"])


def _named_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = parsed_uploads(spark, tables_dir)["records"]
    return ingest.named_cells(ingest.data_cells(records), ingest.column_names(records))


def date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date cells of uploaded files as UTC timestamps, impossible dates flagged."""
    return ingest.normalize_dates(_named_cells(spark, tables_dir), DATE_COLUMNS)


def format_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose boolean, UUID or status cells break their format rules."""
    return ingest.validate_formats(_named_cells(spark, tables_dir), FORMAT_RULES)["failures"]


def clean_upload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole records that pass every format rule."""
    return ingest.clean_records(parsed_uploads(spark, tables_dir)["records"], format_validation(spark, tables_dir))


def csv_upload_ingest(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Whole upload load: each accepted file becomes a typed table with a dense row id."""
    target_root = target_root or f"{work_dir(spark, 'csv_upload_ingest')}/tables"
    parsed = parsed_uploads(spark, tables_dir)
    records = parsed["records"]
    return ingest.ingest_files(parsed, ingest.column_names(records), ingest.column_types(records), target_root)


def read_loaded_table(spark: SparkSession, target_root: str, table_name: str) -> DataFrame:
    """One table written by ``csv_upload_ingest`` (tables of other schemas share the root)."""
    return spark.read.parquet(f"{target_root.rstrip('/')}/table={table_name}")


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected upload file with the number of its first bad line."""
    return rejected_uploads(spark, tables_dir)


def format_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of failing records per format rule across all accepted uploads."""
    return ingest.validate_formats(_named_cells(spark, tables_dir), FORMAT_RULES)["rule_counts"]
