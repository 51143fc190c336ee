"""CSV readers: typed seeds and strict all-string reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load a CSV file (header line, LF or CRLF line ends) as a table with a declared schema.

    Empty cells are NULL, dates are ``yyyy-MM-dd``, leading and trailing
    spaces are kept, and a record that does not fit the schema fails the load.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_csv_strict(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV with a header as strings; a malformed record fails the load."""
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write a table as CSV with a header; NULL as an empty cell, text kept byte for byte."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("lineSep", line_sep)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
