"""Uploaded CSV files, given as lines, turned into typed tables.

Input: one row per line with ``file_name``, ``line_no`` (from 1) and
``line``.  Line 1 of a file is its header; a record never spans two lines.
Every step is a Spark expression or aggregate over all files at once; the
only loop on the driver is over the different table schemas of a load.

A file is rejected whole when any record has a malformed quote or a
different cell count than its header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions import csvtext
from lakeloom.operators.rowid import with_position
from lakeloom.session import work_dir
from lakeloom.sources.tables import read_if_stored


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each non-empty line (trailing CR dropped) into cells; flag malformed quoting."""
    text = csvtext.strip_carriage_return(F.col("line"))
    return (
        lines.select("file_name", "line_no", text.alias("_text"))
        .where(F.length("_text") > 0)
        .select(
            "file_name",
            "line_no",
            csvtext.is_well_formed(F.col("_text")).alias("well_formed"),
            F.when(csvtext.is_well_formed(F.col("_text")), csvtext.split_record(F.col("_text"))).alias("cells"),
        )
    )


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per file: header line, cell count, record count, accepted or not.

    A single aggregate decides: the file is accepted when no line is
    malformed and the smallest and largest cell counts equal the header's.
    """
    n = F.size("cells")
    return parsed.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        F.min_by(n, F.col("line_no")).alias("header_cells"),
        F.min(F.when(F.col("well_formed"), n)).alias("_min_cells"),
        F.max(F.when(F.col("well_formed"), n)).alias("_max_cells"),
        F.count_if(~F.col("well_formed")).alias("_malformed"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("records"),
    ).withColumn(
        "accepted",
        (F.col("_malformed") == 0)
        & (F.col("_min_cells") == F.col("header_cells"))
        & (F.col("_max_cells") == F.col("header_cells")),
    ).drop("_min_cells", "_max_cells", "_malformed")


def strict_parse(lines: DataFrame) -> dict[str, DataFrame]:
    """Strict CSV parse of every file.

    Returns ``records`` (file_name, line_no, cells, is_header) of accepted
    files, ``files`` (the verdict per file) and ``rejected`` (each rejected
    file with its first bad line number).
    """
    parsed = parse_lines(lines)
    files = file_verdicts(parsed)
    accepted = files.where("accepted").select("file_name", "header_line")
    records = parsed.join(accepted, "file_name").select(
        "file_name", "line_no", "cells", (F.col("line_no") == F.col("header_line")).alias("is_header")
    )
    rejected = (
        parsed.join(files.where(~F.col("accepted")).select("file_name", "header_cells"), "file_name")
        .where(~F.col("well_formed") | (F.size("cells") != F.col("header_cells")))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    return {"records": records, "files": files, "rejected": rejected}


def _with_free_name(taken, name):
    """``taken`` with ``name`` added, or ``name1``, ``name2``, ... if that is the first one free."""
    numbered = F.transform(F.sequence(F.lit(1), F.size(taken)), lambda n: F.concat(name, n.cast("string")))
    free = F.when(F.array_contains(taken, name), F.array_except(numbered, taken)[0]).otherwise(name)
    return F.array_append(taken, free)


def column_names(records: DataFrame) -> DataFrame:
    """Cleaned column names per (file, position) from each header, all different within a file.

    ``id`` is taken by the added row id, so a header ``id`` becomes ``id1``.  A
    name that an earlier column has gets the first number that makes it new:
    ``a,a,a1`` gives ``a``, ``a1`` and ``a11``.
    """
    cleaned = F.transform("cells", lambda cell, i: csvtext.clean_column_name(cell, i + 1))
    names = F.aggregate(cleaned, F.array(F.lit("id")), _with_free_name)
    return (
        records.where("is_header")
        .select("file_name", F.posexplode(names).alias("position", "column_name"))
        .where("position > 0")
    )


def data_cells(records: DataFrame) -> DataFrame:
    """One row per cell of every non-header record: file_name, line_no, position, cell."""
    return records.where(~F.col("is_header")).select(
        "file_name", "line_no", F.posexplode("cells").alias("_i", "cell")
    ).select("file_name", "line_no", (F.col("_i") + 1).alias("position"), "cell")


def classify_cells(cells: DataFrame) -> DataFrame:
    """Add each cell's type class (see ``csvtext.cell_class``)."""
    return cells.withColumn("type_class", csvtext.cell_class(F.col("cell")))


def type_histogram(classified: DataFrame) -> DataFrame:
    """Count and share (of all the file's records, NULL cells included) of each cell class."""
    counts = classified.groupBy("file_name", "position", "type_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )
    # Every record has every position, so the records of a file are the counts
    # summed over one position: at most eleven classes per window partition.
    records = F.sum("count").over(Window.partitionBy("file_name", "position"))
    return counts.withColumn("percentage", F.lit(100.0) * F.col("count") / records)


def infer_types(classified: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Pick one storage type per (file, position).

    Over non-NULL cells, the narrowest type whose accepted classes cover at
    least ``threshold`` of them; else ``VARCHAR(255)``, or ``TEXT`` when any
    cell is longer than 255 characters.
    """
    cls = F.col("type_class")
    stats = classified.groupBy("file_name", "position").agg(
        F.count_if(cls != "NULL").alias("_present"),
        F.max(F.length("cell")).alias("_longest"),
        *[F.count_if(cls == c).alias(f"_n_{i}") for i, c in enumerate(csvtext.TYPE_CLASSES)],
    )
    index = {c: i for i, c in enumerate(csvtext.TYPE_CLASSES)}
    chosen = F.when(F.col("_present") == 0, F.lit("VARCHAR(255)"))
    for storage in csvtext.TYPE_PREFERENCE:
        covered = sum((F.col(f"_n_{index[c]}") for c in csvtext.TYPE_COVERS[storage]), F.lit(0))
        chosen = chosen.when(covered >= F.lit(threshold) * F.col("_present"), F.lit(storage))
    chosen = chosen.when(F.col("_longest") > csvtext.MAX_VARCHAR, F.lit("TEXT")).otherwise(F.lit("VARCHAR(255)"))
    return stats.select("file_name", "position", chosen.alias("column_type"))


def _every_column(records: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with a row for every header column, also of files that hold a header only."""
    header = records.where("is_header").select("file_name", F.explode(F.sequence(F.lit(1), F.size("cells"))).alias("position"))
    return header.join(found, ["file_name", "position"], "left")


def column_types(records: DataFrame, threshold: float = 1.0) -> DataFrame:
    """The storage type of every column (see ``infer_types``); ``VARCHAR(255)`` where there is no record."""
    found = infer_types(classify_cells(data_cells(records)), threshold)
    return _every_column(records, found).select(
        "file_name", "position", F.coalesce("column_type", F.lit("VARCHAR(255)")).alias("column_type")
    )


def cast_rejects(classified: DataFrame, types: DataFrame) -> DataFrame:
    """Records with cells that do not fit their column type: file_name, line_no, failed_positions (ascending)."""
    failed = classified.join(types, ["file_name", "position"]).where(
        ~csvtext.class_fits(F.col("type_class"), F.col("column_type"))
    )
    return failed.groupBy("file_name", "line_no").agg(
        F.array_sort(F.collect_list(F.col("position").cast("int"))).alias("failed_positions")
    )


def typed_cells(records: DataFrame, types: DataFrame, rejects: DataFrame) -> DataFrame:
    """Every cell of the records that are not among ``rejects``, as a value of its column's type.

    One row per cell: file_name, line_no, position, column_type and the value in
    the one column that suits the type (long_value, double_value, boolean_value,
    ts_value in UTC, text_value).  All five are NULL for an empty cell.
    """
    kept = records.join(rejects, ["file_name", "line_no"], "left_anti")
    cells = data_cells(kept).join(types, ["file_name", "position"])
    value, kind = F.when(F.length("cell") > 0, F.col("cell")), F.col("column_type")
    return cells.select(
        "file_name",
        "line_no",
        F.col("position").cast("int").alias("position"),
        "column_type",
        F.when(kind.isin("INT", "BIGINT"), value.try_cast("bigint")).alias("long_value"),
        F.when(kind == "FLOAT", value.try_cast("double")).alias("double_value"),
        F.when(kind == "BOOLEAN", value == "true").alias("boolean_value"),
        F.when(kind.isin("DATE", "TIMESTAMP"), csvtext.parse_timestamp_text(value)).alias("ts_value"),
        F.when(kind.isin("TIME", "UUID", "VARCHAR(255)", "TEXT"), value).alias("text_value"),
    )


def null_literal_audit(records: DataFrame) -> DataFrame:
    """Per (file, position): empty cells and literal ``null`` in any case (which must not occur)."""
    counted = data_cells(records).groupBy("file_name", "position").agg(
        F.count_if(F.length("cell") == 0).alias("empty_cells"),
        F.count_if(F.lower("cell") == "null").alias("null_literals"),
    )
    return _every_column(records, counted).na.fill(0, ["empty_cells", "null_literals"]).withColumn(
        "passed", F.col("null_literals") == 0
    )


def named_cells(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Attach each cell's cleaned column name."""
    return cells.join(names, ["file_name", "position"])


def normalize_dates(named: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Each non-empty cell of the named date columns as a UTC timestamp, with a validity flag."""
    picked = named.where(F.col("column_name").isin(*date_columns) & (F.length("cell") > 0))
    ts = csvtext.parse_timestamp_text(F.col("cell"))
    return picked.select(
        "file_name", "line_no", F.col("cell").alias("raw"), ts.alias("ts"), ts.isNotNull().alias("valid")
    )


BOOLEAN_RULE = "boolean"
UUID_RULE = "uuid"
ENUM_RULE = "enum"


def validate_formats(named: DataFrame, rules: Mapping[str, tuple[str, Sequence[str] | None]]) -> dict[str, DataFrame]:
    """Check named columns against boolean, UUID or enum rules; empty cells pass.

    ``rules`` maps a column name to ``(kind, members)``.  Returns
    ``failures`` (file_name, line_no, failed_rules sorted) and ``rule_counts``
    (failures per rule).
    """
    checks = None
    for column, (kind, members) in rules.items():
        if kind == BOOLEAN_RULE:
            ok = F.col("cell").isin("true", "false")
        elif kind == UUID_RULE:
            ok = F.col("cell").rlike(csvtext.UUID_RE)
        elif kind == ENUM_RULE:
            ok = F.col("cell").isin(*members)
        else:
            raise ValueError(f"unknown rule kind: {kind}")
        case = (F.col("column_name") == column) & (F.length("cell") > 0) & ~ok
        checks = F.when(case, F.lit(f"{column}:{kind}")) if checks is None else checks.when(case, F.lit(f"{column}:{kind}"))
    failed = named.select("file_name", "line_no", checks.alias("_rule")).where(F.col("_rule").isNotNull())
    return {
        "failures": failed.groupBy("file_name", "line_no").agg(F.array_sort(F.collect_list("_rule")).alias("failed_rules")),
        "rule_counts": failed.groupBy("_rule").count().withColumnRenamed("_rule", "rule"),
    }


def clean_records(records: DataFrame, failures: DataFrame) -> DataFrame:
    """The whole records (file_name, line_no, cells), headers left out, that are not among ``failures``."""
    data = records.where(~F.col("is_header")).select("file_name", "line_no", "cells")
    return data.join(failures, ["file_name", "line_no"], "left_anti")


def _described(parsed: dict[str, DataFrame], names: DataFrame, types: DataFrame) -> DataFrame:
    """One row per file: table_name, status, rows_loaded and columns (``id:BIGINT,name:TYPE,...``)."""
    column = F.struct("position", F.concat_ws(":", "column_name", F.coalesce("column_type", F.lit("VARCHAR(255)"))).alias("d"))
    columns = (
        names.join(types, ["file_name", "position"], "left")
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list(column)).alias("_cols"))
        .select("file_name", F.concat_ws(",", F.lit("id:BIGINT"), F.col("_cols.d")).alias("columns"))
    )
    return parsed["files"].join(columns, "file_name", "left").select(
        "file_name",
        csvtext.table_name_from_file(F.col("file_name")).alias("table_name"),
        "accepted",
        "records",
        F.when(F.col("accepted"), F.col("columns")).alias("columns"),
    )


def ingest_files(
    parsed: dict[str, DataFrame], names: DataFrame, types: DataFrame, target_root: str
) -> DataFrame:
    """Create each accepted file's table if absent and append its typed rows with a dense id.

    Tables are stored as ``<target_root>/table=<name>``; a cleaned header is never
    called ``table``.  The columns of each table are kept in
    ``<target_root>/_columns``: a file whose name gives a table that exists with
    other columns, or that an earlier file of the load creates with other columns,
    is rejected.  Ids run from 1 within each table in (file, line) order, after the
    largest id stored there.

    The numbered records are stored once, apart by their columns, so that the
    write of each kind of table reads only its own records.  Returns one summary
    row per file.
    """
    spark = names.sparkSession
    root = target_root.rstrip("/")
    stage = work_dir(spark, "upload-load")
    _described(parsed, names, types).write.parquet(f"{stage}/files")
    files = spark.read.parquet(f"{stage}/files")

    first = files.where("accepted").groupBy("table_name").agg(F.min_by("columns", "file_name").alias("_first"))
    stored = read_if_stored(spark, f"{root}/_columns", "table_name string, columns string")
    if stored is None:
        stored = spark.createDataFrame([], "table_name string, columns string")
    # A load that ended early may have named a table's columns twice, in equal words.
    stored = stored.groupBy("table_name").agg(F.min("columns").alias("_stored"))
    tables = first.join(stored, "table_name", "left").select(
        "table_name", F.coalesce("_stored", "_first").alias("table_columns"), F.col("_stored").isNull().alias("is_new")
    )
    tables.write.parquet(f"{stage}/tables")
    tables = spark.read.parquet(f"{stage}/tables")
    summary = files.join(tables, "table_name", "left").withColumn(
        "loaded", F.col("accepted") & F.col("columns").eqNullSafe(F.col("table_columns"))
    )

    data = (
        parsed["records"]
        .where(~F.col("is_header"))
        .select("file_name", "line_no", "cells")
        .join(summary.where("loaded").select("file_name", "table_name", "columns"), "file_name")
    )
    ranked = with_position(data, ["table_name", "file_name", "line_no"], name="_pos")
    offsets = ranked.groupBy("table_name").agg(F.min("_pos").alias("_first"))
    known = read_if_stored(spark, root, "id bigint, table string")
    if known is not None:
        largest = known.groupBy(F.col("table").alias("table_name")).agg(F.max("id").alias("_max_id"))
        offsets = offsets.join(largest, "table_name", "left")
    else:
        offsets = offsets.withColumn("_max_id", F.lit(0))
    row_id = F.col("_pos") - F.col("_first") + 1 + F.coalesce("_max_id", F.lit(0))
    kind = F.xxhash64("columns").alias("kind")
    numbered = ranked.join(offsets, "table_name").select(F.col("table_name").alias("table"), row_id.alias("id"), "cells", kind)
    numbered.write.partitionBy("kind").parquet(f"{stage}/records")

    # Table schemas only; new tables get their columns even if no file has a record for them.
    tables.where("is_new").select("table_name", F.col("table_columns").alias("columns")).write.mode("append").parquet(f"{root}/_columns")
    kinds = tables.groupBy("table_columns", F.xxhash64("table_columns").alias("kind")).agg(
        F.collect_list(F.when(F.col("is_new"), F.col("table_name"))).alias("new_tables")
    )
    for row in kinds.toLocalIterator():
        specs = [column.rsplit(":", 1) for column in row.table_columns.split(",")][1:]
        typed = [csvtext.typed_value(F.col("cells")[i], kind).alias(name) for i, (name, kind) in enumerate(specs)]
        records = read_if_stored(spark, f"{stage}/records/kind={row.kind}", "table string, id bigint, cells array<string>")
        if records is not None:
            records.select("table", "id", *typed).write.mode("append").partitionBy("table").parquet(root)
        for table in row.new_tables:
            if read_if_stored(spark, f"{root}/table={table}") is None:
                columns = ", ".join(f"`{name}` {csvtext.SPARK_TYPES[kind]}" for name, kind in specs)
                spark.createDataFrame([], f"id bigint, {columns}").write.parquet(f"{root}/table={table}")

    return summary.select(
        "file_name",
        "table_name",
        F.when(F.col("loaded"), "loaded").otherwise("rejected").alias("status"),
        F.when(F.col("loaded"), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(F.col("loaded"), F.col("columns")).alias("columns"),
    )


def _file_name_of(uri):
    """The last segment of a file URI, percent-decoded (a literal '+' stays '+')."""
    segment = F.regexp_extract(uri, r"([^/]*)\z", 1)
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def read_csv_lines(spark, path: str) -> DataFrame:
    """CSV files under ``path`` as (file_name, line_no, line), numbered without reading a file whole.

    Lines are read in parallel splits; a split's lines keep their order and
    splits of one file are ordered by their start byte, so range-partitioned
    positions over (file, split start, order in split) give the line numbers.
    """
    lines = spark.read.text(path).select(
        _file_name_of(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    numbered = with_position(lines, ["file_name", "_block", "_order"], name="_pos")
    first = numbered.groupBy("file_name").agg(F.min("_pos").alias("_first"))
    return numbered.join(first, "file_name").select(
        "file_name", (F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def ingest_csv(spark, path: str, target_root: str) -> DataFrame:
    """Whole load of the CSV files under ``path``: strict parse, names, types, typed tables."""
    parsed = strict_parse(read_csv_lines(spark, path))
    return ingest_files(parsed, column_names(parsed["records"]), column_types(parsed["records"]), target_root)
