"""Column expressions for CSV text: record splitting, header names, cell classes, dates.

All of these are built-in Spark expressions (regular expressions, casts and
``try_*`` functions), so they run inside whole-stage code generation.  Every
pattern is anchored with ``\\A`` and ``\\z``: ``$`` would also match before a
trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import utc_date

# One CSV field: a quoted run (a doubled quote stands for one quote) or an
# unquoted run without commas or quotes.  Possessive quantifiers keep the
# matcher from backtracking (and from deep recursion on long fields).
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
RECORD = r"\A" + FIELD + r"(?:," + FIELD + r")*+\z"
FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"|[^,"]*+)'

# Header names the loader must not use bare: SQL reserved words get a '_' prefix.
RESERVED_NAMES = ("user", "table", "index", "group", "order", "by", "select", "from")
MAX_NAME_LENGTH = 63

# Cell classes, in the order a cell is tested against them.
TYPE_CLASSES = (
    "NULL",
    "TIME",
    "TIMESTAMP",
    "DATE",
    "INT",
    "BIGINT",
    "FLOAT",
    "BOOLEAN",
    "UUID",
    "VARCHAR(255)",
    "TEXT",
)
MAX_VARCHAR = 255

# Which cell classes each storage type accepts (narrower numeric and date
# classes count for the wider type).
TYPE_COVERS = {
    "INT": ("INT",),
    "BIGINT": ("INT", "BIGINT"),
    "FLOAT": ("INT", "BIGINT", "FLOAT"),
    "DATE": ("DATE",),
    "TIMESTAMP": ("DATE", "TIMESTAMP"),
    "TIME": ("TIME",),
    "BOOLEAN": ("BOOLEAN",),
    "UUID": ("UUID",),
}
# Candidate storage types from narrowest to widest.
TYPE_PREFERENCE = ("INT", "BIGINT", "FLOAT", "DATE", "TIMESTAMP", "TIME", "BOOLEAN", "UUID")

# Spark type that holds each storage type.
SPARK_TYPES = {
    "INT": "int",
    "BIGINT": "bigint",
    "FLOAT": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIME": "string",
    "BOOLEAN": "boolean",
    "UUID": "string",
    "VARCHAR(255)": "string",
    "TEXT": "string",
}

TIME_RE = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?\z"
YMD_DASH_RE = r"\A(\d{4})-(\d{2})-(\d{2})\z"
YMD_SLASH_RE = r"\A(\d{4})/(\d{2})/(\d{2})\z"
MDY_SLASH_RE = r"\A(\d{2})/(\d{2})/(\d{4})\z"
DATETIME_RE = r"\A(\d{4})([-/])(\d{2})\2(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
ISO_RE = r"\A(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(Z|[+-]\d{2}:?\d{2})?\z"
INTEGER_RE = r"\A[+-]?\d+\z"
FLOAT_RE = r"\A[+-]?(?:\d+\.\d*|\.\d+)(?:[eE][+-]?\d+)?\z|\A[+-]?\d+[eE][+-]?\d+\z"
UUID_RE = r"\A(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\z"


# --- records -----------------------------------------------------------------------


def strip_carriage_return(line: Column) -> Column:
    """A line without its trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_well_formed(line: Column) -> Column:
    """True when the line splits into fields with balanced, properly placed quotes."""
    return line.rlike(RECORD)


def split_record(line: Column) -> Column:
    """The line's cells, quotes removed and doubled quotes undone (for well-formed lines)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)
    return F.transform(
        raw,
        lambda c: F.when(
            c.startswith('"'), F.replace(F.substring(c, 2, F.length(c) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(c),
    )


# --- names -------------------------------------------------------------------------


def clean_column_name(header: Column, position: Column) -> Column:
    """A header cell as a safe column name (before repeats are numbered)."""
    name = F.regexp_replace(header, r"[^A-Za-z0-9]+", "_")
    name = F.regexp_replace(name, r"_\z", "")
    name = F.when(name.rlike(r"\A[0-9]"), F.concat(F.lit("_"), name)).otherwise(name)
    name = F.substring(F.lower(name), 1, MAX_NAME_LENGTH)
    name = F.when(name.isin(*RESERVED_NAMES), F.concat(F.lit("_"), name)).otherwise(name)
    return F.when(name == "", F.concat(F.lit("col"), position.cast("string"))).otherwise(name)


def table_name_from_file(file_name: Column) -> Column:
    """The file stem (before the last '.') with only ASCII letters and digits, lower-cased."""
    stem = F.regexp_replace(file_name, r"\.[^.]*\z", "")
    return F.lower(F.regexp_replace(stem, r"[^A-Za-z0-9]", ""))


# --- dates and times ---------------------------------------------------------------


def _ts(y, m, d, hh, mi, ss, zone) -> Column:
    return F.call_function("try_make_timestamp", y, m, d, hh, mi, ss, zone)


def _not_zero_instant(y: Column, m: Column, d: Column) -> Column:
    return ~((y == 1) & (m == 1) & (d == 1))


def parse_date_only(cell: Column) -> Column:
    """Midnight UTC of a valid yyyy-MM-dd, yyyy/MM/dd or MM/dd/yyyy date, else NULL."""

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(cell, pattern, idx).cast("int")

    y = (
        F.when(cell.rlike(YMD_DASH_RE), part(YMD_DASH_RE, 1))
        .when(cell.rlike(YMD_SLASH_RE), part(YMD_SLASH_RE, 1))
        .when(cell.rlike(MDY_SLASH_RE), part(MDY_SLASH_RE, 3))
    )
    m = (
        F.when(cell.rlike(YMD_DASH_RE), part(YMD_DASH_RE, 2))
        .when(cell.rlike(YMD_SLASH_RE), part(YMD_SLASH_RE, 2))
        .when(cell.rlike(MDY_SLASH_RE), part(MDY_SLASH_RE, 1))
    )
    d = (
        F.when(cell.rlike(YMD_DASH_RE), part(YMD_DASH_RE, 3))
        .when(cell.rlike(YMD_SLASH_RE), part(YMD_SLASH_RE, 3))
        .when(cell.rlike(MDY_SLASH_RE), part(MDY_SLASH_RE, 2))
    )
    ts = _ts(y, m, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(_not_zero_instant(y, m, d), ts)


def parse_date_time(cell: Column) -> Column:
    """A valid date followed by ' HH:mm:ss' (dash or slash date), read as UTC, else NULL."""

    def part(idx: int) -> Column:
        return F.regexp_extract(cell, DATETIME_RE, idx).cast("int")

    y, m, d = part(1), part(3), part(4)
    ts = _ts(y, m, d, part(5), part(6), part(7).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(cell.rlike(DATETIME_RE) & _not_zero_instant(y, m, d), ts)


def parse_iso(cell: Column) -> Column:
    """ISO 8601 with 'T', seconds, optional fraction (cut to microseconds) and zone, as UTC."""

    def part(idx: int) -> Column:
        return F.regexp_extract(cell, ISO_RE, idx)

    y, m, d = part(1).cast("int"), part(2).cast("int"), part(3).cast("int")
    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(part(6), F.lit("."), fraction).cast("decimal(8,6)")
    zone_text = part(8)
    zone = (
        F.when((zone_text == "") | (zone_text == "Z"), F.lit("UTC"))
        .when(zone_text.contains(":"), zone_text)
        .otherwise(F.concat(F.substring(zone_text, 1, 3), F.lit(":"), F.substring(zone_text, 4, 2)))
    )
    ts = _ts(y, m, d, part(4).cast("int"), part(5).cast("int"), seconds, zone)
    return F.when(cell.rlike(ISO_RE) & _not_zero_instant(y, m, d), ts)


def parse_timestamp_text(cell: Column) -> Column:
    """Any accepted date or timestamp layout as a UTC timestamp; NULL when invalid."""
    return F.coalesce(parse_date_only(cell), parse_date_time(cell), parse_iso(cell))


# --- cell classes ------------------------------------------------------------------


def cell_class(cell: Column) -> Column:
    """The first class a cell fits, in the order of ``TYPE_CLASSES``.  No trimming."""
    integer_text = cell.rlike(INTEGER_RE)
    return (
        F.when(F.length(cell) == 0, "NULL")
        .when(cell.rlike(TIME_RE), "TIME")
        .when(parse_date_time(cell).isNotNull() | parse_iso(cell).isNotNull(), "TIMESTAMP")
        .when(parse_date_only(cell).isNotNull(), "DATE")
        .when(integer_text & cell.try_cast("int").isNotNull(), "INT")
        .when(integer_text & cell.try_cast("bigint").isNotNull(), "BIGINT")
        .when(cell.rlike(FLOAT_RE) & cell.try_cast("double").isNotNull(), "FLOAT")
        .when(cell.isin("true", "false"), "BOOLEAN")
        .when(cell.rlike(UUID_RE), "UUID")
        .when(F.length(cell) <= MAX_VARCHAR, "VARCHAR(255)")
        .otherwise("TEXT")
    )


def class_fits(type_class: Column, column_type: Column) -> Column:
    """True when a cell of ``type_class`` can be stored in ``column_type``."""
    fits = F.lit(False)
    for storage, classes in TYPE_COVERS.items():
        fits = fits | ((column_type == storage) & type_class.isin(*classes))
    fits = fits | ((column_type == "VARCHAR(255)") & (type_class != "TEXT"))
    fits = fits | (column_type == "TEXT")
    return fits | (type_class == "NULL")


def typed_value(cell: Column, column_type: str) -> Column:
    """A cell converted to the Spark type holding ``column_type``; NULL for an empty cell."""
    value = F.when(F.length(cell) > 0, cell)
    if column_type in ("INT", "BIGINT", "FLOAT"):
        return value.try_cast(SPARK_TYPES[column_type])
    if column_type == "BOOLEAN":
        return F.when(value == "true", True).when(value == "false", False)
    if column_type == "DATE":
        return utc_date(parse_date_only(value))
    if column_type == "TIMESTAMP":
        return parse_timestamp_text(value)
    return value
