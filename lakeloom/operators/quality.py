"""Data-quality checks that return result rows.

Every check returns rows with ``table_name``, ``check_name``, ``column_name``,
``metric`` (DOUBLE), ``failures`` (BIGINT), ``status`` (``pass``, ``fail`` or
``error``), ``message`` and ``attributes`` (the check's parameters as JSON
text).  An undefined metric is NULL with status ``error``.

Scalar checks on one table fuse into a single aggregate (one scan); checks
that need value counts (entropy, mutual information) unpivot all their
columns and count them in one shuffle.  Metric definitions follow Schelter et
al., "Automating Large-Scale Data Quality Verification", PVLDB 11(12), 2018:
natural logarithms, NULLs left out of entropy and mutual information.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeloom.functions.timeutil import utc_date

RESULT_COLUMNS = [
    "table_name",
    "check_name",
    "column_name",
    "status",
    "metric",
    "failures",
    "message",
    "attributes",
]


@dataclass
class ScalarCheck:
    """One check answered by aggregate expressions over the whole table."""

    check_name: str
    column_name: str
    metric: Column | None
    failures: Column | None
    status: object  # callable(metric Column, failures Column) -> Column
    attributes: dict = field(default_factory=dict)


def _status_from_failures(metric: Column, failures: Column) -> Column:
    return F.when(failures.isNull(), "error").when(failures == 0, "pass").otherwise("fail")


def _status_at_least(minimum: float):
    def status(metric: Column, failures: Column) -> Column:
        return F.when(metric.isNull(), "error").when(metric >= minimum, "pass").otherwise("fail")

    return status


def _status_between(lo: float, hi: float):
    def status(metric: Column, failures: Column) -> Column:
        return (
            F.when(metric.isNull(), "error")
            .when((metric >= lo) & (metric <= hi), "pass")
            .otherwise("fail")
        )

    return status


def run_scalar_checks(df: DataFrame, table_name: str, checks: Sequence[ScalarCheck]) -> DataFrame:
    """Evaluate many scalar checks with one ``agg`` and unpivot them to result rows."""
    aggs = []
    for i, check in enumerate(checks):
        aggs.append((check.metric if check.metric is not None else F.lit(None)).cast("double").alias(f"_m{i}"))
        aggs.append(
            (check.failures if check.failures is not None else F.lit(None)).cast("bigint").alias(f"_f{i}")
        )
    row = df.agg(*aggs)
    results = [
        F.struct(
            F.lit(check.check_name).alias("check_name"),
            F.lit(check.column_name).alias("column_name"),
            check.status(F.col(f"_m{i}"), F.col(f"_f{i}")).alias("status"),
            F.col(f"_m{i}").alias("metric"),
            F.col(f"_f{i}").alias("failures"),
            F.lit(None).cast("string").alias("message"),
            F.lit(json.dumps(check.attributes, sort_keys=True)).alias("attributes"),
        )
        for i, check in enumerate(checks)
    ]
    return row.select(F.inline(F.array(*results))).select(
        F.lit(table_name).alias("table_name"), *RESULT_COLUMNS[1:]
    )


# --- rule checks -------------------------------------------------------------------


def not_null_checks(columns: Iterable[str]) -> list[ScalarCheck]:
    """Not-null checks (failing rows) for ``columns``."""
    return [
        ScalarCheck("not_null", c, None, F.count_if(F.col(c).isNull()), _status_from_failures)
        for c in columns
    ]


def check_not_null(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Fail each column (nested paths allowed) holding any NULL; a NULL enclosing struct counts."""
    return run_scalar_checks(df, table_name, not_null_checks(columns))


def accepted_values_checks(accepted: Mapping[str, Sequence]) -> list[ScalarCheck]:
    """Accepted-values checks (non-NULL rows outside the list) per column."""
    return [
        ScalarCheck(
            "accepted_values",
            c,
            None,
            F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(values))),
            _status_from_failures,
            {"values": list(values)},
        )
        for c, values in accepted.items()
    ]


def check_accepted_values(df: DataFrame, table_name: str, accepted: Mapping[str, Sequence]) -> DataFrame:
    """Fail each column holding a non-NULL value outside its list (exact match)."""
    return run_scalar_checks(df, table_name, accepted_values_checks(accepted))


def range_checks(columns: Iterable[str], lo: float = 0, hi: float = 100) -> list[ScalarCheck]:
    """Closed-range checks (non-NULL values outside ``[lo, hi]``) for ``columns``."""
    return [
        ScalarCheck(
            "range",
            c,
            None,
            F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)),
            _status_from_failures,
            {"min": lo, "max": hi},
        )
        for c in columns
    ]


def check_range(df: DataFrame, table_name: str, columns: Sequence[str], lo: float = 0, hi: float = 100) -> DataFrame:
    """Fail each numeric column with non-NULL values outside the closed range."""
    return run_scalar_checks(df, table_name, range_checks(columns, lo, hi))


def regex_checks(patterns: Mapping[str, str]) -> list[ScalarCheck]:
    """Whole-value pattern checks per column."""
    return [
        ScalarCheck(
            "regex",
            c,
            None,
            F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(pattern)),
            _status_from_failures,
            {"pattern": pattern},
        )
        for c, pattern in patterns.items()
    ]


def check_regex(df: DataFrame, table_name: str, patterns: Mapping[str, str]) -> DataFrame:
    """Fail each text column with non-NULL values not wholly matching its pattern.

    Patterns should be anchored with ``\\A`` and ``\\z``: ``$`` also matches
    before a trailing newline.
    """
    return run_scalar_checks(df, table_name, regex_checks(patterns))


def column_max_checks(bounds: Mapping[str, tuple[float, float]]) -> list[ScalarCheck]:
    """Column-maximum checks against inclusive bounds."""
    return [
        ScalarCheck(
            "column_max",
            c,
            F.max(F.col(c)),
            None,
            _status_between(lo, hi),
            {"min": lo, "max": hi},
        )
        for c, (lo, hi) in bounds.items()
    ]


def check_column_max(df: DataFrame, table_name: str, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Check that each column's maximum lies within inclusive bounds."""
    return run_scalar_checks(df, table_name, column_max_checks(bounds))


def check_days(
    df: DataFrame,
    table_name: str,
    ts: str,
    not_null: Sequence[str] = (),
    unique: str | None = None,
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Not-null, range and uniqueness checks of each UTC date's rows, from one scan.

    One row per ``day``, ``check_name`` and ``column_name`` with ``row_count``, ``failures``
    and ``status``.  Dates without rows have no results, and a date's results depend on
    its own rows alone.  Counts are first taken per date and value of the unique
    column, so that a busy date is spread over all tasks.
    """
    checks = [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [("range", c, F.count_if(~F.col(c).between(lo, hi))) for c, (lo, hi) in (ranges or {}).items()]
    value = F.lit(None) if unique is None else F.col(unique)
    counts = [failing.alias(f"_{i}") for i, (_, _, failing) in enumerate(checks)]
    by_value = df.groupBy(utc_date(F.col(ts)).alias("day"), value.alias("_value")).agg(F.count("*").alias("_rows"), *counts)
    totals = [F.sum(f"_{i}").alias(f"_{i}") for i in range(len(checks))]
    repeated = F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1)).alias("_repeated")
    by_day = by_value.groupBy("day").agg(F.sum("_rows").alias("row_count"), repeated, *totals)
    results = [(name, column, f"_{i}") for i, (name, column, _) in enumerate(checks)]
    results += [("unique", unique, "_repeated")] if unique is not None else []
    rows = [
        F.struct(F.lit(name).alias("check_name"), F.lit(column).alias("column_name"), F.col(count).alias("failures"))
        for name, column, count in results
    ]
    return by_day.select(F.lit(table_name).alias("table_name"), "day", "row_count", F.inline(F.array(*rows))).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def check_not_empty(df: DataFrame, table_name: str) -> DataFrame:
    """One result per table: ``failures`` holds the row count; an empty table fails."""
    check = ScalarCheck(
        "not_empty",
        None,
        F.count(F.lit(1)),
        F.count(F.lit(1)),
        lambda m, f: F.when(f == 0, "fail").otherwise("pass"),
    )
    return run_scalar_checks(df, table_name, [check])


def check_unique(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Fail each column in which some non-NULL value occurs more than once.

    ``failures`` counts the repeated values.  Counting per value is a partial
    aggregate, so a hot value is combined before the shuffle.
    """
    parts = []
    for c in columns:
        repeated = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("_failures"))
        )
        parts.append(
            repeated.select(
                F.lit(table_name).alias("table_name"),
                F.lit("unique").alias("check_name"),
                F.lit(c).alias("column_name"),
                F.when(F.col("_failures") == 0, "pass").otherwise("fail").alias("status"),
                F.lit(None).cast("double").alias("metric"),
                F.col("_failures").cast("bigint").alias("failures"),
                F.lit(None).cast("string").alias("message"),
                F.lit("{}").alias("attributes"),
            )
        )
    return _union(parts)


def check_relationship(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    child_label: str,
    parent_label: str,
) -> DataFrame:
    """Count child rows whose non-NULL key matches no parent row (left anti join).

    The parent side is reduced to its distinct keys first; adaptive execution
    broadcasts it when it is measured small and splits skewed child keys.
    """
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = (
        child.select(F.col(child_column).alias("_k"))
        .where(F.col("_k").isNotNull())
        .join(keys, "_k", "left_anti")
        .agg(F.count(F.lit(1)).alias("_failures"))
    )
    return orphans.select(
        F.lit(child_label).alias("child"),
        F.lit(parent_label).alias("parent"),
        F.col("_failures").cast("bigint").alias("failures"),
        F.when(F.col("_failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def check_columns_exist(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per expected column: present (case-insensitive name match) and a status."""
    present = {f.name.lower() for f in df.schema.fields}
    rows = [(c, c.lower() in present, "pass" if c.lower() in present else "fail") for c in expected]
    return df.sparkSession.createDataFrame(rows, "column_name string, present boolean, status string")


def check_custom(failing_rows: DataFrame, check_name: str) -> DataFrame:
    """A user-written query as a check: every row it returns is a failure."""
    return failing_rows.agg(F.count(F.lit(1)).alias("_failures")).select(
        F.lit(check_name).alias("check_name"),
        F.col("_failures").cast("bigint").alias("failures"),
        F.when(F.col("_failures") == 0, "pass").otherwise("fail").alias("status"),
    )


# --- statistical checks ------------------------------------------------------------


def completeness_checks(columns: Iterable[str], minimum: float = 1.0) -> list[ScalarCheck]:
    """Completeness checks (non-NULL share) for ``columns``."""
    return [
        ScalarCheck(
            "completeness",
            c,
            F.try_divide(F.count(F.col(c)).cast("double"), F.count(F.lit(1)).cast("double")),
            None,
            _status_at_least(minimum),
            {"minimum": minimum},
        )
        for c in columns
    ]


def check_completeness(df: DataFrame, table_name: str, columns: Sequence[str], minimum: float = 1.0) -> DataFrame:
    """Share of non-NULL values per column against a minimum; NULL for an empty table."""
    return run_scalar_checks(df, table_name, completeness_checks(columns, minimum))


# Relative standard error of the HyperLogLog++ sketch: 2% keeps a 5% bound more than three
# deviations away while keeping the sketch small (4096 registers).
APPROX_RSD = 0.02


def approx_unique_checks(columns: Iterable[str], rate: float = 0.1) -> list[ScalarCheck]:
    """Approximate distinct-share checks for ``columns``."""
    return [
        ScalarCheck(
            "approx_unique",
            c,
            F.try_divide(
                F.approx_count_distinct(F.col(c), APPROX_RSD).cast("double"),
                F.count(F.col(c)).cast("double"),
            ),
            None,
            _status_at_least(1.0 - rate),
            {"rate": rate},
        )
        for c in columns
    ]


def check_approx_unique(df: DataFrame, table_name: str, columns: Sequence[str], rate: float = 0.1) -> DataFrame:
    """Estimated distinct share (HyperLogLog++, 1% standard error) of at least ``1 - rate``."""
    return run_scalar_checks(df, table_name, approx_unique_checks(columns, rate))


def distinct_count_checks(columns: Iterable[str], lo: int = 1, hi: int = 10) -> list[ScalarCheck]:
    """Exact distinct-count checks for ``columns``."""
    return [
        ScalarCheck(
            "distinct_count",
            c,
            F.count_distinct(F.col(c)),
            None,
            _status_between(lo, hi),
            {"min": lo, "max": hi},
        )
        for c in columns
    ]


def check_distinct_count(df: DataFrame, table_name: str, columns: Sequence[str], lo: int = 1, hi: int = 10) -> DataFrame:
    """Exact number of distinct non-NULL values per column, between inclusive bounds."""
    return run_scalar_checks(df, table_name, distinct_count_checks(columns, lo, hi))


def correlation_checks(pairs: Iterable[tuple[str, str]], minimum: float = 0.1) -> list[ScalarCheck]:
    """Pearson correlation checks for column pairs."""
    checks = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        sx, sy = F.stddev_samp(x), F.stddev_samp(y)
        defined = (F.count_if(both) >= 2) & (sx > 0) & (sy > 0)
        metric = F.when(defined, F.try_divide(F.covar_samp(x, y), sx * sy))
        checks.append(
            ScalarCheck("correlation", f"{a},{b}", metric, None, _status_at_least(minimum), {"minimum": minimum})
        )
    return checks


def check_correlation(df: DataFrame, table_name: str, pairs: Sequence[tuple[str, str]], minimum: float = 0.1) -> DataFrame:
    """Pearson correlation per column pair over rows where both are present."""
    return run_scalar_checks(df, table_name, correlation_checks(pairs, minimum))


def _value_text(column: str) -> Column:
    return F.col(column).cast("string")


def _entropy_from_counts(counts: DataFrame, group: Sequence[str], count_col: str = "_c") -> DataFrame:
    """Shannon entropy in nats per group from value counts: ln N - sum(c ln c) / N."""
    return counts.groupBy(*group).agg(
        F.sum(count_col).alias("_n"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col(count_col) * F.ln(F.col(count_col))).alias("_s"),
    ).select(*group, "_n", "_distinct", (F.ln(F.col("_n")) - F.col("_s") / F.col("_n")).alias("_h"))


def value_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, from one shuffle over (column, value): non-NULL rows, distinct values, entropy."""
    spark = df.sparkSession
    cells = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("_col"), _value_text(c).alias("_v")) for c in columns])
        )
    ).where(F.col("_v").isNotNull())
    counts = cells.groupBy("_col", "_v").agg(F.count(F.lit(1)).alias("_c"))
    stats = _entropy_from_counts(counts, ["_col"])
    names = spark.createDataFrame([(c,) for c in columns], "_col string")
    return names.join(stats, "_col", "left").select(
        F.col("_col").alias("column_name"),
        F.col("_n").alias("present"),
        F.col("_distinct").alias("distinct"),
        F.col("_h").alias("entropy"),
    )


def entropies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Entropy (nats) of every listed column's non-NULL values."""
    return value_statistics(df, columns).select("column_name", F.col("entropy").alias("metric"))


def check_entropy(df: DataFrame, table_name: str, columns: Sequence[str], lo: float = 0.5, hi: float = 1.5) -> DataFrame:
    """Entropy (nats) of each column's non-NULL values, within inclusive bounds."""
    return _metric_results(
        entropies(df, columns), table_name, "entropy", _status_between(lo, hi), {"min": lo, "max": hi}
    )


def mutual_informations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Mutual information (nats) of column pairs over rows where both values are present.

    Computed as H(X) + H(Y) - H(X, Y), all from the joint value counts, which
    are counted for every pair in one shuffle.  Only aggregates are used, so a
    hot value never gathers into one task.
    """
    spark = df.sparkSession
    labels = [f"{a},{b}" for a, b in pairs]
    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("_pair"), _value_text(a).alias("_x"), _value_text(b).alias("_y"))
                    for label, (a, b) in zip(labels, pairs)
                ]
            )
        )
    ).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    joint = cells.groupBy("_pair", "_x", "_y").agg(F.count(F.lit(1)).alias("_c"))
    h_xy = _entropy_from_counts(joint, ["_pair"]).select("_pair", F.col("_h").alias("_hxy"))
    h_x = _entropy_from_counts(
        joint.groupBy("_pair", "_x").agg(F.sum("_c").alias("_c")), ["_pair"]
    ).select("_pair", F.col("_h").alias("_hx"))
    h_y = _entropy_from_counts(
        joint.groupBy("_pair", "_y").agg(F.sum("_c").alias("_c")), ["_pair"]
    ).select("_pair", F.col("_h").alias("_hy"))
    names = spark.createDataFrame([(label,) for label in labels], "_pair string")
    shared = F.col("_hx") + F.col("_hy") - F.col("_hxy")
    mi = F.when(shared.isNotNull(), F.greatest(F.lit(0.0), shared))  # NULL where no row has both values
    return (
        names.join(h_xy, "_pair", "left")
        .join(h_x, "_pair", "left")
        .join(h_y, "_pair", "left")
        .select(F.col("_pair").alias("column_name"), mi.alias("metric"))
    )


def check_mutual_information(
    df: DataFrame, table_name: str, pairs: Sequence[tuple[str, str]], minimum: float = 0.1
) -> DataFrame:
    """Mutual information of each unordered column pair, at least ``minimum``."""
    return _metric_results(
        mutual_informations(df, pairs), table_name, "mutual_information", _status_at_least(minimum), {"minimum": minimum}
    )


def _metric_results(metrics: DataFrame, table_name: str, check_name: str, status, attributes: dict) -> DataFrame:
    return metrics.select(
        F.lit(table_name).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        "column_name",
        status(F.col("metric"), F.lit(None)).alias("status"),
        F.col("metric").cast("double").alias("metric"),
        F.lit(None).cast("bigint").alias("failures"),
        F.lit(None).cast("string").alias("message"),
        F.lit(json.dumps(attributes, sort_keys=True)).alias("attributes"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- suites ------------------------------------------------------------------------


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def run_suite(
    df: DataFrame,
    table_name: str,
    completeness_minimum: float = 1.0,
    unique_rate: float = 0.1,
    entropy_bounds: tuple[float, float] = (0.5, 1.5),
    value_range: tuple[float, float] = (0, 100),
    mi_minimum: float = 0.1,
    pairs: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """The default statistical suite on every column of one table.

    Completeness and range share one aggregate; entropy and the distinct
    share of every column share one shuffle of value counts; mutual
    information of every unordered column pair (written ``a,b`` in schema
    order) shares another.  Pairs grow with the square of the width, and each
    pair adds a copy of every row to that shuffle; pass ``pairs`` to limit
    mutual information to the pairs worth knowing on wide tables.
    """
    columns = [f.name for f in df.schema.fields]
    scalar = completeness_checks(columns, completeness_minimum) + range_checks(numeric_columns(df), *value_range)
    # Entropy and the distinct share come from the same per-value counts; the
    # share is exact, which is within any tolerance of an estimate.
    values = value_statistics(df, columns)
    share = F.try_divide(F.col("distinct").cast("double"), F.col("present").cast("double"))
    parts = [
        run_scalar_checks(df, table_name, scalar),
        _metric_results(
            values.select("column_name", F.col("entropy").alias("metric")),
            table_name, "entropy", _status_between(*entropy_bounds),
            {"min": entropy_bounds[0], "max": entropy_bounds[1]},
        ),
        _metric_results(
            values.select("column_name", share.alias("metric")),
            table_name, "approx_unique", _status_at_least(1.0 - unique_rate), {"rate": unique_rate},
        ),
    ]
    pairs = list(combinations(columns, 2)) if pairs is None else list(pairs)
    if pairs:
        parts.append(check_mutual_information(df, table_name, pairs, mi_minimum))
    return _union(parts)


def suite_error(spark, table_name: str, reason: str) -> DataFrame:
    """The single result row of a suite that could not run."""
    return spark.createDataFrame(
        [(table_name, "suite", None, "error", None, None, reason, "{}")],
        "table_name string, check_name string, column_name string, status string, "
        "metric double, failures bigint, message string, attributes string",
    )
