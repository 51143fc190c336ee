"""Data-quality jobs over the project's tables: column checks, suites, sweeps, history.

Each job takes a SparkSession and the folder of tables.  Checks on one table
share one aggregate wherever the check allows it.  The ``*_SQL`` constants
state the exact results in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import shift_days, utc_timestamp
from lakeloom.operators import quality
from lakeloom.sources.results import read_results, results_table, run_name, store_results
from lakeloom.sources.tables import read_table

AS_OF = "2024-04-01 00:00:00"
ALL_TABLES = (
    "user_cdc",
    "payment_cdc",
    "topic_records",
    "user_snapshots",
    "raw_customers",
    "raw_orders",
    "raw_payments",
    "upload_lines",
    "check_history",
    "predictions",
    "ground_truth",
)
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
CHECK_STATUSES = ("pass", "fail", "error")


def _union(parts):
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _by_table(spark, tables_dir, spec, run):
    """Run ``run(df, table, columns)`` per table of ``spec`` (a list of (table, column))."""
    grouped: dict[str, list] = {}
    for table, column in spec:
        grouped.setdefault(table, []).append(column)
    return _union([run(read_table(spark, tables_dir, t), t, cols) for t, cols in grouped.items()])


def _failures_view(df: DataFrame) -> DataFrame:
    return df.select("table_name", "column_name", "failures", "status")


def _metric_view(df: DataFrame) -> DataFrame:
    return df.select("table_name", "column_name", "metric", "status")


# --- rule checks -------------------------------------------------------------------

NOT_NULL_COLUMNS = [
    ("raw_orders", "status"),
    ("raw_payments", "payment_method"),
    ("raw_payments", "amount"),
    ("payment_cdc", "value.after.user_id"),
    ("payment_cdc", "value.after.amount"),
    ("user_cdc", "value.after.id"),
]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per listed column (nested paths count a NULL enclosing struct)."""
    return _failures_view(_by_table(spark, tables_dir, NOT_NULL_COLUMNS, quality.check_not_null))


def _failures_sql(rows):
    body = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failures FROM {t}"
        for t, c, cond in rows
    )
    return f"SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})"


CHECK_NOT_NULL_SQL = _failures_sql([(t, c, f"{c} IS NULL") for t, c in NOT_NULL_COLUMNS])

UNIQUE_COLUMNS = [
    ("raw_payments", "id"),
    ("raw_orders", "id"),
    ("user_snapshots", "id"),
    ("predictions", "id"),
    ("ground_truth", "id"),
]


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of non-NULL values occurring more than once, per listed column."""
    return _failures_view(_by_table(spark, tables_dir, UNIQUE_COLUMNS, quality.check_unique))


CHECK_UNIQUE_SQL = (
    "SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures"
        for t, c in UNIQUE_COLUMNS
    )
    + ")"
)

ACCEPTED_VALUES = [
    ("raw_orders", "status", ORDER_STATUSES),
    ("raw_payments", "payment_method", PAYMENT_METHODS),
    ("check_history", "status", CHECK_STATUSES),
]


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL rows outside each column's accepted list (exact match)."""
    return _failures_view(
        _union(
            [
                quality.check_accepted_values(read_table(spark, tables_dir, t), t, {c: values})
                for t, c, values in ACCEPTED_VALUES
            ]
        )
    )


CHECK_ACCEPTED_VALUES_SQL = _failures_sql(
    [(t, c, f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)})") for t, c, values in ACCEPTED_VALUES]
)

RELATIONSHIPS = [
    ("raw_orders", "user_id", "raw_customers", "id"),
    ("raw_payments", "order_id", "raw_orders", "id"),
    ("ground_truth", "id", "predictions", "id"),
]


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row, per (child, parent) pair."""
    return _union(
        [
            quality.check_relationship(
                read_table(spark, tables_dir, ct), cc, read_table(spark, tables_dir, pt), pc, f"{ct}.{cc}", f"{pt}.{pc}"
            )
            for ct, cc, pt, pc in RELATIONSHIPS
        ]
    )


CHECK_RELATIONSHIP_SQL = (
    "SELECT child, parent, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, CAST(count(*) AS BIGINT) AS failures FROM {ct} c "
        f"WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
        for ct, cc, pt, pc in RELATIONSHIPS
    )
    + ")"
)


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per table; an empty table fails."""
    return _union(
        [quality.check_not_empty(read_table(spark, tables_dir, t), t) for t in ALL_TABLES]
    ).select("table_name", F.col("failures").alias("records"), "status")


CHECK_NOT_EMPTY_SQL = (
    "SELECT table_name, records, CASE WHEN records = 0 THEN 'fail' ELSE 'pass' END AS status FROM ("
    + "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS records FROM {t}" for t in ALL_TABLES)
    + ")"
)

RANGE_COLUMNS = [
    ("payment_cdc", "value.after.amount"),
    ("raw_payments", "amount"),
    ("check_history", "metric"),
]


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL values outside [0, 100] per listed column."""
    return _failures_view(_by_table(spark, tables_dir, RANGE_COLUMNS, quality.check_range))


CHECK_RANGE_SQL = _failures_sql([(t, c, f"{c} IS NOT NULL AND NOT ({c} BETWEEN 0 AND 100)") for t, c in RANGE_COLUMNS])

REGEX_COLUMNS = [
    ("raw_orders", "status", r"\A[a-z]+\z"),
    ("raw_payments", "payment_method", r"\A[a-z_]+\z"),
]


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL values not wholly matching the column's pattern."""
    return _failures_view(
        _union([quality.check_regex(read_table(spark, tables_dir, t), t, {c: p}) for t, c, p in REGEX_COLUMNS])
    )


CHECK_REGEX_SQL = _failures_sql(
    [
        ("raw_orders", "status", "status IS NOT NULL AND NOT regexp_full_match(status, '[a-z]+')"),
        ("raw_payments", "payment_method", "payment_method IS NOT NULL AND NOT regexp_full_match(payment_method, '[a-z_]+')"),
    ]
)

COLUMN_MAX_BOUNDS = [
    ("raw_payments", "amount", (0, 100000)),
    ("payment_cdc", "value.after.amount", (1, 100)),
]


def check_column_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest value per listed column, within inclusive bounds."""
    return _metric_view(
        _union([quality.check_column_max(read_table(spark, tables_dir, t), t, {c: b}) for t, c, b in COLUMN_MAX_BOUNDS])
    )


CHECK_COLUMN_MAX_SQL = (
    "SELECT table_name, column_name, metric, CASE WHEN metric IS NULL THEN 'error' WHEN metric BETWEEN lo AND hi THEN 'pass' ELSE 'fail' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max({c}) AS DOUBLE) AS metric, {lo} AS lo, {hi} AS hi FROM {t}"
        for t, c, (lo, hi) in COLUMN_MAX_BOUNDS
    )
    + ")"
)


def check_columns_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected raw_orders columns present or not (names compared without case)."""
    return quality.check_columns_exist(
        read_table(spark, tables_dir, "raw_orders"), ["id", "user_id", "order_date", "status", "amount"]
    )


# --- statistical checks ------------------------------------------------------------


def _all_columns(spark, tables_dir, tables):
    return [(t, c) for t in tables for c in read_table(spark, tables_dir, t).columns]


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-NULL values of every column of raw_orders and raw_payments; minimum 1.0."""
    spec = _all_columns(spark, tables_dir, ["raw_orders", "raw_payments"])
    return _metric_view(_by_table(spark, tables_dir, spec, quality.check_completeness))


CHECK_COMPLETENESS_SQL = """
SELECT table_name, column_name, metric,
       CASE WHEN metric IS NULL THEN 'error' WHEN metric >= 1.0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'raw_orders' AS table_name, unnest(['id','user_id','order_date','status']) AS column_name,
         unnest([count(id), count(user_id), count(order_date), count(status)]) / nullif(count(*), 0) AS metric FROM raw_orders
  UNION ALL
  SELECT 'raw_payments', unnest(['id','order_id','payment_method','amount']),
         unnest([count(id), count(order_id), count(payment_method), count(amount)]) / nullif(count(*), 0) FROM raw_payments)
"""

APPROX_UNIQUE_COLUMNS = [
    ("raw_payments", "id"),
    ("raw_payments", "order_id"),
    ("raw_orders", "user_id"),
    ("predictions", "id"),
]


def check_approx_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct share per column, at least 0.9 (tolerated duplicate rate 0.1)."""
    return _metric_view(_by_table(spark, tables_dir, APPROX_UNIQUE_COLUMNS, quality.check_approx_unique))


DISTINCT_COUNT_COLUMNS = [
    ("raw_orders", "status"),
    ("raw_payments", "payment_method"),
    ("predictions", "model"),
]


def check_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct count per column, between 1 and 10."""
    return _by_table(spark, tables_dir, DISTINCT_COUNT_COLUMNS, quality.check_distinct_count).select(
        "table_name", "column_name", F.col("metric").cast("bigint").alias("distinct_count"), "status"
    )


CHECK_DISTINCT_COUNT_SQL = (
    "SELECT table_name, column_name, distinct_count, CASE WHEN distinct_count BETWEEN 1 AND 10 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {t}"
        for t, c in DISTINCT_COUNT_COLUMNS
    )
    + ")"
)

ENTROPY_COLUMNS = DISTINCT_COUNT_COLUMNS


def check_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy in nats of each column's non-NULL values, within [0.5, 1.5]."""
    return _metric_view(_by_table(spark, tables_dir, ENTROPY_COLUMNS, quality.check_entropy))


CHECK_ENTROPY_SQL = (
    "SELECT table_name, column_name, metric, CASE WHEN metric IS NULL THEN 'error' WHEN metric BETWEEN 0.5 AND 1.5 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"(SELECT -sum(n / tot * ln(n / tot)) FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})) AS metric"
        for t, c in ENTROPY_COLUMNS
    )
    + ")"
)

MI_PAIRS = [
    ("raw_orders", "status", "order_date"),
    ("predictions", "model", "prediction"),
]


def check_mutual_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual information in nats of listed column pairs, at least 0.1."""
    parts = []
    for t, a, b in MI_PAIRS:
        res = quality.check_mutual_information(read_table(spark, tables_dir, t), t, [(a, b)])
        parts.append(
            res.select(
                "table_name", F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), "metric", "status"
            )
        )
    return _union(parts)


CHECK_MUTUAL_INFORMATION_SQL = (
    "SELECT table_name, column_a, column_b, metric, CASE WHEN metric IS NULL THEN 'error' WHEN metric >= 0.1 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, (
  WITH r AS (SELECT {a} AS x, {b} AS y FROM {t} WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
  j AS (SELECT x, y, count(*) AS n FROM r GROUP BY x, y),
  tot AS (SELECT count(*) AS n FROM r),
  mx AS (SELECT x, count(*) AS n FROM r GROUP BY x),
  my AS (SELECT y, count(*) AS n FROM r GROUP BY y)
  SELECT sum(j.n / tot.n * ln((j.n / tot.n) / ((mx.n / tot.n) * (my.n / tot.n))))
  FROM j, tot, mx, my WHERE j.x = mx.x AND j.y = my.y) AS metric"""
        for t, a, b in MI_PAIRS
    )
    + ")"
)

CORRELATION_PAIRS = [("order_id", "amount"), ("id", "order_id")]


def check_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of raw_payments column pairs, at least 0.1."""
    res = quality.check_correlation(read_table(spark, tables_dir, "raw_payments"), "raw_payments", CORRELATION_PAIRS)
    return res.select(
        F.split("column_name", ",")[0].alias("column_a"),
        F.split("column_name", ",")[1].alias("column_b"),
        "metric",
        "status",
    )


CHECK_CORRELATION_SQL = (
    "SELECT column_a, column_b, metric, CASE WHEN metric IS NULL THEN 'error' WHEN metric >= 0.1 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
        f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS metric "
        f"FROM raw_payments WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a, b in CORRELATION_PAIRS
    )
    + ")"
)


# --- suites ------------------------------------------------------------------------


def table_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default statistical suite on every column of raw_payments, in one job."""
    return quality.run_suite(read_table(spark, tables_dir, "raw_payments"), "raw_payments").select(
        "check_name", "column_name", "metric", "failures", "status"
    )


SWEEP_TABLES = ("raw_customers", "raw_orders", "raw_payments", "predictions", "ground_truth")


def sweep_tables(spark: SparkSession, tables: dict, run_ts: str) -> DataFrame:
    """Run the suite on every table; a table whose suite cannot be built yields one error row."""
    parts = []
    for name, load in tables.items():
        try:
            df = load()
            suite = quality.run_suite(df, name)
            suite.schema  # analysis errors surface here, per table
        except Exception as exc:
            suite = quality.suite_error(spark, name, f"{type(exc).__name__}: {exc}")
        parts.append(suite)
    return _union(parts).withColumn("run_ts", utc_timestamp(run_ts))


def store_sweep(spark: SparkSession, tables: dict, run_ts: str, target: str, run: str = "sweep") -> None:
    """Run the suite table by table and add the results to the results table at ``target``.

    A table that cannot be read or checked adds one error row with the whole
    message; the other tables' results are stored all the same.
    """
    for name, load in tables.items():
        try:
            store_results(sweep_tables(spark, {name: load}, run_ts), target, run)
        except Exception as exc:
            failed = quality.suite_error(spark, name, f"{type(exc).__name__}: {exc}")
            store_results(failed.withColumn("run_ts", utc_timestamp(run_ts)), target, run)


def quality_sweep(spark: SparkSession, tables_dir: str, target: str | None = None, run_ts: str = AS_OF) -> DataFrame:
    """Suite on every listed table, continuing past failures, added to the lasting results table.

    Returns this run's rows as stored.
    """
    target = target or results_table(spark)
    run = run_name("sweep", tables_dir)
    loaders = {t: (lambda t=t: read_table(spark, tables_dir, t)) for t in SWEEP_TABLES}
    store_sweep(spark, loaders, run_ts, target, run)
    this_run = read_results(spark, target, run).where(F.col("run_ts") == utc_timestamp(run_ts))
    return this_run.drop("day", "row_count")


# --- daily runs --------------------------------------------------------------------

DAILY_CHECKS = {
    "user_cdc": {"not_null": ["value.after.id"], "unique": "offset", "ranges": {}},
    "payment_cdc": {
        "not_null": ["value.after.id", "value.after.user_id", "value.after.amount"],
        "unique": "offset",
        "ranges": {"value.after.amount": (0, 100)},
    },
}


def daily_quality_run(spark: SparkSession, tables_dir: str, target: str | None = None, run_ts: str = AS_OF) -> DataFrame:
    """Checks of each day's landed records, added to the lasting results table; returns this run's rows."""
    target = target or results_table(spark)
    run = run_name("daily", tables_dir)
    for table, rules in DAILY_CHECKS.items():
        found = quality.check_days(read_table(spark, tables_dir, table), table, "timestamp", **rules)
        store_results(found.withColumn("run_ts", utc_timestamp(run_ts)), target, run)
    this_run = read_results(spark, target, run).where(F.col("run_ts") == utc_timestamp(run_ts))
    return this_run.select("table_name", "day", "check_name", "column_name", "row_count", "failures", "status")


def _daily_sql(table: str, path: str, check: str, failing: str) -> str:
    day = 'CAST("timestamp" AS DATE)'
    return f"""SELECT '{table}' AS table_name, {day} AS day, '{check}' AS check_name, '{path}' AS column_name,
  count(*) AS row_count, CAST({failing} AS BIGINT) AS failures FROM {table} GROUP BY {day}"""


_DAILY_PARTS = [
    *[_daily_sql(t, path, "not_null", f"count(*) - count({path})") for t, rules in DAILY_CHECKS.items() for path in rules["not_null"]],
    _daily_sql("payment_cdc", "value.after.amount", "range", "count(*) FILTER (value.after.amount NOT BETWEEN 0 AND 100)"),
    *[
        _daily_sql(t, "offset", "unique", 'len(list_filter(map_values(histogram("offset")), lambda n: n > 1))')
        for t in DAILY_CHECKS
    ],
]
DAILY_QUALITY_RUN_SQL = (
    "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + " UNION ALL ".join(_DAILY_PARTS) + ")"
)


def custom_sql_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-written failing-row queries as checks; any returned row is a failure."""
    payments = read_table(spark, tables_dir, "raw_payments")
    orders = read_table(spark, tables_dir, "raw_orders")
    checks = {
        "negative_or_unknown_payment": spark.sql(
            "SELECT * FROM {t} WHERE amount < 0 OR payment_method IS NULL", t=payments
        ),
        "future_order": spark.sql("SELECT * FROM {t} WHERE order_date > DATE'2024-03-31'", t=orders),
    }
    return _union([quality.check_custom(df, name) for name, df in checks.items()])


CUSTOM_SQL_CHECK_SQL = """
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'negative_or_unknown_payment' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM raw_payments
   WHERE amount < 0 OR payment_method IS NULL
  UNION ALL
  SELECT 'future_order', CAST(count(*) AS BIGINT) FROM raw_orders WHERE order_date > DATE '2024-03-31')
"""


# --- check history -----------------------------------------------------------------


def history_report(results: DataFrame, as_of: str = AS_OF, days: int = 7, limit: int = 30) -> DataFrame:
    """Pass rate and last status per check over ``days`` days and at most ``limit`` runs.

    Exact repeats count once.  ``row_number`` under a ``<= limit`` filter is
    planned as a WindowGroupLimit, so each check ships at most ``limit`` rows.
    """
    at = utc_timestamp(as_of)
    recent = results.distinct().where(
        (F.col("run_ts") >= shift_days(at, -days)) & (F.col("run_ts") < at)
    )
    latest_first = Window.partitionBy("table_name", "check_name").orderBy(
        F.col("run_ts").desc(), F.col("status"), F.col("column_name"), F.col("message")
    )
    kept = recent.withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") <= limit)
    return kept.groupBy("table_name", "check_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.avg((F.col("status") == "pass").cast("double")).alias("pass_rate"),
        F.min_by("status", "_rn").alias("last_status"),
        F.max("run_ts").alias("last_run_ts"),
    )


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate and last status per check over the last 7 days and at most 30 runs."""
    return history_report(read_table(spark, tables_dir, "check_history"))


def alert_report(results: DataFrame, as_of: str = AS_OF, days: int = 1) -> DataFrame:
    """Checks that failed or errored in the last ``days`` days, with their latest failure."""
    at = utc_timestamp(as_of)
    failing = results.distinct().where(
        (F.col("run_ts") >= shift_days(at, -days))
        & (F.col("run_ts") < at)
        & F.col("status").isin("fail", "error")
    )
    latest = F.max_by(
        F.struct("status", "message"), F.struct("run_ts", "status", "message")
    )
    return failing.groupBy("table_name", "check_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("failing_runs"),
        F.max("run_ts").alias("last_failure_ts"),
        latest.alias("_last"),
    ).select(
        "table_name",
        "check_name",
        "failing_runs",
        "last_failure_ts",
        F.col("_last.status").alias("last_failure_status"),
        F.col("_last.message").alias("last_message"),
    )


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks that failed or errored in the last day, with their latest failure."""
    return alert_report(read_table(spark, tables_dir, "check_history"))


QUALITY_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_history
           WHERE run_ts >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND run_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, check_name ORDER BY run_ts DESC, status, column_name, message) AS rn FROM d)
SELECT table_name, check_name, CAST(count(*) AS BIGINT) AS runs, avg(CASE WHEN status = 'pass' THEN 1.0 ELSE 0.0 END) AS pass_rate,
       arg_min(status, rn) AS last_status, max(run_ts) AS last_run_ts
FROM r WHERE rn <= 30 GROUP BY 1, 2
"""

QUALITY_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_history
           WHERE run_ts >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND run_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
             AND status IN ('fail', 'error')),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, check_name ORDER BY run_ts DESC, status DESC, message DESC NULLS LAST) AS rn FROM d)
SELECT table_name, check_name, CAST(count(*) AS BIGINT) AS failing_runs, max(run_ts) AS last_failure_ts,
       arg_min(status, rn) AS last_failure_status, arg_min_null(message, rn) AS last_message
FROM r GROUP BY 1, 2
"""


def incident_report(results: DataFrame) -> DataFrame:
    """Unbroken series of failing runs of each check, with the run that ended them.

    A run is all rows of a check with one ``run_ts``; it is bad when any of them failed or
    errored.  ``resolved_at`` is NULL while no good run has followed.
    """
    check = ["table_name", "check_name"]
    runs = results.groupBy(*check, "run_ts").agg(
        F.max(F.coalesce(F.col("status").isin("fail", "error"), F.lit(False))).alias("bad"), F.max("failures").alias("failures")
    )
    in_order = Window.partitionBy(*check).orderBy("run_ts")
    good_at = F.when(~F.col("bad"), F.col("run_ts"))
    # Bad runs of one series have the same last good run before them.
    placed = runs.withColumn("last_good", F.max(good_at).over(in_order)).withColumn(
        "next_good", F.min(good_at).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    )
    return placed.where("bad").groupBy(*check, "last_good").agg(
        F.min("run_ts").alias("started_at"),
        F.min("next_good").alias("resolved_at"),
        F.count("*").alias("bad_runs"),
        F.max("failures").alias("most_failures"),
    ).drop("last_good")


def quality_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each check broke, how long it stayed broken and when it recovered, over the whole history."""
    return incident_report(read_table(spark, tables_dir, "check_history"))


QUALITY_INCIDENTS_SQL = """
WITH r AS (SELECT table_name, check_name, run_ts, bool_or(status IN ('fail', 'error')) AS bad, max(failures) AS failures
           FROM check_history GROUP BY ALL),
n AS (SELECT *, count(*) FILTER (NOT bad) OVER (PARTITION BY table_name, check_name ORDER BY run_ts) AS series FROM r),
g AS (SELECT table_name, check_name, series, run_ts FROM n WHERE NOT bad)
SELECT n.table_name, n.check_name, min(n.run_ts) AS started_at, any_value(g.run_ts) AS resolved_at, count(*) AS bad_runs,
       max(failures) AS most_failures
FROM n LEFT JOIN g ON g.table_name = n.table_name AND g.check_name = n.check_name AND g.series = n.series + 1
WHERE bad GROUP BY n.table_name, n.check_name, n.series
"""
