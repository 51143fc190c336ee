"""Change-data lakehouse jobs over a folder of landed logs.

Each job takes a SparkSession and the folder holding ``user_cdc``,
``payment_cdc`` and ``user_snapshots`` (one Parquet data set per table) and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over the tables registered as views; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import cdc, history
from lakeloom.session import work_dir
from lakeloom.sources.export import export_relations
from lakeloom.sources.tables import read_table, scan_parquet_glob, table_path
from lakeloom.functions.timeutil import utc_timestamp

USER_FIELDS = ("id", "name", "email", "address")
PAYMENT_FIELDS = ("id", "user_id", "amount")
AS_OF = "2024-04-01 00:00:00"


def payment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed payment change log."""
    return read_table(spark, tables_dir, "payment_cdc")


def user_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed user change log."""
    return read_table(spark, tables_dir, "user_cdc")


def latest_payments_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest three payment change records (all log columns plus ``rn``)."""
    return cdc.latest_n_per_key(payment_log(spark, tables_dir))


# --- current state -----------------------------------------------------------------


def payment_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live payment table rebuilt from its change log."""
    return cdc.current_state(payment_log(spark, tables_dir), PAYMENT_FIELDS)


PAYMENT_CURRENT_STATE_SQL = """
WITH ranked AS (
  SELECT coalesce(value.after.id, value.before.id) AS id, value.op AS op, value.after AS a,
         row_number() OVER (PARTITION BY coalesce(value.after.id, value.before.id)
                            ORDER BY value.source.lsn DESC, "offset" DESC) AS rn
  FROM payment_cdc WHERE coalesce(value.after.id, value.before.id) IS NOT NULL)
SELECT id, a.user_id AS user_id, a.amount AS amount FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
"""


def user_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live user table rebuilt from its change log, text unchanged."""
    return cdc.current_state(user_log(spark, tables_dir), USER_FIELDS)


USER_CURRENT_STATE_SQL = """
WITH ranked AS (
  SELECT coalesce(value.after.id, value.before.id) AS id, value.op AS op, value.after AS a,
         row_number() OVER (PARTITION BY coalesce(value.after.id, value.before.id)
                            ORDER BY value.source.lsn DESC, "offset" DESC) AS rn
  FROM user_cdc WHERE coalesce(value.after.id, value.before.id) IS NOT NULL)
SELECT id, a.name AS name, a.email AS email, a.address AS address FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
"""


def live_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live payment count and total per live user, both logs replayed to current state.

    Payments are aggregated per owner before the join (a partial aggregate,
    so the heavy load-test owner is combined map-side); the join is then one
    row per user on each side.
    """
    users = user_current_state(spark, tables_dir)
    spend = (
        payment_current_state(spark, tables_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
    )
    joined = users.join(spend, users["id"] == spend["user_id"], "left")
    return joined.select(
        users["id"].alias("user_id"),
        users["name"],
        F.coalesce(spend["payments"], F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(spend["total_amount"], F.lit(0)).cast("bigint").alias("total_amount"),
    )


LIVE_USER_SPEND_SQL = f"""
WITH u AS ({USER_CURRENT_STATE_SQL}), p AS ({PAYMENT_CURRENT_STATE_SQL}),
s AS (SELECT user_id, count(*) AS payments, sum(amount) AS total_amount FROM p GROUP BY user_id)
SELECT u.id AS user_id, u.name, CAST(coalesce(s.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(s.total_amount, 0) AS BIGINT) AS total_amount
FROM u LEFT JOIN s ON u.id = s.user_id
"""


# --- snapshots ---------------------------------------------------------------------


def user_snapshot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the user extracts wrapped as snapshot-read change events."""
    return cdc.snapshot_events(read_table(spark, tables_dir, "user_snapshots"), USER_FIELDS)


def user_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update and delete events between consecutive user extracts."""
    return cdc.snapshot_diff(read_table(spark, tables_dir, "user_snapshots"), USER_FIELDS)


# --- service levels and anomalies --------------------------------------------------


def landed_sla_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Freshness, volume and completeness of each landed log at ``as_of``."""
    at = utc_timestamp(as_of)
    return cdc.landed_sla(user_log(spark, tables_dir), "user_cdc", at).unionByName(
        cdc.landed_sla(payment_log(spark, tables_dir), "payment_cdc", at)
    )


def _sla_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS log, max("timestamp") AS last_record_ts,
  CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(max("timestamp"))) / 1000000.0) AS BIGINT) AS freshness_seconds,
  count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS rows_last_day,
  CAST(count(*) FILTER (WHERE value.op IS DISTINCT FROM 'd' AND value.after.id IS NOT NULL) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE value.op IS DISTINCT FROM 'd'), 0) AS completeness
FROM {table}"""


LANDED_SLA_REPORT_SQL = f"""
SELECT *, CASE WHEN freshness_seconds <= 3600 AND rows_last_day >= 1 AND completeness = 1.0
          THEN 'pass' ELSE 'fail' END AS status
FROM ({_sla_sql('user_cdc')} UNION ALL {_sla_sql('payment_cdc')})
"""


def metric_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose landed payment record count departs from the previous seven days."""
    return cdc.daily_count_anomalies(payment_log(spark, tables_dir))


METRIC_ANOMALIES_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS row_count
           FROM payment_cdc GROUP BY 1),
s AS (SELECT d.day, d.row_count,
        (SELECT avg(p.row_count) FROM d p WHERE p.day >= d.day - 7 AND p.day < d.day) AS mean_prev,
        (SELECT stddev_samp(p.row_count) FROM d p WHERE p.day >= d.day - 7 AND p.day < d.day) AS sd_prev
      FROM d)
SELECT day, row_count, mean_prev, sd_prev,
       coalesce(abs(row_count - mean_prev) > 3 * sd_prev, false) AS anomaly FROM s
"""


def payment_owner_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose owner changed through an update, with old and new owner and the commit time."""
    return cdc.owner_moves(payment_log(spark, tables_dir))


PAYMENT_OWNER_MOVES_SQL = """
SELECT DISTINCT "offset", value.after.id AS payment_id, value.before.user_id AS old_user_id,
       value.after.user_id AS new_user_id, make_timestamp(value.source.ts_ms * 1000) AS changed_at
FROM payment_cdc WHERE value.op = 'u' AND value.before.user_id <> value.after.user_id
"""

USER_TOPIC = "lake.public.user"
PAYMENT_TOPIC = "lake.public.payment"


def landed_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered copies per topic partition and day in both landed logs and the raw broker records.

    The landed logs hold one topic each, all of it from partition 0.
    """

    def landed(log: DataFrame, topic: str) -> DataFrame:
        return log.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset", "timestamp")

    return (
        cdc.delivery_counts(landed(user_log(spark, tables_dir), USER_TOPIC), "user_cdc")
        .unionByName(cdc.delivery_counts(landed(payment_log(spark, tables_dir), PAYMENT_TOPIC), "payment_cdc"))
        .unionByName(cdc.delivery_counts(read_table(spark, tables_dir, "topic_records"), "topic_records"))
    )


LANDED_DUPLICATES_REPORT_SQL = f"""
WITH r AS (
  SELECT 'user_cdc' AS log, '{USER_TOPIC}' AS topic, 0 AS partition, "offset", "timestamp" FROM user_cdc
  UNION ALL SELECT 'payment_cdc', '{PAYMENT_TOPIC}', 0, "offset", "timestamp" FROM payment_cdc
  UNION ALL SELECT 'topic_records', topic, partition, "offset", "timestamp" FROM topic_records)
SELECT log, topic, partition, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS deliveries,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS copies
FROM r GROUP BY ALL
"""


# --- report sources ----------------------------------------------------------------


def payment_changes_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment change record flattened to prefixed report columns."""
    return cdc.flatten_envelope(payment_log(spark, tables_dir))


PAYMENT_CHANGES_FLAT_SQL = """
SELECT value.before.id AS before_id, value.before.user_id AS before_user_id, value.before.amount AS before_amount,
  value.after.id AS after_id, value.after.user_id AS after_user_id, value.after.amount AS after_amount,
  value.source.version AS source_version, value.source.connector AS source_connector, value.source.name AS source_name,
  value.source.ts_ms AS source_ts_ms, value.source.snapshot AS source_snapshot, value.source.db AS source_db,
  value.source.sequence AS source_sequence, value.source.schema AS source_schema, value.source.table AS source_table,
  value.source.txId AS source_txId, value.source.lsn AS source_lsn, value.source.xmin AS source_xmin,
  value.op AS op, value.ts_ms AS ts_ms, value.transaction.id AS transaction_id,
  value.transaction.total_order AS transaction_total_order,
  value.transaction.data_collection_order AS transaction_data_collection_order
FROM payment_cdc
"""


def user_changes_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user change record flattened; after-image fields keep bare names."""
    return cdc.flatten_envelope(user_log(spark, tables_dir), unprefixed="after")


USER_CHANGES_FLAT_SQL = """
SELECT value.after.id AS id, value.after.name AS name, value.after.email AS email, value.after.address AS address,
  value.before.id AS before_id, value.before.name AS before_name, value.before.email AS before_email,
  value.before.address AS before_address,
  value.source.version AS source_version, value.source.connector AS source_connector, value.source.name AS source_name,
  value.source.ts_ms AS source_ts_ms, value.source.snapshot AS source_snapshot, value.source.db AS source_db,
  value.source.sequence AS source_sequence, value.source.schema AS source_schema, value.source.table AS source_table,
  value.source.txId AS source_txId, value.source.lsn AS source_lsn, value.source.xmin AS source_xmin,
  value.op AS op, value.ts_ms AS ts_ms, value.transaction.id AS transaction_id,
  value.transaction.total_order AS transaction_total_order,
  value.transaction.data_collection_order AS transaction_data_collection_order
FROM user_cdc
"""

LATEST_PAYMENTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY value.after.user_id
                                             ORDER BY "timestamp" DESC, "offset" DESC) AS rn
               FROM payment_cdc) WHERE rn <= 3
"""


def payment_after_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After-image id, user_id and amount of each user's latest three payment records."""
    return cdc.project_after_image(
        latest_payments_per_user(spark, tables_dir), ("id", "user_id", "amount")
    )


PAYMENT_AFTER_IMAGE_SQL = f"""
SELECT value.after.id AS after_id, value.after.user_id AS after_user_id, value.after.amount AS after_amount
FROM ({LATEST_PAYMENTS_SQL})
"""


def after_image_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of payment change records carrying an after-image id."""
    return cdc.count_after_images(payment_log(spark, tables_dir))


AFTER_IMAGE_COUNT_SQL = "SELECT count(value.after.id) AS after_images FROM payment_cdc"


def user_latest_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and amounts of each user's latest three payment records (every user version pairs)."""
    return cdc.user_latest_payments(
        user_log(spark, tables_dir), latest_payments_per_user(spark, tables_dir)
    )


USER_LATEST_PAYMENTS_SQL = f"""
SELECT u.value.after.name AS name, p.value.after.amount AS amount
FROM user_cdc u JOIN ({LATEST_PAYMENTS_SQL}) p ON u.value.after.id = p.value.after.user_id
"""


def distinct_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct user name among the user/latest-payment pairs, compared exactly."""
    return (
        user_latest_payments(spark, tables_dir)
        .select(F.col("name").alias("customer_name"))
        .distinct()
    )


DISTINCT_CUSTOMER_NAMES_SQL = f"SELECT DISTINCT name AS customer_name FROM ({USER_LATEST_PAYMENTS_SQL})"


def payment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed after-image amount per (user, payment id) over the latest three records per user."""
    return (
        latest_payments_per_user(spark, tables_dir)
        .groupBy(
            F.col("value.after.user_id").alias("after_user_id"),
            F.col("value.after.id").alias("after_id"),
        )
        .agg(F.sum("value.after.amount").alias("after_amount"))
    )


PAYMENT_SERIES_SQL = f"""
SELECT value.after.user_id AS after_user_id, value.after.id AS after_id,
       CAST(sum(value.after.amount) AS BIGINT) AS after_amount
FROM ({LATEST_PAYMENTS_SQL}) GROUP BY 1, 2
"""


# --- whole build and export --------------------------------------------------------


def lakehouse_relations(spark: SparkSession, tables_dir: str) -> dict[tuple[str, str], DataFrame]:
    """The lakehouse's relations: both logs, read by file pattern, and the two models."""
    users = scan_parquet_glob(spark, f"{tables_dir.rstrip('/')}/user_cdc*.parquet")
    payments = scan_parquet_glob(spark, f"{tables_dir.rstrip('/')}/payment_cdc*.parquet")
    latest = cdc.latest_n_per_key(payments)
    pairs = cdc.user_latest_payments(users, latest)
    return {
        ("lakehouse", "latest_payments_per_user"): latest,
        ("lakehouse", "user_latest_payments"): pairs,
        ("lakehouse", "user_cdc"): users,
        ("lakehouse", "payment_cdc"): payments,
    }


def relation_export(
    spark: SparkSession,
    tables_dir: str,
    dest: str | None = None,
    schema_pattern: str = "%",
    table_pattern: str = "%",
    enabled: bool = True,
) -> DataFrame:
    """Export every matching lakehouse relation to ZSTD Parquet; returns the manifest.

    Where the latest payments are exported, the pairs are built from the written
    files, so the window runs once.
    """
    dest = dest or work_dir(spark, "relation_export")
    relations = lakehouse_relations(spark, tables_dir)
    options = (dest, schema_pattern, table_pattern, enabled)
    latest = ("lakehouse", "latest_payments_per_user")
    manifest = export_relations(spark, {latest: relations.pop(latest)}, *options)
    written = manifest.where("exported").first()
    if written:
        relations[("lakehouse", "user_latest_payments")] = cdc.user_latest_payments(
            relations[("lakehouse", "user_cdc")], spark.read.parquet(written["target"])
        )
    return manifest.unionByName(export_relations(spark, relations, *options))


def model_tests(latest: DataFrame, pairs: DataFrame) -> DataFrame:
    """Not-null tests of the two models: rows and failing rows of each tested column."""

    def tested(model: DataFrame, name: str, columns: list[str]) -> DataFrame:
        counts = model.agg(
            F.count("*").alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)]
        )
        results = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures")) for i, c in enumerate(columns)]
        return counts.select("row_count", F.inline(F.array(*results))).select(
            F.lit(name).alias("model"),
            "column_name",
            "row_count",
            "failures",
            F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
        )

    return tested(latest, "latest_payments_per_user", ["value.after.user_id", "value.after.amount"]).unionByName(
        tested(pairs, "user_latest_payments", ["name", "amount"])
    )


def lakehouse_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The not-null tests of the lakehouse build on its two models, with failing counts."""
    return model_tests(latest_payments_per_user(spark, tables_dir), user_latest_payments(spark, tables_dir))


LAKEHOUSE_DATA_TESTS_SQL = f"""
WITH l AS ({LATEST_PAYMENTS_SQL}), p AS ({USER_LATEST_PAYMENTS_SQL}),
t AS (
  SELECT 'latest_payments_per_user' AS model, 'value.after.user_id' AS column_name, count(*) AS row_count,
         count(*) - count(value.after.user_id) AS failures FROM l
  UNION ALL SELECT 'latest_payments_per_user', 'value.after.amount', count(*), count(*) - count(value.after.amount) FROM l
  UNION ALL SELECT 'user_latest_payments', 'name', count(*), count(*) - count(name) FROM p
  UNION ALL SELECT 'user_latest_payments', 'amount', count(*), count(*) - count(amount) FROM p)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""


def lakehouse_build(spark: SparkSession, tables_dir: str, dest: str) -> dict[str, DataFrame]:
    """Build the models, test them and export every relation.

    Returns ``{"pairs", "tests", "manifest"}``.  Each model is written once,
    straight to its export files, which the tests read.  The test results are
    kept in ``<dest>/tests``.
    """
    dest = dest.rstrip("/")
    manifest = relation_export(spark, tables_dir, f"{dest}/export")
    targets = {row["relation"]: row["target"] for row in manifest.collect()}  # one row per relation
    latest, pairs = (spark.read.parquet(targets[name]) for name in ("latest_payments_per_user", "user_latest_payments"))
    model_tests(latest, pairs).write.mode("append").parquet(f"{dest}/tests")
    return {"pairs": pairs, "tests": spark.read.parquet(f"{dest}/tests"), "manifest": manifest}


def lakehouse_refresh(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Whole lakehouse build; returns the user/latest-payment pairs (name, amount)."""
    return lakehouse_build(spark, tables_dir, dest or work_dir(spark, "lakehouse_refresh"))["pairs"]


# --- history -----------------------------------------------------------------------


def payment_user_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment change with its user's name and address as they stood when it was committed."""
    return history.payments_with_users(payment_log(spark, tables_dir), user_log(spark, tables_dir))


PAYMENT_USER_AS_OF_SQL = """
WITH p AS (
  SELECT DISTINCT "offset", value.after.id AS payment_id, value.after.user_id AS user_id, value.after.amount AS amount,
         value.source.ts_ms AS ms FROM payment_cdc WHERE value.after.id IS NOT NULL),
u AS (SELECT coalesce(value.after.id, value.before.id) AS id, value.source.ts_ms AS ms, value.source.lsn AS lsn,
             "offset" AS place, value.op AS op, value.after AS a FROM user_cdc),
j AS (SELECT p.*, u.op, u.a, row_number() OVER (PARTITION BY p."offset"
             ORDER BY u.ms DESC NULLS LAST, u.lsn DESC NULLS LAST, u.place DESC NULLS LAST) AS rn
      FROM p LEFT JOIN u ON u.id = p.user_id AND u.ms <= p.ms)
SELECT "offset", payment_id, user_id, amount, make_timestamp(ms * 1000) AS committed_at,
       CASE WHEN op <> 'd' THEN a.name END AS user_name, CASE WHEN op <> 'd' THEN a.address END AS user_address
FROM j WHERE rn = 1
"""


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every user row, from the full extracts and the change log together."""
    extracts = read_table(spark, tables_dir, "user_extracts")
    return history.validity_intervals(extracts, user_log(spark, tables_dir), USER_FIELDS)


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose replayed row differs from the source's own full extract, for every extract."""
    extracts = read_table(spark, tables_dir, "user_extracts")
    return history.reconcile(extracts, user_log(spark, tables_dir), USER_FIELDS)


SOURCE_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT extract_ts FROM user_extracts
           WHERE epoch_ms(extract_ts) > (SELECT min(value.source.ts_ms) FROM user_cdc)),
c AS (SELECT t.extract_ts, coalesce(value.after.id, value.before.id) AS id, value.op AS op,
             CASE WHEN value.op <> 'd' THEN value.after END AS a,
             row_number() OVER (PARTITION BY t.extract_ts, coalesce(value.after.id, value.before.id)
                                ORDER BY value.source.lsn DESC, "offset" DESC) AS rn
      FROM t JOIN user_cdc ON value.source.ts_ms < epoch_ms(t.extract_ts)
      WHERE coalesce(value.after.id, value.before.id) IS NOT NULL),
l AS (SELECT extract_ts, id, a.name AS name, a.email AS email, a.address AS address FROM c WHERE rn = 1 AND op <> 'd'),
e AS (SELECT DISTINCT extract_ts, id, name, email, address FROM user_extracts SEMI JOIN t USING (extract_ts)),
n AS (SELECT extract_ts, id, count(*) AS n FROM e GROUP BY ALL)
SELECT extract_ts, id, CASE WHEN l.id IS NULL THEN 'missing_in_log' WHEN n.id IS NULL THEN 'missing_in_extract'
                            ELSE 'different' END AS kind
FROM n FULL JOIN l USING (extract_ts, id) LEFT JOIN e USING (extract_ts, id, name, email, address)
WHERE l.id IS NULL OR n.n IS DISTINCT FROM 1 OR e.extract_ts IS NULL
"""


def daily_live_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment book at the end of each day: live payments, their amount and their users."""
    return history.daily_live_totals(payment_log(spark, tables_dir))


DAILY_LIVE_TOTALS_SQL = """
WITH l AS (SELECT *, CAST(make_timestamp(value.source.ts_ms * 1000) AS DATE) AS day FROM payment_cdc
           WHERE value.source.ts_ms IS NOT NULL),
d AS (SELECT DISTINCT day FROM l),
r AS (SELECT d.day, value.op AS op, value.after AS a,
             row_number() OVER (PARTITION BY d.day, coalesce(value.after.id, value.before.id)
                                ORDER BY value.source.lsn DESC NULLS LAST, "offset" DESC) AS rn
      FROM d JOIN l ON l.day <= d.day WHERE coalesce(value.after.id, value.before.id) IS NOT NULL),
b AS (SELECT * FROM r WHERE rn = 1 AND op IS DISTINCT FROM 'd')
SELECT d.day, count(b.day) AS live_payments, CAST(coalesce(sum(a.amount), 0) AS BIGINT) AS live_amount,
       count(DISTINCT a.user_id) AS paying_users
FROM d LEFT JOIN b ON b.day = d.day GROUP BY d.day
"""


PERSONAL_FIELDS = ("name", "email", "address")


def erase_deleted_users(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the user log and the full extracts anew without personal data of deleted users.

    Both tables are written whole below ``dest`` under their own names.  Returns every
    user image and extract row that they hold afterwards.
    """
    dest = dest or work_dir(spark, "erase_deleted_users")
    log, extracts = user_log(spark, tables_dir), read_table(spark, tables_dir, "user_extracts")
    ids = history.deleted_ids(log)
    history.erase(log, ids, PERSONAL_FIELDS, ["value.before", "value.after"]).write.parquet(table_path(dest, "user_cdc"))
    history.erase(extracts, ids, PERSONAL_FIELDS).write.parquet(table_path(dest, "user_extracts"))
    images = [F.struct(F.lit(side).alias("image"), F.col(f"value.{side}").alias("user")) for side in ("before", "after")]
    in_log = user_log(spark, dest).select(F.lit("user_cdc").alias("table_name"), F.inline(F.array(*images))).where("user IS NOT NULL")
    in_extracts = read_table(spark, dest, "user_extracts").select(F.lit("user_extracts").alias("table_name"), F.lit("row").alias("image"), *USER_FIELDS)
    return in_log.select("table_name", "image", *[F.col(f"user.{f}") for f in USER_FIELDS]).unionByName(in_extracts)


ERASE_DELETED_USERS_SQL = """
WITH l AS (SELECT coalesce(value.after.id, value.before.id) AS id, value.op AS op,
                  row_number() OVER (PARTITION BY coalesce(value.after.id, value.before.id)
                                     ORDER BY value.source.lsn DESC NULLS LAST, "offset" DESC) AS rn FROM user_cdc),
g AS (SELECT id FROM l WHERE rn = 1 AND op = 'd' AND id IS NOT NULL),
i AS (SELECT 'user_cdc' AS table_name, 'before' AS image, value.before.id AS id, value.before.name AS name,
             value.before.email AS email, value.before.address AS address FROM user_cdc WHERE value.before IS NOT NULL
      UNION ALL SELECT 'user_cdc', 'after', value.after.id, value.after.name, value.after.email, value.after.address
      FROM user_cdc WHERE value.after IS NOT NULL
      UNION ALL SELECT 'user_extracts', 'row', id, name, email, address FROM user_extracts)
SELECT table_name, image, i.id, CASE WHEN g.id IS NULL THEN name END AS name, CASE WHEN g.id IS NULL THEN email END AS email,
       CASE WHEN g.id IS NULL THEN address END AS address FROM i LEFT JOIN g ON g.id = i.id
"""
