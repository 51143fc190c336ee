"""Monitoring jobs: drift of landed payment data and of model predictions, model performance.

``as_of`` is 2024-04-01 00:00 UTC: the current window is the last day
before it and the reference window the seven days before that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.timeutil import utc_timestamp
from lakeloom.operators import monitor
from lakeloom.sources.tables import read_table

AS_OF = "2024-04-01 00:00:00"


def payment_column_drift(payments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Drift of payment amount and change kind in a payment log."""
    return monitor.column_drift(
        payments,
        F.col("timestamp"),
        numeric={"amount": F.col("value.after.amount")},
        categorical={"op": F.col("value.op")},
        as_of=utc_timestamp(as_of),
        threshold=0.1,
    )


def column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of payment amount and change kind between the last day and the week before."""
    return payment_column_drift(read_table(spark, tables_dir, "payment_cdc"))


def dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether at least 30% of the monitored payment columns drifted."""
    return monitor.dataset_drift(column_drift(spark, tables_dir), 0.3)


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each model's predictions between the last day and the week before."""
    return monitor.prediction_drift(read_table(spark, tables_dir, "predictions"), utc_timestamp(AS_OF), 0.15)


def model_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy and F1 per model against the latest label per request, with drop alerts."""
    return monitor.model_performance(
        read_table(spark, tables_dir, "predictions"), read_table(spark, tables_dir, "ground_truth")
    )


_WINDOWS = """
CASE WHEN {ts} >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND {ts} < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'current'
     WHEN {ts} >= TIMESTAMPTZ '2024-03-24 00:00:00+00' AND {ts} < TIMESTAMPTZ '2024-03-31 00:00:00+00' THEN 'reference' END
"""


def _js_sql(binned: str, group: str) -> str:
    return f"""
WITH b AS ({binned}),
c AS (SELECT {group}, bin, count(*) FILTER (WHERE win = 'current') AS c, count(*) FILTER (WHERE win = 'reference') AS r
      FROM b GROUP BY {group}, bin),
t AS (SELECT {group}, sum(c) AS tc, sum(r) AS tr FROM c GROUP BY {group}),
s AS (SELECT c.{group}, c.c / nullif(t.tc, 0) AS p, c.r / nullif(t.tr, 0) AS q, t.tc, t.tr FROM c JOIN t USING ({group}))
SELECT {group}, CASE WHEN max(tc) > 0 AND max(tr) > 0 THEN sqrt(greatest(0, sum(
    (CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END) +
    (CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)) / 2)) END AS distance
FROM s GROUP BY {group}
"""


PREDICTION_DRIFT_SQL = f"""
SELECT model, distance, CASE WHEN distance IS NOT NULL THEN distance > 0.15 END AS drifted FROM (
{_js_sql(f"SELECT model, {_WINDOWS.format(ts='ts')} AS win, coalesce('v:' || CAST(prediction AS VARCHAR), 'null') AS bin FROM predictions WHERE ({_WINDOWS.format(ts='ts')}) IS NOT NULL", "model")})
"""

COLUMN_DRIFT_SQL = f"""
WITH w AS (SELECT {_WINDOWS.format(ts='"timestamp"')} AS win, value.after.amount AS amount, value.op AS op FROM payment_cdc),
w2 AS (SELECT * FROM w WHERE win IS NOT NULL),
rng AS (SELECT min(amount) AS lo, max(amount) AS hi FROM w2 WHERE win = 'reference'),
binned AS (
  SELECT 'amount' AS column_name, win,
    CASE WHEN amount IS NULL THEN 'null' WHEN amount < lo THEN 'below' WHEN amount > hi THEN 'above'
         WHEN hi = lo THEN 'bin9' ELSE 'bin' || CAST(least(floor((amount - lo) * 10.0 / (hi - lo)), 9) AS INTEGER) END AS bin
  FROM w2, rng
  UNION ALL
  SELECT 'op', win, coalesce('v:' || op, 'null') FROM w2)
SELECT n.column_name, d.distance, CASE WHEN d.distance IS NOT NULL THEN d.distance > 0.1 END AS drifted
FROM (VALUES ('amount'), ('op')) n(column_name) LEFT JOIN ({_js_sql("SELECT * FROM binned", "column_name")}) d USING (column_name)
"""

DATASET_DRIFT_SQL = f"""
WITH d AS ({COLUMN_DRIFT_SQL}), j AS (SELECT * FROM d WHERE drifted IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS columns, CAST(count(*) FILTER (WHERE drifted) AS BIGINT) AS drifted_columns,
       count(*) FILTER (WHERE drifted) / nullif(count(*), 0) AS share,
       count(*) FILTER (WHERE drifted) / nullif(count(*), 0) >= 0.3 AS dataset_drift FROM j
"""

MODEL_PERFORMANCE_SQL = """
WITH l AS (SELECT id, arg_max(label, (ts, label)) AS label FROM ground_truth GROUP BY id),
p AS (SELECT pr.model, CAST(timezone('UTC', pr.ts) AS DATE) AS day, pr.prediction, l.label
      FROM predictions pr JOIN l USING (id) WHERE pr.prediction IS NOT NULL),
d AS (SELECT model, day, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
        count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
        count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
        count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn
      FROM p GROUP BY model, day),
s AS (SELECT model, day, n, accuracy,
        CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM d)
SELECT s.model, s.day, CAST(s.n AS BIGINT) AS n, s.accuracy, s.f1,
  coalesce((SELECT avg(x.accuracy) FROM s x WHERE x.model = s.model AND x.day >= s.day - 7 AND x.day < s.day) - s.accuracy > 0.05, false)
  OR coalesce((SELECT avg(x.f1) FROM s x WHERE x.model = s.model AND x.day >= s.day - 7 AND x.day < s.day) - s.f1 > 0.05, false) AS alert
FROM s
"""
