"""Shop jobs: staging views, marts, data tests and the whole build.

Each job takes a SparkSession and the folder holding ``raw_customers``,
``raw_orders`` and ``raw_payments``.  The ``*_SQL`` constants state the same
results in plain SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import marts, quality
from lakeloom.session import work_dir
from lakeloom.sources.tables import read_table

# Declared seed schemas.
SEED_SCHEMAS = {
    "raw_customers": "id BIGINT, first_name STRING, last_name STRING",
    "raw_orders": "id BIGINT, user_id BIGINT, order_date DATE, status STRING",
    "raw_payments": "id BIGINT, order_id BIGINT, payment_method STRING, amount BIGINT",
}


def read_seed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A seed table cast to its declared schema."""
    df = read_table(spark, tables_dir, name)
    fields = [f.strip().split(" ") for f in SEED_SCHEMAS[name].split(",")]
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])


def staged(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three staging relations over the seeds."""
    return {
        "stg_customers": marts.stage_customers(read_seed(spark, tables_dir, "raw_customers")),
        "stg_orders": marts.stage_orders(read_seed(spark, tables_dir, "raw_orders")),
        "stg_payments": marts.stage_payments(read_seed(spark, tables_dir, "raw_payments")),
    }


def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer seed with the key renamed."""
    return staged(spark, tables_dir)["stg_customers"]


STAGE_CUSTOMERS_SQL = "SELECT id AS customer_id, first_name, last_name FROM raw_customers"


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order seed with keys renamed."""
    return staged(spark, tables_dir)["stg_orders"]


STAGE_ORDERS_SQL = "SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders"


def stage_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment seed with the key renamed and cents converted to units."""
    return staged(spark, tables_dir)["stg_payments"]


STAGE_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, payment_method, CAST(amount AS DECIMAL(21,2)) / 100 AS amount FROM raw_payments
"""


def customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest order date and order count per customer id found in orders."""
    return marts.customer_order_stats(stage_orders(spark, tables_dir))


CUSTOMER_ORDER_STATS_SQL = """
SELECT user_id AS customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
       count(*) AS number_of_orders FROM raw_orders GROUP BY user_id
"""


def customer_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total paid per customer through orders; payments without an order form a NULL customer."""
    s = staged(spark, tables_dir)
    return marts.customer_payments(s["stg_payments"], s["stg_orders"])


CUSTOMER_PAYMENTS_SQL = """
SELECT o.user_id AS customer_id, CAST(sum(CAST(p.amount AS DECIMAL(38,2)) / 100) AS DOUBLE) AS total_amount
FROM raw_payments p LEFT JOIN raw_orders o ON o.id = p.order_id GROUP BY o.user_id
"""


def customers_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with order dates, order count and lifetime value."""
    s = staged(spark, tables_dir)
    return marts.customers_mart(s["stg_customers"], s["stg_orders"], s["stg_payments"])


CUSTOMERS_MART_SQL = """
WITH stats AS (SELECT user_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
                      count(*) AS number_of_orders FROM raw_orders GROUP BY user_id),
paid AS (SELECT o.user_id, sum(CAST(p.amount AS DECIMAL(38,2)) / 100) AS clv
         FROM raw_payments p JOIN raw_orders o ON o.id = p.order_id GROUP BY o.user_id)
SELECT c.id AS customer_id, c.first_name, c.last_name, s.first_order, s.most_recent_order,
       s.number_of_orders, CAST(paid.clv AS DOUBLE) AS customer_lifetime_value
FROM raw_customers c LEFT JOIN stats s ON s.user_id = c.id LEFT JOIN paid ON paid.user_id = c.id
"""


def order_payment_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order id found in payments, the amount per listed method and in total."""
    return marts.order_payment_pivot(stage_payments(spark, tables_dir))


def _pivot_sql() -> str:
    methods = ",\n".join(
        f"CAST(sum(CASE WHEN payment_method = '{m}' THEN CAST(amount AS DECIMAL(38,2)) / 100 ELSE 0 END) AS DOUBLE) AS {m}_amount"
        for m in marts.PAYMENT_METHODS
    )
    return f"""
SELECT order_id, {methods},
CAST(sum(CAST(amount AS DECIMAL(38,2)) / 100) AS DOUBLE) AS total_amount
FROM raw_payments GROUP BY order_id
"""


ORDER_PAYMENT_PIVOT_SQL = _pivot_sql()


def orders_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with amount per payment method and total amount."""
    s = staged(spark, tables_dir)
    return marts.orders_mart(s["stg_orders"], s["stg_payments"])


ORDERS_MART_SQL = f"""
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status,
       p.credit_card_amount, p.coupon_amount, p.bank_transfer_amount, p.gift_card_amount,
       p.total_amount AS amount
FROM raw_orders o LEFT JOIN ({ORDER_PAYMENT_PIVOT_SQL}) p ON p.order_id = o.id
"""


# --- data tests --------------------------------------------------------------------

ORDER_AMOUNT_COLUMNS = [f"{m}_amount" for m in marts.PAYMENT_METHODS]


def shop_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """The shop's twenty column tests; one row per test with failing count and status.

    Not-null and accepted-values tests of one relation share one aggregate.
    """
    not_null = {
        "stg_customers": ["customer_id"],
        "stg_orders": ["order_id"],
        "stg_payments": ["payment_id"],
        "customers": ["customer_id"],
        "orders": ["order_id", "customer_id", "amount", *ORDER_AMOUNT_COLUMNS],
    }
    unique = {
        "stg_customers": ["customer_id"],
        "stg_orders": ["order_id"],
        "stg_payments": ["payment_id"],
        "customers": ["customer_id"],
        "orders": ["order_id"],
    }
    accepted = {
        "stg_orders": {"status": marts.ORDER_STATUSES},
        "orders": {"status": marts.ORDER_STATUSES},
        "stg_payments": {"payment_method": marts.PAYMENT_METHODS},
    }
    parts = []
    for model, df in relations.items():
        scalar = quality.not_null_checks(not_null.get(model, [])) + quality.accepted_values_checks(
            accepted.get(model, {})
        )
        if scalar:
            parts.append(quality.run_scalar_checks(df, model, scalar))
        if unique.get(model):
            parts.append(quality.check_unique(df, model, unique[model]))
    rel = quality.check_relationship(
        relations["orders"], "customer_id", relations["customers"], "customer_id", "orders", "customers"
    ).select(
        F.lit("relationships").alias("test"),
        F.lit("orders").alias("model"),
        F.lit("customer_id").alias("column_name"),
        "failures",
        "status",
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    checks = out.select(
        F.when(F.col("check_name") == "not_null", "not_null")
        .when(F.col("check_name") == "unique", "unique")
        .otherwise("accepted_values")
        .alias("test"),
        F.col("table_name").alias("model"),
        "column_name",
        "failures",
        "status",
    )
    return checks.unionByName(rel)


def shop_relations(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Staging relations plus the customers and orders marts."""
    s = staged(spark, tables_dir)
    return {
        **s,
        "customers": marts.customers_mart(s["stg_customers"], s["stg_orders"], s["stg_payments"]),
        "orders": marts.orders_mart(s["stg_orders"], s["stg_payments"]),
    }


def shop_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the shop's twenty column tests on the staging relations and marts.

    The marts are written first, so that each is built once for all its tests.
    """
    relations = shop_relations(spark, tables_dir)
    folder = work_dir(spark, "shop_data_tests")
    for name in ("customers", "orders"):
        relations[name].write.parquet(f"{folder}/{name}")
        relations[name] = spark.read.parquet(f"{folder}/{name}")
    return shop_tests(relations)


def _test_sql() -> str:
    statuses = ", ".join(f"'{s}'" for s in marts.ORDER_STATUSES)
    methods = ", ".join(f"'{m}'" for m in marts.PAYMENT_METHODS)
    rel = {
        "stg_customers": f"({STAGE_CUSTOMERS_SQL})",
        "stg_orders": f"({STAGE_ORDERS_SQL})",
        "stg_payments": f"({STAGE_PAYMENTS_SQL})",
        "customers": f"({CUSTOMERS_MART_SQL})",
        "orders": f"({ORDERS_MART_SQL})",
    }
    parts = []
    for model, cols in [
        ("stg_customers", ["customer_id"]),
        ("stg_orders", ["order_id"]),
        ("stg_payments", ["payment_id"]),
        ("customers", ["customer_id"]),
        ("orders", ["order_id", "customer_id", "amount", *ORDER_AMOUNT_COLUMNS]),
    ]:
        for c in cols:
            parts.append(
                f"SELECT 'not_null' AS test, '{model}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {rel[model]}"
            )
    for model, c in [
        ("stg_customers", "customer_id"),
        ("stg_orders", "order_id"),
        ("stg_payments", "payment_id"),
        ("customers", "customer_id"),
        ("orders", "order_id"),
    ]:
        parts.append(
            f"SELECT 'unique', '{model}', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {rel[model]} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
        )
    for model, c, values in [
        ("stg_orders", "status", statuses),
        ("orders", "status", statuses),
        ("stg_payments", "payment_method", methods),
    ]:
        parts.append(
            f"SELECT 'accepted_values', '{model}', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values})) FROM {rel[model]}"
        )
    parts.append(
        f"SELECT 'relationships', 'orders', 'customer_id', count(*) FROM {rel['orders']} o "
        f"WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM {rel['customers']} WHERE customer_id IS NOT NULL)"
    )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT test, model, column_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})"


SHOP_DATA_TESTS_SQL = _test_sql()


# --- whole build -------------------------------------------------------------------


def shop_build(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Whole shop build: staging views, marts stored as tables, data tests, a manifest.

    The marts are written once as external tables below ``dest``; the tests
    and the manifest read the stored tables, not the lineage.
    """
    dest = (dest or work_dir(spark, "shop_build")).rstrip("/")
    relations = shop_relations(spark, tables_dir)
    stored: dict[str, DataFrame] = {}
    kinds: dict[str, str] = {}
    for name in ("stg_customers", "stg_orders", "stg_payments"):
        relations[name].createOrReplaceTempView(name)
        stored[name] = spark.table(name)
        kinds[name] = "view"
    for name in ("customers", "orders"):
        relations[name].write.mode("overwrite").parquet(f"{dest}/{name}")
        spark.sql(f"DROP TABLE IF EXISTS shop_{name}")
        spark.catalog.createTable(f"shop_{name}", path=f"{dest}/{name}", source="parquet")
        stored[name] = spark.table(f"shop_{name}")
        kinds[name] = "table"
    results = shop_tests(stored)
    results.write.mode("overwrite").parquet(f"{dest}/test_results")
    counts = [(name, kinds[name], stored[name].count()) for name in stored]
    return spark.createDataFrame(counts, "relation string, kind string, row_count bigint")
