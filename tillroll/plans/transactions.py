"""Jobs over the received shop transaction records.

The records arrive with exact repeats, copies of one order that disagree on
price or hour, mixed-case cities and regions, and gaps in status, age,
contact data and price.  ``prepared_records`` is the shared cleaning step
(exact repeats removed, then city and region capitalised word by word); the
reports on status, cities, prices and regions read it.  ``store_revenue`` is
the closing job: one surviving record per order, missing prices as zero, and
revenue and order count per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_iso_date
from tillroll.functions.hashing import hash_bucket
from tillroll.operators import aggregates as agg
from tillroll.operators import cleaning, enrich, profiling, selection
from tillroll.plans.sql_snippets import capitalize_words, half_up_mean, iso_date, uniform
from tillroll.sources.tables import read_table

STORES = 10


def shop_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_transactions")


def prepared_records(records: DataFrame) -> DataFrame:
    """Exact repeats removed, then city and region capitalised word by word."""
    return cleaning.normalize_case(cleaning.dedup_rows(records), ["city", "region"])


_DISTINCT_NORMALIZED_SQL = f"""
SELECT * REPLACE ({capitalize_words('city')} AS city, {capitalize_words('region')} AS region)
FROM (SELECT DISTINCT * FROM shop_transactions)
"""


# --- the closing job --------------------------------------------------------------

def surviving_orders(records: DataFrame) -> DataFrame:
    """One record per order ID: the largest price (nulls last), then the smallest raw city."""
    return cleaning.keep_one_per_key(
        records,
        ["order_id"],
        prefer=[cleaning.largest_first("price"), cleaning.smallest_first("city")],
    )


def store_revenue_from(records: DataFrame, stores: int = STORES) -> DataFrame:
    """Revenue and order count per store from raw transaction records.

    Records are reduced to one per order (an aggregation Spark combines
    map-side, so many copies of one order never meet in one task), the
    survivor's null price counts as 0, and orders are summed per store.  The
    store is a hash of the raw city, so it is assigned before any case change.
    """
    survivors = surviving_orders(records.select("order_id", "city", "price"))
    priced = cleaning.fill_constants(survivors, {"price": 0.0})
    return (
        priced.groupBy(hash_bucket("city", stores, "STORE_").alias("store_id"))
        .agg(
            F.round(F.sum(agg.money("price")), 2).cast("double").alias("total_revenue"),
            F.count("order_id").alias("order_count"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and order count per store, largest revenue first."""
    return store_revenue_from(shop_transactions(spark, base_dir))


# Reference SQL for the store jobs.  DuckDB has no Murmur3 hash equal to
# Spark's, so these read the city-to-store mapping from a view named
# store_buckets (the output of the store_buckets job).
STORE_REVENUE_SQL = """
WITH survivors AS (
  SELECT order_id, price, city,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST, city ASC) AS rn
  FROM shop_transactions
)
SELECT b.store_id, CAST(ROUND(SUM(COALESCE(CAST(s.price AS DECIMAL(30,6)), 0)), 2) AS DOUBLE) AS total_revenue,
       COUNT(s.order_id) AS order_count
FROM survivors s JOIN store_buckets b ON s.city = b.city
WHERE s.rn = 1 GROUP BY b.store_id ORDER BY total_revenue DESC
"""

PREPARE_TRANSACTIONS_SQL = f"""
SELECT d.* REPLACE ({capitalize_words('d.city')} AS city, {capitalize_words('d.region')} AS region),
       {iso_date('d.order_date')} AS transaction_date, b.store_id
FROM (SELECT DISTINCT * FROM shop_transactions) d JOIN store_buckets b ON d.city = b.city
"""


def store_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw city and the store its hash assigns it to."""
    cities = shop_transactions(spark, base_dir).select("city").distinct()
    return cities.withColumn("store_id", hash_bucket("city", STORES, "STORE_"))


def prepare_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeats removed, date parsed, store assigned from the raw city, case normalised."""
    records = cleaning.dedup_rows(shop_transactions(spark, base_dir))
    enriched = records.withColumns(
        {"transaction_date": parse_iso_date("order_date"), "store_id": hash_bucket("city", STORES, "STORE_")}
    )
    return cleaning.normalize_case(enriched, ["city", "region"])


# --- reports over the prepared records ---------------------------------------------

def region_category_average(spark: SparkSession, base_dir: str, region: str = "West") -> DataFrame:
    """Mean sale amount per product category in one region, rounded half up to cents."""
    prepared = prepared_records(shop_transactions(spark, base_dir))
    in_region = selection.filter_equals(prepared, "region", region)
    return agg.group_average(in_region, "product_category", "sale_amount", "avg_sale_amount")


REGION_CATEGORY_AVERAGE_SQL = f"""
SELECT product_category, {half_up_mean('sale_amount')} AS avg_sale_amount
FROM ({_DISTINCT_NORMALIZED_SQL}) WHERE region = 'West'
GROUP BY product_category ORDER BY avg_sale_amount DESC
"""


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per status after filling a missing status with Unknown."""
    prepared = prepared_records(shop_transactions(spark, base_dir))
    return agg.value_counts(cleaning.fill_constants(prepared, {"status": "Unknown"}), "status")


STATUS_COUNTS_SQL = f"""
SELECT COALESCE(status, 'Unknown') AS status, COUNT(*) AS count
FROM ({_DISTINCT_NORMALIZED_SQL}) GROUP BY 1 ORDER BY count DESC
"""


def busy_cities(spark: SparkSession, base_dir: str, above: int = 100) -> DataFrame:
    """Normalised cities with more than ``above`` records."""
    prepared = prepared_records(shop_transactions(spark, base_dir))
    return agg.frequent_values(prepared, "city", above)


BUSY_CITIES_SQL = f"""
SELECT city, COUNT(*) AS count FROM ({_DISTINCT_NORMALIZED_SQL})
GROUP BY city HAVING COUNT(*) > 100 ORDER BY count DESC
"""


def price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, maximum and mean price (half up to cents) in one pass."""
    prepared = prepared_records(shop_transactions(spark, base_dir))
    return agg.value_range(prepared, "price")


PRICE_STATS_SQL = f"""
SELECT MIN(price) AS min_price, MAX(price) AS max_price, {half_up_mean('price')} AS mean_price
FROM ({_DISTINCT_NORMALIZED_SQL})
"""


# --- cleaning steps -------------------------------------------------------------------

def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated records removed (nulls equal)."""
    return cleaning.dedup_rows(shop_transactions(spark, base_dir))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM shop_transactions"

_ALL_COLUMNS_NULLS_FIRST = (
    "order_id, customer_name, region, product_category, sub_category, city, order_date, sale_amount, "
    "quantity, discount, user_id, status, subscription, age, username, email, price, raw_timestamp"
)
_ORDER_NULLS_FIRST = ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL_COLUMNS_NULLS_FIRST.split(", "))


def dedup_user_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per user and ISO transaction date (a null date is one group per user)."""
    records = shop_transactions(spark, base_dir).withColumn("transaction_date", parse_iso_date("order_date"))
    return cleaning.keep_one_per_key(records, ["user_id", "transaction_date"])


DEDUP_USER_DATE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, transaction_date ORDER BY {_ORDER_NULLS_FIRST}) AS rn
  FROM (SELECT *, {iso_date('order_date')} AS transaction_date FROM shop_transactions)
) WHERE rn = 1
"""


def dedup_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per order ID (the smallest record of the order)."""
    return cleaning.keep_one_per_key(shop_transactions(spark, base_dir), ["order_id"])


DEDUP_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY {_ORDER_NULLS_FIRST}) AS rn
  FROM shop_transactions
) WHERE rn = 1
"""


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """A missing status becomes Unknown and a missing price 0."""
    return cleaning.fill_constants(shop_transactions(spark, base_dir), {"status": "Unknown", "price": 0.0})


FILL_DEFAULTS_SQL = """
SELECT * REPLACE (COALESCE(status, 'Unknown') AS status, COALESCE(price, 0.0) AS price) FROM shop_transactions
"""


def drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with no null (or NaN) in any column."""
    return cleaning.drop_nulls(shop_transactions(spark, base_dir), how="any")


DROP_NULL_ROWS_SQL = f"""
SELECT * FROM shop_transactions
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(sale_amount) AND NOT isnan(discount) AND NOT isnan(price)
"""


def normalize_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and region capitalised word by word."""
    return cleaning.normalize_case(shop_transactions(spark, base_dir), ["city", "region"])


NORMALIZE_CASE_SQL = f"""
SELECT * REPLACE ({capitalize_words('city')} AS city, {capitalize_words('region')} AS region)
FROM shop_transactions
"""


def cast_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw timestamp text replaced by a typed ``event_time`` (bad text to null)."""
    return cleaning.cast_event_time(shop_transactions(spark, base_dir))


CAST_EVENT_TIME_SQL = """
SELECT * EXCLUDE (raw_timestamp),
       CASE WHEN regexp_matches(raw_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(raw_timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM shop_transactions
"""


def young_premium_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of Premium subscribers aged 18 to 30."""
    return selection.filter_segment(shop_transactions(spark, base_dir), 18, 30, "Premium")


YOUNG_PREMIUM_USERS_SQL = "SELECT * FROM shop_transactions WHERE age BETWEEN 18 AND 30 AND subscription = 'Premium'"


def valid_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with an email and a non-empty username."""
    return selection.valid_contacts(shop_transactions(spark, base_dir))


VALID_CONTACTS_SQL = """
SELECT * FROM shop_transactions WHERE email IS NOT NULL AND username IS NOT NULL AND username <> ''
"""


def cleaning_step_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after each cleaning step of the records.

    Repeated rows are grouped once for three of the counts; they add no user and
    date, so those are counted on the records as they are.
    """
    records = shop_transactions(spark, base_dir)
    copies = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    counts = copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("input"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(selection.has_contact()).alias("valid_contacts"),
    )
    per_user_date = records.select("user_id", parse_iso_date("order_date").alias("transaction_date")).distinct()
    return counts.unpivot([], counts.columns, "step", "row_count").union(
        profiling.step_counts([("one_per_user_date", per_user_date)])
    )


CLEANING_STEP_COUNTS_SQL = f"""
SELECT 'input' AS step, COUNT(*) AS row_count FROM shop_transactions
UNION ALL SELECT 'distinct_rows', COUNT(*) FROM (SELECT DISTINCT * FROM shop_transactions)
UNION ALL SELECT 'one_per_user_date', COUNT(*) FROM (
  SELECT DISTINCT user_id, {iso_date('order_date')} FROM (SELECT DISTINCT * FROM shop_transactions))
UNION ALL SELECT 'valid_contacts', COUNT(*) FROM (SELECT DISTINCT * FROM shop_transactions)
  WHERE email IS NOT NULL AND username IS NOT NULL AND username <> ''
"""


# --- enrichment --------------------------------------------------------------------------

def surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with a unique positive 64-bit ``row_key``."""
    return enrich.surrogate_id(shop_transactions(spark, base_dir), "row_key")


# Masking rules: column, seed, share blanked, replacement.
MASK_RULES = [
    ("status", 1, 0.08, None),
    ("age", 4, 0.05, None),
    ("username", 6, 0.05, ""),
    ("email", 7, 0.07, None),
    ("price", 8, 0.06, None),
]


def mask_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded share of status, age, username, email and price blanked, keyed on order ID."""
    return enrich.mask_values(shop_transactions(spark, base_dir), "order_id", MASK_RULES)


MASK_VALUES_SQL = f"""
SELECT * REPLACE (
  CASE WHEN {uniform('order_id', 1)} < 0.08 THEN NULL ELSE status END AS status,
  CASE WHEN {uniform('order_id', 4)} < 0.05 THEN NULL ELSE age END AS age,
  CASE WHEN {uniform('order_id', 6)} < 0.05 THEN '' ELSE username END AS username,
  CASE WHEN {uniform('order_id', 7)} < 0.07 THEN NULL ELSE email END AS email,
  CASE WHEN {uniform('order_id', 8)} < 0.06 THEN NULL ELSE price END AS price)
FROM shop_transactions
"""


def assign_user_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded status, subscription and age per record, keyed on order ID."""
    return enrich.assign_user_attributes(shop_transactions(spark, base_dir), "order_id")


ASSIGN_USER_ATTRIBUTES_SQL = f"""
SELECT order_id,
       (['Active', 'Inactive', 'Pending'])[CAST(floor(3 * {uniform('order_id', 2)}) AS INTEGER) + 1]
         AS assigned_status,
       CASE WHEN {uniform('order_id', 3)} < 0.5 THEN 'Premium' ELSE 'Basic' END AS assigned_subscription,
       CAST(floor(45 * {uniform('order_id', 5)}) + 16 AS INTEGER) AS assigned_age
FROM shop_transactions
"""


def derive_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Username and email derived from each customer name."""
    records = shop_transactions(spark, base_dir).select("order_id", "customer_name")
    return enrich.derive_contacts(records, "customer_name")


DERIVE_CONTACTS_SQL = """
SELECT order_id, customer_name,
       replace(lower(customer_name), ' ', '.') AS derived_username,
       replace(lower(customer_name), ' ', '.') || '@example.com' AS derived_email
FROM shop_transactions
"""


def compose_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order date text plus a seeded whole hour."""
    records = shop_transactions(spark, base_dir).select("order_id", "order_date")
    return enrich.add_composed_timestamp(records, "order_id", "order_date", 9, "composed")


COMPOSE_TIMESTAMP_SQL = f"""
SELECT order_id, order_date,
       order_date || ' ' || lpad(CAST(CAST(floor(24 * {uniform('order_id', 9)}) AS INTEGER) AS VARCHAR), 2, '0')
         || ':00:00' AS composed
FROM shop_transactions
"""


# --- profiles ------------------------------------------------------------------------------

def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values of every column in one pass."""
    return profiling.null_audit(shop_transactions(spark, base_dir))


NULL_AUDIT_SQL = "SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('sale_amount', 'discount', 'price') else ''}) AS {c}"
    for c in _ALL_COLUMNS_NULLS_FIRST.split(", ")
) + " FROM shop_transactions"


def describe_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of sale amount, price and age."""
    return profiling.describe_stats(shop_transactions(spark, base_dir), ["sale_amount", "price", "age"])


DESCRIBE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM shop_transactions"
    for c in ("sale_amount", "price", "age")
)


def transactions_inspection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: type, rows, nulls and a numeric summary, before cleaning."""
    return profiling.column_inspection(shop_transactions(spark, base_dir))


_SIMPLE_TYPES = {
    "sale_amount": "double", "quantity": "int", "discount": "double", "user_id": "bigint",
    "age": "int", "price": "double",
}

TRANSACTIONS_INSPECTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_SIMPLE_TYPES.get(c, 'string')}' AS data_type, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (
        f"CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value, "
        f"AVG({c}) AS mean_value, STDDEV_SAMP({c}) AS stddev_value"
        if c in _SIMPLE_TYPES
        else "NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, "
        "NULL::DOUBLE AS stddev_value"
    )
    + " FROM shop_transactions"
    for c in _ALL_COLUMNS_NULLS_FIRST.split(", ")
)

