"""Sales reports over the order lines (one row per line of a store order).

Filters, grouped totals, monthly revenue, top-k lists, subqueries, rankings,
the distinct customer/order/product tables and the data-quality checks of the
flat sales export.  Totals are exact decimal sums returned as doubles; text
keys compare exactly (``South`` and ``south`` are different regions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mixed_dates, parse_month_day_year, strip_white_space
from tillroll.functions.text import capitalize_words
from tillroll.operators import aggregates as agg
from tillroll.operators import enrich, profiling, ranking, selection, subqueries
from tillroll.plans.sql_snippets import capitalize_words as capitalize_words_sql
from tillroll.plans.sql_snippets import dec, exact_sum, month_day_year, uniform
from tillroll.sources.tables import read_table

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "country", "city", "state", "region"]
ORDER_COLUMNS = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id"]
PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name"]


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines")


# --- filters -----------------------------------------------------------------

def filter_region(spark: SparkSession, base_dir: str, region: str = "South") -> DataFrame:
    """Order lines of one region, matched exactly."""
    return selection.filter_equals(order_lines(spark, base_dir), "region", region)


FILTER_REGION_SQL = "SELECT * FROM order_lines WHERE region = 'South'"


def filter_category(spark: SparkSession, base_dir: str, category: str = "Furniture") -> DataFrame:
    """Order lines of one product category, matched exactly."""
    return selection.filter_equals(order_lines(spark, base_dir), "category", category)


FILTER_CATEGORY_SQL = "SELECT * FROM order_lines WHERE category = 'Furniture'"


def high_value_lines(spark: SparkSession, base_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Order lines with sales strictly above a threshold."""
    return selection.filter_above(order_lines(spark, base_dir), "sales", threshold)


HIGH_VALUE_LINES_SQL = "SELECT * FROM order_lines WHERE sales > 1000 AND NOT isnan(sales)"


# --- grouped totals ------------------------------------------------------------

def sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per region text, largest first."""
    return agg.group_total(order_lines(spark, base_dir), "region", largest_first=True)


SALES_BY_REGION_SQL = f"""
SELECT region, {exact_sum('sales')} AS total_sales
FROM order_lines GROUP BY region ORDER BY total_sales DESC
"""


def sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per product category, largest first."""
    return agg.group_total(order_lines(spark, base_dir), "category", largest_first=True)


SALES_BY_CATEGORY_SQL = f"""
SELECT category, {exact_sum('sales')} AS total_sales
FROM order_lines GROUP BY category ORDER BY total_sales DESC
"""


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average line sales and total quantity per category."""
    return agg.category_summary(order_lines(spark, base_dir))


CATEGORY_SUMMARY_SQL = f"""
SELECT category,
       CAST(SUM({dec('sales')}) AS DOUBLE) / COUNT({dec('sales')}) AS average_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY category
"""


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per yyyy-MM month of the M/d/yyyy order date; bad dates form the null month."""
    return agg.monthly_revenue(order_lines(spark, base_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT strftime({month_day_year('order_date')}, '%Y-%m') AS month, {exact_sum('sales')} AS revenue
FROM order_lines GROUP BY month ORDER BY month NULLS FIRST
"""


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per (customer_id, customer_name); namesakes stay apart."""
    return agg.group_total(order_lines(spark, base_dir), ["customer_id", "customer_name"])


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, customer_name, {exact_sum('sales')} AS total_sales
FROM order_lines GROUP BY customer_id, customer_name
"""


def single_order_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names with exactly one distinct order (namesakes merge)."""
    return agg.single_order_groups(order_lines(spark, base_dir))


SINGLE_ORDER_CUSTOMERS_SQL = """
SELECT customer_name, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM order_lines GROUP BY customer_name HAVING COUNT(DISTINCT order_id) = 1
"""


def highest_sale_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest single line sale per customer name."""
    return agg.group_max(order_lines(spark, base_dir), "customer_name", "sales", "highest_order")


HIGHEST_SALE_PER_CUSTOMER_SQL = """
SELECT customer_name, MAX(sales) AS highest_order FROM order_lines GROUP BY customer_name
"""


# --- top-k ---------------------------------------------------------------------

def _name_totals(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    return agg.group_total(order_lines(spark, base_dir), key)


def top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k customer names with the highest totals (null totals last, then by name)."""
    totals = _name_totals(spark, base_dir, "customer_name")
    return ranking.top_k(totals, [F.col("total_sales").desc_nulls_last(), F.col("customer_name").asc_nulls_first()], k)


TOP_CUSTOMERS_SQL = f"""
SELECT customer_name, {exact_sum('sales')} AS total_sales FROM order_lines GROUP BY customer_name
ORDER BY total_sales DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10
"""


def bottom_customers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k customer names with the lowest totals (null totals first, then by name)."""
    totals = _name_totals(spark, base_dir, "customer_name")
    return ranking.top_k(totals, [F.col("total_sales").asc_nulls_first(), F.col("customer_name").asc_nulls_first()], k)


BOTTOM_CUSTOMERS_SQL = f"""
SELECT customer_name, {exact_sum('sales')} AS total_sales FROM order_lines GROUP BY customer_name
ORDER BY total_sales ASC NULLS FIRST, customer_name ASC NULLS FIRST LIMIT 5
"""


def top_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k product names with the highest totals (null totals last, then by name)."""
    totals = _name_totals(spark, base_dir, "product_name")
    return ranking.top_k(totals, [F.col("total_sales").desc_nulls_last(), F.col("product_name").asc_nulls_first()], k)


TOP_PRODUCTS_SQL = f"""
SELECT product_name, {exact_sum('sales')} AS total_sales FROM order_lines GROUP BY product_name
ORDER BY total_sales DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10
"""


def head_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n lines in file (row_id) order."""
    return ranking.head_rows(order_lines(spark, base_dir), "row_id", n)


HEAD_ROWS_SQL = "SELECT * FROM order_lines ORDER BY row_id LIMIT 5"


def tail_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The last n lines in file (row_id) order, ascending."""
    return ranking.tail_rows(order_lines(spark, base_dir), "row_id", n)


TAIL_ROWS_SQL = "SELECT * FROM (SELECT * FROM order_lines ORDER BY row_id DESC LIMIT 5) ORDER BY row_id"


# --- subqueries ------------------------------------------------------------------

def above_average_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose sales exceed the mean line sales (a scalar subquery)."""
    return subqueries.above_average_rows(order_lines(spark, base_dir), "sales")


ABOVE_AVERAGE_LINES_SQL = f"""
SELECT * FROM order_lines
WHERE {dec('sales')} > (SELECT SUM({dec('sales')}) / COUNT({dec('sales')}) FROM order_lines)
"""


def customer_max_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer ID's largest lines by sales, ties kept (a correlated subquery)."""
    return subqueries.group_max_rows(order_lines(spark, base_dir), "customer_id", "sales")


CUSTOMER_MAX_LINES_SQL = """
SELECT o.* FROM order_lines o
WHERE o.sales = (SELECT MAX(i.sales) FROM order_lines i WHERE i.customer_id = o.customer_id)
"""


def above_average_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """(customer_id, customer_name) groups whose total exceeds the mean of the totals."""
    lines = order_lines(spark, base_dir)
    totals = lines.groupBy("customer_id", "customer_name").agg(F.sum(agg.money("sales")).alias("total"))
    average = totals.agg(F.avg("total")).scalar()
    return totals.where(F.col("total") > average).select(
        "customer_id", "customer_name", F.col("total").cast("double").alias("total_sales")
    )


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH totals AS (
  SELECT customer_id, customer_name, SUM({dec('sales')}) AS total
  FROM order_lines GROUP BY customer_id, customer_name
)
SELECT customer_id, customer_name, CAST(total AS DOUBLE) AS total_sales FROM totals
WHERE total > (SELECT SUM(total) / COUNT(total) FROM totals)
"""


# --- rankings ----------------------------------------------------------------------

def rank_customers_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names ranked by total sales (ties share a rank, null totals last)."""
    totals = _name_totals(spark, base_dir, "customer_name")
    return ranking.rank_descending(totals, "total_sales", "sales_rank")


RANK_CUSTOMERS_BY_NAME_SQL = f"""
SELECT customer_name, total_sales,
       CAST(RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM (SELECT customer_name, {exact_sum('sales')} AS total_sales FROM order_lines GROUP BY customer_name)
"""


def top_ranked_customers(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Customer names with a sales rank of at most k; ties can give more than k rows."""
    return ranking.top_ranked(_name_totals(spark, base_dir, "customer_name"), "total_sales", k, "sales_rank")


TOP_RANKED_CUSTOMERS_SQL = f"SELECT * FROM ({RANK_CUSTOMERS_BY_NAME_SQL}) WHERE sales_rank <= 3"


def rank_customers_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks of (customer_id, customer_name) totals, shown as name, total and rank."""
    totals = agg.group_total(order_lines(spark, base_dir), ["customer_id", "customer_name"])
    ranked = ranking.rank_descending(totals, "total_sales", "customer_rank")
    return ranked.select("customer_name", "total_sales", "customer_rank")


RANK_CUSTOMERS_BY_ID_SQL = f"""
SELECT customer_name, total_sales,
       CAST(RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS customer_rank
FROM (SELECT customer_id, customer_name, {exact_sum('sales')} AS total_sales
      FROM order_lines GROUP BY customer_id, customer_name)
"""


def rank_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names ranked by total sales (IDs sharing a name merge)."""
    totals = _name_totals(spark, base_dir, "product_name")
    return ranking.rank_descending(totals, "total_sales", "sales_rank")


RANK_PRODUCTS_SQL = f"""
SELECT product_name, total_sales,
       CAST(RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM (SELECT product_name, {exact_sum('sales')} AS total_sales FROM order_lines GROUP BY product_name)
"""


def number_customer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each customer name's lines from the largest sale down (ties by row_id)."""
    lines = order_lines(spark, base_dir).select("customer_name", "row_id", "order_id", "sales")
    numbered = ranking.number_within_groups(lines, "customer_name", "sales", "row_id", "order_number")
    return numbered.select("customer_name", "order_number", "row_id", "order_id", "sales")


NUMBER_CUSTOMER_LINES_SQL = """
SELECT customer_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_name ORDER BY sales DESC NULLS LAST, row_id) AS INTEGER)
         AS order_number,
       row_id, order_id, sales
FROM order_lines
"""


def customer_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer ID: attributes seen on its lines, total sales and rank.

    The attributes are aggregated in the same pass as the total (the smallest
    value seen), so no join with a customer table is needed.
    """
    lines = order_lines(spark, base_dir)
    totals = lines.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.min("segment").alias("segment"),
        F.min("region").alias("region"),
        agg.exact_sum("sales").alias("total_sales"),
    )
    ranked = ranking.rank_descending(totals, "total_sales", "customer_rank")
    return ranked.select("customer_id", "customer_name", "segment", "region", "total_sales", "customer_rank").orderBy(
        "customer_rank", "customer_id"
    )


CUSTOMER_INSIGHTS_SQL = f"""
SELECT customer_id, customer_name, segment, region, total_sales,
       CAST(RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS customer_rank
FROM (SELECT customer_id, MIN(customer_name) AS customer_name, MIN(segment) AS segment,
             MIN(region) AS region, {exact_sum('sales')} AS total_sales
      FROM order_lines GROUP BY customer_id)
ORDER BY customer_rank, customer_id
"""


# --- normalized tables -----------------------------------------------------------

def customers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer rows of the order lines."""
    return agg.distinct_rows(order_lines(spark, base_dir), CUSTOMER_COLUMNS)


CUSTOMERS_TABLE_SQL = f"SELECT DISTINCT {', '.join(CUSTOMER_COLUMNS)} FROM order_lines"


def orders_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order rows of the order lines (dates stay text)."""
    return agg.distinct_rows(order_lines(spark, base_dir), ORDER_COLUMNS)


ORDERS_TABLE_SQL = f"SELECT DISTINCT {', '.join(ORDER_COLUMNS)} FROM order_lines"


def products_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product rows of the order lines."""
    return agg.distinct_rows(order_lines(spark, base_dir), PRODUCT_COLUMNS)


PRODUCTS_TABLE_SQL = f"SELECT DISTINCT {', '.join(PRODUCT_COLUMNS)} FROM order_lines"


# --- quality checks ------------------------------------------------------------------

def duplicate_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order IDs on more than one line, with their line counts."""
    return profiling.duplicate_keys(order_lines(spark, base_dir), "order_id", "duplicate_count")


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS duplicate_count FROM order_lines GROUP BY order_id HAVING COUNT(*) > 1
"""


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the order lines."""
    return profiling.table_shape(order_lines(spark, base_dir))


TABLE_SHAPE_SQL = "SELECT COUNT(*) AS row_count, CAST(21 AS INTEGER) AS column_count FROM order_lines"


MISSING_COLUMNS = {
    "missing_customer_names": "customer_name",
    "missing_product_names": "product_name",
    "missing_sales": "sales",
}


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing customer names, product names and sales, in one scan."""
    return profiling.missing_counts(order_lines(spark, base_dir), MISSING_COLUMNS)


MISSING_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE customer_name IS NULL) AS missing_customer_names,
       COUNT(*) FILTER (WHERE product_name IS NULL) AS missing_product_names,
       COUNT(*) FILTER (WHERE sales IS NULL OR isnan(sales)) AS missing_sales
FROM order_lines
"""


def order_lines_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality report: size, repeated rows, multi-line orders, missing values, bad dates.

    Three aggregations of the lines: the whole-table counts, the distinct
    rows and the rows per order ID.  Each is combined map-side before its
    shuffle, and their one-row results are joined by scalar subqueries.
    """
    lines = order_lines(spark, base_dir)
    distinct_rows = lines.dropDuplicates().agg(F.count(F.lit(1))).scalar()
    multi_line_orders = (
        lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1)).scalar()
    )
    counts = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("customer_name").isNull()).alias("missing_customer_names"),
        F.count_if(F.col("product_name").isNull()).alias("missing_product_names"),
        F.count_if(F.col("sales").isNull()).alias("missing_sales"),
        F.count_if(parse_month_day_year("order_date").isNull()).alias("invalid_order_dates"),
    )
    return counts.select(
        "total_rows",
        (F.col("total_rows") - distinct_rows).cast("bigint").alias("repeated_rows"),
        multi_line_orders.cast("bigint").alias("duplicate_order_ids"),
        "missing_customer_names",
        "missing_product_names",
        "missing_sales",
        "invalid_order_dates",
    )


ORDER_LINES_QUALITY_REPORT_SQL = f"""
SELECT COUNT(*) AS total_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_lines GROUP BY order_id HAVING COUNT(*) > 1))
         AS duplicate_order_ids,
       COUNT(*) FILTER (WHERE customer_name IS NULL) AS missing_customer_names,
       COUNT(*) FILTER (WHERE product_name IS NULL) AS missing_product_names,
       COUNT(*) FILTER (WHERE sales IS NULL) AS missing_sales,
       COUNT(*) FILTER (WHERE {month_day_year('order_date')} IS NULL) AS invalid_order_dates
FROM order_lines
"""


def parse_mixed_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order dates in M/d/yyyy or yyyy-MM-dd text parsed into dates (bad text to null)."""
    lines = order_lines(spark, base_dir)
    return lines.select(
        "row_id",
        F.col("order_date").alias("order_date_text"),
        parse_mixed_dates("order_date").alias("order_date"),
    )


PARSE_MIXED_ORDER_DATES_SQL = f"""
SELECT row_id, order_date AS order_date_text,
       COALESCE({month_day_year("regexp_replace(order_date, '^\\s+|\\s+$', '', 'g')")},
                CASE WHEN regexp_matches(regexp_replace(order_date, '^\\s+|\\s+$', '', 'g'),
                                         '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                     THEN CAST(try_strptime(regexp_replace(order_date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
                END) AS order_date
FROM order_lines
"""


def append_sample(spark: SparkSession, base_dir: str, n: int = 15, seed: int = 42) -> DataFrame:
    """All order lines plus a seeded sample of n lines appended again (planted duplicates)."""
    return enrich.append_sample(order_lines(spark, base_dir), "row_id", n, seed)


APPEND_SAMPLE_SQL = f"""
SELECT * FROM order_lines
UNION ALL
SELECT * FROM (SELECT * FROM order_lines ORDER BY {uniform('row_id', 42)}, row_id LIMIT 15)
"""


# --- operations reports --------------------------------------------------------------

def shipping_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode.

    Both dates are read in either M/d/yyyy or yyyy-MM-dd form.  Per ship
    mode: ``lines`` with both dates readable, the mean days rounded half up
    to two decimals, the fewest and most days, ``ship_before_order`` (lines
    whose ship date precedes the order date, a data error) and
    ``unreadable_dates`` (lines where either date cannot be read).
    """
    lines = order_lines(spark, base_dir)
    days = F.datediff(parse_mixed_dates("ship_date"), parse_mixed_dates("order_date"))
    return (
        lines.withColumn("_days", days)
        .groupBy("ship_mode")
        .agg(
            F.count("_days").alias("lines"),
            agg.round_ratio(F.sum(F.col("_days").cast("decimal(20,0)")), F.count("_days"), 2).alias("avg_days"),
            F.min("_days").alias("min_days"),
            F.max("_days").alias("max_days"),
            F.count_if(F.col("_days") < 0).alias("ship_before_order"),
            F.count_if(F.col("_days").isNull()).alias("unreadable_dates"),
        )
        .orderBy("ship_mode")
    )


_MIXED_DATE = """COALESCE(
  CASE WHEN regexp_matches(trim({c}), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
       THEN CAST(try_strptime(trim({c}), '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END)"""

SHIPPING_DELAY_REPORT_SQL = f"""
SELECT ship_mode, COUNT(d) AS lines,
       CAST(ROUND(CAST(SUM(d) AS DECIMAL(38,6)) / COUNT(d), 2) AS DOUBLE) AS avg_days,
       MIN(d) AS min_days, MAX(d) AS max_days,
       COUNT(*) FILTER (WHERE d < 0) AS ship_before_order,
       COUNT(*) FILTER (WHERE d IS NULL) AS unreadable_dates
FROM (SELECT ship_mode,
             CAST(date_diff('day', {_MIXED_DATE.format(c='order_date')}, {_MIXED_DATE.format(c='ship_date')}) AS INTEGER) AS d
      FROM order_lines)
GROUP BY ship_mode ORDER BY ship_mode
"""


def segment_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, profit and distinct orders per segment and region, with subtotals.

    Regions are trimmed and capitalised first, so ``west`` and ``West `` are
    one region.  ``level`` is ``region`` for a segment and region row,
    ``segment`` for a segment subtotal and ``total`` for the grand total
    (a grouping-sets aggregation, one pass over the lines).
    """
    lines = order_lines(spark, base_dir).withColumn("region", capitalize_words(strip_white_space("region")))
    level = (
        F.when(F.grouping_id() == 0, F.lit("region")).when(F.grouping_id() == 1, F.lit("segment")).otherwise(F.lit("total"))
    )
    return (
        lines.rollup("segment", "region")
        .agg(
            agg.exact_sum("sales").alias("total_sales"),
            agg.exact_sum("profit").alias("total_profit"),
            F.countDistinct("order_id").alias("orders"),
            level.alias("level"),
        )
        .select("level", "segment", "region", "total_sales", "total_profit", "orders")
        .orderBy(F.col("segment").asc_nulls_last(), F.col("region").asc_nulls_last())
    )


SEGMENT_REGION_SALES_SQL = f"""
SELECT CASE GROUPING(segment, region) WHEN 0 THEN 'region' WHEN 1 THEN 'segment' ELSE 'total' END AS level,
       segment, region, {exact_sum('sales')} AS total_sales, {exact_sum('profit')} AS total_profit,
       COUNT(DISTINCT order_id) AS orders
FROM (SELECT * REPLACE ({capitalize_words_sql("regexp_replace(region, '^\\s+|\\s+$', '', 'g')")} AS region)
      FROM order_lines)
GROUP BY ROLLUP (segment, region)
ORDER BY segment NULLS LAST, region NULLS LAST
"""


def repeat_customer_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order year: customers, customers with more than one distinct order, and their share.

    The year comes from the order date read in M/d/yyyy or yyyy-MM-dd form;
    lines whose date cannot be read form the null year.  Customers are
    counted by ID.  Two aggregations: orders per (year, customer), combined
    map-side, then customers per year.
    """
    lines = order_lines(spark, base_dir)
    per_customer = lines.groupBy(
        F.year(parse_mixed_dates("order_date")).alias("order_year"), "customer_id"
    ).agg(F.countDistinct("order_id").alias("orders"))
    return (
        per_customer.groupBy("order_year")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_share",
            agg.round_ratio(F.col("repeat_customers").cast("decimal(20,0)"), F.col("customers"), 4),
        )
        .orderBy(F.col("order_year").asc_nulls_first())
    )


REPEAT_CUSTOMER_RATE_SQL = f"""
SELECT order_year, COUNT(*) AS customers, COUNT(*) FILTER (WHERE orders > 1) AS repeat_customers,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE orders > 1) AS DECIMAL(20,0)) / COUNT(*), 4) AS DOUBLE) AS repeat_share
FROM (SELECT CAST(year({_MIXED_DATE.format(c='order_date')}) AS INTEGER) AS order_year, customer_id,
             COUNT(DISTINCT order_id) AS orders
      FROM order_lines GROUP BY 1, 2)
GROUP BY order_year ORDER BY order_year NULLS FIRST
"""

def discount_profit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, sales, profit and margin per discount band and category.

    Bands: no discount, up to 20%, over 20% up to 40%, over 40%.  The margin
    is total profit over total sales, rounded half up to four decimals
    (null when sales are null or zero).  Loss lines are lines with negative
    profit.
    """
    lines = order_lines(spark, base_dir)
    discount = F.col("discount")
    band = (
        F.when(discount.isNull(), F.lit(None))
        .when(discount <= 0, F.lit("none"))
        .when(discount <= 0.2, F.lit("up to 20%"))
        .when(discount <= 0.4, F.lit("20% to 40%"))
        .otherwise(F.lit("over 40%"))
    )
    totals = lines.groupBy(band.alias("discount_band"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(agg.money("sales")).alias("_sales"),
        F.sum(agg.money("profit")).alias("_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )
    margin = agg.round_ratio(F.col("_profit"), F.col("_sales"), 4)
    return totals.select(
        "discount_band",
        "category",
        "lines",
        F.col("_sales").cast("double").alias("total_sales"),
        F.col("_profit").cast("double").alias("total_profit"),
        margin.alias("margin"),
        "loss_lines",
    ).orderBy("discount_band", "category")


DISCOUNT_PROFIT_REPORT_SQL = f"""
SELECT discount_band, category, COUNT(*) AS lines,
       CAST(SUM({dec('sales')}) AS DOUBLE) AS total_sales, CAST(SUM({dec('profit')}) AS DOUBLE) AS total_profit,
       CAST(CASE WHEN SUM({dec('sales')}) <> 0
                 THEN ROUND(CAST(SUM({dec('profit')}) AS DECIMAL(38,10)) / SUM({dec('sales')}), 4) END AS DOUBLE) AS margin,
       COUNT(*) FILTER (WHERE profit < 0) AS loss_lines
FROM (SELECT *, CASE WHEN discount IS NULL THEN NULL WHEN discount <= 0 THEN 'none'
                     WHEN discount <= 0.2 THEN 'up to 20%' WHEN discount <= 0.4 THEN '20% to 40%'
                     ELSE 'over 40%' END AS discount_band
      FROM order_lines)
GROUP BY discount_band, category ORDER BY discount_band, category
"""
