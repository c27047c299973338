"""Store and shop sales in one history, and conflicts between repeated attributes."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mixed_dates, strip_white_space
from tillroll.functions.hashing import row_hash
from tillroll.functions.text import capitalize_words
from tillroll.operators.cleaning import dedup_rows
from tillroll.plans.sql_snippets import capitalize_words as sql_capitalize
from tillroll.plans.sql_snippets import iso_date, month_day_year
from tillroll.session import materialize, scratch_dir
from tillroll.sources.catalog import replace_table
from tillroll.sources.tables import read_table


def _sales_of(rows: DataFrame, source: str, category: str, amount: str, *line: Column) -> DataFrame:
    return rows.select(
        F.lit(source).alias("source"), "order_id", parse_mixed_dates("order_date").alias("order_date"), "region", "city",
        F.col(category).alias("product_category"), "sub_category", F.col(amount).alias("sale_amount"), F.col("quantity").cast("long").alias("quantity"), "discount", *line,
    )


def combined_sales_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Sales of the stores and of the shop as one table ``sales_history``, in date order.

    Exact repeats of an order line count once.  A shop order that was sent again with another
    price or hour is one sale, as neither is part of the history.
    """
    lines, shop = read_table(spark, base_dir, "order_lines"), read_table(spark, base_dir, "shop_transactions")
    # The hash stands for the columns that tell order lines apart but are not part of the history.
    lines = _sales_of(lines, "order_lines", "category", "sales", F.col("row_id"), row_hash(lines.columns).alias("line"))
    shop = _sales_of(shop, "shop_transactions", "product_category", "sale_amount")
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first()]
    # An exchange by these ranges serves to sort, too; the last two columns let a large order spread over several tasks.
    ranges = ["order_date", "order_id", "sub_category", "quantity"]
    sales = lines.unionByName(shop, allowMissingColumns=True).repartitionByRange(*ranges)
    sales = sales.withColumns({name: capitalize_words(strip_white_space(name)) for name in ("region", "city")})
    sales = dedup_rows(sales, sort_by=ranges).drop("row_id", "line").orderBy(*order)
    stored = replace_table(sales, "sales_history", root=root or scratch_dir(spark, "sales-history"))
    return stored.repartitionByRange(*ranges).orderBy(*order)


def _sales_sql(source: str, category: str, amount: str, rows: str) -> str:
    date = f"COALESCE({month_day_year('trim(order_date)')}, {iso_date('trim(order_date)')})"
    return f"""SELECT '{source}' AS source, order_id, {date} AS order_date, {sql_capitalize('trim(region)')} AS region,
       {sql_capitalize('trim(city)')} AS city, {category} AS product_category, sub_category, {amount} AS sale_amount,
       CAST(quantity AS BIGINT) AS quantity, discount FROM {rows}"""


COMBINED_SALES_HISTORY_SQL = f"""
{_sales_sql('order_lines', 'category', 'sales', '(SELECT DISTINCT * FROM order_lines)')}
UNION ALL
SELECT DISTINCT * FROM ({_sales_sql('shop_transactions', 'product_category', 'sale_amount', 'shop_transactions')})
"""

#: IDs that every executor can hold (some 100 MB as a hash table).
BROADCAST_IDS = 2_000_000

#: The tables that order lines are split into: name, key, and the attributes that should follow from it.
KEYED_TABLES = (
    ("customers", "customer_id", ("customer_name", "segment", "country", "city", "state", "region")),
    ("orders", "order_id", ("order_date", "ship_date", "ship_mode", "customer_id")),
    ("products", "product_id", ("category", "sub_category", "product_name")),
)


def _lines_in_conflict(lines: DataFrame, tidy: dict[str, Column], key: str, names: tuple[str, ...]) -> DataFrame:
    """Whole lines of the IDs with an attribute whose smallest and largest values differ; only these need counts."""
    bounds = [bound(name).alias(f"{bound.__name__}_{name}") for name in names for bound in (F.min, F.max)]
    differ = reduce(or_, (F.col(f"min_{name}") < F.col(f"max_{name}") for name in names))
    found = lines.withColumns(tidy).groupBy(F.col(key).alias("suspect")).agg(*bounds).where(differ).select("suspect")
    found = materialize(found)
    found = F.broadcast(found) if found.count() <= BROADCAST_IDS else found
    return lines.join(found, F.col(key).eqNullSafe(F.col("suspect")), "left_semi")


def table_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """IDs of customers, orders and products whose attributes disagree between order lines.

    Such IDs would repeat rows when they serve as join keys.  The value on most lines is given as the
    usual one.
    """
    region = strip_white_space("region")
    tidy: dict[str, Column] = {name: F.date_format(parse_mixed_dates(name, trim=False), "yyyy-MM-dd") for name in ("order_date", "ship_date")}
    tidy["region"] = F.concat(F.upper(F.substring(region, 1, 1)), F.lower(F.substring(region, 2, 2**31 - 1)))
    lines = read_table(spark, base_dir, "order_lines")
    parts = []
    for table, key, names in KEYED_TABLES:
        values = F.explode(F.array(*(F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value")) for name in names)))
        suspects = dedup_rows(_lines_in_conflict(lines, tidy, key, names)).withColumns(tidy)
        parts.append(suspects.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), values.alias("v")).select("table_name", "id", "v.*"))
    counts = reduce(DataFrame.union, parts).where("value is not null").groupBy("table_name", "id", "attribute", "value")
    counts = counts.agg(F.count(F.lit(1)).alias("lines"))
    usual = F.min(F.struct(-F.col("lines"), F.col("value")))
    conflicts = counts.groupBy("table_name", "id", "attribute").agg(F.count(F.lit(1)).alias("distinct_values"), usual["value"].alias("usual_value"))
    return conflicts.where("distinct_values > 1")


def _date_sql(column: str) -> str:
    return f"strftime(COALESCE({month_day_year(column)}, {iso_date(column)}), '%Y-%m-%d')"


_TIDY_SQL = {"order_date": _date_sql("order_date"), "ship_date": _date_sql("ship_date"), "region": "upper(trim(region)[1]) || lower(trim(region)[2:])"}

TABLE_KEY_CONFLICTS_SQL = f"""
WITH counts AS (
  SELECT table_name, id, attribute, value, COUNT(*) AS lines FROM (
    {" UNION ALL ".join(f"SELECT '{table}' AS table_name, {key} AS id, '{name}' AS attribute, {_TIDY_SQL.get(name, name)} AS value FROM (SELECT DISTINCT * FROM order_lines)" for table, key, names in KEYED_TABLES for name in names)}
  ) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, id, attribute, COUNT(*) AS distinct_values, arg_min(value, {{'a': -lines, 'b': value}}) AS usual_value
FROM counts GROUP BY table_name, id, attribute HAVING COUNT(*) > 1
"""
