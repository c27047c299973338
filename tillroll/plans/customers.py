"""Who the customers are: scores, retention and where they live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_iso_date, parse_mixed_dates
from tillroll.operators.aggregates import money
from tillroll.operators.ranking import rank_descending
from tillroll.plans.forecast import month_number, month_text
from tillroll.plans.sql_snippets import dec, iso_date, month_day_year
from tillroll.session import materialize
from tillroll.sources.tables import read_table


def score_in_fifths(df: DataFrame, value: str, score: str) -> DataFrame:
    """Add a score from 1 to 5: which fifth of the rows has smaller values; null is below all."""
    rows, nulls = df.agg(F.count(F.lit(1)), F.count_if(F.col(value).isNull())).first()
    ranked = rank_descending(df.withColumn("_smallest_first", -F.col(value)), "_smallest_first", "_place")
    smaller = F.when(F.col(value).isNull(), 0).otherwise(F.col("_place") - 1 + nulls)
    return ranked.withColumn(score, (F.floor(5 * smaller / F.lit(max(rows, 1))) + 1).cast("int")).drop("_smallest_first", "_place")


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought.

    Equal values share a score.  Customers whose lines have no readable date or no sales
    score 1 there.
    """
    lines = read_table(spark, base_dir, "order_lines")
    dated = lines.select("customer_id", "order_id", money("sales").alias("sales"), parse_mixed_dates("order_date", trim=False).alias("date"))
    customers = dated.groupBy("customer_id").agg(
        F.max("date").alias("latest"), F.countDistinct("order_id").alias("order_count"), F.sum("sales").alias("total")
    )
    customers = materialize(customers)
    last_day = customers.agg(F.max("latest")).first()[0]
    scored = customers.withColumn("recency_days", F.date_diff(F.lit(last_day).cast("date"), "latest"))
    scored = score_in_fifths(scored.withColumn("_recency", -F.col("recency_days")), "_recency", "recency_score")
    scored = score_in_fifths(score_in_fifths(scored, "order_count", "frequency_score"), "total", "monetary_score")
    return scored.select(
        "customer_id", "recency_days", "order_count", F.col("total").cast("double").alias("total_sales"),
        "recency_score", "frequency_score", "monetary_score",
    )


_ORDER_DATE = f"COALESCE({month_day_year('order_date')}, {iso_date('order_date')})"

CUSTOMER_RFM_SCORES_SQL = f"""
WITH customers AS (
  SELECT customer_id, MAX({_ORDER_DATE}) AS latest, COUNT(DISTINCT order_id) AS order_count, SUM({dec('sales')}) AS total
  FROM order_lines GROUP BY customer_id
)
SELECT customer_id, CAST((SELECT MAX(latest) FROM customers) - latest AS INTEGER) AS recency_days, order_count,
       CAST(total AS DOUBLE) AS total_sales,
       CAST(1 + 5 * (RANK() OVER (ORDER BY latest NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM customers
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each month's newcomers buy again in each later month.

    Months without a returning user count 0.
    """
    records = read_table(spark, base_dir, "shop_transactions").select("user_id", month_number(parse_iso_date("order_date")).alias("month"))
    active = records.where("month is not null").distinct()
    since = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    counts = materialize(since.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users")))
    last = counts.agg(F.max("month")).first()[0]
    newcomers = counts.where("month = cohort").select("cohort", F.col("active_users").alias("cohort_users"))
    calendar = newcomers.select("*", F.explode(F.sequence("cohort", F.lit(last).cast("int"))).alias("month"))
    return calendar.join(counts, ["cohort", "month"], "left").select(
        month_text(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "cohort_users",
        F.coalesce("active_users", F.lit(0)).alias("active_users"), (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).alias("retention"),
    )


USER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', d) AS month FROM (SELECT user_id, {iso_date('order_date')} AS d FROM shop_transactions) WHERE d IS NOT NULL
),
since AS (SELECT *, MIN(month) OVER (PARTITION BY user_id) AS cohort FROM active),
newcomers AS (SELECT cohort, COUNT(DISTINCT user_id) AS cohort_users FROM since GROUP BY cohort),
calendar AS (
  SELECT *, UNNEST(generate_series(0, date_diff('month', cohort, (SELECT MAX(month) FROM active)))) AS months_since FROM newcomers
)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, CAST(c.months_since AS INTEGER) AS months_since, c.cohort_users,
       COUNT(s.user_id) AS active_users, COUNT(s.user_id) / c.cohort_users AS retention
FROM calendar c LEFT JOIN since s ON s.cohort = c.cohort AND date_diff('month', c.cohort, s.month) = months_since
GROUP BY c.cohort, c.months_since, c.cohort_users
"""


def customer_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each customer lived from when to when, by the addresses of their order lines.

    The last line of a day decides its address.  A customer who returns to an earlier
    address begins a new stay there.
    """
    lines = read_table(spark, base_dir, "order_lines").select("customer_id", "city", "state", "row_id", parse_mixed_dates("order_date").alias("date"))
    last_line = F.max(F.struct("row_id", "city", "state"))
    days = lines.where("date is not null").groupBy("customer_id", "date").agg(last_line["city"].alias("city"), last_line["state"].alias("state"))
    by_date = Window.partitionBy("customer_id").orderBy("date")
    address = F.struct("city", "state")
    moved = days.withColumn("stayed", F.coalesce(F.lag(address).over(by_date).eqNullSafe(address), F.lit(False))).where("not stayed")
    return moved.select("customer_id", "city", "state", F.col("date").alias("valid_from"), F.lead("date").over(by_date).alias("valid_to"))


CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH dated AS (
  SELECT customer_id, city, state, row_id, COALESCE({month_day_year('trim(order_date)')}, {iso_date('trim(order_date)')}) AS d FROM order_lines
),
days AS (
  SELECT customer_id, d, arg_max({{'city': city, 'state': state}}, row_id) AS address FROM dated WHERE d IS NOT NULL GROUP BY customer_id, d
),
moves AS (
  SELECT *, LAG(address) OVER (PARTITION BY customer_id ORDER BY d) IS NOT DISTINCT FROM address AS stayed FROM days
)
SELECT customer_id, address.city, address.state, d AS valid_from, LEAD(d) OVER (PARTITION BY customer_id ORDER BY d) AS valid_to
FROM moves WHERE NOT stayed
"""
