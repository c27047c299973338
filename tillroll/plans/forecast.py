"""Monthly revenue in the coming year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mixed_dates
from tillroll.operators.aggregates import money
from tillroll.session import materialize
from tillroll.sources.tables import read_table

#: Weight of a year's seasons against those of the year after it.
FADE = 0.8


def month_number(date: Column) -> Column:
    """Months since the year 0, so that months can be counted."""
    return F.year(date) * 12 + F.month(date) - 1


def month_text(number: Column) -> Column:
    """A month number as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def seasonal_forecast(monthly: DataFrame, ends: list[int], fade: float = FADE) -> DataFrame:
    """Revenue of the twelve months after each of ``ends``, from the months up to it.

    ``monthly`` has ``series``, ``month`` and ``revenue``.  The year to come is taken to bring
    as much as the last twelve months did.  It is shared out to months as past years
    were, where each year counts ``fade`` times as much as the one after it.  Years with
    little revenue have little say.  Returns ``series``, ``month``, ``forecast``.
    """
    seen = monthly.select("series", "month", F.col("revenue").cast("double").alias("revenue"), F.explode(F.array(*map(F.lit, ends))).alias("end"))
    age = F.floor((F.col("end") - F.col("month")) / 12)
    seen = seen.where("month <= end").select("*", age.alias("age"))
    shares = seen.groupBy("series", "end", (F.col("month") + 12 * (F.col("age") + 1)).alias("month")).agg(
        F.sum(F.col("revenue") * F.pow(F.lit(fade), F.col("age"))).alias("season"), F.sum(F.when(F.col("age") == 0, F.col("revenue"))).alias("recent")
    )
    whole = Window.partitionBy("series", "end")
    forecast = F.try_divide(F.col("season") * F.sum("recent").over(whole), F.sum("season").over(whole))
    return shares.select("series", "month", F.coalesce(forecast, F.lit(0.0)).alias("forecast"))


def monthly_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's revenue per month: the past year beside its forecast, and the year to come.

    The past year is forecast from the months before it alone, so the difference shows how far
    the forecast of the coming year can be trusted.
    """
    lines = read_table(spark, base_dir, "order_lines").select(
        F.col("category").alias("series"), month_number(parse_mixed_dates("order_date", trim=False)).alias("month"), money("sales").alias("sales")
    )
    monthly = materialize(lines.groupBy("series", "month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("revenue")))
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:  # no line has a date
        return monthly.limit(0).select(F.col("series").alias("category"), month_text(F.col("month")).alias("month"),
                                       F.lit(0.0).alias("actual_revenue"), F.lit(0.0).alias("forecast_revenue"))
    known = monthly.where(F.col("month").isNotNull())
    calendar = monthly.select("series").distinct().select("series", F.explode(F.sequence(F.lit(last - 11), F.lit(last + 12))).alias("month"))
    nothing = F.lit(None).cast("double")
    every = (
        calendar.select("*", F.when(F.col("month") <= last, 0.0).alias("actual"), F.lit(0.0).alias("forecast"))
        .union(known.where(F.col("month") > last - 12).select("series", "month", F.col("revenue").cast("double"), nothing))
        .union(seasonal_forecast(known, [last - 12, last]).select("series", "month", nothing, "forecast"))
    )
    return every.groupBy(F.col("series").alias("category"), month_text(F.col("month")).alias("month")).agg(
        F.sum("actual").alias("actual_revenue"), F.sum("forecast").alias("forecast_revenue")
    )
