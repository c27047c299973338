"""Grouped reports.

Money is summed as ``DECIMAL(30,6)`` and turned back into a double at the end.
Double sums depend on the order in which partitions are combined; the decimal
sum is exact and therefore the same however the data is split.  Averages are
taken over the same decimals, and rounding to cents is done on decimals, so
half-up rounding is exact.  Every aggregation here is split by Spark into a
map-side partial step and a final step.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of
from tillroll.functions.dates import parse_month_day_year

MONEY = "decimal(30,6)"


def money(c: str | Column) -> Column:
    """A money column as an exact decimal; NaN, infinity and values of 1e24 or more become null."""
    return col_of(c).try_cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Sum of non-null values, exact, as a double; null when there are none."""
    return F.sum(money(c)).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Mean of non-null values as a double; null when there are none."""
    return F.avg(money(c)).cast("double")


def rounded_avg(c: str | Column, digits: int = 2) -> Column:
    """Mean of non-null values rounded half up, as a double."""
    return round_ratio(F.sum(money(c)), F.count(money(c)), digits)


def round_ratio(total: Column, parts: Column, digits: int) -> Column:
    """``total / parts`` rounded half up once, as a double; null if ``parts`` is 0.

    Decimal division rounds its own result, which can lift a value just below a half
    to the half.  The rounded quotient is therefore multiplied back: if it lies more
    than half a unit above the exact ratio, it is one unit too large.
    """
    size, whole = F.abs(parts).try_cast("decimal(21,6)"), F.abs(total).try_cast("decimal(36,10)")
    quotient = F.round(F.try_divide(F.abs(total), F.abs(parts)), digits)
    back = (quotient.try_cast(f"decimal(16,{digits})") * size).try_cast("decimal(36,10)")
    too_large = F.coalesce(back - whole > size * F.lit(Decimal(5).scaleb(-digits - 1)), F.lit(False))
    rounded = F.when(too_large, quotient - F.lit(Decimal(1).scaleb(-digits))).otherwise(quotient)
    return (rounded * F.signum(total) * F.signum(parts)).cast("double")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_total(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str = "sales",
    name: str = "total_sales",
    largest_first: bool = False,
) -> DataFrame:
    """Sum of ``value`` per group (nulls skipped, all-null groups give null)."""
    result = df.groupBy(*[col_of(k) for k in _keys(keys)]).agg(exact_sum(value).alias(name))
    if largest_first:
        result = result.orderBy(F.col(name).desc())
    return result


def category_summary(df: DataFrame, key: str = "category", value: str = "sales", quantity: str = "quantity") -> DataFrame:
    """Per group: ``average_sales`` per line and ``total_quantity``."""
    return df.groupBy(col_of(key)).agg(
        exact_avg(value).alias("average_sales"),
        F.sum(col_of(quantity).cast("bigint")).alias("total_quantity"),
    )


def monthly_revenue(df: DataFrame, date_col: str = "order_date", value: str = "sales") -> DataFrame:
    """Revenue per ``yyyy-MM`` month of an ``M/d/yyyy`` date, null month first.

    Text that is not a real ``M/d/yyyy`` date forms the null month.
    """
    month = F.date_format(parse_month_day_year(date_col), "yyyy-MM")
    return (
        df.groupBy(month.alias("month"))
        .agg(exact_sum(value).alias("revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of the given columns (nulls equal)."""
    return df.select(*[col_of(c) for c in columns]).distinct()


def single_order_groups(df: DataFrame, key: str = "customer_name", order_col: str = "order_id", n: int = 1) -> DataFrame:
    """Groups with exactly ``n`` distinct orders, as ``orders``."""
    return (
        df.groupBy(col_of(key))
        .agg(F.countDistinct(col_of(order_col)).alias("orders"))
        .where(F.col("orders") == n)
    )


def group_max(df: DataFrame, key: str = "customer_name", value: str = "sales", name: str = "highest_order") -> DataFrame:
    """Largest non-null value per group."""
    return df.groupBy(col_of(key)).agg(F.max(col_of(value)).alias(name))


def group_average(
    df: DataFrame,
    key: str = "product_category",
    value: str = "sale_amount",
    name: str = "avg_sale_amount",
    digits: int = 2,
) -> DataFrame:
    """Mean per group rounded half up, largest first."""
    return df.groupBy(col_of(key)).agg(rounded_avg(value, digits).alias(name)).orderBy(F.col(name).desc())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value, most frequent first."""
    return df.groupBy(col_of(column)).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc())


def frequent_values(df: DataFrame, column: str, above: int = 100) -> DataFrame:
    """Values with more than ``above`` rows, most frequent first."""
    return (
        df.groupBy(col_of(column))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > above)
        .orderBy(F.col("count").desc())
    )


def value_range(df: DataFrame, column: str = "price", digits: int = 2) -> DataFrame:
    """One row: ``min_<c>``, ``max_<c>`` and ``mean_<c>`` (rounded half up) over non-null values."""
    value = col_of(column)
    return df.agg(
        F.min(value).alias(f"min_{column}"),
        F.max(value).alias(f"max_{column}"),
        rounded_avg(column, digits).alias(f"mean_{column}"),
    )
