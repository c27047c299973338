"""Jobs over scraped shop listings.

Listings carry rupee price text (``₹1,299``, ``"₹1,299.50"``, lakh grouping
``₹1,23,456``), junk prices, NaN ratings, nulls in most columns and exact
repeats.  The cleaning job follows a fixed order: impute numbers with the
mean, impute text with the most frequent value (so a missing price text takes
the commonest price text), parse prices, drop exact repeats, add line totals
and export a CSV folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import parse_currency
from tillroll.operators import cleaning, profiling, selection
from tillroll.schemas import PRODUCT_LISTINGS
from tillroll.session import scratch_dir
from tillroll.sources.csv import csv_sink, typed_scan
from tillroll.sources.tables import read_table

NUMERIC_COLUMNS = ["discount_pct", "rating", "ratings_count", "stock"]
TEXT_COLUMNS = ["listing_id", "title", "brand", "category_path", "seller", "initial_price", "final_price", "availability"]
QUANTITY = 1.5


def product_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_listings")


_PARSED_PRICE_SQL = """
CASE WHEN regexp_matches(regexp_replace(regexp_replace(final_price, '["₹,]', '', 'g'), '^\\s+|\\s+$', '', 'g'),
                         '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
     THEN TRY_CAST(regexp_replace(regexp_replace(final_price, '["₹,]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
END"""


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and NaN in the numeric columns replaced by the column mean (as doubles)."""
    return cleaning.impute_mean(product_listings(spark, base_dir), NUMERIC_COLUMNS)


def _mean_fill_sql(c: str) -> str:
    value = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    return f"COALESCE({value}, (SELECT AVG({value}) FROM product_listings)) AS {c}"


IMPUTE_MEAN_SQL = (
    "SELECT * REPLACE (" + ", ".join(_mean_fill_sql(c) for c in NUMERIC_COLUMNS) + ") FROM product_listings"
)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null text replaced by each column's most frequent value (smallest on a tie)."""
    return cleaning.impute_mode(product_listings(spark, base_dir), TEXT_COLUMNS)


def _mode_fill_sql(c: str) -> str:
    mode = (
        f"(SELECT v FROM (SELECT {c} AS v, COUNT(*) AS n FROM product_listings WHERE {c} IS NOT NULL GROUP BY 1) "
        f"ORDER BY n DESC, v ASC LIMIT 1)"
    )
    return f"COALESCE({c}, {mode}) AS {c}"


IMPUTE_MODE_SQL = "SELECT * REPLACE (" + ", ".join(_mode_fill_sql(c) for c in TEXT_COLUMNS) + ") FROM product_listings"


def parse_listing_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final price text next to its parsed value (unparseable text gives null)."""
    listings = product_listings(spark, base_dir)
    return listings.select(
        "listing_id",
        F.col("final_price").alias("final_price_text"),
        parse_currency("final_price").alias("final_price"),
    )


PARSE_LISTING_PRICES_SQL = f"""
SELECT listing_id, final_price AS final_price_text, {_PARSED_PRICE_SQL} AS final_price FROM product_listings
"""


def listing_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed final price, a fixed quantity of 1.5 and the total amount."""
    listings = cleaning.parse_price_column(product_listings(spark, base_dir), "final_price")
    totals = selection.line_total(listings, "final_price", QUANTITY)
    return totals.select("listing_id", "title", "final_price", "quantity", "total_amount")


LISTING_LINE_TOTALS_SQL = f"""
SELECT listing_id, title, final_price, 1.5 AS quantity, final_price * 1.5 AS total_amount
FROM (SELECT listing_id, title, {_PARSED_PRICE_SQL} AS final_price FROM product_listings)
"""


def listings_price_above(spark: SparkSession, base_dir: str, threshold: float = 1500.0) -> DataFrame:
    """Listings whose parsed final price is above a threshold (no imputation)."""
    listings = cleaning.parse_price_column(product_listings(spark, base_dir), "final_price")
    return selection.filter_above(listings, "final_price", threshold)


LISTINGS_PRICE_ABOVE_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({_PARSED_PRICE_SQL} AS final_price) FROM product_listings)
WHERE final_price > 1500
"""


def select_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the numeric columns of the listings."""
    return selection.select_by_type(product_listings(spark, base_dir), "numeric")


SELECT_NUMERIC_COLUMNS_SQL = "SELECT discount_pct, rating, ratings_count, stock FROM product_listings"


def listings_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: type and missing values before and after imputation, in one scan."""
    listings = product_listings(spark, base_dir)
    fills = {**cleaning.mean_fills(listings, NUMERIC_COLUMNS), **cleaning.mode_fills(listings, TEXT_COLUMNS)}
    return profiling.missing_profile(listings, fills)


def _missing_sql(column: str, data_type: str, table: str) -> str:
    nan = f" OR isnan({column})" if data_type == "double" else ""
    return f"(SELECT COUNT(*) FILTER (WHERE {column} IS NULL{nan}) FROM {table})"


_LISTING_TYPES = [(f.name, f.dataType.simpleString()) for f in PRODUCT_LISTINGS.fields]

LISTINGS_PROFILE_SQL = (
    "WITH filled AS (SELECT * REPLACE ("
    + ", ".join([_mean_fill_sql(c) for c in NUMERIC_COLUMNS] + [_mode_fill_sql(c) for c in TEXT_COLUMNS])
    + ") FROM product_listings)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column_name, '{kind}' AS data_type, "
        f"{_missing_sql(name, kind, 'product_listings')} AS nulls_before, "
        f"{_missing_sql(name, 'double' if name in NUMERIC_COLUMNS else kind, 'filled')} AS nulls_after"
        for name, kind in _LISTING_TYPES
    )
)


@dataclass
class CleanListings:
    """Result of :func:`clean_listings`: the cleaned rows and the step reports."""

    cleaned: DataFrame
    missing: DataFrame
    row_counts: DataFrame


def clean_listings(listings: DataFrame) -> CleanListings:
    """Impute, parse prices, drop exact repeats and add line totals, in that order.

    Imputation comes first, so a missing price text takes the most frequent
    price text and repeated rows weigh on the statistics; prices that fail to
    parse stay null.
    """
    numeric = [c for c in NUMERIC_COLUMNS if c in listings.columns]
    text = [f.name for f in listings.schema.fields if f.dataType.simpleString() == "string"]
    # The fills carry the statistics as literals, so the cleaned rows and the
    # report share one computation of them.
    fills = {**cleaning.mean_fills(listings, numeric), **cleaning.mode_fills(listings, text)}
    imputed = listings.withColumns(fills)
    parsed = cleaning.parse_price_column(imputed, "final_price")
    distinct = cleaning.dedup_rows(parsed)
    cleaned = selection.line_total(distinct, "final_price", QUANTITY)
    return CleanListings(
        cleaned=cleaned,
        missing=profiling.missing_profile(listings, fills),
        row_counts=profiling.step_counts([("before_dedup", parsed), ("after_dedup", distinct)]),
    )


def export_clean_listings(listings: DataFrame, out_dir: str) -> CleanListings:
    """Clean the listings and write a CSV folder with a header.

    The step reports are added to two small Parquet tables beside it,
    ``<out_dir>-missing`` and ``<out_dir>-row-counts``, with the time of the export.
    """
    result = clean_listings(listings)
    csv_sink(result.cleaned, out_dir)
    for name, report in (("missing", result.missing), ("row-counts", result.row_counts)):
        report.withColumn("exported_at", F.current_timestamp()).write.mode("append").parquet(f"{out_dir}-{name}")
    return result


def clean_listings_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the listings end to end, export them as CSV and return the exported rows."""
    target = out_dir or scratch_dir(spark, "clean-listings")
    result = export_clean_listings(product_listings(spark, base_dir), target)
    return typed_scan(spark, target, result.cleaned.schema, multi_line=True)


CLEAN_LISTINGS_EXPORT_SQL = f"""
WITH filled AS (
  SELECT * REPLACE ({", ".join(_mean_fill_sql(c) for c in NUMERIC_COLUMNS)},
                    {", ".join(_mode_fill_sql(c) for c in TEXT_COLUMNS)})
  FROM product_listings
),
parsed AS (SELECT * REPLACE ({_PARSED_PRICE_SQL} AS final_price) FROM filled),
distinct_rows AS (SELECT DISTINCT * FROM parsed)
SELECT *, 1.5 AS quantity, final_price * 1.5 AS total_amount FROM distinct_rows
"""
