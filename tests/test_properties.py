"""Properties: idempotence, totals that add up, and results independent of partitioning.

Parsers are also compared with plain-Python versions of their rules on
generated text (one Spark job per generated batch).
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import as_multiset, table_dir
from tillroll.functions import capitalize_words, parse_currency
from tillroll.operators import aggregates, cleaning, enrich
from tillroll.plans import sales, transactions
from tillroll.plans.transactions import MASK_RULES, store_revenue_from

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_cleaning_is_idempotent(spark):
    listings = spark.read.parquet(table_dir("odd") + "/product_listings.parquet")
    numeric = ["discount_pct", "rating", "ratings_count", "stock"]
    once = cleaning.impute_mean(listings, numeric)
    assert as_multiset(cleaning.impute_mean(once, numeric).collect()) == as_multiset(once.collect())
    assert once.count() == listings.count()
    text = ["brand", "seller", "final_price"]
    mode_once = cleaning.impute_mode(listings, text)
    assert as_multiset(cleaning.impute_mode(mode_once, text).collect()) == as_multiset(mode_once.collect())
    records = spark.read.parquet(table_dir("odd") + "/shop_transactions.parquet")
    normalized = cleaning.normalize_case(records)
    assert as_multiset(cleaning.normalize_case(normalized).collect()) == as_multiset(normalized.collect())
    filled = cleaning.fill_constants(records, {"status": "Unknown", "price": 0.0})
    assert filled.count() == records.count()


def test_group_totals_add_up(spark):
    base = table_dir("odd")
    lines = sales.order_lines(spark, base)
    grand = lines.agg(aggregates.exact_sum("sales")).first()[0]
    for job in (sales.sales_by_region, sales.sales_by_category, sales.customer_totals, sales.monthly_revenue):
        total = job(spark, base).agg(F.sum(F.col(job(spark, base).columns[-1]).cast("decimal(38,6)"))).first()[0]
        assert round(float(total), 2) == round(grand, 2)


def test_results_do_not_depend_on_partitioning(spark):
    records = spark.read.parquet(table_dir("odd") + "/shop_transactions.parquet")
    results = []
    for parts in (1, 5, 13):
        shuffled = records.repartition(parts)
        results.append(
            (
                as_multiset(store_revenue_from(shuffled).collect()),
                as_multiset(enrich.mask_values(shuffled, "order_id", MASK_RULES).collect()),
                as_multiset(cleaning.keep_one_per_key(shuffled, ["order_id"]).collect()),
            )
        )
    assert results[0] == results[1] == results[2]


def test_stream_free_store_revenue_matches_job(spark):
    base = table_dir("odd")
    job = transactions.store_revenue(spark, base).collect()
    direct = store_revenue_from(transactions.shop_transactions(spark, base)).collect()
    assert job == direct


def _python_price(text):
    if text is None:
        return None
    cleaned = re.sub(r'["₹,]', "", text).strip()
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, flags=re.ASCII):
        return float(cleaned)
    return None


def _python_capitalize(text):
    if text is None:
        return None
    first = lambda p: p[:1] if len(p[:1].upper()) > 1 else p[:1].upper()  # ß has no upper case of one character
    return "".join(first(p) + p[1:].lower() for p in re.split(r"(\s)", text))


PRICE_TEXT = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet='0123456789.,₹" eE+-abf', max_size=12),
        st.from_regex(r'"?₹ ?[0-9]{1,2}(,[0-9]{2}){0,2},[0-9]{3}(\.[0-9]{1,2})?"?', fullmatch=True),
    ),
    min_size=1,
    max_size=40,
)

WORDS = st.lists(
    st.one_of(st.none(), st.text(alphabet="abcXYZ éÉß-'\t", max_size=15)),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(PRICE_TEXT)
def test_parse_currency_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_currency("t")).collect()]
    assert got == [_python_price(t) for t in texts]


@SETTINGS
@given(WORDS)
@example(["ß", "ßa straße", None])
def test_capitalize_words_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(capitalize_words("t")).collect()]
    assert got == [_python_capitalize(t) for t in texts]


def _python_mixed_date(text):
    import datetime as dt

    if text is None:
        return None
    text = text.strip()
    for pattern, fmt in ((r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


DATE_TEXT = st.lists(
    st.one_of(
        st.none(),
        st.from_regex(r" ?[0-9]{1,3}/[0-9]{1,2}/[0-9]{4} ?", fullmatch=True),
        st.from_regex(r"[0-9]{4}-[0-9]{1,2}-[0-9]{2}", fullmatch=True),
        st.text(alphabet="0123456789/- x", max_size=11),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(DATE_TEXT)
def test_parse_mixed_dates_matches_python_rule(spark, texts):
    from tillroll.functions import parse_mixed_dates

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_mixed_dates("t")).collect()]
    assert got == [_python_mixed_date(t) for t in texts]
