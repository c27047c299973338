"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tillroll.functions import (
    capitalize_words,
    derive_email,
    derive_username,
    draw_integer,
    hash_bucket,
    parse_currency,
    parse_iso_date,
    parse_local_timestamp,
    parse_mixed_dates,
    parse_month_day_year,
    seeded_uniform,
)


def values(spark, column, data, type_name="string"):
    df = spark.createDataFrame([(v,) for v in data], f"v {type_name}")
    return [r[0] for r in df.select(column(F.col("v")).alias("out")).collect()]


def test_parse_currency_rules(spark):
    data = ['"₹1,23,456.50"', "₹1,299", "₹ 2,970.46", "sold out", "2f", "", None, "1.2e3", "nan", "inf", " 12 ", "-3.5", ".5"]
    assert values(spark, parse_currency, data) == [123456.5, 1299.0, 2970.46, None, None, None, None, 1200.0, None, None, 12.0, -3.5, 0.5]


def test_month_day_year_dates(spark):
    data = ["3/7/2019", "03/07/2019", "2/30/2019", "13/25/2022", "2019-03-07", "003/07/2019", "unknown", "", None, " 3/7/2019"]
    expected = [dt.date(2019, 3, 7), dt.date(2019, 3, 7), None, None, None, None, None, None, None, None]
    assert values(spark, parse_month_day_year, data) == expected


def test_mixed_dates_trim_and_fall_back(spark):
    data = [" 3/7/2019 ", "2019-03-07", "31/12/2022", "2019-3-7", "\t12/31/2022"]
    expected = [dt.date(2019, 3, 7), dt.date(2019, 3, 7), None, None, dt.date(2022, 12, 31)]
    assert values(spark, parse_mixed_dates, data) == expected


def test_iso_dates_are_strict(spark):
    data = ["2023-09-17", "2023-9-17", "2023-09-31", "n/a", "03/15/2023", ""]
    assert values(spark, parse_iso_date, data) == [dt.date(2023, 9, 17), None, None, None, None, None]


def test_local_timestamp(spark):
    data = ["2023-09-17 07:00:00", "2023-09-17 24:00", "2023-13-17 01:00:00", "not a time", "", "2023-09-17 24:00:00"]
    assert values(spark, parse_local_timestamp, data) == [dt.datetime(2023, 9, 17, 7), None, None, None, None, None]


def test_capitalize_words(spark):
    data = ["el PASO", "winston-salem", "DENVER", "nEW yORK", "  two  spaces ", "a\tb", "", None, "émile DÜRER"]
    expected = ["El Paso", "Winston-salem", "Denver", "New York", "  Two  Spaces ", "A\tB", "", None, "Émile Dürer"]
    assert values(spark, capitalize_words, data) == expected
    assert values(spark, lambda c: capitalize_words(capitalize_words(c)), data) == expected


def test_contacts(spark):
    data = ["Émile Brontë", "Ann  Lee", None]
    assert values(spark, derive_username, data) == ["émile.brontë", "ann..lee", None]
    assert values(spark, derive_email, data) == ["émile.brontë@example.com", "ann..lee@example.com", None]


def test_seeded_uniform_matches_md5_rule(spark):
    keys = ["ORD-1", "ORD-2", "x"]
    got = values(spark, lambda c: seeded_uniform(c, 42), keys)
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want
    ages = values(spark, lambda c: draw_integer(c, 5, 16, 60), [f"k{i}" for i in range(500)])
    assert min(ages) >= 16 and max(ages) <= 60


def test_hash_bucket_survives_ansi_and_widening(spark):
    rows = values(spark, lambda c: hash_bucket(c, 10, "STORE_"), ["New York", "Chicago", None])
    assert rows == ["STORE_3", "STORE_0", "STORE_2"]
