"""Store jobs against SQL, with Spark's city-to-store mapping handed to DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import as_multiset, duck_over, table_dir
from tillroll.plans import transactions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["store_revenue", "prepare_transactions"])
def test_store_job_matches_sql(spark, scale, job):
    base = table_dir(scale)
    con = duck_over(base)
    mapping = transactions.store_buckets(spark, base).toPandas()
    con.register("store_buckets", mapping)
    got = getattr(transactions, job)(spark, base).collect()
    want = con.execute(getattr(transactions, job.upper() + "_SQL")).fetchall()
    con.close()
    assert as_multiset(got) == as_multiset(want)


def test_store_buckets_one_row_per_raw_city(spark):
    base = table_dir("odd")
    buckets = transactions.store_buckets(spark, base)
    cities = transactions.shop_transactions(spark, base).select("city").distinct().count()
    assert buckets.count() == cities
    assert buckets.where(~buckets.store_id.rlike("^STORE_[0-9]$")).count() == 0
