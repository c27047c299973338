"""Round trips through CSV files, file checks, copies and catalog tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tillroll.plans.listings import clean_listings
from tillroll.sources.catalog import create_table_as, replace_table, sql_query
from tillroll.sources.files import copy_files, file_manifest
from tillroll.sources.raw_files import arrow_address
from tillroll.sources.verify import verify_copy


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def test_verify_copy_lists_each_difference(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, v string")
    target = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c")], "id int, v string")
    diff = sorted(verify_copy(source, target).collect())
    assert diff == [(1, "a", "missing", 1), (2, None, "extra", 1), (3, "c", "extra", 1)]
    assert verify_copy(source, source).isEmpty()


def test_replace_table_twice_and_from_itself(spark):
    first = replace_table(spark.createDataFrame([(1,), (2,)], "x int"), "tillroll_test_table")
    assert first.count() == 2
    second = replace_table(spark.table("tillroll_test_table").where("x > 1"), "tillroll_test_table")
    assert [r.x for r in second.collect()] == [2]
    rebuilt = create_table_as(spark, "tillroll_test_ctas", "SELECT x * 10 AS y FROM tillroll_test_table")
    assert [r.y for r in rebuilt.collect()] == [20]
    assert sql_query(spark, "SELECT COUNT(*) AS n FROM t", {"t": rebuilt}).collect()[0].n == 1


def test_clean_listings_reports_steps(spark):
    df = spark.createDataFrame(
        [("L1", '"₹1,299.50"', 4.0), ("L1", '"₹1,299.50"', 4.0), ("L2", None, None), ("L3", "sold out", float("nan"))],
        "listing_id string, final_price string, rating double",
    )
    result = clean_listings(df)
    rows = sorted(result.cleaned.collect())
    # The missing price takes the most frequent price text; failed parses stay null.
    assert [(r.listing_id, r.final_price, r.rating, r.total_amount) for r in rows] == [
        ("L1", 1299.5, 4.0, 1949.25),
        ("L2", 1299.5, 4.0, 1949.25),
        ("L3", None, 4.0, None),
    ]
    assert {r.step: r.row_count for r in result.row_counts.collect()} == {"before_dedup": 4, "after_dedup": 3}
    assert {r.column_name: (r.nulls_before, r.nulls_after) for r in result.missing.collect()}["rating"] == (2, 0)


def test_copy_goes_on_where_it_stopped(spark, folder):
    """Finished files stay as they are; missing, shorter and outdated ones are copied, byte by byte."""
    source, target = os.path.join(folder, "src"), os.path.join(folder, "dst")
    os.makedirs(source)
    names = [f"part {i}%20.csv.gz" for i in range(5)]  # the text below is made up and not compressed
    for i, name in enumerate(names):
        with open(os.path.join(source, name), "wb") as handle:
            handle.write(b"id\n" + bytes([i]) * 1000)
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    assert {r.file_name: r.copied for r in copy_files(files, source, target).collect()} == dict.fromkeys(names, True)

    os.remove(os.path.join(target, names[0]))
    with open(os.path.join(target, names[1]), "wb") as handle:
        handle.write(b"id")
    os.utime(os.path.join(target, names[2]), (0, 0))
    again = {r.file_name: r.copied for r in copy_files(files, source, target).collect()}
    assert again == dict(zip(names, [True, True, True, False, False]))
    for name in names:
        with open(os.path.join(source, name), "rb") as left, open(os.path.join(target, name), "rb") as right:
            assert left.read() == right.read()
    assert sorted(os.listdir(folder)) == ["dst", "src"]


def test_manifest_of_odd_names(spark, folder):
    os.makedirs(os.path.join(folder, "inner"))
    rows = file_manifest(spark, folder, [None, "", "inner", "gone"]).collect()
    assert [(r.exists, r.size_bytes, r.modified_at) for r in rows] == [(False, None, None)] * 4
    assert not any(r.exists for r in file_manifest(spark, folder + "/no-such-folder", ["a.csv"]).collect())
    assert file_manifest(spark, folder, []).collect() == []


def test_remote_addresses():
    assert arrow_address("s3a://bucket/a b/c%20.csv") == "s3://bucket/a%20b/c%2520.csv"
    assert arrow_address("hdfs://host:8020/data/x.csv") == "hdfs://host:8020/data/x.csv"
