"""Pages survive the round trip, copies become revisits, and records are frames of their own."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard

from tillroll.llm import queries, warc
from tillroll.session import local_path, scratch_dir
from tillroll.sources.tables import read_table
from tests.conftest import table_dir


def expected(pages: list) -> list[tuple]:
    payloads = [(p["page_id"], (p["html"] or "").encode()) for p in pages]
    last = {}
    for page_id, payload in payloads:
        if len(payload) >= 1000 and page_id is not None:
            last[payload] = max(page_id, last.get(payload, page_id))
    rows = []
    for page_id, payload in payloads:
        refers = last.get(payload, page_id)
        kind = "response" if refers == page_id else "revisit"
        rows.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), kind, None if kind == "response" else refers))
    return sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    pages = read_table(spark, table_dir(folder), "pages").collect()
    got = [tuple(r)[:5] for r in queries.archived_pages(spark, table_dir(folder)).collect()]
    assert sorted(got, key=str) == expected(pages)


def test_payloads_and_odd_pages(spark):
    """Null columns, repeated rows, line breaks in addresses and payloads that look like records."""
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/ b\r\nX: y", long, "d"), (2, None, long, "d"), (2, None, long, "d"), (None, "u", long, "d"), (4, "u", None, "d"), (5, "", "", "d"), (5, "", "", "d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = scratch_dir(spark, "archives")
    archives = warc.write_archives(pages, folder)
    for archive in archives.collect():
        with open(local_path(archive["archive"]), "rb") as file:
            assert file.read(4) == warc.DICTIONARY_FRAME
    records = warc.read_archives(archives).collect()
    assert sorted((tuple(r[i] for i in (0, 4, 5, 2, 3)) for r in records), key=str) == expected(pages.collect())
    for r in records:
        if r["record_type"] == "response":
            assert bytes(r["payload"]) == {1: long, 2: long}.get(r["page_id"], "").encode()
    assert {r["url"] for r in records if r["page_id"] == 1} == {"http://a/%20b%0D%0AX:%20y"}
    empty = warc.write_archives(pages.limit(0), scratch_dir(spark, "archives"))
    assert warc.read_archives(empty).collect() == []


def test_archive_layout():
    """A plain Zstandard reader finds the dictionary frame first, then one frame per record."""
    records = [warc.record_bytes(i, f"http://site/{i}", (f"<p>page {i} of the site</p>" * 30).encode(), None, "2000-01-01T00:00:00Z") for i in range(300)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(records)) == 300
    data = out.getvalue()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    size = int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    at, found = 8 + size, []
    while at < len(data):
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        found.append(reader.decompress(data[at:]))
        at = len(data) - len(reader.unused_data)
    assert found == records
    assert len(data) - size < sum(len(zstandard.compress(r)) for r in records) / 2
