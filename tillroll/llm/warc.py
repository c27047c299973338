"""Web archives (WARC 1.1) compressed with a Zstandard dictionary of their own.

Each archive begins with a skippable frame that holds the dictionary; every record
follows as a frame of its own, so records can be read one by one and still share what
pages have in common.  A page whose content another page already holds becomes a
revisit record without payload.

Archives are written by tasks to a folder on shared storage under names that no other
attempt uses.  Only archives listed in the returned table count, so what a lost
executor leaves behind is ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.joins import counted_side, join_on
from tillroll.session import materialize
from tillroll.sources.raw_files import full_path, open_to_read, open_to_write, storage_of

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
#: Bytes of the first records of an archive from which its dictionary is built, and the size of it.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10
#: Payloads below this many bytes are always stored.
LEAST_REVISIT = 1000

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps only the HTTP header of its page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else page_urn(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the end of the records themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(out: io.RawIOBase, records: Iterator[bytes]) -> int:
    """Write a dictionary built from the first records, then all records; returns their number."""
    held, size, count, compressor = [], 0, 0, None

    def flush() -> zstandard.ZstdCompressor:
        dictionary = build_dictionary(held)
        frame = zstandard.compress(dictionary.as_bytes())
        out.write(DICTIONARY_FRAME + len(frame).to_bytes(4, "little") + frame)
        packed = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for record in held:
            out.write(packed.compress(record))
        return packed

    for record in records:
        count += 1
        if compressor:
            out.write(compressor.compress(record))
            continue
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            compressor, held = flush(), []
    if held:
        flush()
    return count


def read_archive(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    if stream.read(4) != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    frame = zstandard.decompress(stream.read(int.from_bytes(stream.read(4), "little")))
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(frame))
    records = io.BufferedReader(decompressor.stream_reader(stream, read_across_frames=True), 1 << 16)
    while version := records.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        header = {}
        while (line := records.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            header[name] = value
        yield header, records.read(int(header["Content-Length"]))
        records.read(4)


def find_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Pages whose payload another page with a larger id holds: ``page_id``, ``digest``, ``refers_to``."""
    narrow = materialize(pages.select("page_id", "digest", F.octet_length("payload").alias("n")).where(F.col("n") >= least).drop("n"))
    stored = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = narrow.join(stored.drop("n"), "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    return revisits.where("refers_to IS NOT NULL").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition under a shared folder: ``archive`` and ``n_records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload.  Of
    pages with equal payloads of 1,000 bytes or more, the one with the largest id is
    stored and the others revisit it.  Pages have no capture time, so ``date`` is the
    one written.  Every row gives one record.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    planned = join_on(pages, counted_side(find_revisits(pages)), ["page_id", "digest"], "left")
    folder = full_path(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record_bytes(*row.values(), date) for batch in batches for row in _rows(batch))
        first = next(rows, None)
        if first is None:
            return
        system, root = storage_of(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
        with open_to_write(system, f"{root}/{name}") as out:
            count = write_archive(out, (r for some in ((first,), rows) for r in some))
        yield pa.record_batch({"archive": pa.array([f"{folder}/{name}"]), "n_records": pa.array([count])})

    written = planned.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "archive string, n_records long")
    return materialize(written)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(0, batch.num_rows, 100):
        yield from batch.slice(at, 100).to_pylist()


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all listed archives, with the payload of responses if asked.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) describe the full
    payload: measured for responses, from the headers for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                with open_to_read(*storage_of(archive)) as stream:
                    held, size = [], 0
                    for header, block in read_archive(stream):
                        held.append(describe(header, block))
                        size += len(block) if payloads else 100
                        if size >= 8 << 20:
                            yield as_batch(held)
                            held, size = [], 0
                    yield as_batch(held)

    def describe(header: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        response = header["WARC-Type"] == "response"
        length = len(payload) if response else int(http.rpartition(b"Content-Length: ")[2])
        digest = hashlib.sha1(payload).hexdigest() if response else base64.b32decode(header["WARC-Payload-Digest"][5:]).hex()
        found = page_of(header["WARC-Record-ID"]), header.get("WARC-Target-URI"), header["WARC-Type"], page_of(header.get("WARC-Refers-To"))
        return *found, length, digest, payload if response and payloads else None

    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [column.split()[0] for column in RECORDS.split(", ")]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    count = max(1, archives.count())
    return archives.select("archive").repartition(count).mapInArrow(read, RECORDS)
