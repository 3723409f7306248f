"""WARC archives written and read as tables of payload chunks."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches, stored
from roadstat.llm.words import text_slices
from roadstat.session import table_path
from roadstat.sources.tables import table_location

CHUNK = 1 << 20  # payload bytes in one row of the chunk table
LEAST_REVISIT = 1000  # shorter payloads are stored again instead of pointing to an equal one
BATCH = 4 << 20  # chunk bytes in one record batch

_CHUNK_SCHEMA = ("archive string, record_id long, record_type string, refers_to long, uri string, "
                 "declared_digest string, chunk long, data binary, bytes_so_far long, digest_so_far string, last boolean")


def _file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path on shared storage, and the path within it."""
    return FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def _record_name(record_id: int) -> str:
    return f"<urn:record:{record_id}>"


def _headers(first_line: str, fields: dict[str, object]) -> bytes:
    return "".join([first_line, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def with_originals(records: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Add the payload's ``digest`` and, for all but one of equal payloads, ``refers_to``.

    Of the records with the same payload of at least ``least`` bytes, the one
    with the largest ``record_id`` holds the payload.
    """
    records = records.withColumn("digest", F.sha1("payload"))
    originals = records.where(F.octet_length("payload") >= least).groupBy("digest") \
        .agg(F.max("record_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return records.join(originals, "digest", "left") \
        .withColumn("refers_to", F.expr("case when octet_length(payload) >= %d and record_id < original "
                                        "then original end" % least)).drop("original")


def write_archives(records: DataFrame, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Write ``record_id, uri, payload, digest, refers_to`` as gzipped WARC files.

    Each task writes one new file, one gzip member per record, and passes the
    payload to the compressor in chunks.  Returns ``archive, records``, the
    files of the tasks that succeeded; files of lost tasks are not listed, so
    they are never read.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in text_slices(batches, "payload"):
                payloads = batch.column("payload")
                for row, (record_id, uri, digest, refers_to) in enumerate(zip(*(
                        batch.column(c).to_pylist() for c in ("record_id", "uri", "digest", "refers_to")))):
                    payload = memoryview(payloads[row].as_buffer() or b"") if refers_to is None else memoryview(b"")
                    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8"})
                    head = _headers("WARC/1.1", {
                        "WARC-Type": "response" if refers_to is None else "revisit",
                        "WARC-Record-ID": _record_name(record_id), "WARC-Date": date,
                        "WARC-Target-URI": quote(uri or "", safe=":/?#[]@!$&'()*+,;=%") or None,
                        "WARC-Payload-Digest": f"sha1:{digest}",
                        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Refers-To": None if refers_to is None else _record_name(refers_to),
                        "Content-Type": "application/http; msgtype=response",
                        "Content-Length": len(http) + len(payload)})
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(head + http))
                    for at in range(0, len(payload), chunk):
                        out.write(member.compress(payload[at:at + chunk]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})
        else:
            system.delete_file(f"{root}/{name}")

    return stored(in_small_batches(records).select("record_id", "uri", "payload", "digest", "refers_to")
                  .mapInArrow(write, "archive string, records long"), "archives")


def _read_headers(file) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, and how many bytes they take."""
    fields, size = {}, 0
    while line := file.readline():
        size += len(line)
        if not line.strip():
            break
        name, found, value = line.decode().partition(":")
        if found:
            fields[name.strip().lower()] = value.strip()
    return fields, size


def _record_number(name: str | None) -> int | None:
    return int(re.search(r"(-?\d+)>$", name)[1]) if name else None


def archive_chunks(path: str, chunk: int = CHUNK) -> Iterator[dict]:
    """The payload chunks of an archive, in order; never more than one chunk is held.

    Every chunk carries the size and the SHA-1 digest of the payload up to its
    end.  An empty payload has one empty chunk.
    """
    system, inner = _file_system(path)
    with system.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
        while True:
            fields, size = _read_headers(file)
            if not size:
                return
            _, http = _read_headers(file)
            left, total, number, digest = int(fields["content-length"]) - http, 0, 0, hashlib.sha1()
            while left or not number:
                data = file.read(min(chunk, left))
                if left and not data:
                    raise ValueError(f"{path} ends within {fields['warc-record-id']}")
                digest.update(data)
                left, total = left - len(data), total + len(data)
                yield {"archive": path, "record_id": _record_number(fields["warc-record-id"]),
                       "record_type": fields["warc-type"], "refers_to": _record_number(fields.get("warc-refers-to")),
                       "uri": fields.get("warc-target-uri"),
                       "declared_digest": fields["warc-payload-digest"].removeprefix("sha1:"), "chunk": number,
                       "data": data, "bytes_so_far": total, "digest_so_far": digest.hexdigest(), "last": not left}
                number += 1
            file.read(4)


def read_archives(archives: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The chunk table of the archives listed in the column ``archive``."""
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[t])
                        for n, t in (c.split() for c in _CHUNK_SCHEMA.split(", "))])

    def read(batches):
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows, size = [], 0
                for row in archive_chunks(path, chunk):
                    rows.append(row)
                    size += len(row["data"]) + 500
                    if size >= BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").repartition(archives.count() or 1, "archive").mapInArrow(read, _CHUNK_SCHEMA)


def archive_records(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table, with the size and digest of its full payload.

    A revisit record takes its size from the record that it refers to; it is
    not intact if that record has no payload with the declared digest.  Several
    records may have the same id.
    """
    records = stored(chunks.where("last").select("record_id", "record_type", "refers_to", "declared_digest",
                                                 "bytes_so_far", "digest_so_far"), "archive-records")
    responses = records.where("record_type = 'response'").select(
        "record_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to", (F.col("digest_so_far") == F.col("declared_digest")).alias("intact"))
    payloads = responses.select(F.col("record_id").alias("refers_to"), F.col("payload_digest").alias("declared_digest"),
                                "payload_digest", "payload_bytes").distinct()
    revisits = records.where("record_type = 'revisit'").join(payloads, ["refers_to", "declared_digest"], "left")
    return responses.unionByName(revisits.select(
        "record_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.col("payload_digest").isNotNull().alias("intact")))


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page to new archives in ``folder`` and read them back.

    The payload is the page's html in UTF-8; a null counts as empty.  Pages
    without an id get no record.  A repeated id has a record for each of its
    rows, and equal payloads under one id are all stored.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    and ``intact``, whether the digest read back is the one declared.
    """
    records = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("record_id"), F.col("url").cast("string").alias("uri"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    archives = write_archives(with_originals(records), folder)
    return archive_records(read_archives(archives)).withColumnRenamed("record_id", "page_id")


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table in the shared work folder and read it back."""
    return archive_round_trip(spark.read.parquet(table_location(folder, "pages")), table_path(spark, "warc"))
