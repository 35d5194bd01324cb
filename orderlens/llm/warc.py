"""Web pages as WARC archives, written and read in chunks.

A payload passes through as rows of a record id, a chunk number and up to
``CHUNK_BYTES`` bytes. Writers and readers hold one chunk at a time and carry a
running SHA-256, so a very large page is never held whole by them. Of pages
with the same payload only one is stored; the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import datetime
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialized
from ..sources.tables import read_table
from .files import batched, located, new_folder, replacing
from .groups import join_group_facts

CHUNK_BYTES = 1 << 20
#: Smaller payloads are always stored, as a revisit record would be no shorter.
SMALLEST_REVISIT = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_revisits(pages: DataFrame) -> DataFrame:
    """Payloads that a page with a smaller id has too, with that id: ``page_id``,
    ``digest``, ``bytes`` and ``refers_to``."""
    payload = F.coalesce("html", F.lit(""))
    digests = materialized(pages.select("page_id", F.unhex(F.sha2(payload, 256)).alias("digest"),
                                        F.octet_length(payload).cast("long").alias("bytes")).where(f"bytes >= {SMALLEST_REVISIT}"))
    groups = digests.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    groups = materialized(groups.where("copies > 1"))
    return (join_group_facts(digests, groups, ["digest", "bytes"], "copies")
            .where("page_id <> refers_to").select("page_id", "digest", "bytes", "refers_to").distinct())


def payload_chunks(pages: DataFrame) -> DataFrame:
    """The pages as rows of ``page_id``, ``url``, ``refers_to``, the payload's
    ``bytes`` and ``digest``, ``chunk`` (from 0) and ``data``; a revisit has one
    chunk without data. The chunks of a page follow each other."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest"),
                        F.octet_length(payload).cast("long").alias("bytes"))
    # An id alone may stand for several pages, whose payloads differ.
    rows = rows.join(materialized(find_revisits(pages)), ["page_id", "digest", "bytes"], "left")
    rows = rows.select("page_id", "url", "refers_to", "bytes", F.lower(F.hex("digest")).alias("digest"),
                       F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"))
    last = F.greatest(F.ceil(F.octet_length("payload") / CHUNK_BYTES) - 1, F.lit(0))
    return (rows.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("data", F.expr(f"substring(payload, int(chunk * {CHUNK_BYTES} + 1), {CHUNK_BYTES})")).drop("payload"))


def write_archives(pages: DataFrame, folder: str) -> list[str]:
    """Write one archive per partition and return the files.

    A null payload counts as empty, and a null or unusual address is written in
    printable form. Rows that repeat a ``page_id`` become records with the same
    id; a null id leaves the record's id empty. An empty table gives no file.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist())
        first = next(rows, None)
        if first is None:
            return
        path, running = f"{folder}/{TaskContext.get().partitionId():06d}.warc", hashlib.sha256()
        with replacing(path) as file:
            row = first
            while row:
                if row["chunk"] == 0:
                    file.write(record_head(row, date))
                    running, left = hashlib.sha256(), row["bytes"] if row["refers_to"] is None else 0
                file.write(row["data"])
                running.update(row["data"])
                left -= len(row["data"])
                if not left:
                    if row["refers_to"] is None and running.hexdigest() != row["digest"]:
                        raise ValueError(f"page {row['page_id']}: its chunks are incomplete or out of order")
                    file.write(b"\r\n\r\n")
                row = next(rows, None)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return sorted(row.path for row in payload_chunks(pages).mapInArrow(write, "path string").collect())


def record_head(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers ahead of a payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    name = "" if row["page_id"] is None else row["page_id"]
    url = re.sub(r"[\x00-\x20\x7f]", lambda sign: f"%{ord(sign[0]):02X}", row["url"] or "")
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date, "WARC-Target-URI": url,
              "WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(http) + row["bytes"]}
    if row["refers_to"] is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                   "WARC-Profile": REVISIT_PROFILE, "Content-Length": len(http)}
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n").encode() + http


def read_head(file: io.BufferedReader) -> dict[str, str]:
    """The fields of a header, up to its empty line; none at the end of a file."""
    fields = {}
    while line := file.readline().rstrip(b"\r\n").decode():
        name, _, value = line.partition(": ")
        fields[name.lower()] = value
    return fields


def read_archives(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of the archives in chunks: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``chunk``, ``data``, ``payload_bytes`` (so
    far) and, on the last chunk of a record, the ``payload_digest``."""

    def number(field: str | None) -> int | None:
        digits = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path in (row["path"] for batch in batches for row in batch.to_pylist()):
            filesystem, name = located(path)
            with io.BufferedReader(filesystem.open_input_file(name), CHUNK_BYTES) as file:
                while head := read_head(file):
                    http, kind = read_head(file), head["warc-type"]
                    facts = number(head["warc-record-id"]), head["warc-target-uri"], kind, number(head.get("warc-refers-to"))
                    size, done, running, chunk = int(http["content-length"]), 0, hashlib.sha256(), 0
                    if kind == "revisit":
                        yield *facts, 0, b"", size, head["warc-payload-digest"].removeprefix("sha256:")
                    while kind == "response" and (done < size or not chunk):
                        data = file.read(min(CHUNK_BYTES, size - done))
                        if len(data) < min(CHUNK_BYTES, size - done):
                            raise ValueError(f"{path} ends within a record")
                        running.update(data)
                        done += len(data)
                        yield *facts, chunk, data, done, running.hexdigest() if done == size else None
                        chunk += 1
                    file.read(4)

    columns = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                         "chunk": pa.int64(), "data": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()})
    paths = spark.createDataFrame([(path,) for path in files], "path string").repartition(max(1, len(files)), "path")
    return paths.mapInArrow(lambda batches: batched(read(batches), columns, 16),
                            "page_id long, url string, record_type string, refers_to long, chunk long, data binary, "
                            "payload_bytes long, payload_digest string")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder of tables and describe every record, as read
    back from the archives."""
    files = write_archives(read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    return read_archives(spark, files).where("payload_digest is not null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
