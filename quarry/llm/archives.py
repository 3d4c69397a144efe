"""Convert ARC web archives, the predecessor of WARC, into WARC archives and read those back.

An ARC file is a version record followed by one record per capture: a header
line, whose fields depend on the version, and as many bytes as it declares. The
converter derives what WARC wants and ARC lacks: record ids, ISO timestamps,
record types and payload digests. Payloads seen before become revisit records.

Archives are read whole by one task each, as their format asks for, and parsed as
a stream; keep single archives well under the memory of a task (WARC writers
usually close a file at 1 GB, and the files written here are one partition each).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.session import new_work_dir

#: Fields of an ARC header line after the URL, by version.
ARC_FIELDS = {
    1: ("ip", "date", "mime", "length"),
    2: ("ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD_END = "\r\n\r\n"
BATCH_BYTES = 8 << 20

_ARC_SCHEMA = ("record_id string, type string, url string, ip string, date string, mime string, http string, "
               "payload binary, payload_bytes bigint, digest string, truncated boolean")
_WARC_SCHEMA = ("record_id string, type string, url string, date string, http string, payload_bytes bigint, "
                "payload_sha1 string, intact boolean, refers_to string")


def _opened(content: bytes) -> io.BufferedReader:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw, 1 << 16)


def sha1_text(payload: bytes) -> str:
    """The digest as WARC writes it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP head, if there is one, and the payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, end, payload = block.partition(b"\r\n\r\n")
    return (head, payload) if end else (block, b"")


def iso_date(digits: str) -> str:
    """``yyyyMMddHHmmss``, or a shorter date, as a WARC timestamp."""
    d = re.sub(r"\D", "", digits)[:14]
    d += "00000101000000"[len(d):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, plain or gzipped.

    Lines that are no header of the file's version are passed over until one is.
    A record cut off by the end of the file is returned with what there is.
    """
    stream, version, place = _opened(content), 1, 0
    while line := stream.readline():
        fields = line.decode("utf-8", "replace").strip().rsplit(" ", len(ARC_FIELDS[version]))
        if line.startswith(b"filedesc:"):
            fields = line.decode("utf-8", "replace").split()
            fields = [fields[0], *fields[1:4], fields[-1]] if len(fields) >= 5 else []
            names = ARC_FIELDS[1]
        else:
            names = ARC_FIELDS[version]
        if len(fields) != len(names) + 1 or not fields[-1].isdigit():
            continue
        head = dict(zip(("url", *names), fields, strict=True))
        block = stream.read(int(head["length"]))
        if line.startswith(b"filedesc:"):
            version = 2 if block.startswith(b"2") else 1
        http, payload = _split_http(block)
        digest = sha1_text(payload)
        kind = "warcinfo" if line.startswith(b"filedesc:") else "response" if http is not None else "resource"
        name = hashlib.md5(f"{place}|{head['url']}|{head['date']}|{digest}".encode()).digest()
        yield {"name": name, "type": kind, "url": head["url"], "ip": head["ip"], "date": iso_date(head["date"]),
               "mime": head["mime"], "http": None if http is None else http.decode("utf-8", "replace"),
               "payload": payload, "payload_bytes": len(payload), "digest": digest,
               "truncated": len(block) < int(head["length"])}
        place += 1


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row.get("payload") or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(df_schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in df_schema.split(", "))])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all ARC files under ``path``. Without ``payloads`` only their sizes and digests are returned."""
    schema = _arrow(_ARC_SCHEMA)

    def records(batches):
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                salt = file.as_py().rpartition("/")[2].encode()
                for r in parse_arc(content.as_py()):
                    name = uuid.UUID(bytes=hashlib.md5(salt + r.pop("name")).digest(), version=4)
                    yield r | {"record_id": f"<urn:uuid:{name}>", "payload": r["payload"] if payloads else None}

    return _files(spark, path).mapInArrow(lambda batches: _batched(records(batches), schema), _ARC_SCHEMA)


def revisits(records: DataFrame, prefer: Column, min_bytes: int) -> DataFrame:
    """``record_id`` and what it ``refers_to``, for all but one of the records with equal payloads.

    The record with the largest ``prefer`` stays a response (the largest record
    id among equals). Payloads under ``min_bytes`` are never compared.
    """
    light = stored(records.filter(F.col("payload_bytes") >= min_bytes).filter("type = 'response'")
                   .select("record_id", "digest", "payload_bytes", "url", "date", prefer.alias("prefer")), "payload-digests")
    kept = F.max_by(F.struct("record_id", "url", "date"), F.struct("prefer", "record_id"))
    first = (light.groupBy("digest", "payload_bytes").agg(kept.alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return (light.join(first, ["digest", "payload_bytes"]).filter("record_id != kept.record_id")
            .select(F.col("record_id").alias("revisit_id"), F.col("kept.record_id").alias("refers_to"),
                    F.col("kept.url").alias("refers_url"), F.col("kept.date").alias("refers_date")))


def warc_text(record_end: str = RECORD_END) -> Column:
    """One WARC record up to its end mark, from the columns of ``read_arc`` joined with ``revisits``."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    again = F.col("refers_to").isNotNull()
    http = F.coalesce(F.concat(F.col("http"), F.lit("\r\n\r\n")), F.lit("")).cast("binary")
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        line("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        line("WARC-Payload-Digest", F.col("digest")),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Refers-To-Target-URI", F.col("refers_url")),
        line("WARC-Refers-To-Date", F.col("refers_date")),
        line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        line("Content-Type", F.when(F.col("http").isNotNull(), "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    return F.concat(head.cast("binary"), block).cast("string")


def convert_arc(spark: SparkSession, arc_path: str, prefer: Column, min_bytes: int = 1000,
                warc_path: str | None = None) -> str:
    """Write all ARC records under ``arc_path`` as gzipped WARC files and return their folder.

    ``prefer`` is an expression over the columns of ``read_arc``, see ``revisits``.
    """
    warc_path = warc_path or new_work_dir(spark, "warc")
    seen = revisits(read_arc(spark, arc_path, payloads=False), prefer, min_bytes)
    records = read_arc(spark, arc_path).join(seen, F.col("record_id") == F.col("revisit_id"), "left")
    (records.select(warc_text().alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path))
    return warc_path


def parse_warc(content: bytes) -> Iterator[dict]:
    """Records of one WARC file, plain or gzipped; ``intact`` says whether a payload has the digest written for it."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        http, payload = _split_http(stream.read(int(fields.get("content-length", 0))))
        again = fields.get("warc-type") == "revisit"
        yield {"record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"),
               "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "http": None if http is None else http.decode("utf-8", "replace"),
               "payload_bytes": None if again else len(payload),
               "payload_sha1": None if again else hashlib.sha1(payload).hexdigest(),
               "intact": None if again else fields.get("warc-payload-digest") == sha1_text(payload),
               "refers_to": fields.get("warc-refers-to")}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Headers, sizes and digests of all WARC records under ``path``."""
    schema = _arrow(_WARC_SCHEMA)
    records = lambda batches: (r for batch in batches for c in batch.column(1) for r in parse_warc(c.as_py()))
    return _files(spark, path).mapInArrow(lambda batches: _batched(records(batches), schema), _WARC_SCHEMA)


def capture_report(warc: DataFrame, page_id: Column) -> DataFrame:
    """One row per response or revisit: its page, full payload size and digest, type and the page it refers to.

    A revisit holds no payload: its size and digest are those of the response it
    names. ``page_id`` is an expression over the columns of ``read_warc``.
    """
    captures = stored(warc.filter(F.col("type").isin("response", "revisit")).withColumn("page_id", page_id), "captures")
    held = captures.filter("type = 'response'").select(
        F.col("record_id").alias("of"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes"),
        F.col("payload_sha1").alias("first_sha1"))
    return captures.join(held, F.col("refers_to") == F.col("of"), "left").select(
        "page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
        F.coalesce("payload_sha1", "first_sha1").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("first_page").alias("refers_to"))
