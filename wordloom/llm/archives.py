"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file is a sequence of records: a header line, whose fields depend on the version
that the last file description declared, and as many bytes as its last field says.  Each
becomes a WARC record with an identifier, date, type and digests made from it.  Of
records with equal payloads one keeps the payload and the others refer to it.

Archives are written by Spark's text writer, records ending in CR LF CR LF, so a lost
task leaves nothing behind, and files stay small enough to be read whole.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by ARC version, the URL (which may hold spaces) first.
FIELDS = {1: 5, 2: 10}
#: Shorter payloads are always stored again.
LEAST_SHARED = 100
RECORDS_PER_FILE = 2000
NAMESPACE = uuid.UUID("5b1a1f04-8f0e-4d6e-9a55-6c5d8a0f6f10")


def _content(raw: bytes) -> bytes:
    return gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw


def arc_records(data: bytes) -> Iterator[tuple[str, str, str, str, bytes]]:
    """(URL, IP address, date, media type, block) of every record; the file description is one."""
    at, version = 0, 1
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].strip()
        if not line:
            at += 1
            continue
        if line.startswith(b"filedesc:"):
            version = 2 if data[end + 1 : end + 2] == b"2" else 1
            wide = len(line.split()) >= FIELDS[2]
            fields = line.rsplit(b" ", FIELDS[2 if wide else 1] - 1)
        else:
            fields = line.rsplit(b" ", FIELDS[version] - 1)
        try:
            size = int(fields[-1])
        except ValueError:
            size = -1
        if size < 0 or len(fields) < FIELDS[1] or end + 1 + size > len(data):
            raise ValueError(f"no ARC record at byte {at}: {line[:80]!r}")
        url, address, date, media = (x.decode("utf-8", "replace") for x in fields[:4])
        yield url, address, date, media, data[end + 1 : end + 1 + size]
        at = end + 1 + size


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header, with its empty line, and the payload of an HTTP response; no header, all payload."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (b"", block)


def http_field(header: bytes, name: str) -> str | None:
    for line in header.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _date(date: str) -> str:
    """An ARC date of up to 14 digits as a WARC date."""
    d = (date + "00010101000000"[len(date) :])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _warc(kind: str, id_: str, url: str, date: str, address: str, media: str, digest: str, size: int, block: bytes,
          original: tuple[str, str, str] | None) -> bytes:
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{id_}>"), ("WARC-Date", date)]
    if kind != "warcinfo":
        fields += [("WARC-Target-URI", url), ("WARC-IP-Address", address), ("WARC-Payload-Digest", f"sha256:{digest}"),
                   ("Payload-Length", str(size))]
    if original:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:uuid:{original[0]}>"),
            ("WARC-Refers-To-Target-URI", original[1]),
            ("WARC-Refers-To-Date", original[2]),
        ]
    fields += [("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"), ("Content-Type", media),
               ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block


def convert_arc(spark: SparkSession, source: str, target: str, key_field: str = "X-Record-Key") -> None:
    """Writes the ARC archives below ``source`` (plain or gzip) as WARC archives into ``target``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the record with the smallest
    number in the HTTP field ``key_field`` is the original (records without one come
    last, by identifier); the others become revisit records.  ``target`` must not exist.
    An archive that ends within a record, or has a malformed header, raises an error.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "content")

    def parsed(full: bool):
        def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for path, raw in zip(batch["path"], batch["content"]):
                    rows = []
                    name = path.rsplit("/", 1)[-1]
                    for i, (url, address, date, media, block) in enumerate(arc_records(_content(raw))):
                        header, payload = split_http(block)
                        digest = hashlib.sha256(payload).hexdigest()
                        key = http_field(header, key_field)
                        key = int(key) if key and key.lstrip("-").isdigit() else None
                        id_ = str(uuid.uuid5(NAMESPACE, f"{name} {i} {url} {date} {digest}"))
                        row = (id_, key, url, _date(date), digest, len(payload))
                        rows.append((*row, address, media, zlib.compress(block, 1)) if full else row)
                    frame = pd.DataFrame(rows, columns=names if full else names[:6])
                    yield frame.astype({"key": "Int64"})

        names = ["id", "key", "url", "date", "digest", "size", "address", "media", "block"]
        schema = "id string, key long, url string, date string, digest string, size long"
        return files.mapInPandas(parse, schema + (", address string, media string, block binary" if full else ""))

    order = F.struct(F.col("key").isNull().alias("last"), "key", "id", "url", "date")
    shared = parsed(False).filter((F.col("size") >= LEAST_SHARED) & ~F.col("url").startswith("filedesc:"))
    firsts = shared.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                out = []
                for r in batch.iloc[a : a + 256].itertuples():
                    block = zlib.decompress(r.block)
                    http = block.startswith(b"HTTP/")
                    original = None
                    kind = "warcinfo" if r.url.startswith("filedesc:") else "response" if http else "resource"
                    media = "application/http; msgtype=response" if http else "text/plain" if kind == "warcinfo" else r.media
                    if kind != "warcinfo" and isinstance(r.first_id, str) and r.first_id != r.id:
                        kind, original, block = "revisit", (r.first_id, r.first_url, r.first_date), split_http(block)[0]
                    out.append(_warc(kind, r.id, r.url, r.date, r.address, media, r.digest, r.size, block, original))
                yield pd.DataFrame({"record": out})

    records = parsed(True).join(firsts, "digest", "left").select(
        "*", F.col("first.id").alias("first_id"), F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date")
    ).drop("first", "key")
    write_records(records.mapInPandas(built, "record binary"), target, "\r\n\r\n")


def write_records(records: DataFrame, target: str, ending: str) -> None:
    """Writes the one binary column as gzip files of records, each followed by ``ending``."""
    text = records.toDF("value").select(F.col("value").cast("string"))
    writer = text.write.option("lineSep", ending).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(target)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields, in lower case, and the block of every record."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size


def read_warc(spark: SparkSession, source: str, key_field: str = "X-Record-Key", payload: bool = False) -> DataFrame:
    """The records below ``source`` but for file descriptions.

    Columns: ``record_id``, ``record_type``, ``url``, ``key`` (the number in the HTTP field
    ``key_field``), ``payload_bytes``, ``payload_digest``, ``refers_to`` (a record id) and, if
    asked for, ``payload``.  Stored payloads are measured; a payload that doesn't fit its
    digest raises an error.  A revisit has the measures of the payload that it refers to.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for raw in batch["content"]:
                rows = []
                for fields, block in warc_records(_content(raw)):
                    kind = fields["warc-type"]
                    if kind == "warcinfo":
                        continue
                    header, body = split_http(block)
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    size = int(fields["payload-length"])
                    if kind != "revisit" and (hashlib.sha256(body).hexdigest() != digest or len(body) != size):
                        raise ValueError(f"payload of {fields['warc-record-id']} doesn't fit its digest")
                    key = http_field(header, key_field)
                    row = (fields["warc-record-id"], kind, fields["warc-target-uri"],
                           int(key) if key and key.lstrip("-").isdigit() else None, size, digest, fields.get("warc-refers-to"))
                    rows.append((*row, body) if payload else row)
                yield pd.DataFrame(rows, columns=names).astype({"key": "Int64"})

    names = ["record_id", "record_type", "url", "key", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * payload
    schema = "record_id string, record_type string, url string, key long, payload_bytes long, payload_digest string, refers_to string"
    files = spark.read.format("binaryFile").load(source).select("content")
    return files.mapInPandas(parse, schema + ", payload binary" * payload)
