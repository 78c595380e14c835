"""Conversion of legacy ARC crawl archives to WARC, and reading WARC back.

An ARC file opens with a version block that names the fields of its record
header lines: version 1 has five, version 2 has ten. Every header line ends
with the declared length of the content that follows it. The converter turns
each capture into a WARC record with a record id, date, type and digests of
its own. Captures whose payload another capture has as well become revisits.

WARC files are written and read with Spark's own data sources, so archives
can lie in any store that Spark reads. Each record is a value of the text
writer, whose separator is the blank lines that end a WARC record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.texts import map_columns
from logflow.session import checkpoint_root

# Fields of a record header line in each version of the format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 2000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def parse_arc(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of each capture of an ARC file, by declared length."""
    end = archive.index(b"\n")
    first = archive[:end].split(b" ")
    if not first[0].startswith(b"filedesc:"):
        raise ValueError("an ARC file starts with its version block")
    block = archive[end + 1:end + 1 + int(first[-1])]
    fields = ARC_FIELDS.get(int(block.split(b" ", 1)[0]))
    if fields is None:
        raise ValueError("unknown ARC version")
    at = end + 1 + len(block)
    while at < len(archive):
        if archive[at:at + 1] in (b"\n", b"\r"):  # between records
            at += 1
            continue
        end = archive.index(b"\n", at)
        values = archive[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if len(values) != len(fields):
            raise ValueError(f"an ARC header line has {len(values)} fields instead of {len(fields)}")
        header = dict(zip(fields, values))
        content = archive[end + 1:end + 1 + int(header["length"])]
        if len(content) != int(header["length"]):
            raise ValueError("an ARC record is shorter than declared")
        yield header, content
        at = end + 1 + len(content)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """(HTTP header with its closing blank line, payload); no header where there is none."""
    if content.startswith(b"HTTP/"):
        head, blank, payload = content.partition(b"\r\n\r\n")
        return head + blank, payload
    return b"", content


def header_values(head: bytes) -> dict[str, str]:
    """The fields of a header block, with names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _capture_number(head: bytes, field: str) -> int | None:
    value = header_values(head).get(field.lower(), "")
    return int(value) if value.lstrip("-").isdigit() else None


def _record(kind: str, capture: dict, content: bytes, more: list[tuple[str, str]]) -> bytes:
    """A WARC record without the blank lines that end it."""
    http = bool(capture["head"])
    fields = [("WARC-Type", kind), ("WARC-Record-ID", capture["record_id"]), ("WARC-Date", capture["date"]),
              ("WARC-Target-URI", capture["uri"]), ("WARC-IP-Address", capture["ip"]),
              ("WARC-Payload-Digest", _sha1_field(capture["digest"])),
              ("WARC-Block-Digest", _sha1_field(hashlib.sha1(content).digest())), *more,
              ("Content-Type", "application/http; msgtype=response" if http else "application/octet-stream"),
              ("Content-Length", str(len(content)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return b"WARC/1.0\r\n" + lines.encode("utf-8") + b"\r\n" + content


def _sha1_field(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _captures_of(name: str, archive: bytes | None, number_field: str) -> Iterator[tuple[dict, bytes]]:
    """(description, payload) of each capture of an ARC file."""
    for position, (header, content) in enumerate(parse_arc(archive) if archive else []):
        head, payload = split_http(content)
        date = header["date"].ljust(14, "0")
        yield {
            # The same capture gets the same id whenever it is converted.
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{position}')}>",
            "capture": _capture_number(head, number_field), "uri": header["url"], "ip": header["ip"],
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "digest": hashlib.sha1(payload).digest(), "length": len(payload), "head": head}, payload


def _describe_columns(names: list, archives: list, number_field: str) -> tuple:
    return ([[capture for capture, _ in _captures_of(name, archive, number_field)]
             for name, archive in zip(names, archives)],)


def _full_record_columns(names: list, archives: list, number_field: str) -> tuple:
    return ([[{"record_id": capture["record_id"],
               "record": _record("response" if capture["head"] else "resource", capture, capture["head"] + payload, [])}
              for capture, payload in _captures_of(name, archive, number_field)]
             for name, archive in zip(names, archives)],)


def _revisit_columns(captures: list, originals: list) -> tuple:
    return ([_record("revisit", capture, capture["head"], [
        ("WARC-Profile", IDENTICAL_PAYLOAD), ("WARC-Refers-To", original["record_id"]),
        ("WARC-Refers-To-Target-URI", original["uri"]), ("WARC-Refers-To-Date", original["date"])])
        for capture, original in zip(captures, originals)],)


def convert_archives(arcs: DataFrame, path: str, name_col: str = "path", content_col: str = "content",
                     number_field: str = "X-Capture-Number", min_revisit_bytes: int = 1000) -> None:
    """Write the captures of ARC files as gzip-compressed WARC files in the new folder ``path``.

    ``arcs`` has one row per ARC file: its name and its bytes, as Spark's
    binary file reader gives them; null or empty files have no captures. Of
    captures with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest number in the HTTP field ``number_field`` is written in
    full and the others as revisits of it. Shorter payloads, and captures
    without a number, are always written in full. A row repeated under one
    name repeats its full records.
    """
    checkpoint_root(arcs.sparkSession)
    arcs = arcs.select(F.col(name_col).alias("name"), F.col(content_col).alias("content"))
    # Equal payloads are found on descriptions alone, without the payloads.
    described = map_columns(
        arcs, partial(_describe_columns, number_field=number_field),
        "captures array<struct<capture: long, record_id: string, uri: string, ip: string, date: string, "
        "digest: binary, length: long, head: binary>>").select(F.explode("captures").alias("own"))
    described = (described.where((F.col("own.length") >= min_revisit_bytes) & F.col("own.capture").isNotNull())
                 .select("own.digest", "own.length", "own").checkpoint())
    originals = (described.groupBy("digest", "length")
                 .agg(F.max(F.struct("own.capture", "own.record_id", "own.uri", "own.date")).alias("original"),
                      F.min("own.record_id").alias("low"), F.max("own.record_id").alias("high"))
                 .where("low < high").select("digest", "length", "original"))
    revisits = (described.join(originals, ["digest", "length"]).where("own.record_id <> original.record_id")
                .select("own.record_id", "own", "original").dropDuplicates(["record_id"]))
    full = map_columns(arcs, partial(_full_record_columns, number_field=number_field),
                       "records array<struct<record_id: string, record: binary>>").select(F.inline("records"))
    (full.join(revisits.select("record_id"), "record_id", "left_anti").select("record")
     .union(map_columns(revisits.select("own", "original"), _revisit_columns, "record binary"))
     .select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_warc(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of each record of an uncompressed WARC file, by declared length."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        if not archive.startswith(b"WARC/", at):
            raise ValueError("a WARC record starts with its version")
        header = header_values(archive[at:end])
        start, length = end + 4, int(header["content-length"])
        if archive[start + length:start + length + 4] != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where declared")
        yield header, archive[start:start + length]
        at = start + length + 4


def _read_columns(archives: list, number_field: str) -> tuple:
    found = []
    for archive in archives:
        rows = []
        for header, content in parse_warc(zlib.decompress(archive, wbits=47)):
            head, payload = split_http(content)
            digest = base64.b32decode(header["warc-payload-digest"].removeprefix("sha1:"))
            revisit = header["warc-type"] == "revisit"
            if not revisit and hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"{header['warc-record-id']} does not match its digest")
            rows.append({"record_id": header["warc-record-id"], "capture": _capture_number(head, number_field),
                         "uri": header.get("warc-target-uri"), "record_type": header["warc-type"],
                         "payload_digest": digest.hex(), "payload_bytes": None if revisit else len(payload),
                         "original_id": header.get("warc-refers-to")})
        found.append(rows)
    return (found,)


def read_archives(spark: SparkSession, path: str, number_field: str = "X-Capture-Number") -> DataFrame:
    """One row per record of the gzip-compressed WARC files in a folder.

    (record_id, capture, uri, record_type, payload_digest, payload_bytes,
    refers_to). Digests are checked against the payloads. A revisit has the
    size of the payload it refers to, and that capture's number.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = map_columns(
        files, partial(_read_columns, number_field=number_field),
        "records array<struct<record_id: string, capture: long, uri: string, record_type: string, "
        "payload_digest: string, payload_bytes: long, original_id: string>>").select(F.inline("records"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    full = records.where("record_type <> 'revisit'")
    targets = full.select(F.col("record_id").alias("original_id"), F.col("capture").alias("refers_to"), "payload_bytes")
    columns = ["record_id", "capture", "uri", "record_type", "payload_digest", "payload_bytes", "refers_to"]
    return (full.withColumn("refers_to", F.lit(None).cast("long")).select(columns)
            .union(revisits.join(targets.dropDuplicates(["original_id"]), "original_id", "left").select(columns)))
