"""ARC files made up for the test, converted to WARC and read back."""

import gzip
import hashlib
from pathlib import Path

import pytest

from logflow.llm import warc


def arc(version, captures):
    fields = " ".join(warc.ARC_FIELDS[version])
    block = f"{version} 0 test\n{fields}\n".encode()
    parts = [f"filedesc://t.arc 0.0.0.0 20200101000000 text/plain {len(block)}\n".encode(), block]
    for number, payload in captures:
        content = (f"HTTP/1.0 200 OK\r\nX-Capture-Number: {number}\r\n\r\n" if number else "").encode() + payload
        more = " 200 - - 0 t.arc" if version == 2 else ""
        parts.append(f"\nhttp://a.example/{number} 192.0.2.1 20200203040506 text/html{more} {len(content)}\n".encode() + content)
    return b"".join(parts)


def test_captures_survive_conversion(spark, scratch):
    long, other = b"\xff\x00long\r\n\r\n" * 200, b"WARC/1.0\r\n" * 150
    first = [(1, long), (2, b""), (3, b"short"), (4, b"short"), (0, b"no header")]
    second = [(5, long), (6, other), (7, long)]
    files = spark.createDataFrame([("a", bytearray(arc(1, first)), 1), ("b", bytearray(arc(2, second)), 1), ("c", None, 1)],
                                  "path string, content binary, record_id int")
    folder = f"{scratch}/warc"
    warc.convert_archives(files, folder)
    rows = {r.capture: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == 8
    for number, payload in first + second:
        row = rows[number or None]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = payload == long and number != 7
        assert row.record_type == ("revisit" if revisit else "response" if number else "resource")
        assert row.refers_to == (7 if revisit else None)
    records = [r for f in Path(folder).glob("part-*") for r in warc.parse_warc(gzip.decompress(f.read_bytes()))]
    assert {h["warc-date"] for h, _ in records} == {"2020-02-03T04:05:06Z"}
    assert all(len(content) == int(h["content-length"]) for h, content in records)


def test_broken_archives_are_refused():
    with pytest.raises(ValueError, match="shorter"):
        list(warc.parse_arc(arc(1, [(1, b"x" * 50)])[:-9]))
    with pytest.raises(ValueError, match="version block"):
        list(warc.parse_arc(b"http://a 1 2 3 4\n"))
