"""From ARC to WARC and back to payloads; archives and pages are invented for the tests."""

import gzip
import hashlib

import pytest

from tallyscope.llm.archives import arc_records, read_arc, read_warc, with_revisits, write_warc

PAGES = [b"<p>caf\xc3\xa9</p>", b"x" * 200, b"", b"x" * 200, b"WARC/1.1\r\n\r\n\r\n\r\n", b"\xff\xfe\x00 not UTF-8 \r\n\r\n", b"y" * 99, b"y" * 99, b"x" * 200]


def invented_archive(version, pages):
    extra = " 200 - - 0 a.arc" if version == 2 else ""
    about = f"{version} 0 Somebody\n".encode() + (b"URL IP-address Archive-date Content-type Archive-length\n" if version == 1 else b"")
    out = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain{extra} {len(about)}\n".encode() + about + b"\n"
    for k, page in enumerate(pages):
        body = f"HTTP/1.0 200 OK\r\nX-Number: {k + 10 * version}\r\n\r\n".encode() + page
        out += f"http://example.org/a b/{k} 192.0.2.7 2001020304 text/html{extra} {len(body)}\n".encode() + body + b"\n"
    return out + f"dns:example.org 192.0.2.7 20010203040506 text/dns{extra} 4\n".encode() + b"a\nb\n\n"


def test_round_trip(spark, tmp_path):
    archives = [("one", invented_archive(1, PAGES)), ("two", gzip.compress(invented_archive(2, PAGES))), ("none", b""), ("null", None)]
    records = read_arc(spark.createDataFrame(archives, "path string, content binary"))
    number = "cast(regexp_extract(decode(http_header, 'UTF-8'), 'X-Number: ([0-9]+)', 1) AS int)"
    write_warc(with_revisits(records, number), str(tmp_path / "warc"), most_records=7)
    found = read_warc(spark, str(tmp_path / "warc")).collect()
    assert len(found) == 2 * len(PAGES) + 2 and len({r.record_id for r in found}) == len(found)
    by_number = {int(r.http_header.split(": ")[1]): r for r in found if r.http_header}
    for number, row in by_number.items():
        page = PAGES[number % 10]
        assert (row.payload_bytes, row.payload_digest) == (len(page), hashlib.sha256(page).hexdigest())
        assert row.date == "2001-02-03T04:00:00Z" and row.url == f"http://example.org/a b/{number % 10}"
        repeats = len(page) >= 100 and number != 11
        assert row.record_type == ("revisit" if repeats else "response")
        assert row.payload == (None if repeats else page)
        assert row.refers_to == (by_number[11].record_id if repeats else None)
    assert [r.payload for r in found if r.record_type == "resource"] == [b"a\nb\n"] * 2


def test_broken_archives_are_reported():
    whole = invented_archive(1, PAGES)
    with pytest.raises(ValueError, match="declares"):
        list(arc_records(whole[:-3]))
    with pytest.raises(ValueError, match="no record line"):
        list(arc_records(b"http://example.org/ text/html 12\n"))
