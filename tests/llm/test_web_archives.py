"""Web archives: an exact round trip, packages that other ZIP readers accept, and odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from pagefold.llm.web_archives import _packages, parse_record, read_archives, write_archives
from pagefold.llm.zip_packages import stored_members

DATE = "2024-12-01T00:00:00Z"
SCHEMA = "page_id bigint, url string, html string, digest string, payload string"


def _rows() -> list[tuple]:
    """Made-up pages: copies, empty and missing ones, a long one, and text that looks like archive parts."""
    long = "é" * 3_000_000
    htmls = ["<p>one</p>", "<p>two</p>", "<p>one</p>", "", None, "PK\x05\x06\r\n\r\nWARC/1.1\r\n", "<p>one</p>", long, "\n\r\n"]
    rows = [(k + 1, f"http://a.test/{k}", html, "x", "y") for k, html in enumerate(htmls)]
    return [*rows, (None, None, "<p>one</p>", None, None), (2, "http://b.test/ü \n?q=1", "<p>two</p>", None, None), (12, "http://[", "", None, None)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def _files(spark, folder) -> list[bytes]:
    return [bytes(r[0]) for r in spark.read.format("binaryFile").load(folder).where("length > 0").select("content").collect()]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, pages, scratch, least_bytes):
    write_archives(pages, scratch, DATE, least_bytes)
    first = {}
    for page_id, _, html, *_ in sorted(_rows(), key=lambda r: r[0] or 99):
        first.setdefault(html or "", page_id)
    want = []
    for page_id, url, html, *_ in _rows():
        payload = (html or "").encode()
        earlier = first[html or ""] if page_id and len(payload) >= least_bytes and first[html or ""] < page_id else None
        want.append(
            (
                f"urn:page:{page_id or ''}",
                "revisit" if earlier else "response",
                url and url.replace("\n", "%0A"),
                earlier and f"urn:page:{earlier}",
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                None if earlier else payload,
            )
        )
    got = [tuple(r[:6]) + (None if r[6] is None else bytes(r[6]),) for r in read_archives(spark, scratch).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_packages_are_valid_zip_files(spark, pages, scratch):
    write_archives(pages, scratch, DATE)
    files = _files(spark, scratch)
    assert files
    for data in files:
        with zipfile.ZipFile(io.BytesIO(data)) as package:
            assert package.testzip() is None
            assert package.namelist() == ["archive/data.warc", "indexes/index.cdxj"]
            for member in stored_members(lambda begin, n, data=data: data[begin : begin + n], len(data)):
                assert data[member.begin : member.begin + member.size] == package.read(member.name)


def test_packages_of_others(spark, scratch):
    """Archives without an index, of any ZIP writer, are read header by header; compressed members are not."""
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as package:
        package.comment = b"PK"
        package.writestr("archive/a.warc", record % 1 + record % 2)
        package.writestr("archive/b.warc", record % 3, zipfile.ZIP_DEFLATED)
        package.writestr("archive/empty.warc", b"")
    rows = spark.createDataFrame([(packed.getvalue() + b"",)], "piece binary")
    rows.selectExpr("cast(piece as string)").coalesce(1).write.text(scratch)
    got = {r["record_id"]: bytes(r["payload"]) for r in read_archives(spark, scratch).collect()}
    assert got == {"urn:x:1": b"hello", "urn:x:2": b"hello"}
    assert parse_record(gzip.compress(record % 4))["payload"] == b"hello"
    with pytest.raises(ValueError):
        list(stored_members(lambda begin, n: b"no package"[begin : begin + n], 10))


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), scratch, DATE)
    assert read_archives(spark, scratch).count() == 0
    assert list(_packages(iter([]), DATE)) == []
