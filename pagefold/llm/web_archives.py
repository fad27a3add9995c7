"""Web archives: WARC records in ZIP packages, written and read by Spark.

Each partition becomes one package with the member ``archive/data.warc``, one
record for each page, and an index of these records. Spark's text writer stores
the packages, so they reach any file system that it can write to, and a lost
task leaves none half done. A payload is stored once; other pages with the same
payload get a short record that refers to it.

Reading begins with the packages' directories. The indexes tell where each
record lies, and tasks then read ranges of neighbouring records; nothing is
unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.llm.storage import saved
from pagefold.llm.text import slices
from pagefold.llm.zip_packages import Member, PackageWriter, stored_members
from pagefold.session import ship_package

RECORDS = "archive/data.warc"
INDEX = "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Copies of one payload are looked up in this many groups.
SALTS = 256

#: Bytes that one range read covers at most, unless a record is longer.
RANGE_BYTES = 8 << 20

#: Bytes of a package whose records go to one task.
TASK_BYTES = 16 << 20


def earlier_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, digest, refers_to)`` for pages whose payload a page with a smaller id has too.

    ``pages`` has ``page_id, digest, payload_bytes``. Payloads shorter than
    ``least_bytes`` are left out, and so are NULL ids. Rows are dealt by digest
    and a part of the id, so the copies of one payload don't meet in one task.
    """
    salted = pages.where(F.col("payload_bytes") >= least_bytes).withColumn(
        "salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS))
    )
    firsts = (
        salted.groupBy("digest", "salt")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .groupBy("digest")
        .agg(F.min("first").alias("refers_to"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
        .where("n > 1")
        .select("digest", "refers_to", F.explode("salts").alias("salt"))
    )
    return (
        salted.join(firsts, ["digest", "salt"])
        .where(F.col("page_id") > F.col("refers_to"))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record of an HTTP response, without its last byte, a line feed."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = ["WARC/1.1", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        fields.append("WARC-Type: response")
        block += payload
    else:
        fields += ["WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    fields += [
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r"


def _index_key(url: str | None) -> str:
    """The URL with its host's labels from right to left, so that pages of a site are neighbours."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return "-"
    return quote(f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}", safe="/,()?&=%:;@+$!*'~#")


def _packages(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The pieces of one package with all rows of a partition; without rows there is none."""
    package, index = PackageWriter(), []
    timestamp = "".join(c for c in date if c.isdigit())

    def records() -> Iterator[bytes]:
        begin = package.position
        for batch in batches:
            for part in slices(batch, "payload"):
                for row in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                    page_id, url, payload, digest, refers_to = row
                    digest = base64.b32encode(digest).decode()
                    offset, record = package.position - begin, _record(page_id, url, payload, digest, refers_to, date)
                    entry = {"url": url, "digest": f"sha1:{digest}", "offset": offset, "length": len(record) + 1}
                    index.append(f"{_index_key(url)} {timestamp} {json.dumps(entry | {'filename': 'data.warc'})}".encode())
                    yield record

    def pieces() -> Iterator[bytes]:
        yield from package.member(RECORDS, records())
        yield from package.member(INDEX, iter(sorted(index)))
        yield from package.close()

    waiting, size = [], 0
    for piece in pieces():
        waiting.append(piece)
        size += len(piece)
        if index and size > RANGE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(waiting, pa.binary())], names=["piece"])
            waiting, size = [], 0
    if index:
        yield pa.RecordBatch.from_arrays([pa.array(waiting, pa.binary())], names=["piece"])


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` as packages of WARC records into a new folder.

    The payload is the HTML in UTF-8; NULL counts as empty. Of pages with equal
    payloads of at least ``least_bytes``, the one with the smallest id is stored
    as a response, and the others revisit it. Rows with a NULL id, and rows that
    repeat the id of a response, are stored as responses. ``date`` is the time
    of the crawl, such as ``2024-12-01T00:00:00Z``. An empty table gives a
    folder without packages.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    copies = saved(
        earlier_copies(known.select("page_id", "digest", F.octet_length("payload").alias("payload_bytes")), least_bytes),
        "archive-copies",
    )
    (
        known.join(copies, ["page_id", "digest"], "left")
        .select("page_id", "url", "payload", "digest", "refers_to")
        .mapInArrow(lambda batches: _packages(batches, date), "piece binary")
        .select(F.col("piece").cast("string"))
        .write.text(folder, lineSep="\n")
    )


def _opened(path: str):
    """A file for range reads, on any file system that Arrow knows: local or mounted, S3, GCS, HDFS."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _indexed(file, index: Member, members: dict[str, Member]) -> Iterator[tuple[int, int]]:
    """Where the records of an index begin in the package, and their lengths."""
    rest, at = b"", index.begin
    while at < index.begin + index.size:
        data = rest + file.read_at(min(RANGE_BYTES, index.begin + index.size - at), at)
        at += len(data) - len(rest)
        *lines, rest = data.split(b"\n")
        for line in lines if at < index.begin + index.size else [*lines, rest]:
            fields = line.split(b" ", 2)
            if len(fields) == 3 and fields[2].startswith(b"{"):
                entry = json.loads(fields[2])
                if member := members.get("archive/" + entry["filename"]):
                    yield member.begin + int(entry["offset"]), int(entry["length"])


def _walked(file, member: Member) -> Iterator[tuple[int, int]]:
    """As ``_indexed``, for an archive without an index: from header to header."""
    at, end = member.begin, member.begin + member.size
    while at < end:
        head = b""
        while b"\r\n\r\n" not in head and at + len(head) < end:
            head += file.read_at(min(4096, end - at - len(head)), at + len(head))
        header, found, _ = head.partition(b"\r\n\r\n")
        if not found:
            return
        length = len(header) + 4 + int(_fields(header)[1].get("content-length", 0)) + 4
        yield at, length
        at += length


def _package_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and lengths only; the files' content is not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")


def locate_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, begin, length)`` of every record in the packages of a folder.

    Archives that an index lists are read by it, others header by header.
    """
    ship_package(spark)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length in zip(*(batch.column(c).to_pylist() for c in ("path", "length")), strict=True):
                with _opened(path) as file:
                    members = {m.name: m for m in stored_members(lambda begin, n: file.read_at(n, begin), length)}
                    indexes = [m for name, m in members.items() if name.startswith("indexes/")]
                    archives = [m for name, m in members.items() if name.startswith("archive/")]
                    ways = [_indexed(file, m, members) for m in indexes] or [_walked(file, m) for m in archives]
                    found = [place for way in ways for place in way]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * len(found), pa.string()),
                        pa.array([begin for begin, _ in found], pa.int64()),
                        pa.array([size for _, size in found], pa.int64()),
                    ],
                    names=["path", "begin", "length"],
                )

    return _package_files(spark, folder).mapInArrow(locate, "path string, begin bigint, length bigint")


def _fields(header: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields, with names in lower case, of a WARC or HTTP header."""
    first, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Columns of ``read_archives`` from one record, which may be compressed by itself."""
    if record[:2] == b"\x1f\x8b":
        record = gzip.decompress(record)
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)[1]
    payload = block = rest[: int(fields.get("content-length", 0))]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _fields(http)[1].get("content-length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("warc-type") == "revisit":
        size = int(size) if size and size.isdigit() else None
        payload = None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _in_ranges(batch: pa.RecordBatch) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Neighbouring records of one package: its path, where they end, and begin and length of each."""
    path, end, places = None, 0, []
    for row in zip(*(batch.column(c).to_pylist() for c in ("path", "begin", "length")), strict=True):
        if places and (row[0] != path or row[1] - end > 4096 or row[1] + row[2] - places[0][0] > RANGE_BYTES):
            yield path, end, places
            places = []
        path, end = row[0], row[1] + row[2]
        places.append(row[1:])
    if places:
        yield path, end, places


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """``(record_id, record_type, url, refers_to, payload_bytes, payload_digest, payload)`` of every record.

    Size and digest (SHA-1 in base 32) are those of the full payload: computed
    from it where it is stored, else as the revisit states them; its ``payload``
    is NULL. Without ``payloads`` that column is left out.
    """
    schema = "record_id string, record_type string, url string, refers_to string, payload_bytes bigint, payload_digest string"
    schema += ", payload binary" if payloads else ""
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * payloads
    types = [pa.string()] * 4 + [pa.int64(), pa.string()] + [pa.binary()] * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for path, end, places in _in_ranges(batch):
                if path != opened:
                    opened, file = path, _opened(path)
                first = places[0][0]
                data = file.read_at(end - first, first)
                rows = [parse_record(data[begin - first : begin - first + length]) for begin, length in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[name] for row in rows], kind) for name, kind in zip(names, types, strict=True)], names=names
                )

    total = _package_files(spark, folder).agg(F.sum("length")).first()[0] or 0
    return (
        locate_records(spark, folder)
        .repartition(1 + total // TASK_BYTES, "path", F.floor(F.col("begin") / TASK_BYTES))
        .sortWithinPartitions("path", "begin")
        .mapInArrow(read, schema)
    )
