"""Web archives (WARC) with a two-level capture index.

Tasks write pages as compressed records.  The index sorts captures by their
URL with the host reversed, in compressed blocks of lines; each index file ends
with a sparse directory of its blocks.  A look-up finds the file and then the
block by binary search, reads that block alone, and then only the byte range
of the record.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.files import create, open_file
from marketlens.session import ship_package

#: Captures in a block of the index.
LINES = 2000
URL = re.compile(r"^\s*(?:([a-z][a-z0-9+.-]*):)?//(?:[^/?#@]*@)?([^/?#:]*)(?::(\d+))?(.*)$", re.I | re.S)


def url_key(url: str | None) -> str:
    """The URL's sort key: the host's parts in reverse, then the rest; printable and without spaces."""
    match = URL.match(url or "")
    if match:
        _, host, port, rest = match.groups()
        url = ",".join(reversed(host.lower().split("."))) + (f":{port}" if port else "") + ")" + (rest or "/")
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One compressed WARC record; a revisit has the headers of the full payload, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _page(urn: str | None) -> int | None:
    """The page id in a record's name."""
    return int(urn[10:-1]) if urn and urn != "<urn:page:>" else None


def write_archive(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    date: str = "2000-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a record for each page and the capture index to ``folder``.

    Of equal payloads of ``least_bytes`` or more, that of the smallest id is a
    response and the others revisit it; null counts as empty.  Pages without
    an id revisit one that has an id, if there is any.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = name = None
        at = 0
        for batch in batches:
            found = []
            for id_, url, content, first in zip(*(batch.column(i) for i in range(4))):
                id_, url, first = id_.as_py(), url.as_py(), first.as_py()
                if stream is None:
                    name, stream = create(folder, ".warc.gz")
                data = record(id_, url, content.as_py(), first, first is not None and first != id_, date)
                stream.write(data)
                found.append({"key": url_key(url), "file": name, "at": at, "length": len(data)})
                at += len(data)
            if found:
                yield pa.RecordBatch.from_pylist(found)
        if stream:
            stream.close()

    joined = rows.join(first, "digest", "left").select("id", "url", "payload", "first")
    joined.mapInArrow(archive, "key string, file string, at long, length long").write.parquet(f"{folder}/captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = name = None
        directory: list[tuple[str, int, int]] = []  # first key, offset and length of each block
        at, last, lines = 0, "", []

        def block() -> None:
            nonlocal at
            data = zlib.compress("\n".join(lines).encode())
            stream.write(data)
            directory.append((lines[0].split(" ", 1)[0], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for key, file, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    name, stream = create(folder, ".index")
                lines.append(f"{key} {file} {start} {length}")
                last = key
                if len(lines) == LINES:
                    block()
        if stream:
            if lines:
                block()
            footer = zlib.compress(json.dumps(directory).encode())
            stream.write(footer + len(footer).to_bytes(8, "little"))
            stream.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first": directory[0][0], "last": last}])

    order = ["key", "file", "at"]
    sorted_ = spark.read.parquet(f"{folder}/captures").repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_.mapInArrow(index, "file string, first string, last string").write.parquet(f"{folder}/index")


class CaptureIndex:
    """Find captures by key.  ``files`` lists the index files: name, first and last key, in order."""

    def __init__(self, folder: str, files: list[tuple[str, str, str]]):
        self.folder, self.files = folder, files
        self.lasts = [last.encode() for _, _, last in files]
        self.directories: dict[str, list] = {}
        self.block: tuple[tuple[str, int], list[str]] = (("", 0), [])

    def _directory(self, name: str) -> list:
        if name not in self.directories:
            with open_file(self.folder, name) as file:
                size = file.size()
                length = int.from_bytes(file.read_at(8, size - 8), "little")
                self.directories = {name: json.loads(zlib.decompress(file.read_at(length, size - 8 - length)))}
        return self.directories[name]

    def _lines(self, name: str, at: int, length: int) -> list[str]:
        if self.block[0] != (name, at):
            with open_file(self.folder, name) as file:
                self.block = (name, at), zlib.decompress(file.read_at(length, at)).decode().split("\n")
        return self.block[1]

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of every capture of a key; they may run over several blocks and files."""
        sought = key.encode()  # keys are ordered by their bytes
        for name, first, _ in self.files[bisect.bisect_left(self.lasts, sought) :]:
            if first.encode() > sought:
                return
            directory = self._directory(name)
            block = max(0, bisect.bisect_left(directory, sought, key=lambda b: b[0].encode()) - 1)
            while block < len(directory) and directory[block][0].encode() <= sought:
                lines = self._lines(name, *directory[block][1:])
                line = bisect.bisect_left(lines, sought, key=lambda x: x.split(" ", 1)[0].encode())
                while line < len(lines) and lines[line].startswith(f"{key} "):
                    _, file, at, length = lines[line].split(" ")
                    yield file, int(at), int(length)
                    line += 1
                block += 1


def read_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """Read the records of all captures of the URLs in the only column of ``urls``.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``; bytes and digest are those of the full
    payload, also for revisits.  URLs that repeat are looked up once, a null
    URL finds the captures without one.
    """
    ship_package(spark)
    # One row per index file, that is per task that wrote the index.
    files = sorted(map(tuple, spark.read.parquet(f"{folder}/index").select("file", "first", "last").collect()), key=lambda f: (f[1].encode(), f[2].encode()))

    def keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([url_key(u) for u in column.to_pylist()], pa.string())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, files)
        for batch in batches:
            found = [c for key in batch.column(0).to_pylist() for c in index.find(key)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["file", "at", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, places in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda p: p[0]):
                with open_file(folder, name) as file:
                    for _, at, length in places:
                        warc, http, payload = parse_record(file.read_at(length, at))
                        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        if warc["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged record at {at} of {name}")
                        found.append(
                            {
                                "page_id": _page(warc["WARC-Record-ID"]),
                                "url": warc["WARC-Target-URI"],
                                "payload_bytes": int(http["Content-Length"]),
                                "payload_digest": digest,
                                "record_type": warc["WARC-Type"],
                                "refers_to": _page(warc.get("WARC-Refers-To")),
                            }
                        )
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=fields)

    fields = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    )
    key = F.arrow_udf(keys, "string", F.ArrowUDFType.SCALAR_ITER)(F.col(urls.columns[0]))
    asked = urls.select(key.alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    places = asked.mapInArrow(find, "file string, at long, length long")
    return (
        places.repartition("file")
        .sortWithinPartitions("file", "at")
        .mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
    )
