"""Web archives in ZIP packages: written one record per page, read by byte ranges.

A package holds two stored members: the archive, in which every record is a
gzip stream of its own, and an index of the records' offsets.  The reader
takes the packages' directories (ZIP64 included), finds where the members
start, and reads each record by its range; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from zipfile import ZipFile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources.store import materialize
from ..sources.tables import read_table
from .common import one_row_per_id

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
#: Bytes of an archive after which a new package is begun, so that reading spreads over tasks.
PACKAGE_BYTES = 64 << 20
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _storage(folder: str):
    """The file system of a folder (local, HDFS or object store) and the folder's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``refers_to``, which keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_PAGE}{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"{_PAGE}{page_id}", "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": _PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of one record."""
    def headers(block: bytes) -> tuple[dict[str, str], bytes]:
        head, _, rest = block.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {k.lower(): v.strip() for k, _, v in pairs}, rest

    warc, rest = headers(record)
    http, payload = headers(rest[:int(warc["content-length"])])
    return warc, http, payload


def _originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload another page with a smaller id has too."""
    payload = F.coalesce("html", F.lit(""))
    digests = materialize(pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.sha1(payload).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every page (page_id, url, html) to packages in ``folder``; returns their paths.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the page with
    the smallest id is stored, and the others refer to it.  A task that is run
    again writes new files; only those of the run that counted are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, top = _storage(folder)
        storage.create_dir(top, recursive=True)
        rows = (row for b in batches for row in zip(b["page_id"], b["url"], b["html"], b["refers_to"]))
        row = next(rows, None)
        while row is not None:
            path, index, at = f"{top}/{uuid.uuid4().hex}.wacz", [], 0
            with storage.open_output_stream(path) as out, ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < package_bytes:
                        page_id, url, html, refers_to = row
                        payload = (html or "").encode()
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        stored = gzip.compress(warc_record(page_id, url, payload, digest, None if pd.isna(refers_to) else int(refers_to), date), 1, mtime=0)
                        archive.write(stored)
                        index.append((at, len(stored)))
                        at, row = at + len(stored), next(rows, None)
                package.writestr(INDEX, "\n".join(map(json.dumps, index)))
            yield pd.DataFrame({"path": [path]})

    joined = pages.join(_originals(pages, min_revisit_bytes), "page_id", "left").select("page_id", "url", "html", "refers_to")
    return materialize(joined.mapInPandas(write, "path string"), "packages")


def member_ranges(file) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP package begin, and their sizes, from its directory and local headers."""
    found = {}
    for entry in ZipFile(file).infolist():
        if entry.compress_type == 0:
            file.seek(entry.header_offset)
            name, extra = struct.unpack("<26x2H", file.read(30))
            found[entry.filename] = entry.header_offset + 30 + name + extra, entry.file_size
    return found


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """One row per record in the ``packages`` (path) of ``folder``, with its full payload's size and digest.

    ``payload`` is null for revisits, which take it from the page they refer to.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, _ = _storage(folder)
        for path in (p for b in batches for p in b["path"]):
            with storage.open_input_file(path) as file:
                members = member_ranges(file)
                begin, size = members[INDEX]
                file.seek(begin)
                ranges = [json.loads(line) for line in file.read(size).splitlines()]
                for i in range(0, len(ranges), 100):
                    out = []
                    for at, length in ranges[i:i + 100]:
                        file.seek(members[ARCHIVE][0] + at)
                        warc, http, payload = read_record(zlib.decompress(file.read(length), 31))
                        response = warc["warc-type"] == "response"
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else warc["warc-payload-digest"].removeprefix("sha1:")
                        page = lambda name: int(warc[name].strip("<>").removeprefix(_PAGE)) if name in warc else None
                        out.append((page("warc-record-id"), warc["warc-target-uri"], len(payload) if response else int(http["content-length"]),
                                    digest, warc["warc-type"], page("warc-refers-to"), payload if response else None))
                    yield pd.DataFrame(out, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]).astype(
                        {"refers_to": "Int64"})

    spread = packages.repartition(packages.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInPandas(read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
                                    "refers_to bigint, payload binary")


def archive_pages_frame(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages in a fresh shared folder and read them back.

    A null html is an empty payload, and all empty payloads are equal.  A null
    url is replaced by the page's own identifier.  Rows without a page_id are
    left out; rows sharing one are one page (the greatest row).  No rows give
    no rows, and other columns are ignored.
    """
    folder = new_output_dir(pages.sparkSession, "archives")
    pages = one_row_per_id(pages, "page_id", "url", "html")
    return read_packages(write_packages(pages, folder, min_revisit_bytes), folder)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round trip of all web pages through archives, equal payloads stored once."""
    return archive_pages_frame(read_table(spark, sf_dir, "pages")).drop("url", "payload")
