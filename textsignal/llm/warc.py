"""Web archives in the WARC format: one gzip member per record.

Archives are written by the executors into a shared folder and read back
sequentially: members are inflated piece by piece, blocks are framed by their
content length, and payload digests are verified. A page whose payload
another page holds already is a ``revisit`` record without the payload.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.shared import new_folder, stored
from textsignal.llm.words import slices
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

LEAST_REVISIT = 100        # payload bytes from which a copy is only referred to
ARCHIVE_BYTES = 1_000_000_000
READ_BYTES = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"   # the table has no capture times

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, "
           "payload_bytes long, payload_digest string")


def opened(path: str, mode: str):
    """A stream of a file in any store that the path's scheme names."""
    store, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    if mode == "r":
        return store.open_input_stream(inner, compression=None)
    store.create_dir(inner.rpartition("/")[0])
    return store.open_output_stream(inner, compression=None)


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member. Its HTTP head keeps the full payload's length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def with_first_copies(pages: DataFrame, least: int) -> DataFrame:
    """Add ``digest``, and ``refers_to``: the smallest id of the pages with the same payload.

    Only ids and digests are grouped and joined; the payloads move once, by
    their own page's id, however many copies one payload has.
    """
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = pages.where(F.octet_length("payload") >= least).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = (large.join(first, "digest").where("page_id > refers_to")
              .groupBy("page_id", "digest").agg(F.first("refers_to").alias("refers_to")))
    return pages.join(copies, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least: int = LEAST_REVISIT, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per page into archives below ``folder``; return their list.

    The list has a row per archive: ``path``, ``n_records``. Each attempt of a
    task writes files of its own, and only those of successful attempts are
    listed, so a lost executor leaves no half-written archive in the list.
    Null html is an empty payload; payloads of fewer than ``least`` bytes, and
    rows without an id, are always full responses.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, counts, out, size = [], [], None, 0
        for batch in slices(batches, "payload"):
            for row in batch.to_pylist():
                if out is None or size > archive_bytes:
                    if out:
                        out.close()
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    counts.append(0)
                    out, size = opened(paths[-1], "w"), 0
                made = record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"])
                out.write(made)
                size, counts[-1] = size + len(made), counts[-1] + 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(counts, pa.int64())], names=["path", "n_records"])

    return stored(with_first_copies(pages, least).mapInArrow(write, "path string, n_records long"), "archive-list")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, inflating only as far as the record needs."""
    inflater, raw, inside, plain = zlib.decompressobj(31), b"", False, bytearray()

    def more() -> bool:
        nonlocal inflater, raw, inside
        if inflater.eof:  # the next member
            raw, inflater, inside = inflater.unused_data, zlib.decompressobj(31), False
        raw = raw or stream.read(READ_BYTES)
        if not raw:
            if inside:
                raise ValueError("the archive ends inside a gzip member")
            return False
        plain.extend(inflater.decompress(raw, READ_BYTES))
        raw, inside = inflater.unconsumed_tail, True
        return True

    while True:
        while (end := plain.find(b"\r\n\r\n")) < 0:
            if not more():
                if plain:
                    raise ValueError("the archive ends inside a record's header")
                return
        version, *lines = plain[:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        while len(plain) < end + 8 + length:
            if not more():
                raise ValueError(f"the archive ends inside record {fields.get('WARC-Record-ID')}")
        block = bytes(plain[end + 4:end + 4 + length])
        if plain[end + 4 + length:end + 8 + length] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is longer than its content length")
        del plain[:end + 8 + length]
        yield fields, block


def page_of(field: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", field or "")
    return int(found[1]) if found else None


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives that ``path`` lists: one row per record.

    A payload whose SHA-256 isn't the recorded one fails the job. Revisits have
    no payload of their own; their length and digest are those of the page they refer to.
    With ``payloads`` false the column stays null, which saves sending it on.
    """
    ship_package(archives.sparkSession)
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with opened(path, "r") as stream:
                for fields, block in records_of(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    rows.append((page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                 page_of(fields.get("WARC-Refers-To")), payload if payloads and kind == "response" else None,
                                 length, digest))
                    size += len(payload) if payloads else 100
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    spread = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(spread).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and describe each record."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    archives = write_archives(pages, new_folder(spark, "archives"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
