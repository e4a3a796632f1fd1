"""WARC archives of web pages: a distributed writer and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every record; where a
check fails it searches for the next place at which a valid record starts, goes
on from there and reports the bytes it had to skip.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.workspace import Workspace

ARCHIVE_BYTES = 16_000_000  # size at which a new file is begun
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ALGORITHMS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def make_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True))
        row = next(rows, None)
        while row:
            name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row and size < ARCHIVE_BYTES:
                    page, url, html, refers_to = row
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    member = packer.compress(make_record(page, url, (html or "").encode(), refers_to, date)) + packer.flush()
                    out.write(member)
                    size, records, row = size + len(member), records + 1, next(rows, None)
            yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "records": records, "bytes": size}])

    return run


def write_archives(pages: DataFrame, space: Workspace, least: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as archives; returns the files with their records and bytes.

    Of the pages with equal payloads of at least ``least`` bytes, the one with the
    largest page_id is a response and the others are revisits that refer to it.
    Null html is an empty payload. Files have names that are never used twice and
    count only once they are listed, so a task that is repeated after the loss of
    an executor leaves no half-written or doubled archive in the result.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    digests = space.save(digests.where(F.col("size") >= least), "digests")
    same = digests.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(same, ["digest", "size"]).where("page_id <> refers_to")
    revisits = space.save(revisits.select("page_id", "digest", "refers_to").distinct(), "revisits")
    planned = pages.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return space.save(planned.mapInArrow(_write(f"{space.folder}/archives", date), "file string, records long, bytes long"), "files")


def _unpack(data: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member at a place and where it ends; an error if its data or checksum is damaged."""
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        piece = data[at : at + 65536]
        if not piece:
            raise ValueError("the file ends within a member")
        parts.append(unpacker.decompress(piece))
        at += len(piece) - len(unpacker.unused_data)
    return b"".join(parts), at


def _digest(text: str) -> tuple[str, bytes] | None:
    """Algorithm and bytes of a digest in hex or base32; None if it is missing or its algorithm not known."""
    name, _, value = text.partition(":")
    name = name.lower().replace("-", "")
    if name not in ALGORITHMS:
        return None
    if len(value) == 2 * hashlib.new(name).digest_size:
        return name, bytes.fromhex(value)
    value = value.rstrip("=").upper()
    return name, base64.b32decode(value + "=" * (-len(value) % 8))


def _parse(record: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at a place and where it ends; an error if its form, length or digests are wrong."""
    end = record.find(b"\r\n\r\n", at)
    first, *lines = record[at:end].decode("utf-8").split("\r\n")
    if end < 0 or not first.startswith("WARC/1."):
        raise ValueError("no record header")
    head = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines)}
    stop = end + 4 + int(head["content-length"])
    block = record[end + 4 : stop]
    if record[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where its length says")
    http, payload = b"", block
    if head.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = head["warc-type"], head.get("warc-payload-digest", "")
    whole, part = _digest(head.get("warc-block-digest", "")), _digest(digest)
    sizes = re.search(rb"(?im)^content-length: *(\d+)", http)
    if whole and whole[1] != hashlib.new(whole[0], block).digest():
        raise ValueError("the block doesn't match its digest")
    if kind == "response" and part and part[1] != hashlib.new(part[0], payload).digest():
        raise ValueError("the payload doesn't match its digest")
    return {
        "record_type": kind,
        "record_id": head.get("warc-record-id"),
        "url": head.get("warc-target-uri"),
        "refers_to": head.get("warc-refers-to"),
        "payload_digest": f"{part[0]}:{part[1].hex()}".removeprefix("sha1:") if part else digest,
        "payload_bytes": int(sizes[1]) if sizes else len(payload),
        "payload": payload,
    }, stop + 4


def _parse_all(member: bytes) -> tuple[list[dict], str]:
    """All valid records of an unpacked member, and what is wrong with the rest of it, if anything."""
    found, at, wrong = [], 0, ""
    while 0 <= at < len(member):
        try:
            record, at = _parse(member, at)
            found.append(record)
        except (ValueError, KeyError) as error:
            wrong = wrong or str(error) or "no valid record"
            at = member.find(b"WARC/1.", at + 1)
    return found, wrong


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, packed or plain, and a ``gap`` for each stretch of bytes that had to be skipped.

    Records that share a gzip member have the member's place. Where only some of
    its records are valid, a gap with the same place follows them.
    """
    at, bad, reason, view = 0, None, "", memoryview(data)
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                member, end = _unpack(view, at)
                found, wrong = _parse_all(member)
                if not found:
                    raise ValueError(wrong or "an empty member")
            else:
                record, end = _parse(data, at)
                found, wrong = [record], ""
        except (ValueError, KeyError, zlib.error) as error:
            if bad is None:
                bad, reason = at, str(error)
            start = START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if bad is not None:
            yield {"record_type": "gap", "start": bad, "length": at - bad, "reason": reason}
            bad = None
        for record in found:
            yield record | {"start": at, "length": end - at}
        if wrong:
            yield {"record_type": "gap", "start": at, "length": end - at, "reason": wrong}
        at = end
    if bad is not None:
        yield {"record_type": "gap", "start": bad, "length": len(data) - bad, "reason": reason}


RECORDS = pa.schema(
    [(n, pa.string()) for n in ("file", "record_type", "record_id", "url", "refers_to", "payload_digest", "reason")]
    + [(n, pa.int64()) for n in ("payload_bytes", "start", "length")]
    + [("payload", pa.binary())]
)


def _read(with_payload: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column("file").to_pylist()):
            store, path = _file_system(file)
            with store.open_input_file(path) as source:
                data = source.read()
            rows, size = [], 0
            for found in salvage(data):
                if not with_payload:
                    found.pop("payload", None)
                rows.append(found | {"file": file})
                size += len(found.get("payload") or b"")
                if len(rows) == 1000 or size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return run


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives listed in column ``file``.

    Returns a row per record with its place in the file, ids, digest and
    payload, and rows of type ``gap`` with the ``start``, ``length`` and ``reason``
    of skipped bytes. A revisit has no payload of its own; its digest and size are
    those of the page it saw. An archive is read whole by one task, and archives are
    spread over as many tasks as the session has shuffle partitions.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = ", ".join(f"{f.name} {({'string': 'string', 'int64': 'long', 'binary': 'binary'})[str(f.type)]}" for f in RECORDS)
    return files.select("file").repartition(tasks, "file").mapInArrow(_read(with_payload), fields)
