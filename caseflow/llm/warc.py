"""WARC archives: writing pages, mending archives that are one gzip stream, and reading records back.

Readers need each record of a ``.warc.gz`` to be a gzip member of its own, or
they can't seek to it.  Many archives are compressed as a whole instead.
``normalise`` inflates such a stream once, from front to back, writes every
record as its own member and puts an index of their places beside the file.

Files lie in a folder that driver and executors share: a local or mounted one,
or any store that Arrow's file systems open by URI (hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import Scratch

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that has only the HTTP header."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{f'urn:page:{page_id}' if page_id is not None else uuid.uuid4().urn}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        out, name, n = None, f"{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            if out is None and batch.num_rows:
                files.create_dir(path, recursive=True)
                raw = files.open_output_stream(f"{path}/{name}", compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=4, mtime=0)
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                out.write(_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                n += 1
        if out:
            out.close()
            raw.close()
            yield pa.record_batch({"archive": pa.array([f"{folder}/{name}"]), "records": pa.array([n], pa.int64())})

    return run


def _revisits(sums: DataFrame, least: int) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload another page with a larger id holds as well, each once."""
    large = sums.where(F.col("size") >= least)
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    return large.join(last, "digest").where("not page_id <=> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least: int = 1000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages (page_id, url, html)`` as archives, one compressed stream each; gives ``archive, records``.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest ``page_id`` is written in full and the others as revisits of it.
    Every row is one record: rows that repeat an id are told apart by their
    payload, and those that repeat the largest id and its payload are all written in full.
    A page without id can revisit others, but none revisits it.  A null html is an empty payload.
    Other columns are left out.  A task that runs twice leaves a second file, which no row names.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    found = _revisits(pages.select("page_id", "digest", F.octet_length(payload).alias("size")), least).select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to"
    )
    placed = pages.join(found, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    written = placed.select("page_id", "url", "html", "refers_to").mapInArrow(_write(folder, date), "archive string, records long")
    return Scratch(spark, "warc").save(written, "written")


class _Inflated:
    """A gzip file, of any number of members, as one stream of bytes read in chunks."""

    def __init__(self, raw: BinaryIO):
        self.raw, self.held, self.inflate = raw, bytearray(), zlib.decompressobj(31)

    def _more(self) -> bool:
        data = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        data = data or self.raw.read(_CHUNK)
        if not data:
            if not self.inflate.eof:
                raise EOFError("the archive ends within a compressed stream")
            return False
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        self.held += self.inflate.decompress(data, _CHUNK)
        return True

    def head(self) -> bytes:
        """Up to and with the next empty line; nothing at the end of the file."""
        seen = 0
        while (end := self.held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.held)
            if not self._more():
                if self.held.strip():
                    raise EOFError("the archive ends within a record's header")
                return b""
        return self.take(end + 4)

    def take(self, n: int) -> bytes:
        while len(self.held) < n:
            if not self._more():
                raise EOFError("the archive ends within a record")
        out = bytes(self.held[:n])
        del self.held[:n]
        return out


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member for each record; gives the number of records.

    The index ``<target>.idx`` has a JSON line for each: offset and length of
    the member, record type and id.
    """
    (files, path), (out_files, out_path) = _open(source), _open(target)
    out_files.create_dir(out_path.rsplit("/", 1)[0], recursive=True)
    n = offset = 0
    with (
        files.open_input_stream(path, compression=None) as raw,
        out_files.open_output_stream(out_path, compression=None) as out,
        out_files.open_output_stream(f"{out_path}.idx", compression=None) as index,
    ):
        stream = _Inflated(raw)
        while head := stream.head():
            fields = _fields(head)
            body = stream.take(int(fields["content-length"]) + 4)
            member = gzip.compress(head + body, 4, mtime=0)
            out.write(member)
            index.write(json.dumps({"offset": offset, "length": len(member), "type": fields["warc-type"], "id": fields["warc-record-id"]}).encode() + b"\n")
            offset, n = offset + len(member), n + 1
    return n


def normalise(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each file of ``archives (archive, ...)`` into ``folder``, one task for each; gives ``archive, records``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("archive").to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                n = normalise_archive(source, target)
                yield pa.record_batch({"archive": pa.array([target]), "records": pa.array([n], pa.int64())})

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return Scratch(spark, "warc").save(spread.mapInArrow(run, "archive string, records long"), "normalised")


def _split(member: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    return _fields(head + b"\r\n"), body[:-4]


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn and urn.startswith("<urn:page:") else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            files, path = _open(archive)
            rows = []
            with files.open_input_file(path) as file, files.open_input_stream(f"{path}.idx", compression=None) as index:
                for line in index.read().splitlines():
                    entry = json.loads(line)
                    fields, block = _split(file.read_at(entry["length"], entry["offset"]))
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{archive}: the payload of {fields['warc-record-id']} doesn't match its digest")
                    size = int(_fields(http)["content-length"]) if revisit else len(payload)
                    rows.append((_page(fields["warc-record-id"]), size, digest, fields["warc-type"], _page(fields.get("warc-refers-to"))))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=names)


def read_archives(archives: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each record of normalised archives.

    Each record is read from the place that the index names.  Size and
    hexadecimal SHA-1 are those of the full payload, for revisits too; a
    response whose payload doesn't match its digest is an error.
    """
    return archives.select("archive").repartition("archive").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
