"""Write web pages to WARC archives, and read archives back as a table of chunks.

A payload may be larger than a task should hold.  It is written and read in
chunks: a record becomes rows of record id and chunk number, each with the
digest of the payload up to there, so the last one has the digest of all.
Pages with equal payloads are stored once; the others refer to it.

Archives are gzip files with one member for each record, so a reader can start
at any record.  Tasks write files under names of their own and report where the
records lie; files of failed attempts are never in that report, so never read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import read
from wordtally.work import job_dir, work_partitions

CHUNK = 1 << 20
#: Smaller payloads are always stored.
LEAST_SHARED = 100
#: Uncompressed bytes after which a new piece of an archive, and a new archive, begin.
PIECE, ARCHIVE = 64 << 20, 1 << 30

_CHUNKS = (
    "record_id string, page_id long, record_type string, refers_to long, chunk_no int, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Where tasks read and write.  Spark's names for S3 are translated; a scheme that Arrow does not know is an error."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{digest if page_id is None else page_id}").urn


def _head(row: dict, size: int, date: str) -> bytes:
    """Record header and the HTTP header that opens the record's block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    record_id = _record_id(row["page_id"], row["_digest"])
    again = row["_refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]") if row["url"] else record_id,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{row['_digest']}",
        "Content-Length": len(http) + (0 if again else size),
    }
    if row["page_id"] is not None:
        fields["Page-ID"] = row["page_id"]
    if again:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{_record_id(row['_refers_to'], '')}>"
        fields["Refers-To-Page-ID"] = row["_refers_to"]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http


def _write(folder: str, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    out, pieces, name, begin, size, total = None, [], "", 0, 0, 0
    for batch in batches:
        plain = batch.select(["page_id", "url", "_digest", "_refers_to"]).to_pylist()
        for row, html in zip(plain, batch["html"], strict=True):
            if out is None:
                name, begin, size, total = f"{uuid.uuid4().hex}.warc.gz", 0, 0, 0
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            payload = memoryview(html.as_buffer() or b"")
            member = zlib.compressobj(wbits=31)
            out.write(member.compress(_head(row, len(payload), date)))
            if row["_refers_to"] is None:
                for at in range(0, len(payload), CHUNK):
                    out.write(member.compress(payload[at : at + CHUNK]))
                size += len(payload)
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            size += 500
            if size >= PIECE:
                pieces.append((name, begin, out.tell()))
                begin, total, size = out.tell(), total + size, 0
            if total >= ARCHIVE:
                out.close()
                out = None
    if out is not None:
        if out.tell() > begin:
            pieces.append((name, begin, out.tell()))
        out.close()
    names, begins, ends = zip(*pieces, strict=True) if pieces else ([], [], [])
    yield pa.record_batch(
        {"archive": pa.array([f"{folder}/{n}" for n in names], pa.string()), "begin": pa.array(begins, pa.int64()), "end": pa.array(ends, pa.int64())}
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each of ``pages (page_id, url, html)`` to archives in ``folder``.

    Returns where the records lie: ``archive``, ``begin`` and ``end`` of pieces of
    whole records.  A NULL page is an empty payload.  Of the pages with equal
    payloads of at least 100 bytes, that with the smallest id is stored, and the
    others become revisit records; rows that share this smallest id are all
    stored, and so are rows without an id.  ``folder`` must be one that every
    executor reaches.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html")).withColumn(
        "_digest", F.sha2("html", 256)
    )
    digests = pages.where((F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull()).select("page_id", "_digest")
    shared = digests.groupBy("_digest").agg(F.min("page_id").alias("_refers_to"), F.max("page_id").alias("other")).where("_refers_to < other")
    revisits = digests.join(shared.drop("other"), "_digest").where("page_id > _refers_to").distinct()
    records = pages.join(revisits, ["page_id", "_digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return records.select("page_id", "url", "html", "_digest", "_refers_to").mapInArrow(
        lambda batches: _write(folder, date, batches), "archive string, begin long, end long"
    )


class _Members:
    """The records of one piece of an archive, one after the other, read in chunks."""

    def __init__(self, source, end: int):
        self.source, self.end, self.left = source, end, b""
        self.member, self.ready = None, b""

    def __iter__(self) -> Iterator[_Members]:
        while self.left or self.source.tell() < self.end:
            self.member, self.ready = zlib.decompressobj(wbits=31), b""
            yield self
            while self.more():  # to the end of the member
                self.ready = b""

    def more(self) -> bool:
        """Decompress up to another chunk; false at the end of the record."""
        if self.member.eof:
            return False
        packed = self.member.unconsumed_tail or self.left or self.source.read(min(CHUNK, self.end - self.source.tell()))
        self.left = b""
        if not packed and not self.member.eof:
            raise EOFError("the archive ends inside a record")
        self.ready += self.member.decompress(packed, CHUNK)
        if self.member.eof:
            self.left = self.member.unused_data
        return True

    def head(self) -> dict[str, str]:
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                raise EOFError("a record ends inside its header")
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def read(self, size: int) -> bytes:
        while len(self.ready) < size and self.more():
            pass
        part, self.ready = self.ready[:size], self.ready[size:]
        if len(part) < size:
            raise EOFError("a record ends inside its payload")
        return part


def _chunks(members: _Members, with_data: bool) -> Iterator[tuple]:
    for record in members:
        head = record.head()
        size = int(record.head()["Content-Length"])
        page, refers_to = (int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID"))
        about = (head["WARC-Record-ID"][1:-1], page, head["WARC-Type"], refers_to)
        promised = head["WARC-Payload-Digest"].removeprefix("sha256:")
        if head["WARC-Type"] == "revisit":
            yield *about, 0, None, size, promised, True
            continue
        digest = hashlib.sha256()
        for number, at in enumerate(range(0, max(size, 1), CHUNK)):
            data = record.read(min(CHUNK, size - at))
            digest.update(data)
            last = at + len(data) == size
            if last and digest.hexdigest() != promised:
                raise ValueError(f"the payload of {about[0]} is damaged")
            yield *about, number, data if with_data else None, at + len(data), digest.hexdigest(), last


def read_archives(pieces: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunks of all records in ``pieces``, as :func:`write_archives` returns them.

    A row has ``record_id``, ``page_id``, ``record_type``, ``refers_to`` (a page id),
    ``chunk_no``, ``data``, the payload's ``payload_bytes`` and ``payload_digest``
    (SHA-256) up to and with this chunk, and ``last``.  A revisit record is one
    row without data, with size and digest of the payload it refers to.  A payload
    that does not have the digest in its header is an error.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [c.split()[0] for c in _CHUNKS.split(", ")]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for piece in batch.to_pylist():
                files, path = _file_system(piece["archive"])
                with files.open_input_file(path) as source:
                    source.seek(piece["begin"])
                    rows, held = [], 0
                    for row in _chunks(_Members(source, piece["end"]), with_data):
                        rows.append(row)
                        held += len(row[5] or b"") + 1000
                        if held >= 8 * CHUNK:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    return pieces.mapInArrow(chunks, _CHUNKS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives under the job folder and list what reading them back gives.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    folder = job_dir(spark, "archives")
    pieces = write_archives(read(spark, data_dir, "pages"), folder).checkpoint()
    chunks = read_archives(pieces.repartition(work_partitions(spark)), with_data=False)
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
