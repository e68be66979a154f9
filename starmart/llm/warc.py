"""Web archives as a Spark data source: one gzip member per record, read and written in sequence.

``spark.dataSource.register(WarcDataSource)`` makes the format ``warc`` known.
Each task writes archives of its own, which get their final names when all
tasks have succeeded, so a lost executor leaves no half-written archive behind.
Each archive is read by one task, piece by piece; only one record's payload is
held at a time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType


#: What a writer takes: a record without a payload of its own has ``refers_to``.
WRITE_SCHEMA = "record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
READ_SCHEMA = (
    "archive string, position long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, intact boolean"
)
_READ_COLUMNS = pa.schema(
    [
        ("archive", pa.string()),
        ("position", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("intact", pa.bool_()),
    ]
)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
HEADER_BYTES = 1 << 20
OPEN = ".open"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on shared storage, and the folder's path there."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


def _digest_text(digest: str) -> str:
    """``sha1:`` and the digest in base 32, as archives write it, from its hexadecimal form."""
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _same_digest(declared: str | None, digest: str) -> bool:
    """Whether a declared SHA-1, in base 32 or hexadecimal, is ``digest``; other algorithms are not checked."""
    name, _, value = (declared or "").partition(":")
    return name.lower() != "sha1" or value.lower() in (digest, _digest_text(digest)[5:].lower())


def encoded_record(record: dict, written_at: str) -> bytes:
    """One record as a gzip member.

    A response holds the page behind short HTTP headers.  A revisit holds the
    headers alone and names the record with the same payload.
    """
    payload = record["payload"] or b""
    length = record["payload_bytes"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    revisit = record["refers_to"] is not None
    if not revisit:
        block += payload
    uri = "".join((record["target_uri"] or "").split())  # white space would break the header line
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{record['record_id']}>",
        f"WARC-Date: {written_at}",
        *([f"WARC-Target-URI: {uri}"] if uri else []),
        *([f"WARC-Refers-To: <{record['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"] if revisit else []),
        f"WARC-Payload-Digest: {_digest_text(record['payload_digest'])}",
        f"WARC-Block-Digest: {_digest_text(hashlib.sha1(block).hexdigest())}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    deflate = zlib.compressobj(level=1, wbits=31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return deflate.compress(head) + deflate.compress(block) + deflate.compress(b"\r\n\r\n") + deflate.flush()


class _Member:
    """One gzip member, decompressed as far as it is read."""

    def __init__(self, source, begun: bytes):
        self.source, self.begun = source, begun
        self.inflater = zlib.decompressobj(wbits=31)
        self.ready = b""

    def _more(self) -> bool:
        while not self.inflater.eof:
            data = self.inflater.unconsumed_tail or self.begun or self.source.read(READ_BYTES)
            if data is self.begun:
                self.begun = b""
            if not data:
                raise ValueError("the archive ends inside a record")
            self.ready += self.inflater.decompress(data, READ_BYTES)
            if self.ready:
                return True
        return False

    def line_block(self) -> list[str]:
        """The lines up to the next blank one."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            known = len(self.ready)
            if known > HEADER_BYTES or not self._grow():
                raise ValueError("a record has no end of headers")
        block, self.ready = self.ready[:end], self.ready[end + 4 :]
        return block.decode("utf-8", "replace").split("\r\n")

    def _grow(self) -> bool:
        kept, self.ready = self.ready, b""
        more = self._more()
        self.ready = kept + self.ready
        return more

    def pieces(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in pieces."""
        while length:
            if not self.ready and not self._more():
                raise ValueError("a record is shorter than its content length")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece

    def finish(self) -> bytes:
        """Checks that the record ends here and returns what has been read of the next one."""
        while self._more_after_end():
            pass
        if self.ready.strip(b"\r\n"):
            raise ValueError("a record is longer than its content length")
        return self.inflater.unused_data + self.begun

    def _more_after_end(self) -> bool:
        return len(self.ready) <= 4 and self._grow()


def _fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source, archive: str) -> Iterator[dict]:
    """All records of one archive, in order.

    ``intact`` says whether the SHA-1 digests that a record declares are those
    of its content.  The digest of a response is the computed one, that of a
    revisit, which has no payload, the declared one.
    """
    rest, position = source.read(READ_BYTES), 0
    while rest:
        member = _Member(source, rest)
        version, *lines = member.line_block()
        if not version.startswith("WARC/"):
            raise ValueError(f"{archive}: no record at byte {position}")
        head = _fields(lines)
        kind, left = head.get("warc-type", ""), int(head["content-length"])
        block_hash, payload_hash, payload = hashlib.sha1(), hashlib.sha1(), bytearray()
        http: dict[str, str] = {}
        opened = not head.get("content-type", "").startswith("application/http")
        begun = b""
        for piece in member.pieces(left):
            block_hash.update(piece)
            if not opened:
                begun += piece
                end = begun.find(b"\r\n\r\n")
                if end < 0:
                    continue
                http = _fields(begun[:end].decode("latin-1").split("\r\n")[1:])
                opened, piece = True, begun[end + 4 :]
            payload_hash.update(piece)
            payload += piece
        rest = member.finish() or source.read(READ_BYTES)
        declared = head.get("warc-payload-digest")
        digest, revisit = payload_hash.hexdigest(), kind == "revisit"
        stated = (declared or "").partition(":")[2]
        if revisit and len(stated) == 32:
            digest = base64.b32decode(stated.upper()).hex()
        elif revisit:
            digest = stated.lower() or None
        yield {
            "archive": archive,
            "position": position,
            "record_type": kind,
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_digest": digest,
            "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
            "payload": None if revisit else bytes(payload),
            "intact": _same_digest(head.get("warc-block-digest"), block_hash.hexdigest())
            and (revisit or _same_digest(declared, digest)),
        }
        position = source.tell() - len(rest)


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = file_system(self.path)
        store.create_dir(folder, recursive=True)
        written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, out, size = [], None, 0
        for batch in iterator:
            for n in range(batch.num_rows):
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(files[-1] + OPEN, compression=None), 0
                member = encoded_record(batch.slice(n, 1).to_pylist()[0], written_at)
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder = file_system(self.path)
        store.create_dir(folder, recursive=True)
        for name in (f for m in messages if m for f in m.files):
            store.move(name + OPEN, name)

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = file_system(self.path)
        for name in (f for m in messages if m for f in m.files):
            store.delete_file(name + OPEN)


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[InputPartition]:
        store, folder = file_system(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        archives = sorted(f.path for f in found if f.path.endswith(".warc.gz"))
        return [InputPartition(a) for a in archives] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        store, _ = file_system(self.path)
        with store.open_input_file(partition.value) as source:
            rows, size = [], 0
            for record in read_records(source, partition.value):
                rows.append(record)
                size += len(record["payload"] or b"")
                if size > BATCH_BYTES or len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, _READ_COLUMNS)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _READ_COLUMNS)


class WarcDataSource(DataSource):
    """Format ``warc``: a folder of ``.warc.gz`` archives.  Writes take ``WRITE_SCHEMA`` and mode ``append``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only ever added: use mode append")
        return _Writer(self.options["path"])


#: Copies of one payload are dealt over so many join keys, so that a page found everywhere stays in no single task.
SHARES = 64
RECORD_PREFIX = "urn:page:"


def page_records(pages: DataFrame, *, least_bytes: int = 1000) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as records to write, in ``WRITE_SCHEMA``.

    Of pages with equal html of at least ``least_bytes`` bytes, that with the
    largest id keeps it, and the others refer to it.  Missing html is empty.  A
    page without an id, and every row that repeats the id of the one that keeps
    the html, is written with its own html.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), html.alias("payload")).withColumns(
        {
            "same": F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256)),
            "share": F.pmod(F.xxhash64("id"), F.lit(SHARES)),
        }
    )
    counted = rows.where("same is not null").groupBy("same", "share").agg(F.max("id").alias("top"), F.count("*").alias("n"))
    copies = Window.partitionBy("same")  # one row per share
    kept = counted.select("same", "share", F.max("top").over(copies).alias("kept"), F.sum("n").over(copies).alias("n"))
    placed = rows.join(kept.where("n > 1").drop("n"), ["same", "share"], "left")
    refers = F.when(F.col("id") != F.col("kept"), F.concat(F.lit(RECORD_PREFIX), "kept"))
    return placed.select(
        F.coalesce(F.concat(F.lit(RECORD_PREFIX), "id"), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        F.col("uri").alias("target_uri"),
        refers.alias("refers_to"),
        F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(refers.isNull(), F.col("payload")).alias("payload"),
    )


def page_id(record_id: str) -> Column:
    """The page that a record id names; NULL for other records."""
    return F.regexp_extract(record_id, f"^{RECORD_PREFIX}(-?[0-9]+)$", 1).try_cast("bigint")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Adds archives with one record per page to ``folder``."""
    pages.sparkSession.dataSource.register(WarcDataSource)
    page_records(pages).write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, in ``READ_SCHEMA``."""
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").load(folder)
