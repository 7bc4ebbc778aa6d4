"""WARC archives written and read by Spark tasks as a table of record chunks.

Writing: every task streams its records into gzip-compressed archives, one
gzip member a record, under a name of its own, and reports the finished
archives.  The report is stored as Parquet, so only archives of successful
tasks are ever read; what a lost task left behind is ignored.

Reading: an oversized payload never becomes one value.  A record comes as
rows of at most ``chunk_bytes`` payload bytes with a record identifier and a
chunk number; each row carries the payload's size and digest up to its end,
so a record's last row holds those of the whole payload.

Archives are opened with pyarrow's file systems, so the folder may be local
to a shared mount or a URI of a store that pyarrow reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoverykit.operators.skew import splittable_join

_ARCHIVE = T.StructType([T.StructField("archive", T.StringType()), T.StructField("records", T.LongType())])
_CHUNK = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("data", T.BinaryType()),
    T.StructField("last", T.BooleanType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType())])
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str):
    """pyarrow's file system for a URI or absolute path, and the path in it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def find_revisits(records: DataFrame, id_column: str, payload_column: str, min_bytes: int = 0) -> DataFrame:
    """``records`` plus ``refers_to``: the smallest id among rows with an equal payload.

    It is null for that smallest row itself (also if the row is repeated) and
    for payloads under ``min_bytes``.  A null payload counts as empty.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    hashed = records.drop("refers_to").withColumn("payload_sha1", F.sha1(payload))
    first = (hashed.where(F.octet_length(payload) >= min_bytes)
             .groupBy("payload_sha1").agg(F.min(id_column).alias("refers_to")))
    joined = splittable_join(hashed, first, "payload_sha1", "left")
    own = F.col("refers_to").eqNullSafe(F.col(id_column)) | (F.octet_length(payload) < min_bytes)
    return joined.withColumn("refers_to", F.when(~own, F.col("refers_to"))).drop("payload_sha1")


def _header(lines: list[tuple[str, str]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in lines), "", ""]).encode()


def _record_urn(record_id) -> str:
    return f"<urn:record:{quote(str(record_id), safe='')}>" if record_id is not None else "<urn:record:>"


def _record_id(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:record:"):-1]) or None if urn else None


class _ArchiveWriter:
    """Writes records into one archive after another, a new one once ``archive_bytes`` are written."""

    def __init__(self, folder: str, archive_bytes: int, chunk_bytes: int, date: str):
        self.folder, self.archive_bytes, self.chunk_bytes, self.date = folder, archive_bytes, chunk_bytes, date
        self.file, self.done = None, []

    def _start(self) -> None:
        name = f"{self.folder}/{uuid.uuid4().hex}.warc.gz"
        system, path = _open(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.name, self.records = system.open_output_stream(path), name, 0

    def write(self, record_id, uri: str | None, payload, refers_to) -> None:
        if self.file is None:
            self._start()
        data = memoryview(payload.encode() if isinstance(payload, str) else payload or b"")
        parts = [data[i:i + self.chunk_bytes] for i in range(0, len(data), self.chunk_bytes)]
        digest = hashlib.sha1()
        for part in parts:
            digest.update(part)
        http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(data)))],
                       "HTTP/1.1 200 OK")
        revisit = refers_to is not None
        fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_urn(record_id)),
                  ("WARC-Date", self.date), ("WARC-Target-URI", quote(uri or "", safe=":/?#[]@!$&'()*+,;=%~")),
                  ("Content-Type", "application/http; msgtype=response"),
                  ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
                  ("Content-Length", str(len(http) + (0 if revisit else len(data))))]
        if revisit:
            fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_urn(refers_to))]
        with gzip.GzipFile(fileobj=self.file, mode="wb", compresslevel=1, mtime=0) as member:
            member.write(_header(fields, "WARC/1.1") + http)
            for part in () if revisit else parts:
                member.write(part)
            member.write(b"\r\n\r\n")
        self.records += 1
        if self.file.tell() >= self.archive_bytes:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.done.append((self.name, self.records))
            self.file = None


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 1 << 30, chunk_bytes: int = 1 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``record_id, target_uri, payload, refers_to`` rows; returns the archives (``archive, records``).

    A row with ``refers_to`` becomes a revisit record without payload, any
    other a response record.  ``date`` goes into every record.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = _ArchiveWriter(f"{folder}/archives", archive_bytes, chunk_bytes, date)
        for batch in batches:
            for row in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns)):
                writer.write(*row)
        writer.close()
        yield pd.DataFrame(writer.done, columns=_ARCHIVE.names)

    (records.select(F.col("record_id").cast("string"), "target_uri", "payload", F.col("refers_to").cast("string"))
     .mapInPandas(write, _ARCHIVE).write.parquet(f"{folder}/list"))
    return records.sparkSession.read.schema(_ARCHIVE).parquet(f"{folder}/list")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case; empty at the archive's end."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, colon, value = line.decode("utf-8", "replace").strip().partition(":")
        found[name.lower() if colon else ""] = value.strip()
    return found


def _read_records(stream, chunk_bytes: int) -> Iterator[tuple]:
    while fields := _fields(stream):
        left = int(fields["content-length"])
        at = stream.tell()
        http = _fields(stream)
        left -= stream.tell() - at
        kind, stated = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
        key = (_record_id(fields["warc-record-id"]), kind, fields.get("warc-target-uri"),
               _record_id(fields.get("warc-refers-to")))
        if kind == "revisit":
            yield *key, 0, None, True, int(http["content-length"]), stated
        else:
            digest, size, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise ValueError(f"record {key[0]} ends early")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                yield *key, chunk, data, not left, size, _base32(digest)
                chunk += 1
                if not left:
                    break
            if _base32(digest) != stated:
                raise ValueError(f"record {key[0]} does not match its digest")
        stream.read(4)


def read_archives(archives: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The records of archives (column ``archive``) as chunk rows, see the module's text.

    A revisit record is one row without data; its size and digest are those
    it states.  An empty payload is one row of no bytes.  A payload that does
    not match its stated digest raises an error.  Without ``with_data`` payloads
    are read and verified, but ``data`` is null.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for archive in batch["archive"]:
                system, path = _open(archive)
                with system.open_input_stream(path) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw)) as stream:
                    for row in _read_records(stream, chunk_bytes):
                        rows.append(row if with_data else (*row[:5], None, *row[6:]))
                        held += len(rows[-1][5] or b"") + 500
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=_CHUNK.names)
                            rows, held = [], 0
        yield pd.DataFrame(rows, columns=_CHUNK.names)

    count = max(1, archives.count())
    return archives.select("archive").repartition(count).mapInPandas(read, _CHUNK)
