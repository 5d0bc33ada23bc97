"""WARC archives: a writer, and a Spark data source that reads them.

The writer turns pages into archives in a folder that all executors share. Pages with equal payloads
are stored once; the others revisit that record and carry its payload's length and digest.

The data source plans one partition a file. It takes over equality filters on the record type and on
any header column, reads a record's headers first, and passes over the payloads of records that a
filter turns down or of which no payload is wanted. Besides the length and digest that the headers give, it
can measure those of the payload as it is stored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition
from pyspark.sql.types import StructType

# Column of the data source by the header that fills it.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
# Columns for which the payload is read.
MEASURED = frozenset(("payload", "stored_bytes", "stored_digest"))
_DIGEST = "sha1:"


def _record_id(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_archives(pages: DataFrame, path: str, min_shared_bytes: int = 0) -> None:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new files under ``path``.

    The payload is the html in UTF-8; null counts as empty. Of records with equal payloads of at least
    ``min_shared_bytes`` bytes, the one with the largest page id is a response and the others revisit
    it. A file appears under its final name once it is complete, so a task that runs twice leaves one.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only digests that occur more than once are joined; by far the fewest do.
    shared = (
        rows.where(F.octet_length("payload") >= min_shared_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "kept")
    )
    table = f"{path}/shared-payloads"
    shared.write.parquet(table)  # its size is known to the join that reads it
    rows = rows.join(spark.read.parquet(table), "digest", "left")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        context = TaskContext.get()
        name = f"{folder}/part-{context.partitionId():05d}"
        draft = f"{name}.{context.taskAttemptId()}.tmp"
        count = 0
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(draft) as out:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                    revisit = row["kept"] is not None and row["kept"] != row["page_id"]
                    body = b"" if revisit else row["payload"]
                    digest = _base32(bytes.fromhex(row["digest"]))
                    headers = {
                        "WARC-Type": "revisit" if revisit else "response",
                        "WARC-Record-ID": _record_id(row["page_id"]),
                        "WARC-Date": date,
                        "WARC-Target-URI": (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
                        "WARC-Payload-Digest": _DIGEST + digest,
                        "X-Payload-Length": len(row["payload"]),
                        "Content-Length": len(body),
                    }
                    if revisit:
                        headers["WARC-Refers-To"] = _record_id(row["kept"])
                    out.write(b"WARC/1.1\r\n" + "".join(f"{h}: {v}\r\n" for h, v in headers.items()).encode() + b"\r\n")
                    out.write(body)
                    out.write(b"\r\n\r\n")
                    count += 1
        store.move(draft, f"{name}.warc")
        yield pa.record_batch({"n": [count]})

    rows.select("page_id", "url", "payload", "digest", "kept").mapInArrow(written, "n long").agg(F.sum("n")).collect()


class ArchiveFile(InputPartition):
    """One archive to read."""

    def __init__(self, uri: str) -> None:
        super().__init__(uri)
        self.uri = uri


class WarcReader(DataSourceReader):
    """Reads archives with the filters that it took over."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.columns = path, schema.fieldNames()
        self.wanted: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in HEADERS and f.attribute[0] not in self.wanted:
                self.wanted[f.attribute[0]] = str(f.value)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(folder, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.path.endswith(".warc")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.uri) as file:
            source = _Lines(file)
            while source.line():  # the version; nothing stands at the end
                headers: dict[str, str] = {}
                while line := source.line().rstrip(b"\r\n"):
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    headers[name.lower()] = value.strip()
                length = int(headers.get("content-length", 0))
                record = {c: _value(c, headers.get(h.lower())) for c, h in HEADERS.items()}
                if any(str(record[c]) != v for c, v in self.wanted.items()):
                    source.skip(length + 4)
                    continue
                if not MEASURED.isdisjoint(self.columns):
                    payload = record["payload"] = source.take(length)
                    source.skip(4)
                    record["stored_bytes"] = len(payload)
                    if "stored_digest" in self.columns:
                        record["stored_digest"] = _base32(hashlib.sha1(payload).digest())
                else:
                    source.skip(length + 4)
                yield tuple(record[c] for c in self.columns)


def _value(column: str, text: str | None) -> object:
    if text is None or column != "payload_bytes":
        return text.removeprefix(_DIGEST) if text and column == "payload_digest" else text
    return int(text)


class _Lines:
    """Lines, and runs of bytes to take or skip, of a file that is read in pieces."""

    def __init__(self, file, piece: int = 1 << 16) -> None:
        self.file, self.piece, self.held, self.at = file, piece, b"", 0

    def line(self) -> bytes:
        while (end := self.held.find(b"\n", self.at)) < 0:
            more = self.file.read(self.piece)
            if not more:
                end = len(self.held) - 1
                break
            self.held, self.at = self.held[self.at :] + more, 0
        line, self.at = self.held[self.at : end + 1], end + 1
        return line

    def take(self, n: int) -> bytes:
        missing = n - (len(self.held) - self.at)
        out = self.held[self.at : self.at + n] + (self.file.read(missing) if missing > 0 else b"")
        self.at = min(len(self.held), self.at + n)
        return out

    def skip(self, n: int) -> None:
        held = len(self.held) - self.at
        if n > held:
            self.file.seek(self.file.tell() + n - held)
        self.at = min(len(self.held), self.at + n)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema without ``payload`` and ``stored_`` columns reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary, stored_bytes long, stored_digest string"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def read_archives(spark: SparkSession, path: str, columns: str | None = None) -> DataFrame:
    """The records of all archives under ``path``; ``columns`` is a schema of those wanted."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc")
    return (reader.schema(columns) if columns else reader).load(path)


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for every record under ``path``.

    Length and digest are those of the payload as read. A revisit has none of its own, so its headers give them.
    """
    columns = "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long, stored_bytes long, stored_digest string"
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path, columns).select(
        page_number("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.col("stored_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("stored_digest")).alias("payload_digest"),
        "record_type", page_number("refers_to").alias("refers_to"),
    )


def page_number(record_id: str) -> Column:
    """The page id in a record id column."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
