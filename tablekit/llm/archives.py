"""WARC archives as a Spark data source, and the archiving of crawled pages.

    spark.dataSource.register(WarcSource)
    spark.read.format("warc").load(folder).where("record_type = 'response'")
    records.write.format("warc").mode("append").save(folder)

Every record is a gzip member of its own, as web archives usually are. Headers are parsed first.
The payload of a record is skipped if a pushed-down filter rejects the headers or if the schema asked
for has no ``payload``.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from tablekit.llm.texts import load
from tablekit.session import fresh_folder

# WARC header field of each text column.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
HEADER_SCHEMA = ", ".join(f"{name} STRING" for name in FIELDS) + ", payload_length BIGINT"
RECORD_SCHEMA = HEADER_SCHEMA + ", payload BINARY"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A task reads about this many compressed bytes; batches hold about this many payload bytes.
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
MANIFEST = "_files.json"
MIN_SHARED_BYTES = 1000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; ``file:/x`` is read as ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def format_record(row: dict) -> bytes:
    """One record. A revisit keeps the HTTP header of its page but not the payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % length) + (b"" if revisit else payload)
    lines = ["WARC/1.1"]
    # A line break inside a value would end the field.
    lines += [f"{field}: {' '.join(row[name].split())}" for name, field in FIELDS.items()
              if row[name] is not None]
    if revisit:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_fields(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Lower-cased header fields up to the blank line, and the bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, colon, value = line.decode(errors="replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields, size


@dataclass
class Split(InputPartition):
    """Records of one file; without an end the file is read to its end."""

    path: str
    start: int = 0
    end: int | None = None


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    splits: list[int]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.names = path, schema.names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and IN filters on header fields; Spark applies the others."""
        for rule in filters:
            if isinstance(rule, (EqualTo, In)) and len(rule.attribute) == 1 and rule.attribute[0] in FIELDS:
                values = {rule.value} if isinstance(rule, EqualTo) else set(rule.value)
                name = rule.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values - {None}
            else:
                yield rule

    def partitions(self) -> Sequence[Split]:
        """Ranges that the writer noted, or every archive file of a folder from elsewhere."""
        store, path = open_store(self.path)
        if store.get_file_info(path).type == fs.FileType.File:
            return [Split(path)]
        if store.get_file_info(f"{path}/{MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{path}/{MANIFEST}") as stream:
                files = json.loads(stream.read())
            return [Split(f"{path}/{name}", start, end) for name, splits in files.items()
                    for start, end in zip(splits, splits[1:])]
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [Split(info.path) for info in found
                if info.path.endswith((".warc", ".warc.gz"))]

    def read(self, split: Split) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        if split.end is None:
            raw = store.open_input_file(split.path)
        else:
            with store.open_input_file(split.path) as file:
                raw = io.BytesIO(file.read_at(split.end - split.start, split.start))
        stream = gzip.GzipFile(fileobj=raw) if split.path.endswith(".gz") else io.BufferedReader(raw)
        types = {"payload_length": pa.int64(), "payload": pa.binary()}

        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row.get(name) for row in rows], types.get(name, pa.string()))
                 for name in self.names], self.names)

        rows, size = [], 0
        for row in self.records(stream):
            rows.append(row)
            size += 500 + len(row.get("payload") or b"")
            if size >= BATCH_BYTES:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)

    def records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        """The records that the pushed filters let through."""
        while version := stream.readline():
            if not version.strip():
                continue
            fields, _ = read_fields(stream)
            row = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
            left = int(fields.get("content-length", 0))
            if all(row[name] in values for name, values in self.wanted.items()):
                row["payload_length"] = left
                if fields.get("content-type", "").startswith("application/http"):
                    http, size = read_fields(stream)
                    left -= size
                    row["payload_length"] = int(http.get("content-length", left))
                if "payload" in self.names and row["record_type"] != "revisit":
                    row["payload"] = stream.read(left)
                    left = 0
                yield row
            stream.seek(left, io.SEEK_CUR)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file of its own; only files of committed tasks enter the manifest."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, path = open_store(self.path)
        store.create_dir(path)
        name, at, splits = f"{uuid.uuid4().hex}.warc.gz", 0, [0]
        with store.open_output_stream(f"{path}/{name}", compression=None) as stream:
            for batch in batches:
                for row in batch.to_pylist():
                    at += stream.write(gzip.compress(format_record(row), 5, mtime=0))
                    if at - splits[-1] >= SPLIT_BYTES:
                        splits.append(at)
        return WrittenFile(name, splits if splits[-1] == at and at else [*splits, at])

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, path = open_store(self.path)
        store.create_dir(path)
        files = {message.name: message.splits for message in messages if message}
        with store.open_output_stream(f"{path}/{MANIFEST}") as stream:
            stream.write(json.dumps(files).encode())


class WarcSource(DataSource):
    """``format("warc")``: reads any folder of WARC files, and writes a new one."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        store, path = open_store(self.options["path"])
        if overwrite or store.get_file_info(f"{path}/{MANIFEST}").type != fs.FileType.NotFound:
            raise ValueError(f"archives are only written to a new folder: {path}")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` and its filter push-down available in a session."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """One archive record per page (page_id, url, html).

    Of pages with equal content of at least ``min_shared_bytes``, the one with the largest id is a
    response and the others refer to it without content. Null content is empty. Rows that repeat an id
    are pages of their own, each with its own content. A page without an id can refer to another one,
    but none refers to it. Equal content is found by digest alone; content takes part in one join, by
    page id and digest.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html.cast("binary"))
    digests = (pages.where(F.octet_length(html) >= min_shared_bytes)
               .select("page_id", digest.alias("digest")).distinct())
    shared = (digests.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1 AND kept IS NOT NULL").drop("pages"))
    revisits = (digests.join(shared, "digest").where("NOT page_id <=> kept")
                .select(F.col("page_id").alias("later_id"), "digest", "kept"))
    urn = "<urn:page:{}>".format
    revisit = F.col("kept").isNotNull()
    content = pages.select("page_id", "url", html.cast("binary").alias("payload"), digest.alias("own_digest"))
    return (content.join(revisits, F.col("page_id").eqNullSafe(F.col("later_id"))
                         & (F.col("own_digest") == F.col("digest")), "left")
            .select(F.format_string(urn("%d"), "page_id").alias("record_id"),
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                    F.col("url").alias("target_uri"),
                    F.concat(F.lit("sha1:"), "own_digest").alias("payload_digest"),
                    F.when(revisit, F.format_string(urn("%d"), "kept")).alias("refers_to"),
                    F.octet_length("payload").cast("long").alias("payload_length"),
                    F.when(~revisit, F.col("payload")).alias("payload")))


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` as WARC files into the new folder ``folder``."""
    register(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive holds per page: size and SHA-1 of the content, record type and reference.

    Size and digest of a response are taken from the content read back, those of a revisit from its
    headers, so the content of no revisit is looked for. A page without an id comes back without one.
    """
    register(spark)

    def id_in(urn: str) -> Column:
        return F.regexp_extract(urn, r"(-?\d+)>$", 1).try_cast("long")

    page_id = id_in("record_id").alias("page_id")
    responses = (spark.read.format("warc").load(folder).where("record_type = 'response'")
                 .select(page_id, F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.sha1("payload").alias("payload_digest"), "record_type",
                         F.lit(None).cast("long").alias("refers_to")))
    revisits = (spark.read.format("warc").schema(HEADER_SCHEMA).load(folder)
                .where("record_type = 'revisit'")
                .select(page_id, F.col("payload_length").alias("payload_bytes"),
                        F.replace("payload_digest", F.lit("sha1:"), F.lit("")).alias("payload_digest"),
                        "record_type",
                        id_in("refers_to").alias("refers_to")))
    return responses.unionByName(revisits)


def archive_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` under ``spark.checkpoint.dir`` and list what the archive holds."""
    target = fresh_folder(spark, "archive")
    archive_pages(load(spark, folder, "pages"), target)
    return archived_pages(spark, target)
