"""Removal of lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import load, raw_texts
from tablekit.session import checkpoint_root

MIN_KEY_CHARACTERS = 10


def line_key(line: bytes) -> bytes:
    """Lines are the same if they differ only in outer white space and the case of A-Z."""
    return line.strip().lower()


def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line long enough to compare: 128-bit hash in two halves, document, position."""
    for batch in batches:
        ids, counts, positions, digests = batch.column(0), [], [], []
        for text in raw_texts(batch.column(1)):
            before = len(positions)
            for position, line in enumerate(text.split(b"\n")):
                key = line_key(line)
                if len(key) >= MIN_KEY_CHARACTERS and len(key.decode(errors="replace")) >= MIN_KEY_CHARACTERS:
                    digests.append(xxhash.xxh3_128_digest(key))
                    positions.append(position)
            counts.append(len(positions) - before)
        halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        rows = np.repeat(np.arange(len(ids)), counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), ids.take(pa.array(rows)),
             pa.array(positions, pa.int32())], ["high", "low", "doc_id", "position"])


def later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and report lines that an earlier document holds already.

    Only the current line and the first document holding it are remembered. The partition's first
    line may have begun in the partition before, so its rows keep their hash and are settled later;
    the last line is reported once more, without a position, for the partition after.
    """
    names = ["high", "low", "first_doc", "doc_id", "position"]
    run, opening = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, position = (column.to_numpy() for column in batch.columns)
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        starts = np.flatnonzero(new)
        first = doc[starts]
        if run is not None:
            if run[:2] == (high[0], low[0]):
                first[0] = run[2]
            else:
                opening = False
        number = np.cumsum(new) - 1
        first_doc = first[number]
        is_open = (number == 0) & opening
        told = is_open | (doc != first_doc)
        closed = ~is_open[told]
        yield pa.RecordBatch.from_arrays(
            [pa.array(high[told], mask=closed), pa.array(low[told], mask=closed),
             pa.array(first_doc[told]), pa.array(doc[told]), pa.array(position[told])], names)
        run = (high[-1], low[-1], first[-1])
        opening = opening and len(starts) == 1
    if run is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([run[0]], pa.int64()), pa.array([run[1]], pa.int64()),
             pa.array([run[2]], pa.int64()), pa.array([run[2]], pa.int64()),
             pa.array([None], pa.int32())], names)


def pack_bitmap(dropped: pa.Array) -> pa.Array:
    """Compressed bits per document, 1 for a kept line; lines past the end of the bits are kept."""
    bitmaps = []
    for positions in dropped.to_pylist():
        keep = np.ones(8 * (max(positions) // 8 + 1), bool)
        keep[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(bitmaps, pa.binary())


def shared_line_bitmaps(documents: DataFrame) -> DataFrame:
    """(doc_id, keep): which lines to keep, for every document that loses at least one line.

    A line found in several documents stays only in the one with the smallest id, there with all
    its repeats. Lines with a key under ``MIN_KEY_CHARACTERS`` characters stay everywhere, and so
    do the lines of rows with a null ``doc_id``, which are compared with nothing.

    Hashes are dealt out by range of (line, document), not by line alone, so a line that a third
    of all documents hold spreads over many tasks. What a task cannot know is the first document
    of a line that began in the task before: each task tells at most two such lines, and that
    small table settles the rest.
    """
    checkpoint_root(documents.sparkSession)
    hashes = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        hash_lines, "high BIGINT, low BIGINT, doc_id BIGINT, position INT")
    ordered = (hashes.repartitionByRange("high", "low", "doc_id")
               .sortWithinPartitions("high", "low", "doc_id", "position"))
    told = ordered.mapInArrow(
        later_occurrences,
        "high BIGINT, low BIGINT, first_doc BIGINT, doc_id BIGINT, position INT").checkpoint()
    edges = (told.where("high IS NOT NULL").groupBy("high", "low")
             .agg(F.min("first_doc").alias("edge_doc")))
    dropped = (told.where("position IS NOT NULL")
               .join(F.broadcast(edges), ["high", "low"], "left")
               .where(F.col("doc_id") != F.coalesce("edge_doc", "first_doc")))
    return (dropped.groupBy("doc_id").agg(F.collect_list("position").alias("positions"))
            .select("doc_id", F.arrow_udf(pack_bitmap, "binary")("positions").alias("keep")))


def keep_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Text without its dropped lines, with the numbers of lines before and dropped."""
    n_lines, n_dropped, kept = [], [], []
    for text, bitmap in zip(raw_texts(texts), bitmaps.to_pylist()):
        lines = text.split(b"\n")
        n_lines.append(len(lines))
        if bitmap is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            stays = np.ones(len(lines), bool)
            known = min(len(keep), len(lines))
            stays[:known] = keep[:known]
            lines = [line for line, stay in zip(lines, stays) if stay]
        n_dropped.append(n_lines[-1] - len(lines))
        kept.append(b"\n".join(lines))
    return pa.StructArray.from_arrays(
        [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
         pa.array(kept, pa.binary()).cast(pa.string())], ["n_lines", "n_dropped", "kept_text"])


def drop_shared_lines(documents: DataFrame) -> DataFrame:
    """``document`` (a struct of all input columns) and ``lines`` (n_lines, n_dropped, kept_text).

    A null text counts as one empty line and is kept as empty text. Rows that repeat a ``doc_id``
    count as one document, and each loses the lines that the id loses.
    """
    bitmaps = shared_line_bitmaps(documents)
    keep = F.arrow_udf(keep_lines, "n_lines BIGINT, n_dropped BIGINT, kept_text STRING")
    return (documents.select(F.struct("*").alias("document"))
            .join(bitmaps, F.col("document.doc_id") == F.col("doc_id"), "left")
            .select("document", keep("document.text", "keep").alias("lines")))


def dedup_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that stays."""
    documents = load(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "document.doc_id", "lines.n_lines", "lines.n_dropped",
        F.sha2("lines.kept_text", 256).alias("kept_sha256"))
