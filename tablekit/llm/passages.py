"""Removal of passages that stand in an earlier document, or earlier in the same one, already.

Passages that recur are confirmed first. Every window of twenty words has an anchor, the five words in it
with the smallest hash, so equal windows have equal anchors. Comparing windows with the same anchor finds
those that recur and the first place of each. The recurring passages are then read from those places and
compiled into automata, which find every occurrence in the text of the documents word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import load, raw_texts, slices
from tablekit.session import checkpoint_root

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
# Bytes kept of a window's hash. They are compared only between windows with the same anchor hash.
MARK_BYTES = 5
# Longest passage as one pattern, in windows, and words of the patterns that one automaton holds.
PASSAGE_WINDOWS = 200
AUTOMATON_WORDS = 200_000

ANCHORS = "anchor BIGINT, doc_id BIGINT, start BIGINT, marks BINARY"
RECURRING = "doc_id BIGINT, start BIGINT, windows BIGINT, first_doc BIGINT, first_start BIGINT"
CONFIRMED = f"{RECURRING}, anchor BIGINT, mark BIGINT"
PASSAGES = "doc_id BIGINT, first_doc BIGINT, first_start BIGINT, length BIGINT"


def names(schema: str) -> list[str]:
    return [field.split(" ")[0] for field in schema.split(", ")]


def spread(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash, so that their order says nothing about the words."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def row_hashes(hashes: np.ndarray, parts: int, apart: int) -> np.ndarray:
    """Hash of every ``parts`` entries that lie ``apart`` from each other."""
    size = max(0, len(hashes) - (parts - 1) * apart)
    total = np.zeros(size, np.uint64)
    for part in range(parts):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[part * apart:part * apart + size]
    return spread(total)


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor: its hash, the first window it stands for, and a mark for each such window."""
    for batch in slices(batches):
        words, sizes = [], []
        for text in raw_texts(batch.column("text")):
            found = text.split()
            sizes.append(len(found))
            words += found
        distinct = dict.fromkeys(words)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        numbers = dict(zip(distinct, range(len(distinct))))
        codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        fives = row_hashes(hashes[codes], ANCHOR_WORDS, 1)
        marks = row_hashes(fives, WINDOW_WORDS // ANCHOR_WORDS, ANCHOR_WORDS)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.flatnonzero(doc[:len(marks)] == doc[WINDOW_WORDS - 1:])
        if not len(starts):
            continue
        choices = np.lib.stride_tricks.sliding_window_view(fives, WINDOW_WORDS - ANCHOR_WORDS + 1)
        anchor = starts + choices[starts].argmin(axis=1)
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        kept = np.ascontiguousarray(marks[starts].view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES])
        offsets = np.append(new, len(starts)).astype(np.int32) * MARK_BYTES
        first = starts[new]
        before = np.cumsum(sizes) - sizes
        yield pa.RecordBatch.from_arrays(
            [pa.array(fives[anchor[new]].view(np.int64)), batch.column("doc_id").take(pa.array(doc[first])),
             pa.array(first - before[doc[first]]),
             pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])],
            names(ANCHORS))


def windows_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``rows`` from ``find_anchors``: its row, and (anchor, mark, document, start)."""
    marks = rows.column("marks").to_pylist()
    counts = np.fromiter(map(len, marks), np.int64, len(marks)) // MARK_BYTES
    row = np.repeat(np.arange(len(marks)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    wide = np.zeros((len(row), 8), np.uint8)
    wide[:, :MARK_BYTES] = np.frombuffer(b"".join(marks), np.uint8).reshape(-1, MARK_BYTES)
    anchor, doc, start = (rows.column(name).to_numpy()[row] for name in ("anchor", "doc_id", "start"))
    return row, np.stack([anchor, wide.reshape(-1).view(np.int64), doc, start + within])


def starts_anew(equal: list[np.ndarray], moving: list[np.ndarray], step: np.ndarray) -> np.ndarray:
    """True where a row does not go on where the one before ends, ``step`` places after its start."""
    anew = np.ones(len(step), bool)
    anew[1:] = np.any([column[1:] != column[:-1] for column in equal]
                      + [column[1:] != column[:-1] + step[:-1] for column in moving], axis=0)
    return anew


def open_windows(windows: np.ndarray) -> pa.RecordBatch:
    """Windows that other tasks may hold at an earlier place."""
    anchor, mark, doc, start = map(pa.array, windows)
    nothing = pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays(
        [doc, start, pa.array(np.ones(len(doc), np.int64)), nothing, nothing, anchor, mark], names(CONFIRMED))


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream anchors sorted by hash, document and start, and report windows with an earlier place.

    Of the anchor at hand only the first place of each distinct window is remembered. The first and the
    last anchor of a partition may lie in others too, so their first places are reported as open.
    """
    known, opening = np.empty((4, 0), np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        opening = anchor[0] if opening is None else opening
        same = np.diff(anchor) == 0
        wanted = np.append(same, True) | np.insert(same, 0, True) | (anchor == opening)
        row, fresh = windows_of(batch.filter(pa.array(wanted)))
        row, windows = np.append(np.full(known.shape[1], -1), row), np.concatenate([known, fresh], axis=1)
        # Windows come by document and start, and sorting keeps that order among equal ones.
        order = np.lexsort(windows[1::-1])
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(windows[:2, order]) != 0).any(0)
        first = np.empty_like(order)
        first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = np.flatnonzero((windows[2:] != windows[2:, first]).any(0) & (row >= 0))
        places = doc, start, first_doc, first_start = *windows[2:, later], *windows[2:, first[later]]
        begins = np.flatnonzero(starts_anew([row[later], doc, first_doc], [start, first_start], np.ones(len(later), int)))
        doc, start, first_doc, first_start = (pa.array(column[begins]) for column in places)
        nothing = pa.nulls(len(begins), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [doc, start, pa.array(np.diff(np.append(begins, len(later)))), first_doc, first_start, nothing, nothing],
            names(CONFIRMED))
        firsts = windows[:, first == np.arange(len(first))]
        known = firsts[:, firsts[0] == anchor[-1]]
        if anchor[0] <= opening < anchor[-1]:
            yield open_windows(firsts[:, firsts[0] == opening])
    yield open_windows(known)


def recurring_windows(documents: DataFrame) -> DataFrame:
    """Rows of ``RECURRING``: rows of windows that stand at an earlier place already, and that place."""
    anchors = documents.select("doc_id", "text").mapInArrow(find_anchors, ANCHORS)
    order = ("anchor", "doc_id", "start")
    told = (anchors.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(confirm, CONFIRMED).checkpoint())
    unsettled = told.where("anchor IS NOT NULL").select("anchor", "mark", "doc_id", "start", "windows")
    firsts = (unsettled.groupBy("anchor", "mark")
              .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
              .where("times > 1"))
    later = (unsettled.join(firsts, ["anchor", "mark"])
             .where("doc_id != first.doc_id OR start != first.start")
             .select("doc_id", "start", "windows", "first.doc_id", "first.start"))
    return told.where("anchor IS NULL").select(names(RECURRING)).union(later)


def join_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the recurring windows of each document to passages of at most ``PASSAGE_WINDOWS`` windows.

    Passages are cut by their place in the document they come from, so copies share them.
    """
    for batch in batches:
        found = batch.column("found")
        row = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
        start, windows, first_doc, first_start = (field.to_numpy() for field in found.flatten().flatten())
        order = np.lexsort((start, row))
        row, start, windows, first_doc, first_start = (
            column[order] for column in (row, start, windows, first_doc, first_start))
        begins = np.flatnonzero(starts_anew([row, first_doc], [start, first_start], windows))
        total = np.add.reduceat(windows, begins) if len(begins) else windows
        row, first_doc, first_start = row[begins], first_doc[begins], first_start[begins]
        block = first_start // PASSAGE_WINDOWS
        parts = (first_start + total - 1) // PASSAGE_WINDOWS - block + 1
        which = np.repeat(np.arange(len(parts)), parts)
        block = block[which] + np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.maximum(first_start[which], block * PASSAGE_WINDOWS)
        end = np.minimum((first_start + total)[which], (block + 1) * PASSAGE_WINDOWS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row[which])), pa.array(first_doc[which]), pa.array(begin),
             pa.array(end - begin + WINDOW_WORDS - 1)], names(PASSAGES))


def read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted passage, read from the document that holds it first."""
    for batch in slices(batches):
        rows = []
        for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), raw_texts(batch.column("text")),
                                        batch.column("wanted").to_pylist()):
            words = text.split()
            rows += [(doc_id, part["first_start"], part["length"],
                      b" ".join(words[part["first_start"]:part["first_start"] + part["length"]])) for part in wanted]
        doc, start, length, passage = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
             pa.array(passage, pa.binary()).cast(pa.string())], ["first_doc", "first_start", "length", "passage"])


class PassageFinder:
    """Aho-Corasick automaton over whole words that knows the first place of each passage."""

    def __init__(self, passages: dict[str, tuple[int, int]]):
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for passage, place in passages.items():
            words = passage.encode().split()
            key = tuple([self.numbers.setdefault(word, len(self.numbers) + 1) for word in words])
            self.automaton.add_word(key, (len(words), place))
        self.automaton.make_automaton()

    def repeated(self, doc_id: int, words: list[bytes]) -> np.ndarray:
        """Whether each word lies in a passage that has an earlier place."""
        change = np.zeros(len(words) + 1, np.int64)
        for end, (length, place) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            start = end + 1 - length
            if (doc_id, start) > place:
                change[start] += 1
                change[end + 1] -= 1
        return np.cumsum(change[:-1]) > 0


def remove_repeats(ids: pa.Array, texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Compile the passages of many documents into one automaton, then send these documents through."""
    results: list[tuple[int, int, bytes]] = []
    shard: list[tuple[int, list[bytes]]] = []
    known: dict[str, tuple[int, int]] = {}
    size = 0

    def send_through() -> None:
        finder = PassageFinder(known) if known else None
        for doc_id, words in shard:
            repeated = finder.repeated(doc_id, words) if finder and doc_id is not None else np.zeros(len(words), bool)
            kept = [words[i] for i in np.flatnonzero(~repeated)] if repeated.any() else words
            results.append((len(words), len(words) - len(kept), b" ".join(kept)))
        shard.clear()
        known.clear()

    for doc_id, text, found in zip(ids.to_pylist(), raw_texts(texts), passages.to_pylist()):
        shard.append((doc_id, text.split()))
        size += len(shard[-1][1])
        for part in found or []:
            place = part["first_doc"], part["first_start"]
            known[part["passage"]] = min(place, known.get(part["passage"], place))
        if size >= AUTOMATON_WORDS:
            send_through()
            size = 0
    send_through()
    n_words, n_removed, kept = zip(*results) if results else ([], [], [])
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
         pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept_text"])


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, n_removed and ``kept_text``, its words joined by one space.

    A word goes if a window of ``WINDOW_WORDS`` words around it starts at an earlier place as well: in a
    document with a smaller id, or further up in the same one. So of each passage only the first copy
    stays. Rows that repeat a ``doc_id`` count as one document, and rows without an id keep all their
    words and are compared with nothing. Null and empty texts have no words.
    """
    checkpoint_root(documents.sparkSession)
    # Both joins below use this one shuffle of the texts.
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text").repartition("doc_id")
    found = F.collect_list(F.struct("start", "windows", "first_doc", "first_start")).alias("found")
    passages = (recurring_windows(documents.where("doc_id IS NOT NULL")).groupBy("doc_id").agg(found)
                .mapInArrow(join_windows, PASSAGES).checkpoint())
    wanted = (passages.groupBy("first_doc").agg(F.collect_set(F.struct("first_start", "length")).alias("wanted"))
              .withColumnRenamed("first_doc", "doc_id"))
    read = (texts.join(wanted, "doc_id")
            .mapInArrow(read_passages, "first_doc BIGINT, first_start BIGINT, length BIGINT, passage STRING"))
    needed = (passages.join(read, ["first_doc", "first_start", "length"]).groupBy("doc_id")
              .agg(F.collect_list(F.struct("first_doc", "first_start", "passage")).alias("passages")))
    unnamed = documents.where("doc_id IS NULL").select("doc_id", "text").withColumn(
        "passages", F.lit(None).cast(needed.schema["passages"].dataType))
    remove = F.arrow_udf(remove_repeats, "n_words BIGINT, n_removed BIGINT, kept_text STRING")
    return (texts.join(needed, "doc_id", "left").unionByName(unnamed)
            .select("doc_id", remove("doc_id", "text", "passages").alias("found")).select("doc_id", "found.*"))


def drop_repeated_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed, and the SHA-256 of the text that stays."""
    return drop_repeated_passages(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
