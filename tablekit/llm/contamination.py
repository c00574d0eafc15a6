"""Documents that contain passages of a benchmark, word for word or with a few words replaced."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import code_words, load, plain_words, raw_texts

# A passage is this many consecutive words of an item (all words of a shorter item), with at
# least this share of them equal, place by place, in the document.
OVERLAP_WORDS = 13
MIN_SIMILARITY = 0.8
# Places compared (1) and ignored (0) by each seed. Wherever two words of thirteen are replaced,
# one of these seeds still fits a place without a replaced word.
SEEDS = ("101111101", "1110010111", "11101010011")
# Benchmark words that are searched for at once; a larger benchmark takes several passes.
PASS_WORDS = 500_000

FOUND = "item_id BIGINT, first_word BIGINT, last_word BIGINT, similarity DOUBLE"


@dataclass
class Seed:
    """One mask and the sorted hashes of the benchmark words it selects."""

    places: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray = field(default_factory=lambda: np.array([], np.uint64))
    starts: np.ndarray = field(default_factory=lambda: np.array([], np.int64))

    def hash_places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts at which all selected words are known, and the hash of those words."""
        size = len(codes) - int(self.places[-1])
        if size <= 0:
            return np.array([], np.int64), np.array([], np.uint64)
        known, usable = codes >= 0, np.ones(size, bool)
        for place in self.places:
            usable &= known[place:place + size]
        starts = np.flatnonzero(usable)
        words = codes[starts[:, None] + self.places].astype(np.uint64)
        return starts, (words * self.weights).sum(1, dtype=np.uint64)


def short_masks(size: int) -> list[np.ndarray]:
    """Places to compare for an item of ``size`` words, too short for a passage.

    The places are dealt into two groups more than words may be replaced, and each mask leaves out
    as many groups as words may be replaced. So wherever those are, one mask compares none of them.
    """
    replaced = size - math.ceil(MIN_SIMILARITY * size)
    group = np.arange(size) % (replaced + 2)
    return [np.flatnonzero(~np.isin(group, left_out))
            for left_out in combinations(range(replaced + 2), replaced)]


class Benchmark:
    """Items as word codes, indexed by spaced seeds."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.item_ids = np.array([item_id for item_id, _ in items], np.int64)
        self.codes: dict[bytes, int] = {}
        for _, words in items:
            for word in words:
                self.codes.setdefault(word, len(self.codes))
        lengths = np.array([len(words) for _, words in items], np.int64)
        # Items stand one after another with an unknown word between them.
        self.begin = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        self.end = self.begin + lengths
        self.words = np.full(int((lengths + 1).sum()), -1, np.int64)
        for begin, (_, words) in zip(self.begin, items):
            self.words[begin:begin + len(words)] = code_words(words, self.codes)
        masks = [(None, np.flatnonzero(np.array(list(mask)) == "1")) for mask in SEEDS]
        # Items too short for a passage have masks of their own, which fit only from their first word.
        masks += [(size, places) for size in sorted({int(n) for n in lengths if n < OVERLAP_WORDS})
                  for places in short_masks(size)]
        random = np.random.default_rng(1)
        self.seeds = []
        for size, places in masks:
            weights = random.integers(1, 2 ** 63, len(places), dtype=np.uint64) | np.uint64(1)
            seed = Seed(places, weights)
            starts, hashes = seed.hash_places(self.words)
            if size is not None:
                alone = np.isin(starts, self.begin[lengths == size])
                starts, hashes = starts[alone], hashes[alone]
            order = np.argsort(hashes, kind="stable")
            seed.hashes, seed.starts = hashes[order], starts[order]
            self.seeds.append(seed)

    def alignments(self, codes: np.ndarray) -> np.ndarray:
        """Distinct (item, shift) pairs at which a seed of the text meets one of the benchmark."""
        found = []
        for seed in self.seeds:
            starts, hashes = seed.hash_places(codes)
            low = np.searchsorted(seed.hashes, hashes, "left")
            count = np.searchsorted(seed.hashes, hashes, "right") - low
            hit = np.repeat(np.arange(len(starts)), count)
            rank = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
            places = seed.starts[low[hit] + rank]
            item = np.searchsorted(self.begin, places, "right") - 1
            found.append(np.stack([item, starts[hit] - (places - self.begin[item])], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def passages(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(item_id, first word, last word, similarity) of every passage in a text.

        The range covers all windows similar enough on one alignment; similarity is the best.
        """
        for item, shift in self.alignments(codes):
            words = self.words[self.begin[item]:self.end[item]]
            first = max(0, shift)
            equal = codes[first:shift + len(words)] == words[first - shift:len(codes) - shift]
            window = min(OVERLAP_WORDS, len(words))
            if len(equal) < window:
                continue
            total = np.concatenate([[0], np.cumsum(equal)])
            matches = total[window:] - total[:-window]
            similar = np.flatnonzero(matches >= MIN_SIMILARITY * window)
            if len(similar):
                yield (int(self.item_ids[item]), int(first + similar[0]),
                       int(first + similar[-1] + window - 1), float(matches.max() / window))

    def lacks_passages(self, texts: pa.Array) -> pa.Array:
        """Whether each text is free of passages."""
        return pa.array([next(self.passages(code_words(plain_words(text), self.codes)), None) is None
                         for text in raw_texts(texts)], pa.bool_())


def item_blocks(benchmark: DataFrame, pass_words: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items in blocks of about ``pass_words`` words; empty items are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        words = plain_words((row["text"] or "").encode())
        if words:
            block.append((row["item_id"], words))
            size += len(words)
        if size >= pass_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(documents: DataFrame, benchmark: DataFrame,
                  pass_words: int = PASS_WORDS) -> DataFrame:
    """One row per benchmark passage in a document; documents without one have no row.

    Words are lower-cased runs of letters and digits. Documents are never shuffled: each task
    holds an index of a bounded block of the benchmark and reads its documents once per block.
    Null texts have no words. Repeated documents or items are each reported. ``doc_id`` may be of
    any type.
    """
    found, columns = None, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {FOUND}"
    for block in item_blocks(benchmark, pass_words):
        index = Benchmark(block)

        def search(batches: Iterator[pa.RecordBatch], index: Benchmark = index
                   ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *passage)
                        for doc_id, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)))
                        for passage in index.passages(code_words(plain_words(text), index.codes))]
                values = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(values, [batch.column(0).type] + [pa.int64()] * 3 + [pa.float64()])],
                    ["doc_id", "item_id", "first_word", "last_word", "similarity"])

        part = documents.select("doc_id", "text").mapInArrow(search, columns)
        found = part if found is None else found.unionByName(part)
    return documents.sparkSession.createDataFrame([], columns) if found is None else found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, pass_words: int = PASS_WORDS) -> DataFrame:
    """``documents`` without those that hold a benchmark passage, all columns unchanged.

    Each row is judged where it lies, so no text is shuffled, and by its own text, also where its
    ``doc_id`` is null or repeated.
    """
    for block in item_blocks(benchmark, pass_words):
        documents = documents.where(F.arrow_udf(Benchmark(block).lacks_passages, "boolean")("text"))
    return documents


def find_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in ``documents``."""
    return find_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
