"""Collocations: phrases whose words stand together far more often than chance explains.

A phrase that occurs often enough has only parts that do. So words are counted first, then pairs of
frequent words, then three words of two frequent pairs, and at last windows of four or five words of frequent
threes. Frequent words are numbered, and sequences are counted by these numbers; only the phrases found
frequent get their words back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.texts import load, raw_texts, slices
from tablekit.session import checkpoint_root

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# Bits of a filter that knows frequent pairs or threes by their hash. Its size is fixed; where it says
# yes by mistake, rare phrases are counted in vain and left out afterwards.
FILTER_BITS = 1 << 26
# This byte occurs in no UTF-8 text, so it can stand for the end of a piece.
END = b"\xff"
ENDS = bytes(0xFF if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))

WINDOW = [f"w{i}" for i in range(1, LONGEST + 1)]
# Rows that a task holds, to sum them over several slices of its text.
HELD_WINDOWS = 1 << 19


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of each language in a slice of the documents, with ``END`` between pieces."""
    for batch in slices(batches):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), raw_texts(batch.column("text"))):
            texts.setdefault(lang, []).append(text)
        for lang, parts in texts.items():
            pieces = END.join(parts).lower().translate(ENDS)
            yield lang, pieces.replace(END, b" " + END + b" ").split()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences per language and word, and of all words of the language under a null word."""
    for lang, words in by_language(batches):
        counts = Counter(words)
        counts.pop(END, None)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(counts) + 1)), pa.array([*counts, None], pa.binary()).cast(pa.string()),
             pa.array([*counts.values(), counts.total()], pa.int64())], ["lang", "word", "n"])


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words of all languages, numbered from 1; their arrays take some ten bytes a word."""
    langs: pa.Array
    words: pa.Array

    @property
    def base(self) -> int:
        """Greater than any number. It is odd, so that the last bits of a sequence's hash depend on each word."""
        return len(self.words) + 1 | 1

    def numbered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """The words of each language in a slice as numbers, with 0 for rare words and between pieces."""
        rows = {lang: np.flatnonzero(pc.equal(self.langs, lang)) for lang in pc.unique(self.langs).to_pylist()}
        known = {lang: (self.words.take(pa.array(places)), np.append(places + 1, 0)) for lang, places in rows.items()}
        for lang, words in by_language(batches):
            if lang in known:
                frequent, numbers = known[lang]
                # A word that is not found takes the last number, 0.
                places = pc.index_in(pa.array(words, pa.binary()), frequent).fill_null(-1)
                yield numbers[places.to_numpy(zero_copy_only=False)]

    def named(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Language and words of numbered windows, without their padding."""
        for batch in batches:
            numbers = np.stack([batch.column(name) for name in WINDOW], axis=1)
            ends = np.cumsum(np.count_nonzero(numbers, axis=1))
            words = self.words.take(pa.array(numbers[numbers > 0] - 1)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [self.langs.take(pa.array(numbers[:, 0] - 1)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), words), batch.column("a")],
                ["lang", "words", "a"])


def vocabulary_of(words: DataFrame) -> Vocabulary:
    """Numbers for the rows (lang, word) of ``words``."""
    table = words.select("lang", "word").toArrow().combine_chunks()
    langs, found = (pa.concat_arrays(table[name].chunks) if len(table) else pa.array([], pa.string())
                    for name in ("lang", "word"))
    return Vocabulary(langs, found.cast(pa.binary()))


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether ``bits`` has the bit of each hash."""
    place = hashes & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def bits_of(sequences: DataFrame, size: int, base: int) -> np.ndarray:
    """Filter over numbered sequences of ``size`` words; the driver gets at most ``FILTER_BITS`` of it."""
    bits, bucket_bytes = np.zeros(FILTER_BITS // 8, np.uint8), 4096
    place = F.lit(0).cast("long")
    for name in WINDOW[:size]:
        place = (place * base + F.col(name)).bitwiseAND(F.lit(FILTER_BITS - 1))
    # Spark numbers the buckets and bits of a bitmap from 1.
    buckets = (sequences.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    for row in buckets.toLocalIterator():
        start = (row["bucket"] - 1) * bucket_bytes
        bits[start:start + bucket_bytes] = np.frombuffer(row["bits"], np.uint8)
    return bits


def longer_sequences(numbers: np.ndarray, base: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sequences one word longer than the last of ``filters`` knows, and which to count.

    ``filters`` know the frequent pairs, threes and so on. A sequence is counted if all its parts may be
    frequent. The hash of a pair is its two numbers in one; those of longer sequences may wrap around.
    """
    hashes, counted = numbers, numbers > 0
    for size, bits in enumerate([*filters, None], 1):
        hashes = hashes[:-1] * base + numbers[size:]
        counted = counted[:-1] & counted[1:]
        if bits is not None:
            counted &= is_set(bits, hashes)
    return hashes, counted


def summed(windows: Iterator[pa.RecordBatch], most: int = HELD_WINDOWS) -> Iterator[pa.RecordBatch]:
    """The rows of many slices with equal ones added up, whenever ``most`` rows are held and at the end.

    The last column, ``n``, is summed.
    """
    held: list[pa.RecordBatch] = []
    for batch in chain(windows, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(part.num_rows for part in held) >= most):
            keys = held[0].schema.names[:-1]
            total = (pa.Table.from_batches(held).group_by(keys, use_threads=False)
                     .aggregate([("n", "sum")]).select([*keys, "n_sum"]))
            yield from total.rename_columns([*keys, "n"]).to_batches(max_chunksize=1 << 16)
            held = []


def count_pairs(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Windows of two frequent words, and their number ``a``.

    Pairs are by far the most sequences, so a task adds up equal ones before it passes them on.
    """
    base = vocabulary.base

    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in vocabulary.numbered(batches):
            pairs, counted = longer_sequences(numbers, base, [])
            pairs = pairs[counted]
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.ones(len(pairs), np.int64))], ["pair", "n"])

    pairs = (documents.mapInArrow(lambda batches: summed(over_partition(batches)), "pair BIGINT, n BIGINT")
             .groupBy("pair").agg(F.sum("n").alias("a")))
    return pairs.select(F.expr(f"pair div {base}").alias("w1"), (F.col("pair") % base).alias("w2"),
                        *(F.lit(0).cast("long").alias(name) for name in WINDOW[2:]), "a")


def count_windows(documents: DataFrame, vocabulary: Vocabulary, filters: list[np.ndarray]) -> DataFrame:
    """Windows one word longer than the last of ``filters`` knows, padded with 0, and their number ``a``.

    Where the words of a window of four go on with a frequent three, it has the fifth word as well.
    Each place in the text gives one row at most and Spark adds them up, so rows grow with the text alone,
    not with the number of tasks times that of frequent phrases.
    """
    base, size = vocabulary.base, len(filters) + 2

    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in vocabulary.numbered(batches):
            _, counted = longer_sequences(numbers, base, filters)
            starts = np.flatnonzero(counted)
            columns = [numbers[starts + lead] for lead in range(size)]
            if size == LONGEST - 1:
                goes_on = np.append(counted, False)[starts + 1]
                columns.append(np.where(goes_on, np.append(numbers, 0)[starts + size], 0))
            columns += [np.zeros(len(starts), np.int64)] * (LONGEST - len(columns))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], WINDOW)

    fields = ", ".join(f"{name} BIGINT" for name in WINDOW)
    return documents.mapInArrow(over_partition, fields).groupBy(*WINDOW).agg(F.count("*").alias("a"))


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Two tables: (lang, word, n) and (lang, words, a) for phrases of two to five words.

    Only counts of at least ``min_count`` are listed. A null word stands for all words of its language.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = (documents.mapInArrow(count_words, "lang STRING, word STRING, n BIGINT")
             .groupBy("lang", "word").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= min_count) | F.col("word").isNull()).checkpoint())
    vocabulary = vocabulary_of(words.where("word IS NOT NULL"))
    frequent = F.col("a") >= min_count
    pairs = count_pairs(documents, vocabulary).where(frequent).checkpoint()
    filters = [bits_of(pairs, 2, vocabulary.base)]
    threes = count_windows(documents, vocabulary, list(filters)).where(frequent).checkpoint()
    filters.append(bits_of(threes, 3, vocabulary.base))
    # All windows with the same four words, whatever follows, count for these four.
    longer = (count_windows(documents, vocabulary, filters)
              .groupingSets([WINDOW[:4], WINDOW], *WINDOW).agg(F.sum("a").alias("a"))
              .where(frequent & (F.col("w5").isNull() | (F.col("w5") > 0))).fillna(0, ["w5"]))
    phrases = (pairs.unionByName(threes).unionByName(longer)
               .mapInArrow(vocabulary.named, "lang STRING, words ARRAY<STRING>, a BIGINT"))
    return words, phrases.checkpoint()


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than chance explains.

    Text is cut into pieces at punctuation and line ends, and A-Z is lower-cased. A phrase is two to
    five words of one piece that occur at least ``min_count`` times (``a``). Cut in two parts that occur
    ``l`` and ``r`` times among ``n`` words, it scores 1000 * a * n / (l * r), rounded down; the cut
    with the lowest score counts. A phrase that occurs only inside one longer phrase is left out.
    A null language counts as ``und``; null and empty texts hold no words.
    """
    words, phrases = frequent_phrases(documents, min_count)
    counts = (words.where("word IS NOT NULL").select("lang", F.col("word").alias("part"), "n")
              .unionByName(phrases.select("lang", joined(F.col("words")).alias("part"), F.col("a").alias("n"))))
    size = F.size("words")

    longer = (phrases.where(size > 2)
              .select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
              .select("lang", "a", F.explode(F.transform(
                  F.sequence(F.lit(1), size - F.col("length") + 1),
                  lambda start: joined(F.slice("words", start, F.col("length"))))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer_a")))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "a", "k", joined(F.col("words")).alias("phrase"),
                    joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                    joined(F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("rest")))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(part), F.col("n").alias(name)), ["lang", part])
    totals = words.where("word IS NULL").select("lang", "n")
    # Decimals hold the products exactly, and "div" rounds their quotient down.
    score = F.expr("(1000BD * CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(16)))"
                   " div (CAST(l AS DECIMAL(16)) * CAST(r AS DECIMAL(16)))")
    # One row per language; joining it by shuffle would put each language into one task.
    best = (cuts.join(F.broadcast(totals), "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .join(longer, ["lang", "phrase"], "left")
            .where("longer_a IS NULL OR longer_a < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranking within shares of a language first leaves few phrases for the ranking of all.
    for share in ([F.pmod(F.xxhash64("phrase"), F.lit(256))], []):
        best = (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *share).orderBy(*order)))
                .where(F.col("rank") <= top))
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_at(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language of ``documents``."""
    return collocations(load(spark, folder, "documents"))
