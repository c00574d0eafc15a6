"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints are linked when few of their 64 bits differ. Candidates come from an embedding
of the fingerprint into bit counts of 32 two-bit segments. The Manhattan distance of two such
count vectors never exceeds the number of differing bits, so pairs too far apart there are
skipped, and the others are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.texts import load, raw_texts, row_key
from tablekit.operators.graph import connected_components
from tablekit.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = 32
# Rows of one grid cell that a task compares with each other; larger cells are cut up.
CELL_ROWS = 20_000
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the shingle hashes; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    shingles = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:shingles].tolist(), (ends[-shingles:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit integer; null counts as empty."""
    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in raw_texts(texts)], pa.int64())

    return F.arrow_udf(over_batch, "bigint")(text)


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Bit count of every two-bit segment, written as 00, 01 or 11 in the segment's place.

    In this form the Manhattan distance of two count vectors is the number of differing bits.
    """
    low, high = bits & LOW_BITS, (bits >> 1) & LOW_BITS
    return (low | high) | ((low & high) << 1)


def grid_masks(max_bits: int) -> list[int]:
    """Masks of the count vector, each covering three of ``max_bits`` + 3 groups of segments.

    Vectors at most ``max_bits`` apart differ in at most that many groups, so at least three
    groups agree, and the two fingerprints share the grid cell of that mask.
    """
    groups = np.array_split(np.arange(SEGMENTS), max_bits + 3)
    masks = [sum(0b11 << 2 * int(segment) for segment in group) for group in groups]
    unsigned = [a | b | c for a, b, c in combinations(masks, 3)]
    return [mask - 2 ** 64 if mask >= 2 ** 63 else mask for mask in unsigned]


def merge_links(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row of its linked group."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def link_cells(max_bits: int):
    """Function over partitions sorted by cell: links between rows whose fingerprints are close.

    Rows are compared with the row after, the row two after, and so on while both lie in the same
    cell. A linked group of n rows gives n - 1 links, not one for every pair.
    """
    def links(cell: np.ndarray, bits: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        counts = segment_counts(bits)
        root = np.arange(len(cell))
        rows, step = np.arange(len(cell)), 0
        while len(rows):
            step += 1
            rows = rows[rows + step < len(cell)]
            rows = rows[(cell[rows] == cell[rows + step]).all(1)]
            near = rows[np.bitwise_count(counts[rows] ^ counts[rows + step]) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
            if len(near):
                told = np.flatnonzero(root != np.arange(len(root)))
                root = merge_links(len(root), np.concatenate([told, near]),
                                   np.concatenate([root[told], near + step]))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[root[linked]])],
                                          ["src", "dst"])

    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            table = table if rest is None else np.concatenate([rest, table])
            # The last cell may go on in the next batch.
            same = (table[:, :3] == table[-1, :3]).all(1)
            cut = int(np.argmax(same))
            rest = table[cut:]
            if cut:
                yield links(table[:cut, :3], table[:cut, 3].view(np.uint64), table[:cut, 4])
        if rest is not None:
            yield links(rest[:, :3], rest[:, 3].view(np.uint64), rest[:, 4])

    return over_partition


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS,
                cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (src, dst) that connect all rows of ``distinct`` (bits, doc) at most ``max_bits`` apart.

    A cell of more than ``cell_rows`` rows is cut into parts, and every two parts meet in a task
    of their own, so no task holds a whole crowded cell and no pair is lost.
    """
    low = F.col("bits").bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned("bits", 1).bitwiseAND(F.lit(LOW_BITS))
    counts = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    grid = F.array(*[F.struct(F.lit(number).cast("long").alias("mask"),
                              F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
                     for number, mask in enumerate(grid_masks(max_bits))])
    cells = (distinct.withColumn("counts", counts)
             .select(F.inline(grid), "bits", "doc")
             .withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("mask", "cell"))))
    columns = ["mask", "cell", "block", "bits", "doc"]
    usual = cells.where(F.col("rows") <= cell_rows).withColumn("block", F.lit(0).cast("long"))
    parts = F.ceil(F.col("rows") * 2 / cell_rows)
    crowded = (cells.where(F.col("rows") > cell_rows)
               .withColumn("parts", parts)
               .withColumn("part", F.pmod(F.xxhash64("bits"), "parts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .withColumn("block", F.least("part", "other") * F.col("parts")
                           + F.greatest("part", "other")))
    crowded = crowded.select(columns).repartition("mask", "cell", "block")
    links = [side.select(columns).sortWithinPartitions("mask", "cell", "block")
             .mapInArrow(link_cells(max_bits), "src BIGINT, dst BIGINT")
             for side in (usual, crowded)]
    return links[0].unionByName(links[1])


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, ``bits`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits`` differing bits
    reach, over any number of steps. Texts without words share the fingerprint zero and so form a
    group. Documents with equal fingerprints are compared once, however many they are. A null
    ``doc_id`` gets the group of its fingerprint but names none.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.select("doc_id", fingerprints("text", shingle_words).alias("bits")).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("doc"))
    groups = connected_components(close_pairs(distinct.where("doc IS NOT NULL"), max_bits))
    named = (distinct.join(groups, F.col("doc") == F.col("id"), "left")
             .select("bits", F.coalesce("component", "doc").alias("component_id")))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with only one row of each near-duplicate group, all columns unchanged.

    That is the row with the smallest ``doc_id``; one without an id stays only if no row of its group
    has one. Of rows with the same ``doc_id`` one stays.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.select("doc_id", row_key().alias("row_key"),
                              fingerprints("text", shingle_words).alias("bits")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    firsts = marked.groupBy("bits").agg(F.min(order).alias("first"))
    # Fingerprints stand for themselves here, so that rows without an id are linked as well.
    groups = connected_components(close_pairs(firsts.select("bits", F.col("bits").alias("doc")), max_bits))
    kept = (firsts.join(groups, F.col("bits") == F.col("id"), "left")
            .groupBy(F.coalesce("component", "bits").alias("component")).agg(F.min("first").alias("first"))
            .select(F.col("first.row_key").alias("row_key"), F.lit(True).alias("stays")))
    rows = marked.groupBy("row_key").agg(F.count(F.lit(1)).alias("times")).join(kept, "row_key", "left")
    # A row that stays and is repeated word for word is left out first and then added once.
    left_out = (rows.where("stays IS NULL OR times > 1")
                .select(F.col("row_key").alias("left_key"), (F.col("stays") & (F.col("times") > 1)).alias("again"))
                .checkpoint())
    single = documents.join(left_out, row_key() == F.col("left_key"), "left_anti")
    again = documents.join(left_out.where("again"), row_key() == F.col("left_key"), "left_semi")
    return single.unionByName(again.dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint as 16 hex digits and near-duplicate group of every document."""
    groups = near_duplicate_groups(load(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                         "component_id")
