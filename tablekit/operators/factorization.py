"""Factors of few columns for a large, sparse, symmetric matrix that no single machine has to hold.

Rows and columns of the matrix have numbers from ``number_keys``. The matrix is a table of its non-zero
entries, and the vectors it is multiplied with are cut into strips of some hundred rows. Only matrices
as wide as the search, a few hundred columns, reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root

# Rows of the matrix that share a strip, on average, and strips whose entries are multiplied together.
STRIP_ROWS = 256
BLOCK_STRIPS = 64
# The entries of a block of columns are spread over this many tasks.
BLOCK_PARTS = 8
# A number is its strip times 2^STRIP_BITS plus its place in the strip.
STRIP_BITS = 20
# Columns that each round adds to the search.
ROUND_COLUMNS = 64
# The search ends when a round explains less than this share more of the matrix.
MIN_GROWTH = 0.005
# Products that are summed at a time.
PRODUCT_ROWS = 65_536

STATE = "strip BIGINT, size BIGINT, basis BINARY, image BINARY"


def number_keys(keys: DataFrame, key: str) -> DataFrame:
    """``(key, number)`` for distinct keys, numbered within hash groups, so no task sees them all."""
    strips = max(1, math.ceil(keys.count() / STRIP_ROWS))
    strip = F.pmod(F.xxhash64(key), F.lit(strips))
    place = F.row_number().over(Window.partitionBy("strip").orderBy(key)) - 1
    return (keys.select(key, strip.alias("strip"))
            .select(key, (F.shiftleft("strip", STRIP_BITS) + place).alias("number")))


def matrix(column: pa.ChunkedArray | pa.Array, at: int, rows: int) -> np.ndarray:
    return np.frombuffer(column[at].as_py(), np.float64).reshape(rows, -1)


def both_parts(table: pa.Table | pa.RecordBatch, at: int) -> tuple[int, np.ndarray]:
    """Strip number, and its rows of the basis and of the basis' newest columns times the matrix."""
    size = table["size"][at].as_py()
    return table["strip"][at].as_py(), np.hstack([matrix(table["basis"], at, size), matrix(table["image"], at, size)])


def start(numbers: DataFrame, seed: int) -> DataFrame:
    """An empty basis, with random columns in place of a product."""
    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strips, sizes = batch["strip"].to_pylist(), batch["size"].to_pylist()
            images = [np.random.default_rng([seed, strip]).standard_normal((size, ROUND_COLUMNS)).tobytes()
                      for strip, size in zip(strips, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch["strip"], batch["size"], pa.array([b""] * len(strips), pa.binary()),
                 pa.array(images, pa.binary())], ["strip", "size", "basis", "image"])

    return (numbers.groupBy(F.shiftright("number", STRIP_BITS).alias("strip"))
            .agg(F.count(F.lit(1)).alias("size")).mapInArrow(over_partition, STATE))


def inner_products(state: DataFrame, width: int, newest: int) -> np.ndarray:
    """Products of all ``width`` columns of basis and image with the last ``newest`` of them."""
    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, newest))
        for batch in batches:
            for at in range(batch.num_rows):
                columns = both_parts(batch, at)[1]
                total += columns.T @ columns[:, width - newest:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = (state.mapInArrow(over_partition, "at BIGINT, value DOUBLE")
            .groupBy("at").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(width * newest)
    total[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return total.reshape(width, newest)


def advance(state: DataFrame, entries: DataFrame, basis: np.ndarray, newest: np.ndarray) -> DataFrame:
    """Next state: the old columns times ``basis``, and the matrix times the old columns times ``newest``."""
    width = newest.shape[1]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [both_parts(batch, at) for at in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([strip for strip, _ in found], pa.int64()),
                 pa.array([(columns @ newest).tobytes() for _, columns in found], pa.binary())], ["strip", "vectors"])

    def multiply(cells: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple[int, bytes, bytes]] = []
        if cells.num_rows:
            vectors = vectors.sort_by("strip")
            known = vectors["strip"].to_numpy()
            strips = [np.frombuffer(part.as_py(), np.float64).reshape(-1, width) for part in vectors["vectors"]]
            first = np.cumsum([0, *map(len, strips)])
            table = np.concatenate(strips)
            col, row = cells["col"].to_numpy(), cells["row"].to_numpy()
            line = first[np.searchsorted(known, col >> STRIP_BITS)] + (col & (1 << STRIP_BITS) - 1)
            by_row = np.argsort(row, kind="stable")
            row, line, value = row[by_row], line[by_row], cells["value"].to_numpy()[by_row]
            rows, place = np.unique(row, return_inverse=True)
            sums = np.zeros((len(rows), width))
            for at in range(0, len(row), PRODUCT_ROWS):
                part = slice(at, at + PRODUCT_ROWS)
                starts = np.flatnonzero(np.diff(place[part], prepend=-1))
                sums[place[part][starts]] += np.add.reduceat(table[line[part]] * value[part, None], starts)
            cuts = np.flatnonzero(np.diff(rows >> STRIP_BITS, prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], len(rows)]):
                out.append((int(rows[low] >> STRIP_BITS), (rows[low:high] & (1 << STRIP_BITS) - 1).tobytes(),
                            sums[low:high].tobytes()))
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(column, kind) for column, kind in
                         zip(columns, [pa.int64(), pa.binary(), pa.binary()])], ["strip", "places", "sums"])

    def collect(old: pa.Table, products: pa.Table) -> pa.Table:
        strip, columns = both_parts(old, 0)
        image = np.zeros((len(columns), width))
        for places, sums in zip(products["places"], products["sums"]):
            image[np.frombuffer(places.as_py(), np.int64)] += np.frombuffer(sums.as_py(), np.float64).reshape(-1, width)
        return pa.table({"strip": [strip], "size": [len(columns)], "basis": [(columns @ basis).tobytes()],
                         "image": [image.tobytes()]})

    vectors = (state.mapInArrow(combine, "strip BIGINT, vectors BINARY")
               .withColumn("block", F.floor(F.col("strip") / BLOCK_STRIPS))
               .withColumn("part", F.explode(F.lit(list(range(BLOCK_PARTS))))))
    products = (entries.groupBy("block", "part").cogroup(vectors.groupBy("block", "part"))
                .applyInArrow(multiply, "strip BIGINT, places BINARY, sums BINARY"))
    return (state.groupBy("strip").cogroup(products.groupBy("strip")).applyInArrow(collect, STATE).checkpoint())


def factorize(numbers: DataFrame, entries: DataFrame, rank: int, seed: int = 42) -> DataFrame:
    """``(number, vector, context)``: ``vector . context`` of two rows comes close to their entry.

    ``numbers`` holds every row's ``number``, ``entries`` the non-zero ones of a symmetric matrix as
    ``(row, col, value)``, both ways round. Both results have ``rank`` numbers. They are the matrix' strongest
    directions within the space that random columns and their repeated products with the matrix span (block
    Krylov). That space grows until a further round explains hardly more, so a matrix without a few dominant
    directions gets more rounds. Every round is checkpointed to the shared folder.
    """
    checkpoint_root(numbers.sparkSession)
    partitions = int(numbers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Partitioned once, so that rounds move vectors and not the matrix.
    cells = (entries.select(F.floor(F.shiftright("col", STRIP_BITS) / BLOCK_STRIPS).alias("block"),
                            F.pmod(F.xxhash64(F.shiftright("row", STRIP_BITS)), F.lit(BLOCK_PARTS)).cast("int").alias("part"),
                            "row", "col", "value")
             .repartition(partitions, "block", "part").sortWithinPartitions("block", "part").persist())
    try:
        state = start(numbers, seed).checkpoint()
        gram = forms = np.zeros((0, 0))
        strengths, directions, explained = np.zeros(0), np.zeros((0, 0)), 0.0
        # Columns of the basis, how many of them are new, and how many the image has.
        known, newest, images = 0, 0, ROUND_COLUMNS
        while True:
            found = inner_products(state, known + images, newest + images)
            across, sizes = found[:known, newest:], found[known:, newest:]
            overlap = across
            if known:
                gram, forms = bordered(gram, found[:known, :newest]), bordered(forms, across)
                strengths, directions = strongest(gram, forms, rank)
                before, explained = explained, float((strengths ** 2).sum())
                if explained - before <= MIN_GROWTH * explained:
                    break
                overlap = np.linalg.pinv(gram, hermitian=True) @ across
            # What the image adds to the basis, as columns at right angles.
            left, turn = np.linalg.eigh(sizes - across.T @ overlap)
            fresh = left > 1e-10 * np.trace(sizes)
            if not fresh.any():
                break
            columns = turn[:, fresh] / np.sqrt(left[fresh])
            columns = np.vstack([-overlap @ columns, columns])
            state = advance(state, cells, np.hstack([np.eye(known + images, known), columns]), columns)
            newest = images = columns.shape[1]
            known += newest
        # Both factors get an equal share of a direction's strength.
        scale = np.sqrt(np.abs(strengths))
        wanted = np.zeros((known + images, rank))
        wanted[:known, :len(scale)] = directions
        state = advance(state, cells, wanted, wanted)
    finally:
        cells.unpersist()
    weights = np.ones(rank)
    weights[:len(scale)] = np.where(scale > 0, scale, 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                strip, columns = both_parts(batch, at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((strip << STRIP_BITS) + np.arange(len(columns))),
                     pa.array(list(columns[:, :rank] * weights)), pa.array(list(columns[:, rank:] / weights))],
                    ["number", "vector", "context"])

    return state.mapInArrow(rows, "number BIGINT, vector ARRAY<DOUBLE>, context ARRAY<DOUBLE>")


def bordered(old: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The symmetric matrix ``old`` with further last columns, and the same as last rows."""
    size = len(old)
    return np.block([[old, columns[:size]], [columns[:size].T, (columns[size:] + columns[size:].T) / 2]])


def strongest(gram: np.ndarray, forms: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``rank`` strongest directions of a matrix within a basis, given the products of its columns
    with each other (``gram``) and through the matrix (``forms``)."""
    if not len(gram):
        return np.zeros(0), np.zeros((0, 0))
    sizes, axes = np.linalg.eigh(gram)
    axes = axes[:, sizes > 1e-10 * sizes[-1]] / np.sqrt(sizes[sizes > 1e-10 * sizes[-1]])
    strengths, turn = np.linalg.eigh(axes.T @ forms @ axes)
    best = np.argsort(-np.abs(strengths))[:rank]
    return strengths[best], axes @ turn[:, best]
