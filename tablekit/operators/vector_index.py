"""Nearest vectors through a saved index, for collections too large to compare every pair.

The index cuts the vectors of each length into cells around learned centers. A query is compared only
with the vectors in the cells nearest to it. How many cells that takes is measured when the index is
built: a sample of its vectors is searched for exactly, and enough cells are visited to hold the wanted
share of the neighbours found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.similarity import BLOCK_VALUES, BLOCKS, LEAST_ROWS, cosine_top_k, score_block
from tablekit.session import checkpoint_root

# The centers are learned from about this many vectors of each length and reach every executor, so
# their number is bounded.
SAMPLE_VECTORS = 20_000
MAX_CELLS = 16_384
# Vectors searched for exactly to measure how many cells a query has to visit.
SAMPLE_QUERIES = 300
WANTED_RECALL = 0.96

CELLS = "length INT, cell INT, center ARRAY<DOUBLE>, vectors BIGINT, visits INT"


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def learn_centers(rows: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centers of ``cells`` groups of similar directions; a center that nothing is near to stays."""
    rows = unit(rows)
    centers = rows[np.random.default_rng(seed).choice(len(rows), cells, replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centers.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        centers[filled] = unit(np.add.reduceat(rows[order], starts))
    return centers


def by_length(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of the vectors of each length."""
    offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy()
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, values[offsets[:-1][rows, None] + np.arange(length)]


@dataclass
class Cells:
    """Centers, vectors per cell and cells to visit, by vector length."""

    centers: dict[int, np.ndarray]
    sizes: dict[int, np.ndarray]
    visits: dict[int, int]

    def nearest(self, vectors: pa.Array) -> pa.Array:
        """The cells to visit for each vector, nearest first."""
        found: list[list[int]] = [[]] * len(vectors)
        for length, rows, matrix in by_length(vectors):
            if length in self.centers:
                order = np.argsort(-(unit(matrix) @ self.centers[length].T), axis=1, kind="stable")
                for row, cells in zip(rows.tolist(), order[:, :self.visits[length]].tolist()):
                    found[row] = cells
        return pa.array(found, pa.list_(pa.int32()))


def build_index(vectors: DataFrame, key: str, folder: str, max_k: int = 10) -> None:
    """Write an index of ``vectors`` (``key``, ``vec`` array<double>, all usable) into ``folder``.

    It answers searches for up to ``max_k`` neighbours. Of identical vectors it holds the ``max_k`` with
    the smallest keys, since no search can return more, so copies never crowd a cell.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    copies = F.row_number().over(Window.partitionBy("vec").orderBy(key))
    held = (vectors.select(key, "vec", F.size("vec").alias("length"), copies.alias("copy"))
            .where(F.col("copy") <= max_k).drop("copy").checkpoint())
    counts = {row["length"]: row["count"] for row in held.groupBy("length").count().collect()}
    sample: dict[int, list] = {length: [] for length in counts}
    shares = {length: min(1.0, SAMPLE_VECTORS / count) for length, count in counts.items()}
    for row in held.sampleBy("length", shares, seed=1).select("length", "vec").toLocalIterator():
        sample[row["length"]].append(row["vec"])
    centers = {length: learn_centers(np.array(rows), min(math.ceil(math.sqrt(counts[length])), len(rows), MAX_CELLS))
               for length, rows in sample.items() if rows}
    one = Cells(centers, {}, dict.fromkeys(centers, 1))
    (held.withColumn("cell", F.arrow_udf(one.nearest, "array<int>")("vec")[0])
     .repartitionByRange("length", "cell", key).sortWithinPartitions("length", "cell")
     .write.parquet(f"{folder}/vectors"))

    placed = spark.read.parquet(f"{folder}/vectors")
    asked = placed.orderBy(F.xxhash64(key)).limit(SAMPLE_QUERIES).select(F.col(key).alias("asked"), "vec")
    found = (cosine_top_k(asked, placed.select(key, "vec"), max_k, "asked", key)
             .join(placed.select(key, "cell"), key).join(asked, "asked").select("vec", "cell").collect())
    ranks: dict[int, list[int]] = {}
    for row in found:
        near = centers[len(row["vec"])] @ np.array(row["vec"])
        ranks.setdefault(len(row["vec"]), []).append(int((near > near[row["cell"]]).sum()) + 1)
    visits = {length: int(np.quantile(ranks[length], WANTED_RECALL, method="higher")) if length in ranks
              else len(centers[length]) for length in centers}
    sizes = {(row["length"], row["cell"]): row["count"] for row in placed.groupBy("length", "cell").count().collect()}
    rows = [(length, cell, center.tolist(), sizes.get((length, cell), 0), visits[length])
            for length, matrix in centers.items() for cell, center in enumerate(matrix)]
    spark.createDataFrame(rows, CELLS).write.parquet(f"{folder}/cells")


def load_cells(spark: SparkSession, folder: str) -> Cells:
    cells = spark.read.schema(CELLS).parquet(f"{folder}/cells").toPandas()
    groups = {int(length): group.sort_values("cell") for length, group in cells.groupby("length")}
    return Cells({length: np.stack(group["center"]) for length, group in groups.items()},
                 {length: group["vectors"].to_numpy() for length, group in groups.items()},
                 {length: int(group["visits"].iloc[0]) for length, group in groups.items()})


def search_index(queries: DataFrame, folder: str, k: int, query_key: str, key: str) -> DataFrame:
    """``(query_key, rank, key, similarity)``: per query up to ``k`` near vectors of the index in ``folder``.

    ``queries`` holds ``query_key`` and usable ``vec`` array<double>. Similarities are exact cosines;
    some near vectors may be missing. Identical queries are searched for once.
    """
    spark = queries.sparkSession
    cells = load_cells(spark, folder)
    stored = spark.read.parquet(f"{folder}/vectors")
    distinct = queries.select("vec").distinct()
    held = max(1, sum(int(sizes.sum()) for sizes in cells.sizes.values()))
    per_vector = distinct.count() / held

    # Neighbouring cells share a block, so a query is sent once for many cells; a cell of many vectors is
    # spread over several blocks. Queries are dealt into parts, so that a task holds a bounded number.
    spans, blocks = [], []
    for length, counted in cells.sizes.items():
        rows = max(LEAST_ROWS, min(math.ceil(int(counted.sum()) / BLOCKS), BLOCK_VALUES // length))
        ends = np.cumsum(counted)
        firsts, lasts = (ends - counted) // rows, np.maximum(ends - 1, 0) // rows
        spans += [(length, cell, int(first), int(last))
                  for cell, (size, first, last) in enumerate(zip(counted, firsts, lasts)) if size]
        parts = math.ceil(int(counted.sum()) * per_vector / rows)
        for block in range(int(lasts.max()) + 1):
            held_cells = np.flatnonzero((firsts <= block) & (lasts >= block) & (counted > 0))
            blocks.append((length, block, int(held_cells[0]), int(held_cells[-1]), parts))
    spans = spark.createDataFrame(spans, "length INT, cell INT, first INT, last INT")
    blocks = spark.createDataFrame(blocks, "length INT, block INT, low INT, high INT, parts INT")

    asked = (distinct.select(F.xxhash64("vec").alias("q"), "vec", F.size("vec").alias("length"),
                             F.arrow_udf(cells.nearest, "array<int>")("vec").alias("visits"))
             .join(F.broadcast(blocks), "length")
             .withColumn("cells", F.filter("visits", lambda cell: cell.between(F.col("low"), F.col("high"))))
             .where(F.size("cells") > 0)
             .select("q", "vec", "cells", "length", "block", F.pmod("q", "parts").cast("int").alias("part")))
    block = F.col("first") + F.pmod(F.xxhash64(key), F.col("last") - F.col("first") + 1).cast("int")
    near = (stored.join(F.broadcast(spans), ["length", "cell"]).withColumn("block", block)
            .join(F.broadcast(blocks.select("length", "block", "parts")), ["length", "block"])
            .select(F.col(key).alias("c"), "vec", "cell", "length", "block",
                    F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    place = ["length", "block", "part"]
    kind = stored.schema[key].dataType.simpleString()

    def best(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        return score_block(asked, near, k)

    scored = (asked.groupBy(place).cogroup(near.groupBy(place))
              .applyInPandas(best, f"q BIGINT, c {kind}, similarity DOUBLE"))
    order = Window.partitionBy("q").orderBy(F.desc("similarity"), "c")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (queries.select(query_key, F.xxhash64("vec").alias("q")).join(ranked, "q")
            .select(query_key, "rank", F.col("c").alias(key), "similarity"))
