"""From raw documents to packed training sequences, one written table per stage.

Stages run in the order of ``STAGES``. Each takes the documents that the stage before kept and the
folder with the other tables. All but the last return documents with their columns unchanged; the
last returns the pieces of the training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import contamination, fingerprints, lines, packing, quality
from tablekit.llm.texts import load
from tablekit.session import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or look unlike the others."""
    return quality.keep_good_documents(docs, load(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    changed = {"text": F.col("lines.kept_text"), "n_chars": F.length("lines.kept_text").cast("long")}
    dropped = F.col("lines.n_dropped") > 0
    return lines.drop_shared_lines(docs).select(*[
        (F.when(dropped, changed[name]).otherwise(F.col("document")[name]) if name in changed
         else F.col("document")[name]).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most four bits."""
    return fingerprints.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under ``spark.checkpoint.dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
