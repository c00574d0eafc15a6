"""Text and CSV sources and sinks.

CSV columns bind by position to a declared schema; fields that do not fit their type become
null (Spark's PERMISSIVE mode) instead of failing the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keep every text value as it is: spaces at the ends, quotes, backslashes, and empty text, which is
# written in quotes while null is written as nothing.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# Text with line breaks needs files to be read whole. U+0001 stands for no value, so empty text
# in quotes is not taken for null.
EXACT_READ = {**EXACT_TEXT, "multiLine": True, "nullValue": "\u0001"}
# A file is read by one task, so large exports are cut into files of this many rows.
FILE_ROWS = 1_000_000

def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(value string)`` per text line of every file under ``path``."""
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, value)``: every line of the text files under ``path``, numbered
    from 1 in file order.

    A text scan has no row order, but each split is read front to back: within one split
    (file and start offset) ``monotonically_increasing_id`` follows line order. Lines are
    numbered inside their split, and each split is offset by the line counts of the splits
    before it in the same file (one small window over split counts), so no file is ever
    sorted by a single task however large it is.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value")
    counts = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_block",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("file_name", "_block").orderBy("_seq")
    return (raw.join(offsets, ["file_name", "_block"], "inner")
            .select("file_name",
                    (F.col("_offset") + F.row_number().over(inside)).cast("long").alias("line_no"),
                    "value"))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = False) -> DataFrame:
    """CSV with a declared schema; unreadable or missing fields become null."""
    return (spark.read.schema(schema)
            .option("header", header)
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", True)
            .options(**EXACT_READ)
            .csv(path))


def read_csv_untyped(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """All-string CSV named by its header, or ``_c0``, ``_c1``, ... without one."""
    return (spark.read.option("header", header).option("inferSchema", False)
            .options(**EXACT_READ).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> None:
    """Write ``df`` as a CSV folder. ``mode`` is Spark's save mode (``overwrite``, ``errorifexists``, ...)."""
    (df.write.mode(mode).option("header", header).option("maxRecordsPerFile", FILE_ROWS)
       .options(**EXACT_TEXT).csv(path))


def write_csv_partitioned(df: DataFrame, path: str, by: str | Sequence[str],
                          mode: str = "errorifexists", header: bool = False) -> None:
    """One ``key=value`` folder per value of ``by``; the key is left out of the files.

    Null keys go to ``key=__HIVE_DEFAULT_PARTITION__``. The ``rebalance`` hint clusters rows by
    the key so each task writes few files, and lets adaptive execution split a key that holds a
    large share of the rows over several tasks instead of one.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (df.hint("rebalance", *cols)
       .write.mode(mode).option("header", header).option("maxRecordsPerFile", FILE_ROWS)
       .options(**EXACT_TEXT)
       .partitionBy(*cols)
       .csv(path))


def read_csv_partition(spark: SparkSession, path: str, schema: T.StructType | str,
                       key: str, value, header: bool = False) -> DataFrame:
    """Read back one partition of a ``write_csv_partitioned`` layout.

    ``schema`` includes the partition column; the equality filter on it becomes a
    ``PartitionFilters`` entry, so only that folder is listed and read.
    """
    from pyspark.sql import functions as F
    df = read_csv_typed(spark, path, schema, header=header)
    return df.where(F.col(key) == F.lit(value))
