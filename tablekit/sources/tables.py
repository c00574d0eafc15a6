"""Load the named input tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (no inference).

    Parquet scans prune columns and push filters into the reader, so jobs select and filter
    right after loading and let Catalyst carry that down to the scan.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """A pattern that matches only ``path``. The file stream source lists what a pattern matches,
    so a table may be a folder or a single file on any storage."""
    return path[:-1] + "[" + path[-1] + "]"


def load_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: every Parquet file of the table is new input.

    A micro-batch takes everything that is new, or at most so many files or bytes (one of the two can be
    given). Files are never cut, so a larger one makes a micro-batch of its own.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(stream_path(table_path(folder, name)))
