"""Loading of the text tables, and helpers for functions that run over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_texts(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null becomes empty.

    Bytes keep the ASCII rules exact: ``lower`` changes only A-Z, and ``split`` and ``strip``
    treat only space and the characters 9 to 13 as white space.
    """
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 0x20
              for c in range(0x80)) + bytes(range(0x80, 0x100))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(PLAIN).split()


def code_words(words: list[bytes], codes: dict[bytes, int], default: int = -1) -> np.ndarray:
    """The number that ``codes`` gives each word, ``default`` for words it lacks."""
    return np.fromiter(map(codes.get, words, repeat(default)), np.int64, len(words))


def row_key() -> Column:
    """Equal only for rows with the same ``doc_id``, null or not, and the same text."""
    return F.concat_ws(" ", F.col("doc_id").cast("string"), F.md5("text"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept back from training: crc32 of the id is 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` so that the texts of each hold about ``SLICE_BYTES``, but one text at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
            yield batch.slice(start, end - start)
