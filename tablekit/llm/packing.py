"""Packing of tokenised documents into training sequences without padding.

The end of each document is routed to the smallest context size that holds it. A sequence of that
size starts with it, and what is left of the sequence is filled with shorter pieces. Sequences
are full, so none needs padding.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablekit.llm.texts import load, raw_texts, slices

CONTEXT_SIZES = (256, 512, 1024, 2048)
END_ID = 1
# Sequences of one size that are trained on together hold about this many tokens.
STEP_TOKENS = 65_536
# Tokens that a task packs at a time.
POOL_TOKENS = 4_000_000
# A Python worker remembers the ids of twice this many words, of at most so many bytes each: some 100 MB.
MEMO_WORDS = 300_000
MEMO_BYTES = 40
TOKENIZER_FILE = "word_bpe_49k.json"
PUNCTUATION = string.punctuation.encode()

PIECES = ("doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, "
          "sequence_id BIGINT, offset BIGINT, context_size BIGINT, step_group BIGINT")


class WordIds(dict):
    """Ids of a word as little-endian 32-bit integers, tokenised when first asked for.

    The tokenizer drops white space and never joins words across it, so the ids of a text are
    those of its words in a row. Texts with a marker or a combining mark are tokenised as a whole: a
    marker has an id of its own, and a mark can change the letter before it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[bytes, bytes] = {}
        # UTF-8 writes the combining marks of U+0300 to U+036F with the first byte CC or CD.
        self.indivisible = [b"\xcc", b"\xcd", *(
            token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values())]

    def tokenize(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        # Punctuation after a letter or digit makes tokens of its own.
        bare = word.rstrip(PUNCTUATION)
        if word in self.older:
            ids = self.older[word]
        elif bare != word and bare[-1:].isalnum():
            ids = self[bare] + self[word[len(bare):]]
        else:
            ids = self.tokenize(word)
        if len(word) <= MEMO_BYTES:
            if len(self) >= MEMO_WORDS:
                # Words that come up again are taken over from here, so common ones are never lost.
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        if any(part in text for part in self.indivisible):
            return np.frombuffer(self.tokenize(text), "<u4")
        # The tokenizer ignores case, so words that differ in case share their ids.
        return np.frombuffer(b"".join(map(self.__getitem__, text.lower().split())), "<u4")


word_ids = lru_cache(maxsize=1)(WordIds)

# A piece is (length, document number, start), so pieces sort by length.
Piece = tuple[int, int, int]


def fill(gap: int, pool: list[Piece]) -> list[Piece]:
    """Take pieces of ``gap`` tokens in all from ``pool``, the longest that fit first.

    When nothing fits any more, the shortest piece is cut. Less comes back only if ``pool`` ends.
    """
    taken = []
    while gap and pool:
        place = bisect_right(pool, (gap + 1,))
        if place:
            taken.append(pool.pop(place - 1))
        else:
            length, doc, start = pool.pop(0)
            taken.append((gap, doc, start))
            insort(pool, (length - gap, doc, start + gap))
        gap -= taken[-1][0]
    return taken


def pack(lengths: list[tuple[int, int, int]], context_sizes: tuple[int, ...] = CONTEXT_SIZES
         ) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full sequences (context size, pieces) from ``lengths``, and the pieces left over.

    What is left over is shorter than the largest context size.
    """
    largest = context_sizes[-1]
    sequences, pool = [], []
    for length, doc, start in lengths:
        whole = length // largest
        sequences += [(largest, [(largest, doc, start + i * largest)]) for i in range(whole)]
        if length % largest:
            pool.append((length % largest, doc, start + whole * largest))
    pool.sort()
    while pool:
        longest = pool.pop()
        size = next(size for size in context_sizes if size >= longest[0])
        pieces = [longest, *fill(size - longest[0], pool)]
        if sum(piece[0] for piece in pieces) < size:
            return sequences, pieces
        sequences.append((size, pieces))
    return sequences, []


def split_rest(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """Full sequences from the last pieces of a task, each a power of two long."""
    total, pool, sequences = sum(piece[0] for piece in pieces), sorted(pieces), []
    for power in reversed(range(total.bit_length())):
        if total >> power & 1:
            sequences.append((1 << power, fill(1 << power, pool)))
    return sequences


def step_groups(sequences: list[tuple[int, list[Piece]]]) -> np.ndarray:
    """Number the step of each sequence: one context size per step, attention work spread evenly.

    Work grows with the square of a piece's length. Sequences are dealt out from the heaviest to
    the lightest, back and forth over the steps of their size.
    """
    sizes = np.array([size for size, _ in sequences])
    work = np.array([sum(piece[0] ** 2 for piece in pieces) for _, pieces in sequences])
    groups, first = np.zeros(len(sequences), np.int64), 0
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        steps = -(-len(members) * int(size) // STEP_TOKENS)
        turn = np.arange(len(members)) % (2 * steps)
        order = members[np.argsort(-work[members], kind="stable")]
        groups[order] = first + np.minimum(turn, 2 * steps - 1 - turn)
        first += steps
    return groups


def pack_partition(batches: Iterator[pa.RecordBatch], tokenizer_path: str
                   ) -> Iterator[pa.RecordBatch]:
    """Tokenise and pack one partition, a pool of documents at a time."""
    words = word_ids(tokenizer_path)
    # Sequence and step numbers of different tasks never meet.
    next_sequence = next_step = TaskContext.get().partitionId() << 33
    docs: list[tuple[int | None, np.ndarray]] = []
    rest: list[Piece] = []

    def emit(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        nonlocal next_sequence, next_step
        rows = []
        groups = step_groups(sequences) if sequences else np.array([], np.int64)
        for (size, pieces), group in zip(sequences, groups.tolist()):
            offset = 0
            for length, doc, start in pieces:
                doc_id, ids = docs[doc]
                rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length].tobytes()),
                             len(ids), next_sequence, offset, size, next_step + group))
                offset += length
            next_sequence += 1
        next_step += int(groups.max()) + 1 if len(groups) else 0
        names = [field.split(" ")[0] for field in PIECES.split(", ")]
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def pack_pool() -> pa.RecordBatch:
        """Pack what has gathered; only documents with tokens left over stay."""
        nonlocal docs, rest
        fresh = [(len(ids), doc, 0) for doc, (_, ids) in enumerate(docs) if doc >= carried]
        sequences, left = pack(fresh + rest)
        batch = emit(sequences)
        held = sorted({doc for _, doc, _ in left})
        docs = [docs[doc] for doc in held]
        rest = [(length, held.index(doc), start) for length, doc, start in left]
        return batch

    carried = gathered = 0
    for batch in slices(batches):
        for doc_id, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
            docs.append((doc_id, np.append(words.encode(text), np.uint32(END_ID))))
            gathered += len(docs[-1][1])
            if gathered >= POOL_TOKENS:
                yield pack_pool()
                carried, gathered = len(docs), 0
    yield pack_pool()
    yield emit(split_rest(rest))


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document is the ids of its text and ``END_ID``; a null or empty text is ``END_ID`` alone.
    Every id lies in exactly one piece. Sequences hold 2048 tokens or a smaller power of two and
    are full. Each task packs its own documents, so nothing is shuffled; the few tokens that a task
    has left at its end make sequences shorter than the smallest context size. ``tokenizer_path``
    must be readable on every executor.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: pack_partition(batches, tokenizer_path), PIECES)


def pack_documents_at(spark: SparkSession, folder: str, tokenizer_dir: str | None = None
                      ) -> DataFrame:
    """Pack all ``documents``; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(load(spark, folder, "documents"), path)
