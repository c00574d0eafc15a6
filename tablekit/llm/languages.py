"""Language of a text from the probabilities of vocabulary pieces in each language.

A word can be put together from pieces in many ways. Its probability in a language is the sum over
all of them, computed from left to right, so no single segmentation has to be right.
"""

from __future__ import annotations

import os
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import held_out, load, plain_words
from tablekit.llm.vocabulary import VOCABULARY_FILE, load_trie, read_vocabulary, word_columns

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Added to the count of every piece in every language.
SMOOTHING = 0.5
# Pieces of longer words are counted in parts of this size, since the tokenizer slows down on very long ones.
PART_BYTES = 1024
WORDS_AT_ONCE = 20_000
# Probabilities are scaled back to 1 after so many bytes, before they become too small for a double.
SCALE_BYTES = 16
PIECE_PATTERN = r"\s?\S+"


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case, with one space in front."""
    return [b" " + word for word in plain_words((text or "").lower().encode())]


@lru_cache(maxsize=1)
def load_encoding(path: str):
    """The vocabulary's own tokenizer, which divides training words into pieces."""
    import tiktoken

    ranks = {token: rank for rank, token in enumerate(read_vocabulary(path))}
    return tiktoken.Encoding("pieces", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_pieces(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """(lang, piece, count) over all texts of each language."""
    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary_path)
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(lower_words(text))
            for lang, times in words.items():
                # Parts of long words may end inside a character, so pieces are found for bytes.
                pieces = [[piece for at in range(0, len(word), PART_BYTES)
                           for piece in encoding._encode_single_piece(word[at:at + PART_BYTES])] for word in times]
                total = np.bincount(
                    np.fromiter((piece for word in pieces for piece in word), np.int64),
                    np.repeat(list(times.values()), [len(word) for word in pieces]))
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found),
                     pa.array(total[found].astype(np.int64))], ["lang", "piece", "count"])

    return (documents.select("lang", "text").mapInArrow(
        over_partition, "lang STRING, piece BIGINT, count BIGINT")
        .groupBy("lang", "piece").agg(F.sum("count").alias("count")))


class LanguageModel:
    """Piece probabilities, one column per language, in the order of ``langs``."""

    def __init__(self, langs: list[str], counts: np.ndarray, vocabulary_path: str):
        self.langs, self.vocabulary_path = langs, vocabulary_path
        self.chances = (counts + SMOOTHING) / (counts + SMOOTHING).sum(0)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, summed over all segmentations."""
        trie = load_trie(self.vocabulary_path)
        order, columns = word_columns(words)
        # Pieces reach only so far, whatever the length of a word. So the probabilities of a word's
        # first i bytes are kept for the next few i alone, in turn.
        slots = min(int(trie.depth.max()), max(map(len, words), default=0)) + 1
        so_far = np.zeros((slots, len(words), len(self.langs)))
        so_far[0] = 1
        scores = np.zeros((len(words), len(self.langs)))
        letters = deque(islice(columns, slots - 1))
        start = 0
        while letters:
            alive = np.arange(len(letters[0]))
            node = np.zeros(len(alive), np.int64)
            for ahead, column in enumerate(letters, 1):
                inside = alive < len(column)
                alive, node = alive[inside], node[inside]
                node = trie.child[node, column[alive]]
                alive, node = alive[node >= 0], node[node >= 0]
                if not len(alive):
                    break
                piece = trie.token[node]
                whole = alive[piece >= 0]
                so_far[(start + ahead) % slots, whole] += (so_far[start % slots, whole]
                                                           * self.chances[piece[piece >= 0]])
            so_far[start % slots, :len(letters[0])] = 0
            start += 1
            # Words stand from long to short, so those that end here are the last ones.
            ending = slice(len(letters[1]) if len(letters) > 1 else 0, len(letters.popleft()))
            scores[ending] += np.log(so_far[start % slots, ending])
            letters.extend(islice(columns, 1))
            if start % SCALE_BYTES == 0 and letters:
                going_on = so_far[:, :len(letters[0])]
                largest = going_on.max(0)
                going_on /= largest
                scores[:len(letters[0])] += np.log(largest)
        return scores[np.argsort(order)]

    def text_scores(self, texts: list[str | None]) -> np.ndarray:
        """Log probability of each text in each language; each distinct word is scored once."""
        numbers: dict[bytes, int] = {}
        codes = [np.fromiter((numbers.setdefault(word, len(numbers)) for word in lower_words(text)),
                             np.int64) for text in texts]
        words = list(numbers)
        scores = np.concatenate(
            [np.zeros((0, len(self.langs)))]
            + [self.word_scores(words[at:at + WORDS_AT_ONCE])
               for at in range(0, len(words), WORDS_AT_ONCE)])
        return np.array([scores[text].sum(0) for text in codes]).reshape(len(texts), len(self.langs))

    def identify(self, text: str) -> Column:
        """Struct of the likeliest language and its probability among all learned ones."""
        def over_batch(column: pa.Array) -> pa.Array:
            texts = column.to_pylist()
            scores = self.text_scores(texts)
            best = scores.argmax(1) if self.langs else np.zeros(len(texts), np.int64)
            chance = [1 / np.exp(score - score.max()).sum() if self.langs else 0.0 for score in scores]
            known = [bool(self.langs) and text is not None and LETTER.search(text) is not None
                     for text in texts]
            return pa.StructArray.from_arrays(
                [pa.array([self.langs[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array([float(c) if k else 0.0 for c, k in zip(chance, known)], pa.float64())],
                ["lang_pred", "score"])

        return F.arrow_udf(over_batch, "lang_pred STRING, score DOUBLE")(text)


def fit_languages(documents: DataFrame, vocabulary_path: str) -> LanguageModel:
    """Learn piece probabilities from all rows that have a ``lang``.

    Only counts reach the driver: at most one per piece of the vocabulary and language.
    """
    rows = count_pieces(documents.where("lang IS NOT NULL"), vocabulary_path).collect()
    langs = sorted({row["lang"] for row in rows})
    counts = np.zeros((len(read_vocabulary(vocabulary_path)), len(langs)))
    for row in rows:
        counts[row["piece"], langs.index(row["lang"])] = row["count"]
    return LanguageModel(langs, counts, vocabulary_path)


def identify_languages(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per document.

    A quarter of the documents, chosen by a hash of their id, takes no part in training. Texts that
    are null or have no letter are ``und`` with score 0; equally likely languages go by name.
    ``vocabulary_path`` must be readable on every executor.
    """
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))), vocabulary_path)
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             model.identify("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def identify_languages_at(spark: SparkSession, folder: str, tokenizer_dir: str | None = None
                          ) -> DataFrame:
    """Language of every document; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return identify_languages(load(spark, folder, "documents"), path)
