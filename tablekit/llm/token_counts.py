"""Number of tokens per document under greedy longest-match tokenisation.

An automaton reads every byte once. Where the vocabulary has no longer match, it steps to the state
of the bytes not yet covered and adds the number of tokens that this finishes, which is known
beforehand. No token is ever built.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import load, raw_texts
from tablekit.llm.vocabulary import VOCABULARY_FILE, Trie, read_vocabulary, word_columns


class TokenCounter:
    """For each state and byte: the next state and the tokens finished on the way."""

    def __init__(self, trie: Trie):
        size = len(trie.token)
        self.next = np.zeros((size, 256), np.int32)
        self.finished = np.zeros((size, 256), np.uint8)
        # Tokens that cover the bytes of a state when the word ends there.
        self.rest = np.zeros(size, np.int64)
        fail, popped = np.zeros(size, np.int64), np.zeros(size, np.int64)
        parents, letters, nodes = trie.edges.T
        for depth in range(trie.depth.max() + 1):
            if depth:
                level = trie.depth[nodes] == depth
                parent, letter, node = parents[level], letters[level], nodes[level]
                # A token is finished as a whole. Other states finish what their parent would.
                whole = trie.token[node] >= 0
                fail[node] = np.where(whole, 0, self.next[fail[parent], letter])
                popped[node] = np.where(whole, 1, popped[parent]
                                        + self.finished[fail[parent], letter])
                self.rest[node] = popped[node] + self.rest[fail[node]]
                self.next[node] = self.next[fail[node]]
                self.finished[node] = self.finished[fail[node]] + popped[node, None]
            below = trie.depth[parents] == depth
            self.next[parents[below], letters[below]] = nodes[below]
            self.finished[parents[below], letters[below]] = 0

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word."""
        order, columns = word_columns(words)
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for letters in columns:
            now = state[:len(letters)]
            total[:len(letters)] += self.finished[now, letters]
            state[:len(letters)] = self.next[now, letters]
        counts = np.empty(len(words), np.int64)
        counts[order] = total + self.rest[state]
        return counts


@lru_cache(maxsize=1)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(Trie(read_vocabulary(path)))


def token_counts(text: str, vocabulary_path: str) -> Column:
    """Struct of n_words and n_tokens of each text; null and empty texts have none.

    Words are divided by ASCII white space and counted with one space in front, as the vocabulary's
    own tokenizer has them. ``vocabulary_path`` must be readable on every executor.
    """
    def over_batch(texts: pa.Array) -> pa.Array:
        counter, numbers, codes, lengths = load_counter(vocabulary_path), {}, [], []
        for raw in raw_texts(texts):
            words = raw.split()
            lengths.append(len(words))
            codes.append(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words),
                                     np.int64, len(words)))
        counts = counter.count([b" " + word for word in numbers])
        n_tokens = [int(counts[text].sum()) for text in codes]
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()),
                                           pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    return F.arrow_udf(over_batch, "n_words BIGINT, n_tokens BIGINT")(text)


def count_tokens_at(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return (load(spark, folder, "documents")
            .select("doc_id", token_counts("text", path).alias("counts"))
            .select("doc_id", "counts.*"))
